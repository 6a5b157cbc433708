"""Business rules as Column expressions (JVM-side, inside whole-stage codegen).

Every rule returns null for a null input, so a missing measurement never
turns into a label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Congestion bands on average speed in km/h (upper bounds, exclusive).
CONGESTION_BANDS = [(15, "Severe"), (25, "High"), (40, "Moderate")]
CONGESTION_ELSE = "Low"

# AQI categories (upper bounds, inclusive).
AQI_BANDS = [(50, "Good"), (100, "Satisfactory"), (200, "Moderate"), (300, "Poor"),
             (400, "Very Poor")]
AQI_ELSE = "Severe"

# Sensor status on battery level in percent (upper bounds, exclusive).
BATTERY_BANDS = [(25, "Critical"), (50, "Warning")]
BATTERY_ELSE = "Normal"

# Clock hours that count as traffic peak hours.
PEAK_HOURS = [8, 18]

# Parts of the day by clock hour (inclusive ranges); other hours are Night.
DAYPARTS = [(5, 11, "Morning"), (12, 16, "Afternoon"), (17, 20, "Evening")]
DAYPART_ELSE = "Night"

# Incident types that need the fire service, and the one that needs no police.
FIRE_INCIDENTS = ["Fire", "Gas Leak", "Building Collapse", "Electrical Fault"]
NO_POLICE_INCIDENT = "Medical Emergency"

# Weather labels that raise incident risk.
BAD_WEATHER = ["Rain", "Storm", "Fog"]

# Fixed clock labels of the time dimension: 00:00 to 23:00.
CLOCK_LABEL_PATTERN = r"^([01][0-9]|2[0-3]):00$"


def _bands(value: Column, bands, otherwise: str, inclusive: bool) -> Column:
    expr = None
    for bound, label in bands:
        test = value <= bound if inclusive else value < bound
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(otherwise))


def congestion_level(speed: Column) -> Column:
    """Severe below 15 km/h, High below 25, Moderate below 40, else Low."""
    return _bands(speed, CONGESTION_BANDS, CONGESTION_ELSE, inclusive=False)


def aqi_category(aqi: Column) -> Column:
    """Good to 50, Satisfactory to 100, Moderate to 200, Poor to 300,
    Very Poor to 400, else Severe."""
    return _bands(aqi, AQI_BANDS, AQI_ELSE, inclusive=True)


def battery_status(battery: Column) -> Column:
    """Critical below 25 %, Warning below 50 %, else Normal."""
    return _bands(battery, BATTERY_BANDS, BATTERY_ELSE, inclusive=False)


def slot_hour(time_label: Column) -> Column:
    """Clock hour of a slot label: the integer before the first ':'.

    '08:00', '8:00' and '08:30' all give 8; text without a leading number
    gives null.
    """
    return F.substring_index(time_label, ":", 1).try_cast("int")


def is_clock_label(time_label: Column) -> Column:
    """True when the label is exactly one of the 24 'HH:00' clock labels."""
    return F.coalesce(time_label.rlike(CLOCK_LABEL_PATTERN), F.lit(False))


def daypart(hour: Column) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, Night otherwise."""
    expr = None
    for low, high, label in DAYPARTS:
        test = hour.between(low, high)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return F.when(hour.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(DAYPART_ELSE))


def is_peak_hour(hour: Column) -> Column:
    return hour.isin(PEAK_HOURS)


def yes_no(flag: Column) -> Column:
    return F.when(flag, "Yes").otherwise("No")


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` is true; null conditions do not count."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def day_of_week(date: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(date)


def is_weekend(date: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.weekday(date) >= 5, 1).otherwise(0)


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator``; null when the divisor is 0 or null."""
    return F.try_divide(numerator * F.lit(scale), F.nullif(denominator, F.lit(0.0)))
