"""Business measures evaluated under a grouping, each fact aggregated alone.

A measure is a named aggregate over one fact. ``evaluate`` aggregates every
fact once for all of its requested measures and then attaches the results to
a frame of the wanted groups (for example every zone and month), so facts are
never joined row to row and a group without rows still appears.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.slicing import ALL_ZONES, Slice, in_year
from urbanpulse.operators.dimensions import zone_days, zone_months
from urbanpulse.operators.zones import known_zones


@dataclass(frozen=True)
class Measure:
    fact: str
    aggregate: Callable[[], Column]
    empty: object = None  # value shown for a group with no rows


def _leakage_ratio() -> Column:
    return F.coalesce(F.try_divide(F.sum("leakage_liters"),
                                   F.nullif(F.sum("water_produced_liters"), F.lit(0.0))),
                      F.lit(0.0))


MEASURES: dict[str, Measure] = {
    "total_vehicles": Measure("traffic_feed", lambda: F.sum("vehicle_count")),
    "average_speed": Measure("traffic_feed", lambda: F.avg("average_speed")),
    "peak_traffic": Measure("traffic_feed",
                            lambda: F.sum(F.when(F.col("peak_hour") == "Yes",
                                                 F.col("vehicle_count")))),
    "average_aqi": Measure("air_quality_feed", lambda: F.avg("aqi")),
    "total_electricity": Measure("electricity_feed", lambda: F.sum("consumption_kwh")),
    "electricity_demand": Measure("electricity_feed", lambda: F.sum("peak_load_kwh")),
    "total_water": Measure("water_feed", lambda: F.sum("water_consumed_liters")),
    "water_leakage_ratio": Measure("water_feed", _leakage_ratio, empty=0.0),
    "total_emergencies": Measure("emergency_feed", lambda: F.count(F.lit(1))),
    "emergency_response_time": Measure("emergency_feed", lambda: F.avg("response_time_min")),
    "average_temperature": Measure("weather_feed", lambda: F.avg("temperature")),
    "rainfall": Measure("weather_feed", lambda: F.sum("rainfall_mm")),
    # Sensor measures count distinct sensors (not readings); a sensor can be
    # both online and critical. ``sensor_measures`` computes the same counts
    # in two aggregation steps for very large telemetry.
    "total_sensors": Measure("sensor_readings", lambda: F.count_distinct("sensor_id")),
    "online_sensors": Measure("sensor_readings", lambda: F.count_distinct(
        F.when(F.col("status").isin("Normal", "Warning"), F.col("sensor_id")))),
    "critical_sensors": Measure("sensor_readings", lambda: F.count_distinct(
        F.when(F.col("status") == "Critical", F.col("sensor_id")))),
}


def evaluate(facts: dict[str, DataFrame], names: list[str], by: list[str],
             frame: DataFrame, s: Slice | None = None) -> DataFrame:
    """Measures ``names`` per group of ``by``, one row per row of ``frame``.

    ``facts`` maps fact names to DataFrames that already carry the ``by``
    columns. Measures of one fact share a single aggregation. A filter
    context ``s`` (date range and zone) applies to every fact before it is
    aggregated; telemetry is dated by its timestamp.
    """
    by_fact: dict[str, list[str]] = {}
    for name in names:
        by_fact.setdefault(MEASURES[name].fact, []).append(name)
    result = frame
    for fact, fact_measures in by_fact.items():
        rows = facts[fact]
        if s is not None:
            if "date" not in rows.columns:
                rows = rows.withColumn("date", F.to_date("timestamp"))
            rows = s.apply(rows)
        agg = rows.groupBy(*by).agg(
            *[MEASURES[m].aggregate().alias(m) for m in fact_measures])
        result = result.join(agg, by, "left")
    return result.select(*by, *[
        (F.coalesce(F.col(m), F.lit(MEASURES[m].empty)) if MEASURES[m].empty is not None
         else F.col(m)).alias(m) for m in names])


ZONE_MONTH_MEASURES = ["total_vehicles", "average_speed", "peak_traffic", "average_aqi",
                       "total_electricity", "electricity_demand", "total_water",
                       "water_leakage_ratio", "total_emergencies", "emergency_response_time",
                       "average_temperature", "rainfall"]


def measures_by_zone_month(city: DataFrame, facts: dict[str, DataFrame],
                           year: int = 2025) -> DataFrame:
    """The measure set per zone and month of ``year`` (zones x 12 rows)."""
    monthly = {name: df.where(in_year(year)).withColumn("month", F.month("date"))
               for name, df in facts.items()}
    return evaluate(monthly, ZONE_MONTH_MEASURES, ["zone_id", "month"], zone_months(city)) \
        .orderBy("zone_id", "month")


DAYPART_MEASURES = ["total_vehicles", "average_speed", "peak_traffic", "total_emergencies",
                    "emergency_response_time"]


def measures_by_daypart(traffic: DataFrame, emergency: DataFrame,
                        clock: DataFrame) -> DataFrame:
    """Traffic and emergency measures per part of the day, through the clock
    dimension: rows whose time is not a clock label have no part of the day."""
    slots = clock.select("time", "daypart")
    facts = {"traffic_feed": traffic.join(slots, "time"),
             "emergency_feed": emergency.join(slots, "time")}
    frame = clock.select("daypart").distinct()
    return evaluate(facts, DAYPART_MEASURES, ["daypart"], frame).orderBy("daypart")


def sensor_measures(iot: DataFrame, city: DataFrame) -> DataFrame:
    """Distinct sensors per zone: total, online (any Normal or Warning
    reading) and critical (any Critical reading).

    Readings first collapse to one row per (zone, sensor) with two flags, so
    the distinct counts become plain sums and a chatty sensor is folded
    map-side before the shuffle.
    """
    per_sensor = known_zones(iot, city).groupBy("zone_id", "sensor_id").agg(
        F.max(F.coalesce(F.col("status").isin("Normal", "Warning"), F.lit(False))
              .cast("int")).alias("online"),
        F.max(F.coalesce(F.col("status") == "Critical", F.lit(False)).cast("int"))
        .alias("critical"),
    )
    return per_sensor.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("total_sensors"),
        F.sum("online").cast("bigint").alias("online_sensors"),
        F.sum("critical").cast("bigint").alias("critical_sensors"),
    ).orderBy("zone_id")


def _growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous with a missing current counted as 0;
    0 when there is no previous value or it is 0."""
    return F.when(previous.isNull() | (previous == 0), F.lit(0.0)).otherwise(
        (F.coalesce(current, F.lit(0)) - previous) / previous)


def vehicle_growth(traffic: DataFrame, city: DataFrame, days_back: int = 7,
                   s: Slice = Slice()) -> DataFrame:
    """Daily vehicles per zone against the same zone ``days_back`` days
    earlier, for every zone and calendar day of the selection ``s``.

    The comparison day may lie outside the selected range (only the zone
    filter applies to it), as a date shift does in a BI model: the growth is
    computed over every day of the calendar and the selection is applied to
    the result. The frame holds every calendar day for every zone, so a
    fixed lag over it is exactly a shift of the dates; shifts before the
    calendar start have no previous value.
    """
    zones = city if s.zone == ALL_ZONES else city.where(F.col("zone_id") == s.zone)
    frame = zone_days(zones)
    needed = F.col("date").between(F.date_sub(F.lit(s.start), days_back), F.lit(s.end))
    daily = traffic.where(needed).groupBy("zone_id", "date").agg(F.sum("vehicle_count").alias("total_vehicles"))
    days = frame.join(daily, ["zone_id", "date"], "left")
    previous = F.lag("total_vehicles", days_back).over(
        Window.partitionBy("zone_id").orderBy("date"))
    growth = days.withColumn("previous_vehicles", previous).select(
        "zone_id", "date", "total_vehicles", "previous_vehicles",
        _growth(F.col("total_vehicles"), F.col("previous_vehicles")).alias("vehicle_growth"))
    return growth.where(F.col("date").between(F.lit(s.start), F.lit(s.end))) \
        .orderBy("zone_id", "date")


def aqi_change(air: DataFrame, city: DataFrame, year: int = 2025, zone: int = ALL_ZONES,
               months: tuple[int, int] = (1, 12)) -> DataFrame:
    """Month-over-month change of mean AQI per zone over ``year``; January
    has no previous month because the calendar holds one year. ``months``
    selects the reported months; the previous month may lie before them."""
    zones = city if zone == ALL_ZONES else city.where(F.col("zone_id") == zone)
    monthly = air.where(in_year(year)).groupBy(
        "zone_id", F.month("date").alias("month")).agg(F.avg("aqi").alias("avg_aqi"))
    frame = zone_months(zones).join(monthly, ["zone_id", "month"], "left")
    previous = F.lag("avg_aqi", 1).over(Window.partitionBy("zone_id").orderBy("month"))
    return frame.withColumn("previous_avg_aqi", previous).select(
        "zone_id", F.col("month").cast("int"), "avg_aqi", "previous_avg_aqi",
        _growth(F.col("avg_aqi"), F.col("previous_avg_aqi")).alias("aqi_change"),
    ).where(F.col("month").between(*months)).orderBy("zone_id", "month")
