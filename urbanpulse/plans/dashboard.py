"""Operations dashboard: headline cards and the datasets behind each chart.

Cards always return exactly one row (global aggregates), with the dashboard's
defaults for empty selections. Chart datasets are grouped aggregates of the
sliced facts. Nothing is collected here; the caller decides when to act.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions.rules import count_where
from urbanpulse.functions.slicing import Slice, weather_slice
from urbanpulse.operators.dimensions import date_dimension


# Headline cards ------------------------------------------------------------

def traffic_kpi(traffic: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Vehicles, mean speed and accidents; nulls and empty selections show 0."""
    return s.apply(traffic).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("bigint").alias("total_vehicles"),
        F.coalesce(F.avg("average_speed"), F.lit(0.0)).alias("avg_speed_kmph"),
        F.coalesce(F.sum("accidents"), F.lit(0)).cast("bigint").alias("total_accidents"),
    )


# AQI card labels by truncated mean AQI (upper bounds, inclusive).
AQI_CARD_BANDS = [(50, "Good"), (100, "Satisfactory")]
AQI_CARD_ELSE = "Moderate/Poor"


def air_kpi(air: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Mean AQI truncated toward zero, with its card label; 0 and Good when empty."""
    card = s.apply(air).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.avg("aqi").cast("int"), F.lit(0)).alias("avg_aqi"),
    )
    label = F.when(F.col("avg_aqi") <= AQI_CARD_BANDS[0][0], AQI_CARD_BANDS[0][1]) \
        .when(F.col("avg_aqi") <= AQI_CARD_BANDS[1][0], AQI_CARD_BANDS[1][1]) \
        .otherwise(AQI_CARD_ELSE)
    return card.withColumn("aqi_label", label)


def water_kpi(water: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Megalitres produced and consumed and the leakage percentage."""
    sums = s.apply(water).agg(
        F.coalesce(F.sum("water_produced_liters"), F.lit(0.0)).alias("produced"),
        F.coalesce(F.sum("water_consumed_liters"), F.lit(0.0)).alias("consumed"),
        F.coalesce(F.sum("leakage_liters"), F.lit(0.0)).alias("leaked"),
    )
    return sums.select(
        (F.col("produced") / 1e6).alias("produced_ml"),
        (F.col("consumed") / 1e6).alias("consumed_ml"),
        F.when(F.col("produced") > 0, F.col("leaked") * 100.0 / F.col("produced"))
        .otherwise(0.0).alias("leakage_pct"),
    )


def power_kpi(power: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Consumption and solar in MWh, solar share and outage count."""
    sums = s.apply(power).agg(
        (F.coalesce(F.sum("consumption_kwh"), F.lit(0.0)) / 1000.0).alias("consumption_mwh"),
        (F.coalesce(F.sum("solar_generation_kwh"), F.lit(0.0)) / 1000.0).alias("solar_mwh"),
        count_where(F.col("power_outage") == "Yes").alias("outages"),
    )
    return sums.select(
        "consumption_mwh", "solar_mwh",
        F.when(F.col("consumption_mwh") > 0,
               F.col("solar_mwh") * 100.0 / F.col("consumption_mwh"))
        .otherwise(0.0).alias("solar_pct"),
        "outages",
    )


def emergency_kpi(emergency: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Incident count and mean response time (0 when empty)."""
    return s.apply(emergency).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.avg("response_time_min"), F.lit(0.0)).alias("avg_response_min"),
    )


def iot_health(iot: DataFrame) -> DataFrame:
    """Readings in total, critical readings and the rest ('online'). Counts
    readings, not sensors, and ignores any date or zone selection."""
    return iot.agg(
        F.count(F.lit(1)).alias("total_readings"),
        count_where(F.col("status") == "Critical").alias("critical_readings"),
    ).select("total_readings", "critical_readings",
             (F.col("total_readings") - F.col("critical_readings")).alias("online_readings"))


def dashboard_overview(spark: SparkSession, traffic: DataFrame, air: DataFrame,
                       water: DataFrame, power: DataFrame, emergency: DataFrame,
                       iot: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Every headline card in one row.

    Each card is one scalar subquery over its own fact, so every fact is
    scanned once, in parallel with the others and never joined to them.
    """
    cards = {
        "traffic": traffic_kpi(traffic, s), "air": air_kpi(air, s),
        "power": power_kpi(power, s), "water": water_kpi(water, s),
        "emergency": emergency_kpi(emergency, s), "iot": iot_health(iot),
    }
    layout = [
        ("traffic", "total_vehicles"), ("traffic", "avg_speed_kmph"),
        ("traffic", "total_accidents"), ("air", "avg_aqi"), ("air", "aqi_label"),
        ("power", "consumption_mwh"), ("power", "solar_pct"), ("power", "outages"),
        ("water", "consumed_ml"), ("water", "leakage_pct"), ("emergency", "incidents"),
        ("emergency", "avg_response_min"), ("iot", "online_readings"),
        ("iot", "critical_readings"),
    ]
    row = spark.range(1).select(*[
        card.select(F.struct(*card.columns)).scalar().alias(name) for name, card in cards.items()])
    return row.select(*[F.col(f"{card}.{col}") for card, col in layout])


# Filter domains and map ------------------------------------------------------

ALL_ZONES_LABEL = "All Zones"


def date_bounds(calendar: DataFrame) -> DataFrame:
    """First and last date of a calendar (one row)."""
    return calendar.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def zone_options(spark: SparkSession, city: DataFrame, calendar: DataFrame | None = None
                 ) -> DataFrame:
    """Zone choices in id order after an 'All Zones' entry (id 0), with the
    calendar's first and last date on every row. The city master is a small
    dimension, so numbering it in one ordered window is cheap."""
    calendar = calendar if calendar is not None else date_dimension(spark)
    bounds = date_bounds(calendar)
    zones = city.select(
        F.row_number().over(Window.orderBy("zone_id")).alias("position"), "zone_id", "zone")
    everything = spark.range(1).select(
        F.lit(0).alias("position"), F.lit(0).cast("bigint").alias("zone_id"),
        F.lit(ALL_ZONES_LABEL).alias("zone"))
    return everything.unionByName(zones).select(
        F.col("position").cast("int"), "zone_id", "zone",
        bounds.select("first_date").scalar().alias("first_date"),
        bounds.select("last_date").scalar().alias("last_date"),
    ).orderBy("position")


def latest_air_map(air: DataFrame, city: DataFrame) -> DataFrame:
    """Zone locations and services with AQI on the feed's latest date.

    The latest date is an uncorrelated scalar subquery over the whole feed;
    zones without a reading that day are absent.
    """
    latest = air.select(F.max("date")).scalar()
    on_day = air.where(F.col("date") == latest).select("zone_id", "aqi", "aqi_category")
    return city.join(on_day, "zone_id").select(
        "zone_id", "zone", "latitude", "longitude", "population", "hospitals",
        "police_stations", "aqi", "aqi_category")


# Chart datasets ----------------------------------------------------------------

def diurnal_traffic(traffic: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Mean vehicles and speed per time label, in label order."""
    return s.apply(traffic).groupBy("time").agg(
        F.avg("vehicle_count").alias("avg_vehicles"),
        F.avg("average_speed").alias("avg_speed"),
    ).orderBy("time")


def aqi_distribution(air: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Zone-day readings per stored AQI category."""
    return s.apply(air).groupBy("aqi_category").agg(F.count(F.lit(1)).alias("readings"))


def water_trend(water: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Daily city water produced, consumed and leaked in megalitres."""
    return s.apply(water).groupBy("date").agg(
        (F.sum("water_produced_liters") / 1e6).alias("produced_ml"),
        (F.sum("water_consumed_liters") / 1e6).alias("consumed_ml"),
        (F.sum("leakage_liters") / 1e6).alias("leaked_ml"),
    ).orderBy("date")


def power_trend(power: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Daily city consumption and solar generation in MWh."""
    return s.apply(power).groupBy("date").agg(
        (F.sum("consumption_kwh") / 1000.0).alias("consumption_mwh"),
        (F.sum("solar_generation_kwh") / 1000.0).alias("solar_mwh"),
    ).orderBy("date")


def incident_mix(emergency: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Incidents per incident type."""
    return s.apply(emergency).groupBy("incident_type").agg(
        F.count(F.lit(1)).alias("incidents"))


def incident_severity(emergency: DataFrame, s: Slice = Slice()) -> DataFrame:
    """Incident count and mean response per incident type and severity."""
    return s.apply(emergency).groupBy("incident_type", "severity").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("response_time_min").alias("avg_response_min"),
    )


def weather_slice_traffic(traffic: DataFrame, weather: DataFrame,
                          condition: str = "Rain") -> DataFrame:
    """Traffic rows of zone-days whose reported weather is ``condition``."""
    return weather_slice(traffic, weather, condition).select(
        "traffic_id", "date", "time", "zone_id", "intersection_id", "vehicle_count",
        "average_speed", "accidents")
