"""Daily and categorical panels that combine several facts.

Where one row per group needs figures from many facts, the facts are
projected onto one wide schema (each fact filling only its own columns),
unioned and aggregated once: a single shuffle on the group key instead of a
chain of joins, with partial aggregation on every fact before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions.rules import (
    FIRE_INCIDENTS, NO_POLICE_INCIDENT, congestion_level, count_where, daypart, is_clock_label,
    slot_hour)
from urbanpulse.functions.slicing import CALENDAR_END, CALENDAR_START, in_year
from urbanpulse.operators.dimensions import zone_days
from urbanpulse.operators.dimensions import zone_months as zone_months_frame
from urbanpulse.operators.zones import known_zones

_PANEL_COLUMNS = {
    "vehicle_count": "int", "average_speed": "double", "temperature": "double",
    "rainfall_mm": "double", "aqi": "int", "water_consumed_liters": "double",
    "consumption_kwh": "double", "incident": "int", "critical": "int",
}


def _project(df: DataFrame, keys: list[str], **columns) -> DataFrame:
    """``df`` on the wide panel schema: the given columns, nulls elsewhere."""
    out = [F.col(k) for k in keys]
    for name, dtype in _PANEL_COLUMNS.items():
        value = columns.get(name)
        out.append((value if value is not None else F.lit(None)).cast(dtype).alias(name))
    return df.select(*out)


def zone_day_panel(city: DataFrame, traffic: DataFrame, weather: DataFrame, air: DataFrame,
                   water: DataFrame, power: DataFrame, emergency: DataFrame, iot: DataFrame,
                   start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per zone and calendar day with every fact's daily figure."""
    keys = ["zone_id", "date"]

    def in_calendar(df):
        return known_zones(df.where(F.col("date").between(F.lit(start), F.lit(end))), city)

    readings = iot.select("zone_id", F.to_date("timestamp").alias("date"), "status")
    parts = [
        _project(zone_days(city, start, end), keys),
        _project(in_calendar(traffic), keys, vehicle_count=F.col("vehicle_count"),
                 average_speed=F.col("average_speed")),
        _project(in_calendar(weather), keys, temperature=F.col("temperature"),
                 rainfall_mm=F.col("rainfall_mm")),
        _project(in_calendar(air), keys, aqi=F.col("aqi")),
        _project(in_calendar(water), keys, water_consumed_liters=F.col("water_consumed_liters")),
        _project(in_calendar(power), keys, consumption_kwh=F.col("consumption_kwh")),
        _project(in_calendar(emergency), keys, incident=F.lit(1)),
        _project(in_calendar(readings), keys,
                 critical=F.when(F.col("status") == "Critical", 1)),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*keys).agg(
        F.sum("vehicle_count").alias("total_vehicles"),
        F.avg("average_speed").alias("avg_speed"),
        F.avg("temperature").alias("avg_temperature"),
        F.sum("rainfall_mm").alias("total_rainfall"),
        F.avg("aqi").alias("avg_aqi"),
        F.sum("water_consumed_liters").alias("water_consumed"),
        F.sum("consumption_kwh").alias("consumption_kwh"),
        F.count("incident").alias("incidents"),
        F.count("critical").alias("critical_readings"),
    ).orderBy(*keys)


def congestion_by_daypart(traffic: DataFrame) -> DataFrame:
    """Records, mean volume and accidents per part of the day and
    speed-derived congestion level (clock-labelled slots with a speed)."""
    rows = traffic.where(is_clock_label(F.col("time")) & F.col("average_speed").isNotNull())
    return rows.groupBy(
        daypart(slot_hour(F.col("time"))).alias("daypart"),
        congestion_level(F.col("average_speed")).alias("congestion"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("vehicle_count").alias("avg_vehicles"),
        F.coalesce(F.sum("accidents"), F.lit(0)).cast("bigint").alias("accidents"),
    ).orderBy("daypart", "congestion")


def hospital_dispatch_load(emergency: DataFrame, hospitals: DataFrame,
                           year: int = 2025) -> DataFrame:
    """Monthly incidents and dispatches per receiving hospital of the zone."""
    kind = F.col("incident_type")
    rows = emergency.where(in_year(year)).select(
        "zone_id", "date", "incident_type", "severity", "response_time_min",
    ).join(hospitals.select("zone_id", "hospital"), "zone_id")
    return rows.groupBy("hospital", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("incidents"),
        count_where(kind != NO_POLICE_INCIDENT).alias("police_dispatches"),
        count_where(kind.isin(FIRE_INCIDENTS)).alias("fire_dispatches"),
        count_where(F.col("severity") == "Critical").alias("critical_incidents"),
        F.avg("response_time_min").alias("avg_response_min"),
    ).orderBy("hospital", "month")


def weather_impact(weather: DataFrame, traffic: DataFrame, air: DataFrame, power: DataFrame,
                   water: DataFrame) -> DataFrame:
    """Demand, air quality and accidents per reported weather label.

    Each weather row is one observation of its zone-day. The other facts are
    first reduced to one row per zone-day (one union, one aggregation), then
    attached to the observations and averaged per label.
    """
    keys = ["date", "zone_id"]
    null = F.lit(None)
    parts = [
        traffic.select(*keys, F.col("vehicle_count").cast("bigint").alias("vehicles"),
                       F.lit(1).alias("traffic_row"), F.col("accidents").alias("accidents"),
                       null.cast("int").alias("aqi"), null.cast("double").alias("kwh"),
                       null.cast("double").alias("water")),
        air.select(*keys, null.cast("bigint").alias("vehicles"), null.cast("int").alias("traffic_row"),
                   null.cast("int").alias("accidents"), F.col("aqi"),
                   null.cast("double").alias("kwh"), null.cast("double").alias("water")),
        power.select(*keys, null.cast("bigint").alias("vehicles"),
                     null.cast("int").alias("traffic_row"), null.cast("int").alias("accidents"),
                     null.cast("int").alias("aqi"), F.col("consumption_kwh").alias("kwh"),
                     null.cast("double").alias("water")),
        water.select(*keys, null.cast("bigint").alias("vehicles"),
                     null.cast("int").alias("traffic_row"), null.cast("int").alias("accidents"),
                     null.cast("int").alias("aqi"), null.cast("double").alias("kwh"),
                     F.col("water_consumed_liters").alias("water")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    daily = rows.groupBy(*keys).agg(
        F.sum("vehicles").alias("vehicles"),
        F.count("traffic_row").alias("traffic_rows"),
        F.sum("accidents").alias("accidents"),
        F.avg("aqi").alias("aqi"),
        F.sum("kwh").alias("kwh"),
        F.sum("water").alias("water"),
    )
    observations = weather.select(*keys, "weather").join(daily, keys, "left")
    return observations.groupBy("weather").agg(
        F.count(F.lit(1)).alias("zone_days"),
        F.avg("vehicles").alias("avg_vehicles"),
        F.avg("aqi").alias("avg_aqi"),
        F.avg("kwh").alias("avg_kwh"),
        F.avg("water").alias("avg_water"),
        F.try_divide(F.coalesce(F.sum("accidents"), F.lit(0)) * 100.0,
                     F.nullif(F.sum("traffic_rows"), F.lit(0))).alias("accident_rate_pct"),
    ).orderBy(F.col("weather").asc_nulls_first())


def approx_sensor_count(iot: DataFrame, city: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting sensors per day, zone and sensor type.

    A group's HyperLogLog sketch takes a few bytes for each of its first sensors
    and stops growing at the size that ``rsd`` needs, so millions of small groups
    stay small. Repeated readings are dropped map-side and never change a sketch,
    and the sketches of a huge group merge map-side.
    """
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    sensors = known_zones(iot, city).select(
        F.to_date("timestamp").alias("date"), "zone_id", "sensor_type", "sensor_id").distinct()
    return sensors.groupBy("date", "zone_id", "sensor_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", registers)).alias("approx_sensors"))


def zone_risk_profile(city: DataFrame, traffic: DataFrame, air: DataFrame,
                      emergency: DataFrame, year: int = 2025,
                      unsafe_aqi: int = 150) -> DataFrame:
    """Per zone and month of ``year``: incidents per 100,000 residents,
    traffic accident rate, share of traffic records in severe congestion
    (speed-derived) and days with AQI above ``unsafe_aqi``. Re-sent incidents
    and air readings count once.

    The three facts are projected onto one schema, unioned and aggregated in
    a single shuffle; every zone gets all twelve months.
    """
    keys = ["zone_id", "month"]
    null = F.lit(None)

    def dated(df):
        return known_zones(df.where(in_year(year)), city).withColumn(
            "month", F.month("date"))

    def project(df, **cols):
        names = {"incident": "int", "traffic_row": "int", "accident": "int",
                 "severe": "int", "unsafe": "int"}
        return df.select(*keys, *[(cols.get(n, null)).cast(t).alias(n) for n, t in names.items()])

    speed = F.col("average_speed")
    rows = project(zone_months_frame(city)).unionByName(
        project(dated(traffic), traffic_row=F.lit(1), accident=F.col("accidents"),
                severe=F.when(speed.isNotNull(), (congestion_level(speed) == "Severe").cast("int")))
    ).unionByName(
        project(dated(air).where(F.col("aqi") > unsafe_aqi).dropDuplicates(["zone_id", "date"]),
                unsafe=F.lit(1))
    ).unionByName(project(
        dated(emergency).dropDuplicates(["emergency_id"]), incident=F.lit(1)))
    sums = rows.groupBy(*keys).agg(
        F.count("incident").alias("incidents"),
        F.count("traffic_row").alias("traffic_records"),
        F.sum("accident").alias("accidents"),
        F.sum("severe").alias("severe_records"),
        F.count("severe").alias("speed_records"),
        F.coalesce(F.sum("unsafe"), F.lit(0)).cast("bigint").alias("unsafe_aqi_days"),
    )
    return sums.join(city.select("zone_id", "zone", "population"), "zone_id").select(
        "zone_id", "zone", F.col("month").cast("int"), "incidents",
        F.try_divide(F.col("incidents") * 100000.0, F.nullif(F.col("population"), F.lit(0)))
        .alias("incidents_per_100k"),
        F.try_divide(F.coalesce(F.col("accidents"), F.lit(0)) * 100.0,
                     F.nullif(F.col("traffic_records"), F.lit(0))).alias("accident_rate_pct"),
        F.try_divide(F.col("severe_records") * 100.0,
                     F.nullif(F.col("speed_records"), F.lit(0))).alias("severe_congestion_pct"),
        "unsafe_aqi_days",
    ).orderBy("zone_id", "month")
