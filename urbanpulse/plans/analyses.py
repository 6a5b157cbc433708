"""Zone analyses: congestion peaks, air quality, water loss, emergency
response, solar share, weather risk, sensor maintenance and scorecards.

Grouping is by zone_id (names are not unique) and the name is attached
afterwards. Rounding is half away from zero (Spark ``round``); rankings use
unrounded values unless stated and always end in a key tie-breaker so the
output is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.rules import count_where, ratio
from urbanpulse.functions.slicing import in_year
from urbanpulse.operators.zones import known_zones, with_zone


def peak_congestion(traffic: DataFrame, city: DataFrame, n: int = 1) -> DataFrame:
    """Per zone, the ``n`` (time slot, intersection) groups with the highest
    mean vehicle count; ties go to the earlier slot, then the smaller
    intersection.

    The ranking window runs over per-group aggregates, so a zone's partition
    holds one row per (slot, intersection), never raw traffic rows.
    """
    groups = (
        known_zones(traffic.where(F.col("intersection_id").isNotNull()), city)
        .groupBy("zone_id", "time", "intersection_id")
        .agg(F.avg("vehicle_count").alias("mean_vehicles"),
             F.avg("average_speed").alias("mean_speed"))
    )
    rank = Window.partitionBy("zone_id").orderBy(
        F.col("mean_vehicles").desc_nulls_last(), F.col("time"), F.col("intersection_id"))
    top = groups.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= n)
    return with_zone(top, city).select(
        "zone_id", "zone",
        F.col("time").alias("peak_time_slot"),
        "intersection_id",
        F.round("mean_vehicles", 1).alias("avg_vehicle_volume"),
        F.round("mean_speed", 1).alias("avg_speed_kmph"),
    ).orderBy(F.col("avg_vehicle_volume").desc_nulls_last(), "zone_id", "peak_time_slot",
              "intersection_id")


def worst_air_quality(air: DataFrame, city: DataFrame, k: int = 3,
                      unsafe_above: int = 150) -> DataFrame:
    """The ``k`` zones with the highest rounded mean AQI (top-k report)."""
    per_zone = air.groupBy("zone_id").agg(
        F.round(F.avg("aqi"), 1).alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        count_where(F.col("aqi") > unsafe_above).alias("days_above_safe_aqi"),
        F.round(F.avg("pm2_5"), 2).alias("avg_pm2_5"),
        F.round(F.avg("pm10"), 2).alias("avg_pm10"),
    )
    return (with_zone(per_zone, city)
            .orderBy(F.col("avg_aqi").desc_nulls_last(), "zone_id")
            .limit(k))


def water_loss(water: DataFrame, city: DataFrame) -> DataFrame:
    """Yearly water balance per zone in megalitres with the leakage rate."""
    per_zone = water.groupBy("zone_id").agg(
        F.sum("water_produced_liters").alias("produced"),
        F.sum("water_consumed_liters").alias("consumed"),
        F.sum("leakage_liters").alias("lost"),
        count_where(F.col("pipe_burst") == "Yes").alias("total_pipe_bursts"),
    )
    return with_zone(per_zone, city).select(
        "zone_id", "zone",
        F.round(F.col("produced") / 1e6, 2).alias("total_produced_ml"),
        F.round(F.col("consumed") / 1e6, 2).alias("total_consumed_ml"),
        F.round(F.col("lost") / 1e6, 2).alias("total_lost_ml"),
        F.round(ratio(F.col("lost"), F.col("produced"), 100.0), 2).alias("leakage_rate_pct"),
        "total_pipe_bursts",
    ).orderBy(F.col("leakage_rate_pct").desc_nulls_last(), "zone_id")


# Display order of severities; other labels follow.
SEVERITY_ORDER = ["Critical", "High", "Medium", "Low"]


def severity_rank(severity):
    expr = F.when(severity == SEVERITY_ORDER[0], 0)
    for i, label in enumerate(SEVERITY_ORDER[1:], start=1):
        expr = expr.when(severity == label, i)
    return expr.otherwise(len(SEVERITY_ORDER))


def response_efficiency(emergency: DataFrame, city: DataFrame, above: int = 5) -> DataFrame:
    """Incident counts and response times per zone and severity label, for
    groups with more than ``above`` incidents."""
    groups = emergency.groupBy("zone_id", "severity").agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.round(F.avg("response_time_min"), 1).alias("avg_response_time_min"),
        F.max("response_time_min").alias("max_response_time_min"),
    ).where(F.col("total_incidents") > above)
    return with_zone(groups, city).orderBy(
        "zone_id", severity_rank(F.col("severity")), F.col("severity").asc_nulls_last())


def solar_penetration(power: DataFrame, city: DataFrame) -> DataFrame:
    """Yearly consumption and solar generation per zone in MWh."""
    per_zone = power.groupBy("zone_id").agg(
        F.sum("consumption_kwh").alias("consumption"),
        F.sum("solar_generation_kwh").alias("solar"),
        F.round(F.avg("battery_level_pct"), 1).alias("avg_battery_storage_pct"),
        count_where(F.col("power_outage") == "Yes").alias("outage_occurrences"),
    )
    return with_zone(per_zone, city).select(
        "zone_id", "zone",
        F.round(F.col("consumption") / 1000.0, 2).alias("total_consumption_mwh"),
        F.round(F.col("solar") / 1000.0, 2).alias("total_solar_mwh"),
        F.round(ratio(F.col("solar"), F.col("consumption"), 100.0), 2).alias("solar_offset_pct"),
        "avg_battery_storage_pct", "outage_occurrences",
    ).orderBy(F.col("solar_offset_pct").desc_nulls_last(), "zone_id")


def accident_risk_by_weather(traffic: DataFrame) -> DataFrame:
    """Observations, accidents, mean speed and accident rate per weather label
    as written (no zone join)."""
    return traffic.groupBy("weather").agg(
        F.count(F.lit(1)).alias("total_traffic_observations"),
        F.coalesce(F.sum("accidents"), F.lit(0)).cast("bigint").alias("total_accidents"),
        F.round(F.avg("average_speed"), 1).alias("avg_speed_kmph"),
    ).withColumn(
        "accident_rate_pct",
        F.round(F.col("total_accidents") * 100.0 / F.col("total_traffic_observations"), 4),
    ).orderBy(F.col("accident_rate_pct").desc_nulls_last(), F.col("weather").asc_nulls_first())


def sensor_alerts(iot: DataFrame, city: DataFrame, battery: float = 30.0,
                  alerts: int = 10) -> DataFrame:
    """Sensors whose mean battery is below ``battery`` or that raised more
    than ``alerts`` critical readings."""
    per_sensor = known_zones(iot, city).groupBy("sensor_id", "zone_id", "sensor_type").agg(
        F.avg("battery_level").alias("avg_battery_level"),
        count_where(F.col("status") == "Critical").alias("critical_alerts"),
    ).where((F.col("avg_battery_level") < battery) | (F.col("critical_alerts") > alerts))
    return with_zone(per_sensor, city).select(
        "sensor_id", "zone_id", "zone", "sensor_type", "avg_battery_level", "critical_alerts",
    ).orderBy(F.col("avg_battery_level").asc_nulls_last(), "sensor_id", "zone_id",
              "sensor_type")


def _zone_day_counts(df: DataFrame, value_cols: list[tuple[str, str]]) -> DataFrame:
    """Rows per (zone_id, date) with sums and non-null counts of values."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for source, name in value_cols:
        aggs += [F.sum(source).alias(f"{name}_sum"), F.count(source).alias(f"{name}_n")]
    return df.groupBy("zone_id", "date").agg(*aggs)


def zone_scorecard(city: DataFrame, traffic: DataFrame, air: DataFrame, water: DataFrame,
                   power: DataFrame, emergency: DataFrame) -> DataFrame:
    """Zone scorecard exactly as the traffic-anchored chain of left joins
    (city, traffic, air, water, electricity, emergency on zone and date)
    averages it, computed without materialising the fan-out.

    Each zone-day's tuples number ``t * a * w * e * m``, where ``t`` is its
    traffic rows and ``a, w, e, m`` the matching rows of the other facts
    (1 when none). Every fact is first reduced to zone-day sums and counts,
    then each metric is weighted by the product of the other facts'
    multiplicities. The result equals the literal join while shuffling only
    zone-day aggregates.
    """
    t = _zone_day_counts(traffic, [("average_speed", "speed")])
    a = _zone_day_counts(air, [("aqi", "aqi")])
    w = _zone_day_counts(water, [("leakage_liters", "leak"), ("water_produced_liters", "prod")])
    e = _zone_day_counts(power, [("solar_generation_kwh", "solar")])
    m = _zone_day_counts(emergency, [("response_time_min", "resp")])

    def side(df, prefix):
        return df.select("zone_id", "date", *[F.col(c).alias(f"{prefix}_{c}")
                                               for c in df.columns if c not in ("zone_id", "date")])

    days = side(t, "t")
    for df, prefix in ((a, "a"), (w, "w"), (e, "e"), (m, "m")):
        days = days.join(side(df, prefix), ["zone_id", "date"], "left")
    mult = {p: F.greatest(F.coalesce(F.col(f"{p}_rows"), F.lit(0)), F.lit(1))
            for p in ("a", "w", "e", "m")}
    tr = F.col("t_rows")

    def weight(*others):
        expr = F.lit(1).cast("bigint")
        for p in others:
            expr = expr * mult[p]
        return expr

    speed_w = weight("a", "w", "e", "m")
    aqi_w = tr * weight("w", "e", "m")
    water_w = tr * weight("a", "e", "m")
    solar_w = tr * weight("a", "w", "m")
    resp_w = tr * weight("a", "w", "e")
    per_zone = days.groupBy("zone_id").agg(
        F.sum(F.col("t_speed_sum") * speed_w).alias("speed_sum"),
        F.sum(F.col("t_speed_n") * speed_w).alias("speed_n"),
        F.sum(F.col("a_aqi_sum") * aqi_w).alias("aqi_sum"),
        F.sum(F.col("a_aqi_n") * aqi_w).alias("aqi_n"),
        F.sum(F.col("w_leak_sum") * water_w).alias("leak_sum"),
        F.sum(F.col("w_prod_sum") * water_w).alias("prod_sum"),
        F.sum(F.col("e_solar_sum") * solar_w).alias("solar_sum"),
        F.sum(F.col("e_solar_n") * solar_w).alias("solar_n"),
        F.sum(F.col("m_resp_sum") * resp_w).alias("resp_sum"),
        F.sum(F.col("m_resp_n") * resp_w).alias("resp_n"),
    )
    return _scorecard_columns(city, per_zone)


def _mean(total: str, n: str):
    return F.try_divide(F.col(total), F.nullif(F.col(n), F.lit(0)))


def _scorecard_columns(city: DataFrame, per_zone: DataFrame, keys=("zone_id",)) -> DataFrame:
    scored = city.select("zone_id", "zone").join(per_zone, "zone_id", "left")
    extra = [k for k in keys if k != "zone_id"]
    out = scored.select(
        "zone_id", "zone", *extra,
        F.round(_mean("speed_sum", "speed_n"), 1).alias("avg_speed_kmph"),
        F.round(_mean("aqi_sum", "aqi_n"), 1).alias("avg_aqi"),
        F.round(ratio(F.col("leak_sum"), F.col("prod_sum"), 100.0), 2).alias("leakage_pct"),
        F.round(_mean("solar_sum", "solar_n"), 1).alias("avg_solar_kwh"),
        F.round(_mean("resp_sum", "resp_n"), 1).alias("avg_response_min"),
    )
    if extra:
        return out.orderBy("zone_id", *extra)
    return out.orderBy(F.col("avg_aqi").asc_nulls_first(), F.col("leakage_pct").asc_nulls_first(),
                       "zone_id")


def balanced_scorecard(city: DataFrame, traffic: DataFrame, air: DataFrame, water: DataFrame,
                       power: DataFrame, emergency: DataFrame, monthly: bool = False,
                       year: int = 2025) -> DataFrame:
    """Zone scorecard with each fact averaged over its own rows (no fan-out).

    With ``monthly=True`` the card is per zone and calendar month of ``year``
    (every zone gets all twelve months, null where a fact has no values).
    """
    keys = ["zone_id"]

    def prep(df):
        if not monthly:
            return df
        return df.where(in_year(year)).withColumn("month", F.month("date"))

    if monthly:
        keys = ["zone_id", "month"]
    parts = [
        prep(traffic).groupBy(*keys).agg(F.sum("average_speed").alias("speed_sum"),
                                         F.count("average_speed").alias("speed_n")),
        prep(air).groupBy(*keys).agg(F.sum("aqi").alias("aqi_sum"), F.count("aqi").alias("aqi_n")),
        prep(water).groupBy(*keys).agg(F.sum("leakage_liters").alias("leak_sum"),
                                       F.sum("water_produced_liters").alias("prod_sum")),
        prep(power).groupBy(*keys).agg(F.sum("solar_generation_kwh").alias("solar_sum"),
                                       F.count("solar_generation_kwh").alias("solar_n")),
        prep(emergency).groupBy(*keys).agg(F.sum("response_time_min").alias("resp_sum"),
                                           F.count("response_time_min").alias("resp_n")),
    ]
    if monthly:
        frame = city.select("zone_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    else:
        frame = city.select("zone_id")
    per_zone = frame
    for part in parts:
        per_zone = per_zone.join(part, keys, "left")
    return _scorecard_columns(city, per_zone, keys=tuple(keys))


def intersection_hotspots(traffic: DataFrame, emergency: DataFrame, city: DataFrame,
                          k: int = 3) -> DataFrame:
    """Per zone, the ``k`` intersections with the most traffic accidents
    (ties to the smaller intersection id), with their traffic records,
    accident rate, mean speed and the emergency incidents reported there.

    Both facts are reduced to (zone, intersection) rows in one union and one
    aggregation; the ranking window then runs over those small rows.
    """
    keys = ["zone_id", "intersection_id"]
    null = F.lit(None)
    rows = known_zones(traffic.where(F.col("intersection_id").isNotNull()), city).select(
        *keys, F.lit(1).alias("record"), F.col("accidents").alias("accident"),
        F.col("average_speed").alias("speed"), null.cast("int").alias("incident"),
    ).unionByName(known_zones(emergency, city).select(
        *keys, null.cast("int").alias("record"), null.cast("int").alias("accident"),
        null.cast("double").alias("speed"), F.lit(1).alias("incident")))
    per_site = rows.groupBy(*keys).agg(
        F.count("record").alias("records"),
        F.coalesce(F.sum("accident"), F.lit(0)).cast("bigint").alias("accidents"),
        F.avg("speed").alias("avg_speed_kmph"),
        F.count("incident").alias("incidents"),
    ).where(F.col("records") > 0)
    rank = Window.partitionBy("zone_id").orderBy(F.col("accidents").desc(), "intersection_id")
    top = per_site.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
    return with_zone(top, city).select(
        "zone_id", "zone", F.col("rank").cast("int"), "intersection_id", "records", "accidents",
        (F.col("accidents") * 100.0 / F.col("records")).alias("accident_rate_pct"),
        "avg_speed_kmph", "incidents",
    ).orderBy("zone_id", "rank")
