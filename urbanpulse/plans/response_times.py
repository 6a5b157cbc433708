"""How fast incidents are answered: against the target of their severity, and
split into dispatch delay and travel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.operators.zones import with_zone

# Minutes within which an incident of each severity should be answered.
TARGET_MINUTES = {"Critical": 8, "High": 10, "Medium": 15, "Low": 20}
SERVICES = ("Ambulance", "Police", "Fire Service")


def _label(column: str) -> Column:
    return F.initcap(F.trim(column))


def response_targets(emergency: DataFrame, city: DataFrame,
                     targets: dict[str, float] | None = None) -> DataFrame:
    """Per known zone and severity: incidents, those with a response time, and
    how many of these met the severity's target. Repeated incidents count once;
    severities without a target are left out."""
    targets = targets or TARGET_MINUTES
    limit = F.create_map(*[F.lit(x) for item in targets.items() for x in item])
    incidents = (emergency.select("emergency_id", "zone_id", _label("severity").alias("severity"),
                                  "response_time_min")
                 .where(F.col("severity").isin(*targets)).dropDuplicates(["emergency_id"]))
    counts = incidents.groupBy("zone_id", "severity").agg(
        F.count(F.lit(1)).alias("incidents"), F.count("response_time_min").alias("timed_incidents"),
        F.count_if(F.col("response_time_min") <= limit[F.col("severity")]).alias("within_target"))
    share = F.try_divide(100.0 * F.col("within_target"), F.col("timed_incidents"))
    return with_zone(counts, city).select(
        "zone_id", "zone", "severity", "incidents", "timed_incidents", "within_target",
        share.alias("within_target_pct"))


def _minutes(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end).cast("timestamp"))
            - F.unix_micros(F.col(start).cast("timestamp"))) / 6e7


def response_breakdown(dispatches: DataFrame, emergency: DataFrame) -> DataFrame:
    """Per zone and service: dispatches, those with all times in order, and of
    these the mean delay until dispatch, the mean travel time and the time
    within which nine of ten arrive. Repeated rows count once; dispatches of
    unknown incidents and other services are left out."""
    zones = emergency.select("emergency_id", "zone_id").dropDuplicates(["emergency_id"])
    sent = (dispatches.withColumn("service", _label("service"))
            .where(F.col("service").isin(*SERVICES)).dropDuplicates(["dispatch_id"]))
    timed = (F.col("called_at") <= F.col("dispatched_at")) & (
        F.col("dispatched_at") <= F.col("arrived_at"))
    rows = sent.join(zones, "emergency_id").select(
        "zone_id", "service", F.when(timed, _minutes("called_at", "dispatched_at")).alias("delay"),
        F.when(timed, _minutes("dispatched_at", "arrived_at")).alias("travel"),
        F.when(timed, _minutes("called_at", "arrived_at")).alias("total"))
    return rows.groupBy("zone_id", "service").agg(
        F.count(F.lit(1)).alias("dispatches"), F.count("total").alias("timed_dispatches"),
        F.avg("delay").alias("avg_dispatch_min"), F.avg("travel").alias("avg_travel_min"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY total)").alias("p90_response_min"))
