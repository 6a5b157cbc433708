"""Traffic speed around emergency incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.plans.congestion import slot_means

FULL_HOUR = "^([01][0-9]|2[0-3]):00$"


def slot_speeds(traffic: DataFrame) -> DataFrame:
    """Mean speed per intersection, date and slot, and the usual one: the mean
    of the same intersection and slot on all other dates (null without any)."""
    slots = slot_means(traffic, F.col("time").rlike(FULL_HOUR))
    days = Window.partitionBy("intersection_id", "time")
    others = F.count(F.lit(1)).over(days) - 1
    return slots.withColumn("usual", F.when(
        others > 0, (F.sum("speed").over(days) - F.col("speed")) / others))


def incident_traffic_impact(emergency: DataFrame, traffic: DataFrame) -> DataFrame:
    """Per incident type, the speed at the incident's intersection in the latest
    slot up to its time, against the usual speed there. Repeated records count
    once; incidents without either speed are left out."""
    incidents = emergency.where(F.col("time").rlike(FULL_HOUR)).select(
        "emergency_id", "incident_type", "intersection_id", "date",
        F.col("time").alias("reported")).dropDuplicates(["emergency_id"])
    latest = (incidents.join(slot_speeds(traffic), ["intersection_id", "date"])
              .where("time <= reported").groupBy("emergency_id", "incident_type")
              .agg(F.max(F.struct("time", "speed", "usual")).alias("slot")))
    means = latest.where("slot.usual is not null").groupBy("incident_type").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("slot.speed").alias("speed_during"),
        F.avg("slot.usual").alias("usual_speed"))
    slowdown = 100.0 * (F.col("usual_speed") - F.col("speed_during")) / F.col("usual_speed")
    return means.withColumn("slowdown_pct", F.when(F.col("usual_speed") != 0, slowdown))
