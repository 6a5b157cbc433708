"""Stretches of congested traffic at an intersection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.rules import CONGESTION_BANDS

# The clock slots of traffic records, in order; after the last comes the first
# of the next day.
SLOTS = ["00:00", *[f"{hour:02d}:00" for hour in range(6, 24, 2)]]
# Speeds under this count as congested, as in the congestion label.
CONGESTED_BELOW = next(bound for bound, label in CONGESTION_BANDS if label == "High")


def slot_means(traffic: DataFrame, in_slot: Column) -> DataFrame:
    """Mean speed per intersection, date and time of the records with a speed for
    which ``in_slot`` holds. Repeated records count once.

    In order of their ids repeats lie side by side. Hardly any record repeats, so
    a hash table of them would hold all that a task scans.
    """
    slot = ["intersection_id", "date", "time"]
    before = F.lag("traffic_id").over(Window.partitionBy(*slot).orderBy("traffic_id"))
    return (traffic.where(in_slot & F.col("intersection_id").isNotNull() & F.col("average_speed").isNotNull())
            .select("traffic_id", *slot, "average_speed")
            .withColumn("_before", before).where("_before is null or _before <> traffic_id")
            .groupBy(*slot).agg(F.avg("average_speed").alias("speed")))


def congestion_episodes(traffic: DataFrame, below: float = CONGESTED_BELOW) -> DataFrame:
    """Runs of consecutive slots in which an intersection's mean speed is under
    ``below``, across midnight too: first and last slot, number of slots and the
    lowest slot speed. Repeated records count once; a slot without a speed ends
    a run.

    Slots are numbered and become moments two seconds apart, so that Spark's
    session windows join neighbours. They merge map-side, and no task sorts an
    intersection's whole history.
    """
    slot = F.array_position(F.lit(SLOTS), F.col("time")) - 1
    speeds = slot_means(traffic, F.col("time").isin(SLOTS))
    congested = speeds.where(F.col("speed") < below).select(
        "intersection_id", "speed", F.concat_ws(" ", "date", "time").cast("timestamp_ntz").alias("at"),
        F.timestamp_seconds(2 * (F.unix_date("date") * len(SLOTS) + slot)).alias("moment"))
    return congested.groupBy("intersection_id", F.session_window("moment", "3 seconds")).agg(
        F.min("at").alias("started_at"), F.max("at").alias("last_slot_at"),
        F.count(F.lit(1)).alias("slots"), F.min("speed").alias("lowest_speed")).drop("session_window")
