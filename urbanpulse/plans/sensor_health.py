"""Sensor network health beyond alerts: reporting gaps.

A sensor that stops reporting raises no alert of its own; its gaps between
consecutive readings show it. Previous-reading times come from
``operators.telemetry.previous_time``, which never gathers one sensor's whole
history into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.operators.telemetry import previous_time
from urbanpulse.operators.zones import known_zones, with_zone


def sensor_outages(iot: DataFrame, city: DataFrame, min_hours: float = 6.0) -> DataFrame:
    """Reporting gaps longer than ``min_hours`` per sensor of a known zone:
    the last reading before the gap, the first after it and the gap in
    hours, longest first. A sensor still silent at the feed's end has no gap_end."""
    readings = known_zones(iot, city).select("sensor_id", "zone_id", "sensor_type", "timestamp")
    with_prev = previous_time(readings)
    hours = (F.unix_micros(F.col("timestamp").cast("timestamp"))
             - F.unix_micros(F.col("previous_timestamp").cast("timestamp"))) / 3.6e9
    gaps = with_prev.where(F.col("previous_timestamp").isNotNull()).select(
        "sensor_id", "zone_id", "sensor_type",
        F.col("previous_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        hours.alias("gap_hours"),
    ).where(F.col("gap_hours") > min_hours).dropDuplicates(["sensor_id", "gap_end"])
    # A sensor that never came back is silent up to the feed's last reading.
    feed_end = readings.agg(F.max("timestamp")).first()[0]
    silent = F.unix_micros(F.lit(feed_end).cast("timestamp")) - F.unix_micros(
        F.col("last.timestamp").cast("timestamp"))
    open_gaps = readings.groupBy("sensor_id").agg(
        F.max(F.struct("timestamp", "zone_id", "sensor_type")).alias("last")).select(
        "sensor_id", "last.zone_id", "last.sensor_type", F.col("last.timestamp").alias("gap_start"),
        F.lit(None).cast("timestamp_ntz").alias("gap_end"), (silent / 3.6e9).alias("gap_hours"),
    ).where(F.col("gap_hours") > min_hours)
    return with_zone(gaps.unionByName(open_gaps), city).orderBy(F.col("gap_hours").desc(), "sensor_id", "gap_end")
