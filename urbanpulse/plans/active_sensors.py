"""Distinct sensors over any range of dates, from stored daily sketches.

Distinct counts of single days cannot be added up, and counting a year of
telemetry anew for each question reads it all. One HyperLogLog sketch for each
zone and day merges into the count of any range: a year takes 365 small rows of a
zone, whatever the number of readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions.slicing import CALENDAR_END, CALENDAR_START
from urbanpulse.operators.zones import known_zones

# 2 ** 14 registers: a standard error of 0.8 %, at most 16 KB a sketch.
SKETCH_BITS = 14
_COUNTS = {"active_sensors": None, "online_sensors": ["Normal", "Warning"], "critical_sensors": ["Critical"]}


def daily_sketches(iot: DataFrame, city: DataFrame) -> DataFrame:
    """Per zone and date a sketch of its sensors, of those with a normal or
    warning reading and of those with a critical one. Repeated readings change
    nothing; the sketches of a hot zone merge map-side."""
    sensor = F.col("sensor_id")
    return known_zones(iot, city).groupBy("zone_id", F.to_date("timestamp").alias("date")).agg(*[
        F.hll_sketch_agg(sensor if status is None else F.when(F.col("status").isin(status), sensor),
                         SKETCH_BITS).alias(name) for name, status in _COUNTS.items()])


def sensors_between(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct sensors per zone from ``start`` to ``end``."""
    rows = sketches.where(F.col("date").between(F.lit(start), F.lit(end)))
    return rows.groupBy("zone_id").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in _COUNTS])


def active_sensors(sketches: DataFrame, days: int = 7, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """Distinct sensors per zone in the ``days`` dates up to each date from
    ``start`` to ``end``; dates without any reading in them are left out."""
    reached = sketches.withColumn("date", F.explode(F.sequence("date", F.date_add("date", days - 1))))
    return reached.where(F.col("date").between(F.lit(start), F.lit(end))).groupBy("zone_id", "date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in _COUNTS])
