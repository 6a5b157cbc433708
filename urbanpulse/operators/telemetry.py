"""Sensor telemetry preparation: gap filling in time order per sensor.

A forward fill is a scan over each sensor's readings in time order. Run as a
single window per sensor, one very chatty sensor would land whole in one
task. Instead each sensor's timeline is cut into day chunks:

1. a reading without gaps is its own result and never shuffled whole; only its
   values are, for the gaps that follow it;
2. inside a (sensor, day) chunk, a window carries the last non-null value
   forward;
3. each chunk is summarised by its last non-null value (an aggregate that
   combines map-side), and a window over the per-sensor day summaries (one
   row per day, whatever the sensor's volume) carries the latest earlier
   value into each chunk;
4. a gap gets its chunk's carried value, else the value carried in from
   earlier days, else 0.

The largest task therefore holds one sensor-day, not one sensor-history.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(readings: DataFrame, columns: list[str], key: str = "sensor_id",
                 order: str = "timestamp", default: float = 0.0,
                 suffix: str = "_filled", keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``<column><suffix>`` for each column: the value, else the latest
    earlier non-null value of the same ``key`` in ``order``, else
    ``default``. Rows tied on (key, order) must be identical.

    ``keep`` may store the filled rows that had gaps, so that reading the result
    several times does not fill them anew."""
    chunk = "_fill_day"
    gap = reduce(or_, [F.col(c).isNull() for c in columns])
    # Of rows without gaps, only the values are shuffled.
    rows = readings.select(key, order, *columns, F.to_date(order).alias(chunk), gap.alias("_gap"), *[
        F.when(gap, F.col(c)).alias(c) for c in readings.columns if c not in (key, order, *columns)])
    # By day first: whole numbers sort faster than names that begin alike.
    within = Window.partitionBy(chunk, key).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    for c in columns:
        rows = rows.withColumn(f"_local_{c}", F.last(c, ignorenulls=True).over(within))

    # Straight from the readings, so that only one row for each chunk is shuffled.
    summary = readings.groupBy(key, F.to_date(order).alias(chunk)).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in columns])
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, chunk, *[
        F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}")
        for c in columns])

    filled = rows.where("_gap").join(carry, [chunk, key], "left").select(*readings.columns, *[
        F.coalesce(F.col(c), F.col(f"_local_{c}"), F.col(f"_carry_{c}"), F.lit(default)).alias(f"{c}{suffix}")
        for c in columns])
    whole = readings.where(~gap).select("*", *[
        F.coalesce(F.col(c), F.lit(default)).alias(f"{c}{suffix}") for c in columns])
    return whole.unionByName(keep(filled) if keep else filled)


def previous_time(readings: DataFrame, key: str = "sensor_id", order: str = "timestamp",
                  output: str = "previous_timestamp") -> DataFrame:
    """Add the time of the same ``key``'s previous reading (null for its
    first), with the same day-chunk scheme as ``forward_fill``: a lag inside
    each (key, day) chunk, and for a chunk's first row the latest time of the
    key's latest earlier chunk."""
    chunk = "_prev_day"
    rows = readings.withColumn(chunk, F.to_date(order))
    within = Window.partitionBy(key, chunk).orderBy(order)
    rows = rows.withColumn("_lag", F.lag(order).over(within))
    summary = rows.groupBy(key, chunk).agg(F.max(order).alias("_chunk_last"))
    earlier = Window.partitionBy(key).orderBy(chunk)
    carry = summary.select(key, chunk, F.lag("_chunk_last").over(earlier).alias("_carry"))
    return rows.join(carry, [key, chunk], "left").withColumn(
        output, F.coalesce(F.col("_lag"), F.col("_carry"))).drop(chunk, "_lag", "_carry")


def fill_telemetry(iot: DataFrame, city: DataFrame,
                   keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Model features for anomaly scoring: reading and battery level filled
    forward per sensor in time order (0 before a sensor's first value).
    Readings of unknown zones are left out; raw values are kept beside the
    filled ones. ``keep`` is that of :func:`forward_fill`."""
    rows = iot.join(city.select("zone_id"), "zone_id", "left_semi")
    filled = forward_fill(rows, ["reading", "battery_level"], keep=keep)
    return filled.select(
        "sensor_id", "timestamp", "zone_id", "sensor_type", "reading", "battery_level",
        "status", "unit",
        F.col("reading_filled"), F.col("battery_level_filled").alias("battery_filled"))
