"""Live anomaly scoring of streaming telemetry with fitted per-type forests.

The forests and the per-type score offsets are fitted on the telemetry history (a
batch job). Each micro-batch of the stream then has its gaps filled with the
sensor's last known reading and battery level, is scored with the broadcast trees
and adds its flagged readings to the live anomaly log.

Gaps are filled by the batch job's own forward fill, which cuts a sensor's
readings into days: however much of a batch comes from one meter, no task holds
it whole. What earlier batches knew comes from a small table of each sensor's last
values on its recent days, so that a late reading is filled from an earlier day
and never from a later one. Every batch writes a new version of that table and its
part of the log under its own number; a batch repeated after a failure finds both
and does nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanpulse.operators import isolation_forest
from urbanpulse.operators.telemetry import forward_fill
from urbanpulse.plans import anomalies
from urbanpulse.schemas import FEED_SCHEMAS
from urbanpulse.sources.publish import exists
from urbanpulse.streaming.ingest import committed

GAPS = ["reading", "battery_level"]
# Readings may come this many days late and still be filled from the day before.
LATE_DAYS = 4
KNOWN = "sensor_id string, timestamp timestamp_ntz, reading double, battery_level double"


def last_known(readings: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Each sensor's last value of either kind on each of its newest days, and
    the one before those, as readings that hold nothing else."""
    day = F.to_date("timestamp").alias("day")
    # One row for each day before the kinds are told apart, as there are many readings a day.
    daily = readings.groupBy("sensor_id", day).agg(*[
        F.struct(F.max(at).alias("timestamp"), F.max_by(c, at).alias("value")).alias(c)
        for c in GAPS for at in [F.when(F.col(c).isNotNull(), F.col("timestamp"))]]).unpivot(
        ["sensor_id", "day"], GAPS, "kind", "last").where("last.value is not null")
    newest = F.max("day").over(Window.partitionBy("sensor_id", "kind"))
    recent = daily.select("sensor_id", "kind", "last", F.when(
        F.col("day") > F.date_sub(newest, late_days), F.col("day")).alias("day"))
    kept = recent.groupBy("sensor_id", "kind", "day").agg(F.max("last").alias("last"))
    return kept.select("sensor_id", "last.timestamp", *[
        F.when(F.col("kind") == c, F.col("last.value")).alias(c) for c in GAPS])


def fill_batch(readings: DataFrame, known: DataFrame) -> DataFrame:
    """``readings`` with reading_filled and battery_filled: the value, else the
    sensor's last one in them or in ``known``, else 0."""
    rows = readings.withColumn("_new", F.lit(True)).unionByName(
        known.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    return forward_fill(rows, GAPS).where("_new").drop("_new").withColumnRenamed(
        "battery_level_filled", "battery_filled")


def score_batch(spark: SparkSession, batch: DataFrame, batch_id: int, city: DataFrame,
                model: isolation_forest.IsolationForestModel, offsets: dict[str, float],
                root: str) -> None:
    """Add the flagged readings of one micro-batch to the log and remember the
    sensors' last values (idempotent)."""
    part, memory = (os.path.join(root, name, f"batch_id={batch_id}") for name in ("log", "known"))
    before = os.path.join(root, "known", f"batch_id={batch_id - 1}")
    known = spark.read.schema(KNOWN).parquet(before) if exists(spark, before) else spark.createDataFrame([], KNOWN)
    # Read anew by each step: that costs less than to cache a large batch.
    rows = batch.join(city.select("zone_id", "zone"), "zone_id")
    if not committed(spark, part):
        raw = isolation_forest.raw_scores(spark, fill_batch(rows, known), model)
        centred = raw.withColumn("_score", F.col("raw_score") - isolation_forest.looked_up(
            offsets, "sensor_type"))
        centred.where(F.col("_score") < 0).select(
            *[c for c in anomalies.LOG_COLUMNS if c not in ("anomaly_score", "is_anomaly")],
            F.bround("_score", 4).alias("anomaly_score"), F.lit("Yes").alias("is_anomaly")
        ).select(*anomalies.LOG_COLUMNS).write.mode("append").parquet(part)
    if not committed(spark, memory):
        last_known(rows.select("sensor_id", "timestamp", *GAPS).unionByName(known)) \
            .write.mode("append").parquet(memory)


def start_live_scoring(spark: SparkSession, readings: DataFrame, city: DataFrame,
                       model: isolation_forest.IsolationForestModel,
                       offsets: dict[str, float], root: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append flagged readings of the stream to ``root/log``, read by
    :func:`read_log` (last values in ``root/known``, progress in
    ``root/checkpoint``)."""
    writer = readings.writeStream.foreachBatch(
        lambda batch, batch_id: score_batch(spark, batch, batch_id, city, model, offsets, root)
    ).option("checkpointLocation", os.path.join(root, "checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The live anomaly log; empty before the first batch."""
    types = {f.name: f.dataType.simpleString() for f in FEED_SCHEMAS["sensor_readings"].fields}
    types |= {"zone": "string", "anomaly_score": "double", "is_anomaly": "string"}
    schema = ", ".join(f"{c} {types[c]}" for c in anomalies.LOG_COLUMNS)
    path = os.path.join(root, "log")
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*anomalies.LOG_COLUMNS)


def fit_offsets(spark: SparkSession, features: DataFrame,
                model: isolation_forest.IsolationForestModel,
                contamination: float = 0.005) -> dict[str, float]:
    """Per-type offsets on the history; one row per type reaches the driver."""
    return isolation_forest.lowest_scores(
        spark, features.select(model.group_col, *model.feature_cols), model, contamination)[1]
