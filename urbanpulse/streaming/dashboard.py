"""The daily sensor dashboard kept current while readings stream in.

State is kept per (day, zone, type, sensor): running sums and counts of the
reading and battery level and the alert counts. That grain makes the
dashboard's distinct sensor count a plain count of state rows, and the state
grows with sensor-days, not with readings. There is no watermark because
every reading counts whatever its lateness.

Each trigger emits the state rows it changed (update mode); they are
appended to the ``updates`` table in a per-batch folder that is written at
most once, so a replayed batch cannot double count. The dashboard reads the
newest version of every state row and rolls it up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from urbanpulse.functions.rules import count_where
from urbanpulse.plans.views import iot_dashboard_from_sensor_days
from urbanpulse.streaming.ingest import committed

STATE_KEY = ["date", "zone_id", "sensor_type", "sensor_id"]


def sensor_day_state(readings: DataFrame, city: DataFrame) -> DataFrame:
    """Streaming aggregation to (day, zone, type, sensor) running totals for
    readings of known zones."""
    known = readings.join(city.select("zone_id"), "zone_id", "left_semi")
    return known.withColumn("date", F.to_date("timestamp")).groupBy(*STATE_KEY).agg(
        F.sum("reading").alias("reading_sum"),
        F.count("reading").alias("reading_n"),
        count_where(F.col("status") == "Critical").alias("critical"),
        count_where(F.col("status") == "Warning").alias("warning"),
        F.sum("battery_level").alias("battery_sum"),
        F.count("battery_level").alias("battery_n"),
    )


def start_dashboard(spark: SparkSession, readings: DataFrame, city: DataFrame, root: str,
                    available_now: bool = True) -> StreamingQuery:
    """Maintain the sensor-day state under ``root`` (``checkpoint/`` holds the
    state store, ``updates/`` the emitted state rows)."""
    updates = os.path.join(root, "updates")

    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(updates, f"batch_id={batch_id}")
        if not committed(spark, target):
            batch.write.mode("append").parquet(target)

    writer = sensor_day_state(readings, city).writeStream.outputMode("update") \
        .foreachBatch(write).option("checkpointLocation", os.path.join(root, "checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Emitted state rows: the state key, the running totals and the micro-batch.
UPDATE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("zone_id", T.LongType()),
    T.StructField("sensor_type", T.StringType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("reading_sum", T.DoubleType()), T.StructField("reading_n", T.LongType()),
    T.StructField("critical", T.LongType()), T.StructField("warning", T.LongType()),
    T.StructField("battery_sum", T.DoubleType()), T.StructField("battery_n", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def current_dashboard(spark: SparkSession, root: str, city: DataFrame) -> DataFrame:
    """The dashboard from the newest version of every state row (empty before
    any reading arrived)."""
    path = os.path.join(root, "updates")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
        updates = spark.read.schema(UPDATE_SCHEMA).parquet(path)
    else:
        updates = spark.createDataFrame([], UPDATE_SCHEMA)
    measures = ["reading_sum", "reading_n", "critical", "warning", "battery_sum", "battery_n"]
    latest = updates.groupBy(*STATE_KEY).agg(
        F.max_by(F.struct(*measures), F.col("batch_id")).alias("s")).select(
        *STATE_KEY, *[F.col(f"s.{m}").alias(m) for m in measures])
    return iot_dashboard_from_sensor_days(latest, city)
