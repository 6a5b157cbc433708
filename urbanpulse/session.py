"""Session helpers: building a tuned session and locating shared storage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (coalesces small
# shuffle partitions, splits skewed ones, turns joins into broadcasts on
# observed sizes) and UTC so dates never shift with the host's zone.
#
# On large clusters, shuffle partitions are sized by adaptive execution from
# an advisory target, scans split files into 256 MB partitions, and
# streaming state lives in RocksDB (off-heap, incremental checkpoints)
# instead of executor heaps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "urbanpulse",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def spread(df: DataFrame, rows: int, *keys: str, task_rows: int = 1_000_000) -> DataFrame:
    """``df``, which has ``rows`` rows, dealt by ``keys`` into tasks of about
    ``task_rows``, so that no task holds more when the table grows. Where the
    session's own number of partitions is enough, ``df`` is left as it is."""
    tasks = -(-rows // task_rows)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs
    (``spark.checkpoint.dir``). Jobs never fall back to a machine-local
    folder: the setting must be present."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared
    folder."""
    return os.path.join(shared_dir(spark), "urbanpulse", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once and read back from a folder of its own under the shared
    folder. Unlike a checkpoint, the files are compressed, and later steps read
    only the columns they use."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
