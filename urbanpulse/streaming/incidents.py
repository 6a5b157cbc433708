"""A live board of incidents and the services sent to them.

Incidents and dispatches arrive as two streams, late, repeated and in any
order. Both become events of one streaming aggregation by incident, so a
dispatch that comes before its incident waits in the state. Repeated dispatches
are dropped by their id first. All that is kept of an incident are counts,
minima and maxima, which do not depend on the order of arrival.

There is no watermark, as news counts however late it comes; the state grows
with incidents and dispatch ids. Each trigger writes the board rows it changed,
once, into the batch's own folder; the board is the newest row of each incident.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanpulse.streaming.ingest import committed

BOARD = ("emergency_id bigint, zone_id bigint, incident_type string, severity string, dispatches bigint, "
         "awaited bigint, first_arrival_at timestamp_ntz, minutes_to_help double")


def incident_board(incidents: DataFrame, dispatches: DataFrame) -> DataFrame:
    """One row per known incident: services sent, still awaited, and the
    minutes from the first call until the first of them arrived. An arrival
    before its own call or dispatch is an error and counts as missing."""
    in_order = (F.col("arrived_at") >= F.col("called_at")) | F.col("called_at").isNull()
    in_order &= (F.col("arrived_at") >= F.col("dispatched_at")) | F.col("dispatched_at").isNull()
    sent = dispatches.dropDuplicates(["dispatch_id"]).select(
        "emergency_id", "dispatch_id", "called_at", F.when(in_order, F.col("arrived_at")).alias("arrived_at"))
    known = incidents.select("emergency_id", "zone_id", "incident_type", "severity", F.lit(True).alias("known"))
    board = known.unionByName(sent, allowMissingColumns=True).where("emergency_id is not null") \
        .groupBy("emergency_id").agg(
            F.max("known").alias("known"), F.max("zone_id").alias("zone_id"),
            F.max("incident_type").alias("incident_type"), F.max("severity").alias("severity"),
            F.count("dispatch_id").alias("dispatches"),
            F.count_if(F.col("dispatch_id").isNotNull() & F.col("arrived_at").isNull()).alias("awaited"),
            F.min("called_at").alias("_called"), F.min("arrived_at").alias("first_arrival_at"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("_called"), F.col("first_arrival_at")) / 6e7
    return board.where("known").select("emergency_id", "zone_id", "incident_type", "severity", "dispatches",
                                       "awaited", "first_arrival_at", minutes.alias("minutes_to_help"))


def start_board(spark: SparkSession, incidents: DataFrame, dispatches: DataFrame, root: str,
                available_now: bool = True) -> StreamingQuery:
    """Keep the board under ``root`` current (``checkpoint/`` holds progress and
    state, ``updates/`` the changed rows). Started again with the same ``root``,
    it goes on where it stopped."""
    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(root, "updates", f"batch_id={batch_id}")
        if not committed(spark, target):
            batch.write.mode("append").parquet(target)

    writer = incident_board(incidents, dispatches).writeStream.outputMode("update") \
        .foreachBatch(write).option("checkpointLocation", os.path.join(root, "checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The board as of the last finished batch."""
    updates = spark.read.schema(f"{BOARD}, batch_id bigint").parquet(os.path.join(root, "updates"))
    columns = [c for c in updates.columns if c not in ("emergency_id", "batch_id")]
    return updates.groupBy("emergency_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("row")) \
        .select("emergency_id", "row.*")
