"""Sensor anomaly detection: one isolation forest per sensor type on the
forward-filled reading and battery level, an anomaly score and flag for
every reading, and the published log of flagged readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators import isolation_forest
from urbanpulse.operators.telemetry import fill_telemetry
from urbanpulse.operators.zones import with_zone
from urbanpulse.session import stored

FEATURES = ["reading_filled", "battery_filled"]
KEY = ["sensor_id", "timestamp"]
SCORED_COLUMNS = ["sensor_id", "timestamp", "zone_id", "sensor_type", "reading", "battery_level", "unit",
                  "reading_filled", "battery_filled", "anomaly_score", "is_anomaly"]
LOG_COLUMNS = ["sensor_id", "timestamp", "zone_id", "zone", "sensor_type", "reading", "unit",
               "battery_level", "anomaly_score", "is_anomaly"]


def fit_sensor_forests(features: DataFrame, n_trees: int = 100, max_samples: int = 256,
                       seed: int = 42, min_rows: int = 10):
    """One isolation forest per sensor type (types with fewer than
    ``min_rows`` readings are not modelled)."""
    return isolation_forest.fit(features, "sensor_type", FEATURES, KEY, n_trees=n_trees,
                                max_samples=max_samples, seed=seed, min_rows=min_rows)


def _features(iot: DataFrame, city: DataFrame, materialize: bool = True) -> DataFrame:
    """The readings of known zones with their filled values. They are read several
    times (type counts, training sample, scoring), so the filled gaps are stored."""
    keep = (lambda gaps: stored(gaps, "telemetry_gaps")) if materialize else None
    return fill_telemetry(iot, city, keep=keep).drop("status")


def score_anomalies(spark: SparkSession, iot: DataFrame, city: DataFrame,
                    contamination: float = 0.005, min_rows: int = 10, seed: int = 42,
                    materialize: bool = True) -> DataFrame:
    """Score and flag every reading of a known zone. The raw scores are stored, so
    each reading is scored once."""
    features = _features(iot, city, materialize)
    model = fit_sensor_forests(features, seed=seed, min_rows=min_rows)
    scored = isolation_forest.score(spark, features, model, contamination=contamination,
                                    materialize=materialize)
    return scored.select(*SCORED_COLUMNS)


def flagged_readings(spark: SparkSession, iot: DataFrame, city: DataFrame,
                     contamination: float = 0.005, min_rows: int = 10, seed: int = 42) -> DataFrame:
    """The readings that :func:`score_anomalies` flags. Every reading is scored, but
    only those with low scores are stored."""
    features = _features(iot, city)
    model = fit_sensor_forests(features, seed=seed, min_rows=min_rows)
    return isolation_forest.flagged(spark, features, model, contamination=contamination).select(*SCORED_COLUMNS)


def anomaly_log(scored: DataFrame, city: DataFrame) -> DataFrame:
    """Flagged readings of all types with the zone name, newest first."""
    flagged = scored.where(F.col("is_anomaly") == "Yes")
    return with_zone(flagged, city).select(*LOG_COLUMNS).orderBy(
        F.col("timestamp").desc(), "sensor_id")


def anomaly_counts(scored: DataFrame) -> DataFrame:
    """Readings and flagged readings per sensor type."""
    return scored.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.count_if(F.col("is_anomaly") == "Yes").alias("flagged"),
    ).orderBy("sensor_type")


def anomaly_types(log: DataFrame) -> DataFrame:
    """Sensor types on offer in the anomaly feed's filter."""
    return log.select("sensor_type").distinct().orderBy("sensor_type")


def anomaly_feed(log: DataFrame, sensor_type: str | None = None, k: int = 25) -> DataFrame:
    """The ``k`` newest anomalies, optionally of one sensor type, for the live
    feed (a top-k report: Spark keeps only k rows per partition). Each row
    lists in ``sensor_types`` the types that the whole log offers to choose."""
    offered = anomaly_types(log).select(F.array_sort(F.collect_list("sensor_type"))).scalar()
    rows = log if sensor_type is None else log.where(F.col("sensor_type") == sensor_type)
    return rows.orderBy(F.col("timestamp").desc(), "sensor_id").limit(k).select(
        "sensor_id", "timestamp", "zone", "sensor_type", "reading", "unit", "battery_level",
        "anomaly_score", offered.alias("sensor_types"))
