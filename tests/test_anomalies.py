"""Anomaly detection checks: forward fill against a brute-force pandas fill,
isolation-forest behaviour on planted spikes, skipped and constant types,
invariance to partitioning, and Spark scoring against direct numpy scoring
of the same trees."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from urbanpulse.operators import isolation_forest
from urbanpulse.operators.telemetry import forward_fill
from urbanpulse.plans import anomalies

SCHEMA = ("sensor_id string, timestamp timestamp_ntz, zone_id bigint, sensor_type string, "
          "reading double, status string, battery_level double, unit string")
CITY = "zone_id bigint, zone string"


def _readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _ts(hours: float) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hours)


def test_forward_fill_example_and_day_boundaries(spark):
    rows = [("s1", _ts(0), 1, "T", None, "Normal", 80.0, "u"),
            ("s1", _ts(1), 1, "T", 5.0, "Normal", None, "u"),
            ("s1", _ts(2), 1, "T", None, "Normal", None, "u"),
            # Two days later: the value carries across chunks.
            ("s1", _ts(50), 1, "T", None, "Normal", None, "u"),
            ("s2", _ts(50), 1, "T", None, "Normal", None, "u")]
    got = forward_fill(_readings(spark, rows), ["reading", "battery_level"]) \
        .orderBy("sensor_id", "timestamp").collect()
    assert [r.reading_filled for r in got] == [0.0, 5.0, 5.0, 5.0, 0.0]
    assert [r.battery_level_filled for r in got] == [80.0, 80.0, 80.0, 80.0, 0.0]


def test_fill_matches_pandas_on_dirty_telemetry(spark, odd_dir):
    iot = spark.read.parquet(f"{odd_dir}/sensor_readings.parquet")
    city = spark.read.parquet(f"{odd_dir}/city_master.parquet")
    from urbanpulse.operators.telemetry import fill_telemetry
    got = fill_telemetry(iot, city).toPandas()
    ref = iot.join(city.select("zone_id"), "zone_id", "left_semi").toPandas()
    ref = ref.sort_values(["sensor_id", "timestamp"], kind="mergesort")
    for src, dst in (("reading", "reading_filled"), ("battery_level", "battery_filled")):
        ref[dst] = ref.groupby("sensor_id")[src].ffill().fillna(0.0)
    key = ["sensor_id", "timestamp", "reading", "battery_level", "reading_filled",
           "battery_filled"]
    a = got[key].sort_values(key[:2] + key[4:], kind="mergesort").reset_index(drop=True)
    b = ref[key].sort_values(key[:2] + key[4:], kind="mergesort").reset_index(drop=True)
    pd.testing.assert_frame_equal(a[key[:2] + key[4:]], b[key[:2] + key[4:]], check_dtype=False)


def _planted(spark, partitions=None):
    # Made-up telemetry: 2,000 steady readings of one type with 5 far spikes,
    # a 9-row type and a constant type.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(2000):
        value = float(rng.normal(50, 2))
        if i in (100, 600, 1100, 1500, 1900):
            value = 500.0
        rows.append((f"S-{i % 20:02d}", _ts(i), 1, "Noise", value, "Normal",
                     float(rng.normal(80, 3)), "dB"))
    rows += [(f"X-{i}", _ts(i), 1, "Tiny", float(i), "Normal", 90.0, "u") for i in range(9)]
    rows += [(f"C-{i % 3}", _ts(i), 1, "Flat", 7.0, "Normal", 60.0, "u") for i in range(300)]
    df = _readings(spark, rows)
    if partitions:
        df = df.repartition(partitions)
    city = spark.createDataFrame([(1, "Zone One")], CITY)
    return df, city


def test_planted_spikes_are_flagged_and_small_or_flat_types_are_not(spark):
    df, city = _planted(spark)
    scored = anomalies.score_anomalies(spark, df, city, materialize=False).toPandas()
    noise = scored[scored.sensor_type == "Noise"]
    flagged = noise[noise.is_anomaly == "Yes"]
    assert (noise[noise.reading == 500.0].is_anomaly == "Yes").all()
    assert 5 <= len(flagged) <= 0.005 * len(noise) + 1
    tiny = scored[scored.sensor_type == "Tiny"]
    assert (tiny.is_anomaly == "No").all() and tiny.anomaly_score.isna().all()
    assert (scored[scored.sensor_type == "Flat"].is_anomaly == "No").all()
    counts = {r.sensor_type: (r.total_readings, r.flagged)
              for r in anomalies.anomaly_counts(spark.createDataFrame(scored)).collect()}
    assert counts["Tiny"] == (9, 0) and counts["Flat"] == (300, 0)


def test_scores_do_not_depend_on_partitioning(spark):
    key = ["sensor_id", "timestamp"]
    results = []
    for parts in (None, 7):
        df, city = _planted(spark, parts)
        got = anomalies.score_anomalies(spark, df, city, materialize=False).toPandas()
        results.append(got.sort_values(key).reset_index(drop=True)[
            key + ["anomaly_score", "is_anomaly"]])
    pd.testing.assert_frame_equal(results[0], results[1])


def test_spark_scoring_equals_direct_numpy_scoring(spark):
    df, city = _planted(spark)
    features = df.withColumnRenamed("reading", "reading_filled") \
        .withColumnRenamed("battery_level", "battery_filled")
    model = anomalies.fit_sensor_forests(features)
    assert set(model.forests) == {"Noise", "Flat"}
    got = isolation_forest.raw_scores(spark, features, model).where(
        F.col("sensor_type") == "Noise").orderBy("sensor_id", "timestamp").toPandas()
    forest = model.forests["Noise"]
    direct = forest.raw_scores(got[["reading_filled", "battery_filled"]].to_numpy())
    np.testing.assert_allclose(got["raw_score"].to_numpy(), direct)
    # Each tree isolates a single far point quickly: spikes score lowest.
    spike = got[got.reading_filled == 500.0]["raw_score"].max()
    assert spike < got[got.reading_filled != 500.0]["raw_score"].min()


def test_average_path_length_matches_its_definition():
    n = np.array([0, 1, 2, 3, 256])
    got = isolation_forest.average_path_length(n)
    harmonic = np.log(255.0) + isolation_forest.EULER_GAMMA
    assert got[:3].tolist() == [0.0, 0.0, 1.0]
    assert abs(got[4] - (2 * harmonic - 2 * 255 / 256)) < 1e-12


def test_log_and_feed_shape(spark):
    df, city = _planted(spark)
    scored = anomalies.score_anomalies(spark, df, city, materialize=False)
    log = anomalies.anomaly_log(scored, city)
    assert log.columns == anomalies.LOG_COLUMNS
    assert log.where(F.col("is_anomaly") != "Yes").count() == 0
    feed = anomalies.anomaly_feed(log, k=3).collect()
    assert len(feed) == 3
    assert feed[0].sensor_types == [r[0] for r in anomalies.anomaly_types(log).collect()]
    assert [r.timestamp for r in feed] == sorted((r.timestamp for r in feed), reverse=True)
    assert anomalies.anomaly_feed(log, sensor_type="Flat").count() == 0


def test_forests_over_the_broadcast_limit_are_scored_in_passes(spark):
    df, city = _planted(spark)
    features = df.withColumnRenamed("reading", "reading_filled") \
        .withColumnRenamed("battery_level", "battery_filled")
    model = anomalies.fit_sensor_forests(features)
    key = ["sensor_id", "timestamp"]
    one = isolation_forest.raw_scores(spark, features, model).toPandas()
    # A one-byte budget forces one pass per group.
    many = isolation_forest.raw_scores(spark, features, model, broadcast_limit=1).toPandas()
    pd.testing.assert_frame_equal(one.sort_values(key).reset_index(drop=True),
                                  many.sort_values(key).reset_index(drop=True))


def test_flagged_share_stays_within_contamination_on_real_feeds(spark, small_dir):
    from urbanpulse import jobs
    counts = jobs.anomaly_counts(spark, small_dir).collect()
    assert counts
    for r in counts:
        assert 0 <= r.flagged <= 0.005 * r.total_readings + 1


def test_detect_anomalies_publishes_exactly_the_flagged_readings(spark, small_dir, scratch):
    from urbanpulse import jobs
    published = jobs.detect_anomalies(spark, small_dir, output_root=f"{scratch}/anomalies")
    assert published.columns == anomalies.LOG_COLUMNS
    rows = published.collect()
    assert rows and all(r.is_anomaly == "Yes" and r.anomaly_score < 0.0001 for r in rows)
    total = sum(r.flagged for r in jobs.anomaly_counts(spark, small_dir).collect())
    assert len(rows) == total


def test_fill_is_exact_when_one_sensor_holds_a_third_of_all_rows(spark):
    # Made-up telemetry: a chatty meter reporting every 0.5 s over three days
    # (one third of all rows, with gaps of nulls) beside ordinary sensors.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(6000):
        ts = dt.datetime(2025, 3, 1) + dt.timedelta(seconds=0.5 * i + (i // 2000) * 86400)
        value = None if rng.random() < 0.3 else float(rng.normal(100, 5))
        battery = None if rng.random() < 0.5 else 100.0
        rows.append(("S-HOT", ts, 1, "Power Usage", value, "Normal", battery, "kWh"))
    for s in range(40):
        for h in range(300):
            value = None if rng.random() < 0.2 else float(h)
            rows.append((f"S-{s}", _ts(h * 1.0 + s / 100), 1, "Noise", value, "Normal",
                         float(50 + s), "dB"))
    df = _readings(spark, rows).repartition(13)
    got = forward_fill(df, ["reading", "battery_level"]).toPandas()
    ref = pd.DataFrame(rows, columns=["sensor_id", "timestamp", "zone_id", "sensor_type",
                                      "reading", "status", "battery_level", "unit"])
    ref = ref.sort_values(["sensor_id", "timestamp"], kind="mergesort")
    for c in ("reading", "battery_level"):
        ref[f"{c}_filled"] = ref.groupby("sensor_id")[c].ffill().fillna(0.0)
    cols = ["sensor_id", "timestamp", "reading_filled", "battery_level_filled"]
    a = got[cols].sort_values(cols[:2]).reset_index(drop=True)
    b = ref[cols].sort_values(cols[:2]).reset_index(drop=True)
    a["timestamp"] = pd.to_datetime(a["timestamp"])
    b["timestamp"] = pd.to_datetime(b["timestamp"])
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_every_tree_draws_the_smallest_hashes_of_all_rows(spark):
    rows = spark.range(0, 60_000, 1, 7).select(
        F.lit("Noise").alias("kind"), F.col("id"), (F.col("id") / 100.0).alias("x"))
    limit = {"Noise": isolation_forest._sample_limit(60_000, 256)}
    drawn = isolation_forest.tree_samples(rows, "kind", ["x"], ["id"], limit, 20, 1).toPandas()
    every = isolation_forest.tree_samples(rows, "kind", ["x"], ["id"], {"Noise": 1.0}, 20, 1).toPandas()
    seen = set()
    for tree in range(20):
        sample = drawn[drawn.tree == tree].nsmallest(256, "hash")
        whole = every[every.tree == tree].nsmallest(256, "hash")
        assert len(sample) == 256 and sample.x.tolist() == whole.x.tolist()
        assert abs(sample.x.mean() - 300) < 50
        seen |= set(sample.x)
    # Samples of different trees hardly overlap.
    assert len(seen) > 0.95 * 20 * 256


@pytest.mark.parametrize("features", [1, 2])
def test_cell_tables_give_the_path_lengths_of_the_trees(features):
    rng = np.random.default_rng(5)
    trees = [isolation_forest.grow_tree(rng.normal(size=(64, features)).round(1), rng, 6) for _ in range(20)]
    width = max(len(t[0]) for t in trees)
    arrays = [np.array([np.pad(t[i], (0, width - len(t[i])), constant_values=-1 if i == 0 else 0) for t in trees])
              for i in range(5)]
    forest = isolation_forest.GroupForest(64, 6, *arrays)
    x = rng.normal(size=(5000, features)).round(1)
    x[:20, 0] = forest.threshold[:, 0]    # on a threshold
    x[20], x[21], x[22] = np.nan, np.inf, -np.inf
    assert np.array_equal(forest.cell_tables.path_lengths(x), forest.path_lengths(x))


def test_each_chunk_of_a_fill_is_summarised_before_the_shuffle(spark):
    plan = forward_fill(_readings(spark, [("s1", _ts(0), 1, "T", 5.0, "Normal", 80.0, "u")]), ["reading"]) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan and plan.count("Window") == 2


def test_only_low_scores_are_stored_to_find_the_flagged_readings(spark, monkeypatch):
    df, city = _planted(spark)
    kept = {}

    def stored(rows, job):
        kept[job] = rows.count()
        return rows.localCheckpoint()

    for module in (anomalies, isolation_forest):
        monkeypatch.setattr(module, "stored", stored)
    scored = anomalies.score_anomalies(spark, df, city, materialize=False).where("is_anomaly = 'Yes'")
    found = anomalies.flagged_readings(spark, df, city)
    assert sorted(found.collect()) == sorted(scored.collect())
    assert kept["telemetry_gaps"] == 0
    # The readings of the constant type share one score; few of the others are low.
    assert 300 <= kept["lowest_scores"] <= 300 + 0.05 * 2000


def test_groups_with_too_few_low_scores_are_scored_again(spark, monkeypatch):
    df, _ = _planted(spark)
    features = df.withColumnRenamed("reading", "reading_filled").withColumnRenamed("battery_level", "battery_filled")
    model = anomalies.fit_sensor_forests(features)
    monkeypatch.setattr(isolation_forest, "stored", lambda rows, job: rows.localCheckpoint())
    expected = isolation_forest.offsets(isolation_forest.raw_scores(spark, features, model), "sensor_type")
    monkeypatch.setattr(isolation_forest.IsolationForestModel, "likely_low", lambda *_: -0.9)
    low, found = isolation_forest.lowest_scores(spark, features, model)
    assert found == expected and low.count() == 2300


def test_readings_without_gaps_are_not_shuffled_whole(spark):
    rows = _readings(spark, [("s1", _ts(i), 1, "T", None if i % 3 else 5.0, "Normal", 80.0, "u") for i in range(9)])
    kept = []
    filled = forward_fill(rows, ["reading", "battery_level"], keep=lambda gaps: kept.append(gaps) or gaps)
    assert kept[0].count() == 6 and filled.count() == 9
    assert filled.where("unit = 'u' and reading_filled = 5.0").count() == 9
