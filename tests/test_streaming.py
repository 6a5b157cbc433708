"""Streaming jobs: the ingest result must not depend on batch split, stops,
restarts or replayed batches; the streamed dashboard must equal the batch
dashboard; live scoring must flag planted spikes."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from urbanpulse.plans import anomalies
from urbanpulse.schemas import FEED_SCHEMAS
from urbanpulse.streaming import dashboard, incidents, scoring
from urbanpulse.operators.telemetry import forward_fill


def _split(feed_path: str, folder: str, parts: int) -> list[str]:
    """Cut a feed into ``parts`` files in row (arrival) order."""
    table = pq.read_table(feed_path)
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    paths = []
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


def _land(paths: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        shutil.copy(p, landing)


def test_live_fill_equals_the_batch_fill_for_any_split(spark):
    # Made-up readings in time order; one meter has most of them.
    rng = np.random.default_rng(6)
    rows = [("METER" if rng.random() < 0.6 else f"S{rng.integers(5)}",
             dt.datetime(2025, 1, 1) + dt.timedelta(minutes=37 * i),
             *[None if rng.random() < 0.5 else float(rng.integers(100)) for _ in range(2)]) for i in range(600)]
    whole = forward_fill(spark.createDataFrame(rows, scoring.KNOWN), scoring.GAPS)
    expected = {(r.sensor_id, r.timestamp): (r.reading_filled, r.battery_level_filled) for r in whole.collect()}
    for cuts in ([0, 600], [0, 1, 250, 251, 600], [0, 100, 200, 300, 400, 500, 600]):
        known, got = spark.createDataFrame([], scoring.KNOWN), {}
        for start, end in zip(cuts, cuts[1:]):
            batch = spark.createDataFrame(rows[start:end], scoring.KNOWN)
            got |= {(r.sensor_id, r.timestamp): (r.reading_filled, r.battery_filled)
                    for r in scoring.fill_batch(batch, known).collect()}
            known = scoring.last_known(batch.unionByName(known)).checkpoint()
        assert got == expected
    assert known.count() <= 6 * 2 * (scoring.LATE_DAYS + 1)


def test_late_readings_are_filled_from_earlier_days(spark):
    # Made-up readings: the late one of 8 January comes after those of 9 and 10.
    def reading(day, value, sensor="A"):
        return sensor, dt.datetime(2025, 1, day, 12), value, None

    first = spark.createDataFrame([reading(d, float(d)) for d in (1, 7, 9, 10)], scoring.KNOWN)
    late = spark.createDataFrame([reading(8, None), reading(2, None), reading(11, None), reading(8, None, "B")], scoring.KNOWN)
    found = {(r.sensor_id, r.timestamp.day): r.reading_filled
             for r in scoring.fill_batch(late, scoring.last_known(first)).collect()}
    assert found == {("A", 8): 7.0, ("A", 2): 1.0, ("A", 11): 10.0, ("B", 8): 0.0}


def test_repeated_micro_batches_change_nothing(spark, scratch):
    # A made-up batch that is handed over twice, as after a failure.
    city = spark.createDataFrame([(1, "Zone One")], "zone_id bigint, zone string")
    rows = [("A", dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), 1, "Noise", 900.0 if i == 50 else 50.0 + i % 7, "Normal",
             90.0, "dB") for i in range(200)]
    batch = spark.createDataFrame(rows, FEED_SCHEMAS["sensor_readings"])
    features = scoring.fill_batch(batch, spark.createDataFrame([], scoring.KNOWN))
    model = anomalies.fit_sensor_forests(features)
    offsets = scoring.fit_offsets(spark, features, model)
    for _ in range(2):
        scoring.score_batch(spark, batch, 0, city, model, offsets, scratch)
    log = scoring.read_log(spark, scratch).collect()
    assert [r.reading for r in log].count(900.0) == 1
    assert scoring.read_log(spark, f"{scratch}/nothing").count() == 0


def test_streamed_dashboard_is_empty_before_any_reading(spark, scratch):
    city = spark.createDataFrame([(1, "Zone One")], "zone_id bigint, zone string")
    got = dashboard.current_dashboard(spark, f"{scratch}/nothing-yet", city)
    assert got.count() == 0 and "sensor_count" in got.columns
