"""Physical-plan checks: relational jobs stay in the JVM (no Python
evaluation), dashboard slices reach the Parquet scan as pushed filters, only
needed columns are read, and dimension joins are broadcast."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

import pytest

from urbanpulse import jobs

LIBRARY = Path(jobs.__file__).resolve().parent
# Jobs whose statement is plain SQL over the feeds: all of them must plan
# without Python operators.
RELATIONAL = sorted(p.stem for p in LIBRARY.rglob("*.sql")
                    if hasattr(jobs, p.stem) and p.stem not in ("load_warehouse", "fill_telemetry")
                    and not p.stem.startswith("stream_"))
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_jobs_run_without_python_or_pairing(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name
    # No job pairs rows without a key.
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_fill_runs_without_python(spark, small_dir):
    text = plan_text(jobs.fill_telemetry(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_slice_predicates_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.traffic_kpi(spark, small_dir, start="2025-03-01", end="2025-03-31",
                                      zone=2))
    assert "GreaterThanOrEqual(date,2025-03-01)" in text
    assert "LessThanOrEqual(date,2025-03-31)" in text
    assert "EqualTo(zone_id,2)" in text
    # Only the four columns the card needs (plus the predicate columns).
    assert "ReadSchema: struct<date:date,zone_id:bigint,vehicle_count:int,average_speed:double," \
           "accidents:int>" in text


def test_dimension_joins_are_broadcast(spark, small_dir):
    for name in ("traffic_summary", "peak_congestion", "iot_dashboard", "dispatch_services"):
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text, name


def test_panel_aggregates_all_facts_in_one_shuffle(spark, small_dir):
    text = plan_text(jobs.zone_day_panel(spark, small_dir))
    # One exchange for the aggregation and one for the final ordering.
    shuffles = [line for line in text.splitlines()
                if line.strip().startswith("+- Exchange") or line.strip().startswith(":- Exchange")]
    assert len(shuffles) <= 2, shuffles


def test_anomaly_scoring_is_map_only_over_the_readings(spark, small_dir):
    text = plan_text(jobs.score_anomalies(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    # The offsets are looked up in a literal map: no join and no shuffle
    # follows the scored rows.
    assert "Join" not in text and "Exchange" not in text


def test_dashboard_overview_reads_each_fact_once(spark, tiny_dir):
    plan = jobs.dashboard_overview(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 6


def test_small_groups_of_sensors_take_no_full_sketch(spark, small_dir):
    text = plan_text(jobs.approx_sensor_count(spark, small_dir))
    assert "hll_sketch_agg" in text and "approx_count_distinct" not in text


@pytest.mark.parametrize("name, key", [
    ("battery_plan", "timestamp"), ("congestion_episodes", "traffic_id"), ("incident_traffic_impact", "traffic_id")])
def test_repeats_are_found_without_a_hash_table_of_all_rows(spark, small_dir, name, key):
    keys = [line for line in plan_text(getattr(jobs, name)(spark, small_dir)).splitlines() if line.startswith("Keys")]
    assert keys and not any(f"{key}#" in line for line in keys)
