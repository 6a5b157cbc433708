"""Tasks do not grow with the table, whatever the session's number of partitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from urbanpulse.operators import isolation_forest
from urbanpulse.plans.battery_plan import battery_plan


@pytest.fixture
def one_partition(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    yield
    spark.conf.set(name, before)


def test_battery_plan_deals_many_readings_into_more_tasks(spark, one_partition):
    n = 2_000_001
    readings = spark.range(n).select(
        F.concat(F.lit("s"), F.col("id") % 50).alias("sensor_id"),
        F.expr("timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, id)").alias("timestamp"),
        F.lit(60.0).alias("battery_level"))
    plan = battery_plan(readings)
    assert plan.rdd.getNumPartitions() == 3
    assert plan.where("last_level = 60").count() == 50


@pytest.mark.parametrize("contamination", [0.0, 0.005, 0.31, 1.0])
def test_offsets_are_exact_quantiles(spark, contamination):
    # Scores far apart, in one bin, repeated, and a group of one row.
    groups = {"far": [-0.9, -0.1, -0.5], "near": [-0.5 + i * 1e-9 for i in range(300)],
              "same": [-0.4] * 7 + [-0.3], "one": [-0.7]}
    rows = [(g, x) for g, values in groups.items() for x in values] + [("far", None), (None, -0.2)]
    found = isolation_forest.offsets(spark.createDataFrame(rows, "kind string, raw_score double"), "kind",
                                     contamination)
    assert set(found) == set(groups)
    for group, values in groups.items():
        values, place = sorted(values), (len(values) - 1) * contamination
        low, high = values[int(place)], values[min(int(place) + (place > int(place)), len(values) - 1)]
        assert found[group] == pytest.approx(low + (high - low) * (place - int(place)), abs=1e-15)
