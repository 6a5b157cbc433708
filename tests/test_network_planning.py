"""Nearest places, sensor counts, episodes, level shifts and scenario forecasts
on small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from urbanpulse.operators import nearest
from urbanpulse.plans import active_sensors, battery_plan, congestion, sensor_shifts
from urbanpulse.sources.feeds import read_feed

PLACES = "id bigint, latitude double, longitude double"


def km(a, b) -> float:
    lat_a, lat_b = math.radians(a[1]), math.radians(b[1])
    lon = math.radians((b[2] if b[2] != -180 else 180) - (a[2] if a[2] != -180 else 180))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin(lon / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


@pytest.mark.parametrize("spread", ["city", "globe", "same place"])
def test_nearest_equals_comparing_all_pairs(spark, spread):
    rng = np.random.default_rng(4)
    if spread == "city":
        points = np.column_stack([48 + rng.normal(0, 0.1, 120), 11 + rng.normal(0, 0.1, 120)])
        points[:20] = [[-33.9, 151.2]] + rng.normal(0, 0.01, (20, 2))
    elif spread == "globe":
        points = np.column_stack([np.degrees(np.arcsin(rng.uniform(-1, 1, 120))), rng.uniform(-180, 180, 120)])
        points[:6] = [[90, 0], [-90, 77], [5, 180], [5, -180], [5.1, 179.9], [5.1, -179.9]]
    else:
        points = np.full((60, 2), 7.5)
    places = [(i, float(a), float(b)) for i, (a, b) in enumerate(points)]
    sites = places[::3] + places[1:4:2]
    found = {r.id: r for r in nearest.nearest(spark.createDataFrame(places, PLACES),
                                              spark.createDataFrame(sites, PLACES)).collect()}
    assert set(found) == {p[0] for p in places}
    for p in places:
        best = min((km(p, s), s[0]) for s in sites if s[0] != p[0])
        assert found[p[0]].distance_km == pytest.approx(best[0], abs=1e-6)
        assert km(p, places[found[p[0]].nearest_id]) == pytest.approx(best[0], abs=1e-6)
        if best[0] == 0:
            assert found[p[0]].nearest_id == best[1]


def test_nearest_without_other_sites_is_empty(spark):
    one = spark.createDataFrame([(1, 5.0, 5.0)], PLACES)
    assert nearest.nearest(one, one).count() == 0
    assert nearest.nearest(one, one.where("false")).count() == 0


def test_sensor_counts_of_any_range_stay_near_the_exact_ones(spark, small_dir):
    iot, city = read_feed(spark, small_dir, "sensor_readings"), read_feed(spark, small_dir, "city_master")
    # More sensors than the feed has: each is split in forty.
    many = iot.withColumn("sensor_id", F.concat("sensor_id", F.lit("-"), F.pmod(F.xxhash64("timestamp"), F.lit(40))))
    sketches = active_sensors.daily_sketches(many.union(many), city).cache()
    known = many.join(city, "zone_id", "left_semi")
    start, end = dt.date(2025, 3, 1), dt.date(2025, 5, 31)
    exact = known.where(F.to_date("timestamp").between(start, end)).groupBy("zone_id").agg(
        F.count_distinct("sensor_id").alias("active"),
        F.count_distinct(F.when(F.col("status") == "Critical", F.col("sensor_id"))).alias("critical"))
    exact = {r.zone_id: r for r in exact.collect()}
    found = active_sensors.sensors_between(sketches, start, end).collect()
    assert {r.zone_id for r in found} == set(exact)
    for r in found:
        for n, real in ((r.active_sensors, exact[r.zone_id].active), (r.critical_sensors, exact[r.zone_id].critical)):
            assert abs(n - real) <= max(1, 0.05 * real)
    weekly = {(r.zone_id, r.date): r.active_sensors for r in active_sensors.active_sensors(sketches).collect()}
    week = known.where("date(timestamp) between '2025-06-03' and '2025-06-09'").groupBy("zone_id").agg(
        F.count_distinct("sensor_id").alias("n"))
    for r in week.collect():
        assert abs(weekly[r.zone_id, dt.date(2025, 6, 9)] - r.n) <= max(1, 0.05 * r.n)


def test_episodes_cross_midnight_and_end_at_gaps(spark):
    days = [dt.date(2025, 12, 31), dt.date(2026, 1, 1)]
    speeds = [(0, "20:00", 10.0), (0, "22:00", 24.9), (1, "00:00", 20.0), (1, "06:00", 25.0), (1, "08:00", 5.0),
              (1, "12:00", 8.0), (1, "12:30", 1.0), (1, "14:00", None)]
    rows = [(i, days[d], t, "Z1-I01", s) for i, (d, t, s) in enumerate(speeds)]
    traffic = spark.createDataFrame(rows + rows[:2] + [(99, days[0], "22:00", None, 1.0)],
                                    "traffic_id bigint, date date, time string, intersection_id string, average_speed double")
    found = sorted(tuple(r)[1:] for r in congestion.congestion_episodes(traffic).collect())
    assert found == [(dt.datetime(2025, 12, 31, 20), dt.datetime(2026, 1, 1), 3, 10.0),
                     (dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 1, 8), 1, 5.0),
                     (dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 1, 12), 1, 8.0)]


def test_planted_jumps_and_drifts_are_found(spark):
    rng, start, rows = np.random.default_rng(2), dt.datetime(2025, 1, 1), []
    for sensor in range(12):
        for day in range(120):
            value = 20 + 8 * math.sin(day / 20) + rng.normal(0, 0.5)
            value += {0: 5.0 * (day >= 70), 1: 0.05 * day, 2: -4.0 * (day >= 30)}.get(sensor, 0.0)
            rows.append((f"S{sensor:02d}", start + dt.timedelta(days=day), "Temperature", value))
    iot = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp_ntz, sensor_type string, reading double")
    found = {r.sensor_id: r for r in sensor_shifts.sensor_shifts(iot.union(iot)).collect()}
    assert {s for s, r in found.items() if r.shifted} == {"S00", "S01", "S02"}
    assert found["S00"].changed_on == dt.date(2025, 3, 12) and found["S00"].shift == pytest.approx(5, abs=0.5)
    assert found["S02"].changed_on == dt.date(2025, 1, 31) and found["S02"].shift == pytest.approx(-4, abs=0.5)


def test_shifts_read_and_exchange_readings_once(spark):
    iot = spark.createDataFrame([], "sensor_id string, timestamp timestamp_ntz, sensor_type string, reading double")
    plan = sensor_shifts.sensor_shifts(iot)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan") == 1 and "Join" not in plan


def test_shifts_with_missing_and_repeated_values(spark):
    day = [dt.datetime(2025, 1, d, 6) for d in range(1, 5)]
    steady = [("a", d, "Noise", 10.0) for d in day] + [("b", d, "Noise", 10.0) for d in day]
    jump = [(None, d, "Noise", 10.0 + 6 * (i > 1)) for i, d in enumerate(day)]
    odd = [("a", None, "Noise", 99.0), ("a", day[0].replace(hour=7), "Noise", None), ("c", day[0], None, 5.0),
           ("c", day[1], None, 9.0), ("d", day[0], "Dust", 1.0), *jump, *jump[:2]]
    iot = spark.createDataFrame(steady + odd, "sensor_id string, timestamp timestamp_ntz, sensor_type string, reading double")
    found = sensor_shifts.sensor_shifts(iot).collect()
    assert [(r.sensor_id, r.sensor_type, r.changed_on, r.shift, r.strength, r.shifted) for r in found] == [
        (None, "Noise", dt.date(2025, 1, 3), 6.0, pytest.approx(1.0), False)]


def test_battery_plan_starts_at_the_last_change(spark):
    start = dt.datetime(2025, 5, 1, 6)
    levels = {"falls": [60, 58, 56, 54], "changed": [30, 28, 90, 89, 88], "rises": [50, 51, 52],
              "gone": [40, 30, 20], "once": [70], "silent": [None], "by 20": [50, 70, 69]}
    rows = [(sensor, start + dt.timedelta(days=i), None if level is None else float(level))
            for sensor, days in levels.items() for i, level in enumerate(days)]
    found = {r.sensor_id: r for r in battery_plan.battery_plan(spark.createDataFrame(
        rows + rows[:2], "sensor_id string, timestamp timestamp_ntz, battery_level double")).collect()}
    assert set(found) == set(levels) - {"silent"}
    assert found["falls"].days_left == pytest.approx(14.5) and found["falls"].changed_on is None
    assert found["changed"].changed_on == dt.date(2025, 5, 3)
    assert found["changed"].days_left == pytest.approx(63)
    assert found["by 20"].changed_on == dt.date(2025, 5, 2)
    assert found["rises"].daily_loss == pytest.approx(-1) and found["rises"].days_left is None
    assert found["gone"].days_left == 0
    assert found["once"].daily_loss is None and found["once"].days_left is None
