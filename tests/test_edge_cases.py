"""Hand-built edge cases: boundaries of every threshold, ties, empty
selections, the scorecard fan-out, calendar weeks and growth rules.
Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_rows, spark_rows
from urbanpulse import jobs
from urbanpulse.functions.slicing import Slice
from urbanpulse.operators import enrich
from urbanpulse.plans import analyses, dashboard, measures, panels
from urbanpulse.schemas import FEED_SCHEMAS

D = dt.date


def frame(spark, name, rows):
    """A feed-shaped DataFrame from partial rows (missing columns are null)."""
    schema = FEED_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture()
def city(spark):
    return frame(spark, "city_master", [
        {"zone_id": z, "zone": f"Zone {z}", "population": 90000 * z, "latitude": 1.0,
         "longitude": 2.0, "area_sq_km": 3.0, "hospitals": 1, "police_stations": 1,
         "fire_stations": 1, "traffic_signals": 1, "water_tanks": 1, "electric_substations": 1}
        for z in (1, 2, 3)])


def test_labels_at_their_boundaries(spark):
    traffic = frame(spark, "traffic_feed", [
        {"traffic_id": i, "average_speed": s, "time": t}
        for i, (s, t) in enumerate([(14.9, "08:00"), (15.0, "8:00"), (25.0, "08:30"),
                                    (40.0, "18:00:00"), (None, "07:00")])])
    got = [(r.congestion_level, r.hour, r.peak_hour)
           for r in enrich.classify_traffic(traffic).orderBy("traffic_id").collect()]
    assert got == [("Severe", 8, "Yes"), ("High", 8, "Yes"), ("Moderate", 8, "Yes"),
                   ("Low", 18, "Yes"), (None, 7, "No")]
    air = frame(spark, "air_quality_feed", [{"aqi": a} for a in (50, 51, 400, 401, None)])
    assert [r.derived_category for r in enrich.classify_air(air).collect()] == \
        ["Good", "Satisfactory", "Very Poor", "Severe", None]
    iot = frame(spark, "sensor_readings", [{"battery_level": b} for b in (24.9, 25.0, 50.0)])
    assert [r.derived_status for r in enrich.classify_sensors(iot).collect()] == \
        ["Critical", "Warning", "Normal"]


def test_sensor_alert_thresholds(spark, city):
    rows = []
    for sensor, battery, alerts in (("A", 30.0, 10), ("B", 29.9, 0), ("C", 90.0, 11)):
        for i in range(max(alerts, 1)):
            rows.append({"sensor_id": sensor, "timestamp": dt.datetime(2025, 1, 1, i % 24),
                         "zone_id": 1, "sensor_type": "Noise", "battery_level": battery,
                         "status": "Critical" if i < alerts else "Normal"})
    got = [r.sensor_id for r in analyses.sensor_alerts(frame(spark, "sensor_readings", rows),
                                                       city).collect()]
    assert got == ["B", "C"]


def test_response_groups_above_five_and_unsafe_aqi(spark, city):
    rows = [{"emergency_id": i, "zone_id": 1, "severity": "High" if i < 5 else "Low",
             "response_time_min": 10.0} for i in range(11)]
    got = analyses.response_efficiency(frame(spark, "emergency_feed", rows), city).collect()
    assert [(r.severity, r.total_incidents) for r in got] == [("Low", 6)]
    air = frame(spark, "air_quality_feed", [{"zone_id": 1, "aqi": 150}, {"zone_id": 1, "aqi": 151},
                                            {"zone_id": 2, "aqi": 100}, {"zone_id": 3, "aqi": 100}])
    worst = analyses.worst_air_quality(air, city, k=2).collect()
    assert [(r.zone_id, r.days_above_safe_aqi) for r in worst] == [(1, 1), (2, 0)]


def test_peak_ties_go_to_earlier_slot_then_smaller_intersection(spark, city):
    rows = [{"traffic_id": i, "zone_id": 1, "time": t, "intersection_id": x, "vehicle_count": 100}
            for i, (t, x) in enumerate([("10:00", "Z1-I02"), ("08:00", "Z1-I09"),
                                        ("08:00", "Z1-I03")])]
    got = analyses.peak_congestion(frame(spark, "traffic_feed", rows), city).collect()
    assert [(r.peak_time_slot, r.intersection_id) for r in got] == [("08:00", "Z1-I03")]


def test_scorecard_fan_out_and_balanced_correction(spark, city):
    traffic = frame(spark, "traffic_feed", [
        {"traffic_id": 1, "date": D(2025, 1, 1), "zone_id": 1, "average_speed": 10.0},
        {"traffic_id": 2, "date": D(2025, 1, 2), "zone_id": 1, "average_speed": 50.0}])
    emergency = frame(spark, "emergency_feed", [
        {"emergency_id": i, "date": D(2025, 1, 1), "zone_id": 1, "response_time_min": 5.0}
        for i in range(3)])
    empty = {n: frame(spark, n, []) for n in ("air_quality_feed", "water_feed",
                                              "electricity_feed")}
    args = (city, traffic, empty["air_quality_feed"], empty["water_feed"],
            empty["electricity_feed"], emergency)
    fan = {r.zone_id: r for r in analyses.zone_scorecard(*args).collect()}
    fair = {r.zone_id: r for r in analyses.balanced_scorecard(*args).collect()}
    assert fan[1].avg_speed_kmph == 20.0 and fair[1].avg_speed_kmph == 30.0
    assert fan[2].avg_speed_kmph is None and fan[2].avg_response_min is None


def test_cards_on_an_empty_selection_and_truncated_aqi(spark):
    air = frame(spark, "air_quality_feed", [{"date": D(2025, 1, 1), "zone_id": 1, "aqi": 100},
                                            {"date": D(2025, 1, 2), "zone_id": 1, "aqi": 101},
                                            {"date": D(2025, 1, 3), "zone_id": 1, "aqi": 101}])
    card = dashboard.air_kpi(air).first()
    assert (card.avg_aqi, card.aqi_label) == (100, "Satisfactory")
    nothing = Slice.of("2024-01-01", "2024-01-31")
    card = dashboard.air_kpi(air, nothing).first()
    assert (card.rows, card.avg_aqi, card.aqi_label) == (0, 0, "Good")
    traffic = frame(spark, "traffic_feed", [])
    assert tuple(dashboard.traffic_kpi(traffic, nothing).first()) == (0, 0, 0.0, 0)
    water = frame(spark, "water_feed", [{"date": D(2025, 1, 1), "zone_id": 1,
                                         "water_produced_liters": 0.0, "leakage_liters": 5.0}])
    assert dashboard.water_kpi(water).first().leakage_pct == 0.0


def test_sensor_counts_readings_versus_sensors(spark, city):
    iot = frame(spark, "sensor_readings", [
        {"sensor_id": "S", "timestamp": dt.datetime(2025, 1, 1, h), "zone_id": 1,
         "sensor_type": "Noise", "status": s} for h, s in enumerate(["Normal", "Normal", "Critical"])])
    health = dashboard.iot_health(iot).first()
    assert (health.total_readings, health.critical_readings, health.online_readings) == (3, 1, 2)
    sensors = measures.sensor_measures(iot, city).first()
    assert (sensors.total_sensors, sensors.online_sensors, sensors.critical_sensors) == (1, 1, 1)


def test_week_over_week_growth(spark, city):
    traffic = frame(spark, "traffic_feed", [
        {"traffic_id": 1, "date": D(2025, 3, 1), "zone_id": 1, "vehicle_count": 100},
        {"traffic_id": 2, "date": D(2025, 3, 8), "zone_id": 1, "vehicle_count": 150},
        {"traffic_id": 3, "date": D(2025, 1, 1), "zone_id": 1, "vehicle_count": 70}])
    got = {r.date: r for r in measures.vehicle_growth(traffic, city)
           .where(F.col("zone_id") == 1).collect()}
    assert len(got) == 365
    assert got[D(2025, 3, 8)].vehicle_growth == 0.5
    assert got[D(2025, 3, 1)].vehicle_growth == 0.0
    assert got[D(2025, 1, 8)].vehicle_growth == -1.0
    assert got[D(2025, 1, 1)].previous_vehicles is None


def test_approximate_sensor_count_is_close_to_exact(spark, data_root):
    for folder in ("sf0.01", "odd"):
        source = f"{data_root}/{folder}"
        got = {(r.date, r.zone_id, r.sensor_type): r.approx_sensors
               for r in jobs.approx_sensor_count(spark, source).collect()}
        _, exact = duckdb_rows(
            "SELECT CAST(timestamp AS DATE), zone_id, sensor_type, count(DISTINCT sensor_id) "
            "FROM sensor_readings WHERE zone_id IN (SELECT zone_id FROM city_master) "
            "GROUP BY ALL", source)
        assert len(got) == len(exact)
        for d, z, t, n in exact:
            estimate = got[(d, z, t)]
            assert abs(estimate - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("params", [
    {"start": "2025-03-01", "end": "2025-03-31", "zone": 2},
    {"start": "2025-06-10", "end": "2025-06-10", "zone": 0},
    {"start": "2026-02-01", "end": "2026-02-28", "zone": 1},
])
def test_sliced_cards_and_charts_match_sql(spark, data_root, params):
    source = f"{data_root}/odd"
    where = (f"date BETWEEN DATE '{params['start']}' AND DATE '{params['end']}'"
             + (f" AND zone_id = {params['zone']}" if params["zone"] else ""))
    checks = {
        "traffic_kpi": f"SELECT count(*) AS rows, coalesce(sum(vehicle_count), 0)::BIGINT AS total_vehicles, "
                       f"coalesce(avg(average_speed), 0.0) AS avg_speed_kmph, "
                       f"coalesce(sum(accidents), 0)::BIGINT AS total_accidents FROM traffic_feed WHERE {where}",
        "emergency_kpi": f"SELECT count(*) AS incidents, coalesce(avg(response_time_min), 0.0) AS avg_response_min "
                         f"FROM emergency_feed WHERE {where}",
        "incident_mix": f"SELECT incident_type, count(*) AS incidents FROM emergency_feed WHERE {where} GROUP BY ALL",
        "diurnal_traffic": f"SELECT time, avg(vehicle_count) AS avg_vehicles, avg(average_speed) AS avg_speed "
                           f"FROM traffic_feed WHERE {where} GROUP BY time ORDER BY time",
        "water_trend": f"SELECT date, sum(water_produced_liters) / 1e6 AS produced_ml, "
                       f"sum(water_consumed_liters) / 1e6 AS consumed_ml, sum(leakage_liters) / 1e6 AS leaked_ml "
                       f"FROM water_feed WHERE {where} GROUP BY date ORDER BY date",
    }
    for name, sql in checks.items():
        got = getattr(jobs, name)(spark, source, **params)
        assert_same_rows(spark_rows(got), duckdb_rows(sql, source))


def test_weather_slice_never_multiplies_rows(spark):
    traffic = frame(spark, "traffic_feed", [{"traffic_id": 1, "date": D(2025, 1, 1), "zone_id": 1},
                                            {"traffic_id": 1, "date": D(2025, 1, 1), "zone_id": 1}])
    weather = frame(spark, "weather_feed", [{"date": D(2025, 1, 1), "zone_id": 1, "weather": "Rain"},
                                            {"date": D(2025, 1, 1), "zone_id": 1, "weather": "Rain"},
                                            {"date": D(2025, 1, 1), "zone_id": 1, "weather": "rain"}])
    assert dashboard.weather_slice_traffic(traffic, weather).count() == 2
    assert dashboard.weather_slice_traffic(traffic, weather, "Storm").count() == 0


def test_panel_counts_are_zero_without_rows(spark, city):
    empty = [frame(spark, n, []) for n in ("traffic_feed", "weather_feed", "air_quality_feed",
                                           "water_feed", "electricity_feed", "emergency_feed",
                                           "sensor_readings")]
    rows = panels.zone_day_panel(city, *empty).collect()
    assert len(rows) == 3 * 365
    assert all(r.incidents == 0 and r.critical_readings == 0 and r.total_vehicles is None
               for r in rows)


def test_measure_registry_matches_the_dedicated_sensor_counts(spark, data_root):
    source = f"{data_root}/odd"
    iot = spark.read.parquet(f"{source}/sensor_readings.parquet")
    city = spark.read.parquet(f"{source}/city_master.parquet")
    known = iot.join(city.select("zone_id"), "zone_id", "left_semi")
    frame = city.select("zone_id")
    names = ["total_sensors", "online_sensors", "critical_sensors"]
    got = measures.evaluate({"sensor_readings": known}, names, ["zone_id"], frame)
    expected = measures.sensor_measures(iot, city)
    assert_same_rows(spark_rows(got.orderBy("zone_id")), spark_rows(expected))


def test_weather_condition_slices_the_daily_cards(spark, data_root):
    source = f"{data_root}/odd"
    rainy = ("f.date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND "
             "EXISTS (SELECT 1 FROM weather_feed w WHERE w.date = f.date "
             "AND w.zone_id = f.zone_id AND w.weather = 'Rain')")
    checks = {
        "traffic_kpi": "SELECT count(*) AS rows, coalesce(sum(vehicle_count), 0)::BIGINT AS total_vehicles, "
                       "coalesce(avg(average_speed), 0.0) AS avg_speed_kmph, "
                       f"coalesce(sum(accidents), 0)::BIGINT AS total_accidents FROM traffic_feed f WHERE {rainy}",
        "incident_mix": "SELECT incident_type, count(*) AS incidents FROM emergency_feed f "
                        f"WHERE {rainy} GROUP BY ALL",
        "power_trend": "SELECT date, sum(consumption_kwh) / 1000.0 AS consumption_mwh, "
                       "sum(solar_generation_kwh) / 1000.0 AS solar_mwh FROM electricity_feed f "
                       f"WHERE {rainy} GROUP BY date ORDER BY date",
    }
    for name, sql in checks.items():
        got = getattr(jobs, name)(spark, source, weather="Rain")
        assert_same_rows(spark_rows(got), duckdb_rows(sql, source))
    overview = jobs.dashboard_overview(spark, source, weather="Rain").first()
    card = jobs.traffic_kpi(spark, source, weather="Rain").first()
    assert overview.total_vehicles == card.total_vehicles


def test_growth_under_a_selection_compares_with_days_before_it(spark, city):
    traffic = frame(spark, "traffic_feed", [
        {"traffic_id": 1, "date": D(2025, 2, 27), "zone_id": 2, "vehicle_count": 100},
        {"traffic_id": 2, "date": D(2025, 3, 6), "zone_id": 2, "vehicle_count": 120},
        {"traffic_id": 3, "date": D(2025, 3, 6), "zone_id": 1, "vehicle_count": 50}])
    got = measures.vehicle_growth(traffic, city, s=Slice.of("2025-03-01", "2025-03-31", 2)) \
        .collect()
    assert len(got) == 31 and {r.zone_id for r in got} == {2}
    march6 = [r for r in got if r.date == D(2025, 3, 6)][0]
    assert (march6.previous_vehicles, march6.vehicle_growth) == (100, 0.2)
    air = frame(spark, "air_quality_feed", [
        {"date": D(2025, 2, 10), "zone_id": 1, "aqi": 100},
        {"date": D(2025, 3, 10), "zone_id": 1, "aqi": 150}])
    march = measures.aqi_change(air, city, zone=1, months=(3, 3)).collect()
    assert [(r.month, r.previous_avg_aqi, r.aqi_change) for r in march] == [(3, 100.0, 0.5)]


def test_measures_under_a_filter_context_match_sql(spark, data_root):
    source = f"{data_root}/odd"
    city = spark.read.parquet(f"{source}/city_master.parquet")
    facts = {name: spark.read.parquet(f"{source}/{name}.parquet")
             for name in ("traffic_feed", "emergency_feed", "sensor_readings")}
    s = Slice.of("2025-04-01", "2025-06-30", 2)
    names = ["total_vehicles", "peak_traffic", "total_emergencies", "total_sensors",
             "critical_sensors"]
    got = measures.evaluate(facts, names, ["zone_id"], city.select("zone_id"), s)
    where = "zone_id = 2 AND {d} BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'"
    sql = f"""
        WITH t AS (SELECT zone_id, sum(vehicle_count)::BIGINT AS total_vehicles,
                          sum(vehicle_count) FILTER (WHERE peak_hour = 'Yes')::BIGINT AS peak_traffic
                   FROM traffic_feed WHERE {where.format(d='date')} GROUP BY zone_id),
             e AS (SELECT zone_id, count(*) AS total_emergencies FROM emergency_feed
                   WHERE {where.format(d='date')} GROUP BY zone_id),
             i AS (SELECT zone_id, count(DISTINCT sensor_id) AS total_sensors,
                          count(DISTINCT sensor_id) FILTER (WHERE status = 'Critical') AS critical_sensors
                   FROM sensor_readings WHERE {where.format(d='CAST(timestamp AS DATE)')} GROUP BY zone_id)
        SELECT c.zone_id, t.total_vehicles, t.peak_traffic, e.total_emergencies, i.total_sensors,
               i.critical_sensors
        FROM city_master c LEFT JOIN t USING (zone_id) LEFT JOIN e USING (zone_id)
        LEFT JOIN i USING (zone_id)"""
    assert_same_rows(spark_rows(got), duckdb_rows(sql, source))
