"""Runnable jobs: one function per published query.

Each job takes a SparkSession and the folder that holds the raw feeds
(``<feed>.parquet``), reads only the feeds and columns it needs, and returns
the result as a DataFrame without collecting it. Parameters have the
dashboard's defaults and can be overridden by keyword.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions.slicing import Slice, as_date, weather_slice
from urbanpulse.operators import (constraints, dimensions, enrich, forecasting, nearest,
                                  telemetry)
from urbanpulse.plans import (active_sensors as sensor_counts, analyses, anomalies, arrivals,
                              battery_plan as batteries, calibration, congestion, dashboard, incident_impact, measures,
                              panels, response_times, sensor_health, sensor_shifts as shifts,
                              views, weather_risk)
from urbanpulse.schemas import WAREHOUSE_SOURCES
from urbanpulse.session import new_run_dir, shared_dir, stored
from urbanpulse.sources import repair, warehouse
from urbanpulse.sources.feeds import read_feed
from urbanpulse.sources.publish import publish
from urbanpulse.streaming import dashboard as stream_dashboard
from urbanpulse.streaming import incidents, ingest, scoring
from urbanpulse.streaming import sources as stream_sources


def _feeds(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_feed(spark, source_dir, name) for name in names]


# Reporting views ----------------------------------------------------------

def traffic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-day traffic totals and averages for the reporting layer."""
    traffic, city = _feeds(spark, source_dir, "traffic_feed", "city_master")
    return views.traffic_summary(traffic, city)


def aqi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air-quality readings per zone-day with the zone name."""
    air, city = _feeds(spark, source_dir, "air_quality_feed", "city_master")
    return views.aqi_summary(air, city)


def water_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water production, use, leakage share and bursts per zone-day row."""
    water, city = _feeds(spark, source_dir, "water_feed", "city_master")
    return views.water_usage_summary(water, city)


def electricity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Electricity use, peak load, solar share and outages per zone-day row."""
    power, city = _feeds(spark, source_dir, "electricity_feed", "city_master")
    return views.electricity_summary(power, city)


def emergency_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily incidents per zone by severity and type with mean response."""
    emergency, city = _feeds(spark, source_dir, "emergency_feed", "city_master")
    return views.emergency_dashboard(emergency, city)


def iot_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sensor health per zone and sensor type."""
    iot, city = _feeds(spark, source_dir, "sensor_readings", "city_master")
    return views.iot_dashboard(iot, city)


# Analyses -----------------------------------------------------------------

def peak_congestion(spark: SparkSession, source_dir: str, n: int = 1) -> DataFrame:
    """Per zone, the slot and intersection with the highest mean volume."""
    traffic, city = _feeds(spark, source_dir, "traffic_feed", "city_master")
    return analyses.peak_congestion(traffic, city, n=n)


def worst_air_quality(spark: SparkSession, source_dir: str, k: int = 3,
                      unsafe_above: int = 150) -> DataFrame:
    """The k zones with the worst mean AQI."""
    air, city = _feeds(spark, source_dir, "air_quality_feed", "city_master")
    return analyses.worst_air_quality(air, city, k=k, unsafe_above=unsafe_above)


def water_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly water balance and leakage rate per zone."""
    water, city = _feeds(spark, source_dir, "water_feed", "city_master")
    return analyses.water_loss(water, city)


def response_efficiency(spark: SparkSession, source_dir: str, above: int = 5) -> DataFrame:
    """Response times per zone and severity for groups above a size."""
    emergency, city = _feeds(spark, source_dir, "emergency_feed", "city_master")
    return analyses.response_efficiency(emergency, city, above=above)


def solar_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly consumption, solar generation and solar share per zone."""
    power, city = _feeds(spark, source_dir, "electricity_feed", "city_master")
    return analyses.solar_penetration(power, city)


def accident_risk_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accident rate and mean speed per weather label."""
    (traffic,) = _feeds(spark, source_dir, "traffic_feed")
    return analyses.accident_risk_by_weather(traffic)


def sensor_alerts(spark: SparkSession, source_dir: str, battery: float = 30.0,
                  alerts: int = 10) -> DataFrame:
    """Sensors that need maintenance."""
    iot, city = _feeds(spark, source_dir, "sensor_readings", "city_master")
    return analyses.sensor_alerts(iot, city, battery=battery, alerts=alerts)


_SCORECARD_FEEDS = ("city_master", "traffic_feed", "air_quality_feed", "water_feed",
                    "electricity_feed", "emergency_feed")


def zone_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone scorecard with the traffic-anchored join weighting."""
    return analyses.zone_scorecard(*_feeds(spark, source_dir, *_SCORECARD_FEEDS))


def balanced_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone scorecard with each fact weighted by its own rows."""
    return analyses.balanced_scorecard(*_feeds(spark, source_dir, *_SCORECARD_FEEDS))


def balanced_scorecard_monthly(spark: SparkSession, source_dir: str,
                               year: int = 2025) -> DataFrame:
    """The balanced zone scorecard per calendar month."""
    return analyses.balanced_scorecard(*_feeds(spark, source_dir, *_SCORECARD_FEEDS),
                                       monthly=True, year=year)


# Dashboard cards and datasets -------------------------------------------------

def _slice(start, end, zone) -> Slice:
    return Slice.of(start, end, zone)


def _by_weather(spark: SparkSession, source_dir: str, fact: DataFrame,
                weather: str | None) -> DataFrame:
    """Restrict a daily fact to zone-days reporting ``weather`` (no-op when None)."""
    if weather is None:
        return fact
    (reports,) = _feeds(spark, source_dir, "weather_feed")
    return weather_slice(fact, reports, weather)


def traffic_kpi(spark: SparkSession, source_dir: str, start="2025-01-01", end="2025-12-31",
                zone: int = 0, weather: str | None = None) -> DataFrame:
    """Traffic card: vehicles, mean speed, accidents for a date range and zone."""
    (traffic,) = _feeds(spark, source_dir, "traffic_feed")
    traffic = _by_weather(spark, source_dir, traffic, weather)
    return dashboard.traffic_kpi(traffic, _slice(start, end, zone))


def air_kpi(spark: SparkSession, source_dir: str, start="2025-01-01", end="2025-12-31",
            zone: int = 0, weather: str | None = None) -> DataFrame:
    """AQI card: truncated mean AQI and its label."""
    (air,) = _feeds(spark, source_dir, "air_quality_feed")
    air = _by_weather(spark, source_dir, air, weather)
    return dashboard.air_kpi(air, _slice(start, end, zone))


def water_kpi(spark: SparkSession, source_dir: str, start="2025-01-01", end="2025-12-31",
              zone: int = 0, weather: str | None = None) -> DataFrame:
    """Water card: megalitres produced and consumed, leakage percentage."""
    (water,) = _feeds(spark, source_dir, "water_feed")
    water = _by_weather(spark, source_dir, water, weather)
    return dashboard.water_kpi(water, _slice(start, end, zone))


def power_kpi(spark: SparkSession, source_dir: str, start="2025-01-01", end="2025-12-31",
              zone: int = 0, weather: str | None = None) -> DataFrame:
    """Power card: consumption and solar MWh, solar share, outages."""
    (power,) = _feeds(spark, source_dir, "electricity_feed")
    power = _by_weather(spark, source_dir, power, weather)
    return dashboard.power_kpi(power, _slice(start, end, zone))


def emergency_kpi(spark: SparkSession, source_dir: str, start="2025-01-01", end="2025-12-31",
                  zone: int = 0, weather: str | None = None) -> DataFrame:
    """Emergency card: incident count and mean response time."""
    (emergency,) = _feeds(spark, source_dir, "emergency_feed")
    emergency = _by_weather(spark, source_dir, emergency, weather)
    return dashboard.emergency_kpi(emergency, _slice(start, end, zone))


def iot_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sensor-network card: total, critical and online readings."""
    (iot,) = _feeds(spark, source_dir, "sensor_readings")
    return dashboard.iot_health(iot)


def dashboard_overview(spark: SparkSession, source_dir: str, start="2025-01-01",
                       end="2025-12-31", zone: int = 0, weather: str | None = None) -> DataFrame:
    """All headline cards in one row (the weather condition, when given,
    applies to the daily facts; telemetry is never sliced)."""
    facts = _feeds(spark, source_dir, "traffic_feed", "air_quality_feed", "water_feed",
                   "electricity_feed", "emergency_feed", "sensor_readings")
    daily = [_by_weather(spark, source_dir, f, weather) for f in facts[:-1]]
    return dashboard.dashboard_overview(spark, *daily, facts[-1], s=_slice(start, end, zone))


def zone_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone choices and calendar bounds for the dashboard filters."""
    (city,) = _feeds(spark, source_dir, "city_master")
    return dashboard.zone_options(spark, city)


def latest_air_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone map layer with AQI on the latest reported date."""
    air, city = _feeds(spark, source_dir, "air_quality_feed", "city_master")
    return dashboard.latest_air_map(air, city)


def diurnal_traffic(spark: SparkSession, source_dir: str, start="2025-01-01",
                    end="2025-12-31", zone: int = 0, weather: str | None = None) -> DataFrame:
    """Mean vehicles and speed per time slot."""
    (traffic,) = _feeds(spark, source_dir, "traffic_feed")
    traffic = _by_weather(spark, source_dir, traffic, weather)
    return dashboard.diurnal_traffic(traffic, _slice(start, end, zone))


def aqi_distribution(spark: SparkSession, source_dir: str, start="2025-01-01",
                     end="2025-12-31", zone: int = 0, weather: str | None = None) -> DataFrame:
    """Zone-day air readings per AQI category."""
    (air,) = _feeds(spark, source_dir, "air_quality_feed")
    air = _by_weather(spark, source_dir, air, weather)
    return dashboard.aqi_distribution(air, _slice(start, end, zone))


def water_trend(spark: SparkSession, source_dir: str, start="2025-01-01", end="2025-12-31",
                zone: int = 0, weather: str | None = None) -> DataFrame:
    """Daily city water produced, consumed and leaked."""
    (water,) = _feeds(spark, source_dir, "water_feed")
    water = _by_weather(spark, source_dir, water, weather)
    return dashboard.water_trend(water, _slice(start, end, zone))


def power_trend(spark: SparkSession, source_dir: str, start="2025-01-01", end="2025-12-31",
                zone: int = 0, weather: str | None = None) -> DataFrame:
    """Daily city consumption and solar generation."""
    (power,) = _feeds(spark, source_dir, "electricity_feed")
    power = _by_weather(spark, source_dir, power, weather)
    return dashboard.power_trend(power, _slice(start, end, zone))


def incident_mix(spark: SparkSession, source_dir: str, start="2025-01-01", end="2025-12-31",
                 zone: int = 0, weather: str | None = None) -> DataFrame:
    """Incidents per incident type."""
    (emergency,) = _feeds(spark, source_dir, "emergency_feed")
    emergency = _by_weather(spark, source_dir, emergency, weather)
    return dashboard.incident_mix(emergency, _slice(start, end, zone))


def incident_severity(spark: SparkSession, source_dir: str, start="2025-01-01",
                      end="2025-12-31", zone: int = 0, weather: str | None = None) -> DataFrame:
    """Incidents and mean response per incident type and severity."""
    (emergency,) = _feeds(spark, source_dir, "emergency_feed")
    emergency = _by_weather(spark, source_dir, emergency, weather)
    return dashboard.incident_severity(emergency, _slice(start, end, zone))


def weather_slice_traffic(spark: SparkSession, source_dir: str,
                          condition: str = "Rain") -> DataFrame:
    """Traffic rows of zone-days that reported one weather condition."""
    traffic, weather = _feeds(spark, source_dir, "traffic_feed", "weather_feed")
    return dashboard.weather_slice_traffic(traffic, weather, condition)


# Enrichment ---------------------------------------------------------------------

def classify_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Congestion level and peak flag derived for every traffic record."""
    (traffic,) = _feeds(spark, source_dir, "traffic_feed")
    return enrich.classify_traffic(traffic)


def fuel_waste(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected fuel wasted in congestion for every traffic record."""
    (traffic,) = _feeds(spark, source_dir, "traffic_feed")
    return enrich.fuel_waste(traffic)


def incident_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accident and emergency probabilities for every traffic record."""
    (traffic,) = _feeds(spark, source_dir, "traffic_feed")
    return enrich.incident_risk(traffic)


def classify_air(spark: SparkSession, source_dir: str) -> DataFrame:
    """AQI category derived for every air reading."""
    (air,) = _feeds(spark, source_dir, "air_quality_feed")
    return enrich.classify_air(air)


def classify_sensors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Battery-based status derived for every sensor reading."""
    (iot,) = _feeds(spark, source_dir, "sensor_readings")
    return enrich.classify_sensors(iot)


def dispatch_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receiving hospital and dispatched services for every incident."""
    emergency, hospitals = _feeds(spark, source_dir, "emergency_feed", "hospital_map")
    return enrich.dispatch_services(emergency, hospitals)


def expected_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected vehicles and residual for every traffic record."""
    traffic, city = _feeds(spark, source_dir, "traffic_feed", "city_master")
    return enrich.expected_traffic(traffic, city)


def expected_aqi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected AQI and residual per zone-day."""
    air, weather, baselines = _feeds(spark, source_dir, "air_quality_feed", "weather_feed",
                                     "aqi_baselines")
    return enrich.expected_aqi(air, weather, baselines)


def expected_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected electricity consumption and residual per zone-day."""
    power, weather, city = _feeds(spark, source_dir, "electricity_feed", "weather_feed",
                                  "city_master")
    return enrich.expected_power(power, weather, city)


def expected_water(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected water consumption and residual per zone-day."""
    water, weather, city = _feeds(spark, source_dir, "water_feed", "weather_feed",
                                  "city_master")
    return enrich.expected_water(water, weather, city)


# Measures and panels --------------------------------------------------------------

_MEASURE_FEEDS = ("traffic_feed", "air_quality_feed", "electricity_feed", "water_feed",
                  "emergency_feed", "weather_feed")


def measures_by_zone_month(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Business measure set per zone and month."""
    city = read_feed(spark, source_dir, "city_master")
    facts = {name: read_feed(spark, source_dir, name) for name in _MEASURE_FEEDS}
    return measures.measures_by_zone_month(city, facts, year=year)


def measures_by_daypart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic and emergency measures per part of the day."""
    traffic, emergency = _feeds(spark, source_dir, "traffic_feed", "emergency_feed")
    return measures.measures_by_daypart(traffic, emergency, dimensions.time_dimension(spark))


def sensor_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, online and critical sensors per zone."""
    iot, city = _feeds(spark, source_dir, "sensor_readings", "city_master")
    return measures.sensor_measures(iot, city)


def vehicle_growth(spark: SparkSession, source_dir: str, start="2025-01-01", end="2025-12-31",
                   zone: int = 0) -> DataFrame:
    """Week-over-week vehicle growth per zone and day of the selection."""
    traffic, city = _feeds(spark, source_dir, "traffic_feed", "city_master")
    return measures.vehicle_growth(traffic, city, s=_slice(start, end, zone))


def aqi_change(spark: SparkSession, source_dir: str, year: int = 2025, zone: int = 0,
               first_month: int = 1, last_month: int = 12) -> DataFrame:
    """Month-over-month change of mean AQI per zone."""
    air, city = _feeds(spark, source_dir, "air_quality_feed", "city_master")
    return measures.aqi_change(air, city, year=year, zone=zone,
                               months=(first_month, last_month))


def zone_day_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per zone and day with every fact's daily figure."""
    return panels.zone_day_panel(*_feeds(
        spark, source_dir, "city_master", "traffic_feed", "weather_feed", "air_quality_feed",
        "water_feed", "electricity_feed", "emergency_feed", "sensor_readings"))


def congestion_by_daypart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic records and mean volume per part of the day and congestion."""
    (traffic,) = _feeds(spark, source_dir, "traffic_feed")
    return panels.congestion_by_daypart(traffic)


def hospital_dispatch_load(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Monthly incidents and dispatches per receiving hospital."""
    emergency, hospitals = _feeds(spark, source_dir, "emergency_feed", "hospital_map")
    return panels.hospital_dispatch_load(emergency, hospitals, year=year)


def weather_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand, air quality and accidents per reported weather label."""
    return panels.weather_impact(*_feeds(spark, source_dir, "weather_feed", "traffic_feed",
                                         "air_quality_feed", "electricity_feed", "water_feed"))


def approx_sensor_count(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting sensors per day, zone and sensor type."""
    iot, city = _feeds(spark, source_dir, "sensor_readings", "city_master")
    return panels.approx_sensor_count(iot, city, rsd=rsd)


# Constraint checks ------------------------------------------------------------------

_SOURCE_FEEDS = ("city_master", "weather_feed", "air_quality_feed", "traffic_feed",
                 "water_feed", "electricity_feed", "emergency_feed", "sensor_readings")


def _source_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, source_dir, name) for name in _SOURCE_FEEDS}


def feed_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of every required column of every source feed."""
    return constraints.feed_violations(_source_feeds(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and conflicting primary keys per source feed."""
    return constraints.duplicate_keys(_source_feeds(spark, source_dir))


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows referring to unknown zones, days or clock slots."""
    feeds = _source_feeds(spark, source_dir)
    return constraints.orphan_rows(feeds, feeds["city_master"])


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each warehouse table as built from the feeds."""
    return constraints.row_counts(spark, _source_feeds(spark, source_dir),
                                  dimensions.date_dimension(spark),
                                  dimensions.time_dimension(spark), WAREHOUSE_SOURCES)


# Forecasting ------------------------------------------------------------------------

_TRAINING_FEEDS = ("traffic_feed", "weather_feed", "air_quality_feed", "electricity_feed",
                   "water_feed")


def _training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasting.training_frame(*_feeds(spark, source_dir, *_TRAINING_FEEDS))


def training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-day modelling table with calendar features."""
    return _training_frame(spark, source_dir)


def encode_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer codes of the weather labels the models see."""
    return forecasting.encode_weather(_training_frame(spark, source_dir))


def future_frame(spark: SparkSession, source_dir: str, start="2026-01-01",
                 days: int = 30) -> DataFrame:
    """Feature rows for every zone over the forecast period."""
    city, weather = _feeds(spark, source_dir, "city_master", "weather_feed")
    codes = forecasting.encode_weather(_training_frame(spark, source_dir))
    return forecasting.future_frame(city, weather, codes, start=as_date(start), days=days)


def fit_linear_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients of daily electricity and water demand."""
    frame = _training_frame(spark, source_dir).persist(StorageLevel.MEMORY_AND_DISK)
    codes = forecasting.encode_weather(frame)
    def fit(metric):
        rows = forecasting.model_rows(frame, codes, forecasting.METRIC_TARGETS[metric])
        return forecasting.linear_terms(spark, metric, forecasting.fit_linear(rows))

    with ThreadPoolExecutor(max_workers=2) as pool:
        terms = list(pool.map(fit, forecasting.LINEAR_METRICS))
    frame.unpersist()
    return terms[0].unionByName(terms[1])


def _fit_forest_job(spark: SparkSession, source_dir: str, metric: str) -> DataFrame:
    frame = _training_frame(spark, source_dir).persist(StorageLevel.MEMORY_AND_DISK)
    codes = forecasting.encode_weather(frame)
    rows = forecasting.model_rows(frame, codes, forecasting.METRIC_TARGETS[metric])
    model = forecasting.fit_forest(rows)
    frame.unpersist()
    return forecasting.forest_importances(spark, metric, model)


def fit_traffic_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest of daily zone traffic volume: feature importances."""
    return _fit_forest_job(spark, source_dir, "Traffic_Volume")


def fit_aqi_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest of daily zone AQI: feature importances."""
    return _fit_forest_job(spark, source_dir, "AQI")


def train_and_forecast(spark: SparkSession, source_dir: str, output_root: str | None = None,
                       start="2026-01-01", days: int = 30, csv: bool = False) -> DataFrame:
    """Fit the four metric models, forecast the period for every zone and
    publish the tall table (forecasts plus actuals) as a new version under
    ``output_root`` (default: the shared folder's ``urbanpulse/forecasts``),
    with a header CSV copy when ``csv`` is set. Returns the published table."""
    root = output_root or os.path.join(shared_dir(spark), "urbanpulse", "forecasts")
    city, weather = _feeds(spark, source_dir, "city_master", "weather_feed")
    frame = _training_frame(spark, source_dir).persist(StorageLevel.MEMORY_AND_DISK)
    codes = forecasting.encode_weather(frame).persist(StorageLevel.MEMORY_AND_DISK)
    models = forecasting.fit_models(spark, frame, codes)
    future = forecasting.future_frame(city, weather, codes, start=as_date(start), days=days)
    tall = forecasting.forecast_table(spark, frame, codes, future, models)
    version = publish(spark, root, {"forecasts": tall}, csv_copies=("forecasts",) if csv else ())
    frame.unpersist()
    codes.unpersist()
    return spark.read.parquet(os.path.join(version, "forecasts"))


def forecast_series(spark: SparkSession, source_dir: str, metric: str = "Traffic_Volume",
                    zone: int = 0) -> DataFrame:
    """Chart series of one forecast metric per date and scenario."""
    tall = train_and_forecast(spark, source_dir)
    return forecasting.forecast_series(tall, metric=metric, zone=zone)


def forecast_backtest(spark: SparkSession, source_dir: str, first_train="2025-01-01",
                      first_test="2025-12-01", last_test="2025-12-31") -> DataFrame:
    """Error of the four metric models on days they have not seen, against
    always predicting the mean."""
    frame = _training_frame(spark, source_dir).persist(StorageLevel.MEMORY_AND_DISK)
    found = forecasting.backtest(spark, frame, as_date(first_train), as_date(first_test),
                                 as_date(last_test))
    frame.unpersist()
    return found


def forecast_scenario(spark: SparkSession, source_dir: str, scenario: DataFrame,
                      output_root: str | None = None, share: float = 0.9) -> DataFrame:
    """Forecast the four metrics under a supplied weather (date, zone_id,
    temperature, humidity, rainfall_mm, weather), with ranges meant to hold in
    ``share`` of all cases, and publish them as a new version under
    ``output_root``. Every fifth day of a month is kept from the models to
    measure their errors."""
    root = output_root or os.path.join(shared_dir(spark), "urbanpulse", "scenario_forecasts")
    frame = _training_frame(spark, source_dir).persist(StorageLevel.MEMORY_AND_DISK)
    found = forecasting.forecast_with_ranges(frame, scenario, F.dayofmonth("date") % 5 == 0, share)
    version = publish(spark, root, {"forecasts": found})
    frame.unpersist()
    return spark.read.parquet(os.path.join(version, "forecasts"))


# Sensor anomalies ------------------------------------------------------------------

def fill_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading and battery level filled forward per sensor in time order."""
    iot, city = _feeds(spark, source_dir, "sensor_readings", "city_master")
    return telemetry.fill_telemetry(iot, city).select(
        "sensor_id", "timestamp", "sensor_type", "reading", "battery_level", "reading_filled",
        "battery_filled")


def score_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Isolation-forest score and flag for every reading of a known zone."""
    shared_dir(spark)
    return anomalies.score_anomalies(spark, *_feeds(spark, source_dir, "sensor_readings", "city_master"))


def anomaly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings and flagged readings per sensor type."""
    return anomalies.anomaly_counts(score_anomalies(spark, source_dir))


def anomaly_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged readings with the zone name, newest first."""
    shared_dir(spark)
    iot, city = _feeds(spark, source_dir, "sensor_readings", "city_master")
    return anomalies.anomaly_log(anomalies.flagged_readings(spark, iot, city), city)


def detect_anomalies(spark: SparkSession, source_dir: str, output_root: str | None = None,
                     csv: bool = False) -> DataFrame:
    """Score every reading, publish the anomaly log as a new version under
    ``output_root`` (default: the shared folder's ``urbanpulse/anomalies``),
    with a header CSV copy when ``csv`` is set, and return the published
    log."""
    root = output_root or os.path.join(shared_dir(spark), "urbanpulse", "anomalies")
    version = publish(spark, root, {"anomaly_log": anomaly_log(spark, source_dir)},
                      csv_copies=("anomaly_log",) if csv else ())
    return spark.read.parquet(os.path.join(version, "anomaly_log")).orderBy(
        F.col("timestamp").desc(), "sensor_id")


def anomaly_feed(spark: SparkSession, source_dir: str, sensor_type: str | None = None,
                 k: int = 25) -> DataFrame:
    """The newest anomalies for the dashboard feed, optionally of one type."""
    return anomalies.anomaly_feed(anomaly_log(spark, source_dir), sensor_type, k)


# Streaming ----------------------------------------------------------------------------

def _stream_root(spark: SparkSession, job: str, output_root: str | None) -> str:
    return output_root or new_run_dir(spark, job)


def stream_sensor_ingest(spark: SparkSession, source_dir: str,
                         output_root: str | None = None) -> DataFrame:
    """Stream the telemetry feed into the de-duplicated telemetry fact table
    (quarantining invalid rows) and return the table once all available
    input is in. Passing the same ``output_root`` again resumes the ingest."""
    root = _stream_root(spark, "stream_sensor_ingest", output_root)
    (city,) = _feeds(spark, source_dir, "city_master")
    stream = stream_sources.read_feed_stream(spark, source_dir, "sensor_readings")
    ingest.start_ingest(spark, stream, city, ingest.SENSOR_INGEST, root).awaitTermination()
    return ingest.read_fact(spark, root, ingest.SENSOR_INGEST)


def stream_traffic_ingest(spark: SparkSession, source_dir: str,
                          output_root: str | None = None) -> DataFrame:
    """Stream the traffic feed into the validated, de-duplicated traffic fact
    table and return it once all available input is in."""
    root = _stream_root(spark, "stream_traffic_ingest", output_root)
    (city,) = _feeds(spark, source_dir, "city_master")
    stream = stream_sources.read_feed_stream(spark, source_dir, "traffic_feed")
    ingest.start_ingest(spark, stream, city, ingest.TRAFFIC_INGEST, root).awaitTermination()
    return ingest.read_fact(spark, root, ingest.TRAFFIC_INGEST)


def stream_emergency_ingest(spark: SparkSession, source_dir: str,
                            output_root: str | None = None) -> DataFrame:
    """Stream the emergency feed into the validated, de-duplicated incident
    fact table and return it once all available input is in."""
    root = _stream_root(spark, "stream_emergency_ingest", output_root)
    (city,) = _feeds(spark, source_dir, "city_master")
    stream = stream_sources.read_feed_stream(spark, source_dir, "emergency_feed")
    ingest.start_ingest(spark, stream, city, ingest.EMERGENCY_INGEST, root).awaitTermination()
    return ingest.read_fact(spark, root, ingest.EMERGENCY_INGEST)


def stream_iot_dashboard(spark: SparkSession, source_dir: str,
                         output_root: str | None = None) -> DataFrame:
    """Maintain the daily sensor dashboard from the streamed telemetry and
    return its current state."""
    root = _stream_root(spark, "stream_iot_dashboard", output_root)
    (city,) = _feeds(spark, source_dir, "city_master")
    stream = stream_sources.read_feed_stream(spark, source_dir, "sensor_readings")
    stream_dashboard.start_dashboard(spark, stream, city, root).awaitTermination()
    return stream_dashboard.current_dashboard(spark, root, city)


def stream_anomaly_scoring(spark: SparkSession, source_dir: str,
                           output_root: str | None = None) -> DataFrame:
    """Fit the per-type forests on the telemetry history, then score the
    streamed telemetry and append flagged readings to the live anomaly log;
    returns the log."""
    root = _stream_root(spark, "stream_anomaly_scoring", output_root)
    iot, city = _feeds(spark, source_dir, "sensor_readings", "city_master")
    features = telemetry.fill_telemetry(iot, city, keep=lambda gaps: stored(gaps, "telemetry_gaps"))
    model = anomalies.fit_sensor_forests(features)
    offsets = scoring.fit_offsets(spark, features, model)
    stream = stream_sources.read_feed_stream(spark, source_dir, "sensor_readings")
    scoring.start_live_scoring(spark, stream, city, model, offsets, root).awaitTermination()
    return scoring.read_log(spark, root)


def stream_incident_board(spark: SparkSession, source_dir: str,
                          output_root: str | None = None) -> DataFrame:
    """Keep a board of incidents and the services sent to them current from the
    two streamed feeds and return it once all available input is in."""
    root = _stream_root(spark, "stream_incident_board", output_root)
    news, sent = (stream_sources.read_feed_stream(spark, source_dir, name)
                  for name in ("emergency_feed", "dispatch_log"))
    incidents.start_board(spark, news, sent, root).awaitTermination()
    return incidents.read_board(spark, root)


# Warehouse load ----------------------------------------------------------------------

def load_warehouse(spark: SparkSession, source_dir: str,
                   warehouse_root: str | None = None) -> DataFrame:
    """Validate every feed and, when all constraints hold, publish the ten
    warehouse tables as one new version under ``warehouse_root`` (default:
    the shared folder's ``urbanpulse/warehouse``). Returns the per-table
    report."""
    root = warehouse_root or os.path.join(shared_dir(spark), "urbanpulse", "warehouse")
    return warehouse.load_warehouse(spark, _source_feeds(spark, source_dir), root)


def repair_warehouse(spark: SparkSession, source_dir: str,
                     warehouse_root: str | None = None) -> DataFrame:
    """Publish all valid rows of the feeds, the last received of each key, and
    set the others aside with their reasons. Returns the per-table counts."""
    root = warehouse_root or os.path.join(shared_dir(spark), "urbanpulse", "warehouse")
    return repair.repair_warehouse(spark, _source_feeds(spark, source_dir), root)


# Sensor health ----------------------------------------------------------------------

def sensor_outages(spark: SparkSession, source_dir: str, min_hours: float = 6.0) -> DataFrame:
    """Reporting gaps longer than ``min_hours`` per sensor."""
    iot, city = _feeds(spark, source_dir, "sensor_readings", "city_master")
    return sensor_health.sensor_outages(iot, city, min_hours=min_hours)


def battery_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days until each sensor's battery turns critical."""
    return batteries.battery_plan(*_feeds(spark, source_dir, "sensor_readings"))


def sensor_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance of each sensor's daily mean from the zone's official value."""
    return calibration.sensor_calibration(*_feeds(
        spark, source_dir, "sensor_readings", "weather_feed", "air_quality_feed", "city_master"))


def zone_risk_profile(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Monthly incident, accident, congestion and air risk per zone."""
    city, traffic, air, emergency = _feeds(spark, source_dir, "city_master", "traffic_feed",
                                           "air_quality_feed", "emergency_feed")
    return panels.zone_risk_profile(city, traffic, air, emergency, year=year)


def intersection_hotspots(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Per zone, the intersections with the most traffic accidents."""
    traffic, emergency, city = _feeds(spark, source_dir, "traffic_feed", "emergency_feed",
                                      "city_master")
    return analyses.intersection_hotspots(traffic, emergency, city, k=k)


# Response times and late data --------------------------------------------------------

def response_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of incidents answered within their severity's target time."""
    emergency, city = _feeds(spark, source_dir, "emergency_feed", "city_master")
    return response_times.response_targets(emergency, city)


def response_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dispatch delay and travel time per zone and service."""
    return response_times.response_breakdown(*_feeds(spark, source_dir, "dispatch_log",
                                                     "emergency_feed"))


def incident_traffic_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much slower traffic is at an intersection around an incident."""
    return incident_impact.incident_traffic_impact(*_feeds(spark, source_dir, "emergency_feed",
                                                           "traffic_feed"))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per feed and day that arrived after rows of later days."""
    return arrivals.late_arrivals(*_feeds(spark, source_dir, "arrival_log"))


# Network planning --------------------------------------------------------------------

def congestion_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of consecutive congested slots per intersection."""
    return congestion.congestion_episodes(*_feeds(spark, source_dir, "traffic_feed"))


def weather_accident_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accident risk of each weather against sunshine, within zone and slot."""
    return weather_risk.weather_accident_ratio(*_feeds(spark, source_dir, "traffic_feed"))


def backup_hospitals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone the nearest hospital of another zone."""
    shared_dir(spark)
    return nearest.backup_hospitals(*_feeds(spark, source_dir, "city_master", "hospital_map"))


def sensor_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sensors whose level jumped or drifted away from those of their type."""
    return shifts.sensor_shifts(*_feeds(spark, source_dir, "sensor_readings"))


def active_sensors(spark: SparkSession, source_dir: str, days: int = 7,
                   output_root: str | None = None) -> DataFrame:
    """Distinct sensors per zone in the week up to each day. Publishes the daily
    sketches under ``output_root``, from which other ranges can be counted
    without the readings (``plans.active_sensors.sensors_between``)."""
    root = output_root or os.path.join(shared_dir(spark), "urbanpulse", "sensor_sketches")
    sketches = sensor_counts.daily_sketches(*_feeds(spark, source_dir, "sensor_readings", "city_master"))
    version = publish(spark, root, {"sketches": sketches})
    return sensor_counts.active_sensors(spark.read.parquet(os.path.join(version, "sketches")), days)
