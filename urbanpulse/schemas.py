"""Explicit schemas of the raw feeds and of the warehouse tables.

Feeds are always read with these schemas (never inferred) and bound to the
file's columns by name, so a re-ordered or widened feed still loads.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "city_master": _struct(
        ("zone_id", _L), ("zone", _S), ("latitude", _D), ("longitude", _D),
        ("population", _L), ("area_sq_km", _D), ("hospitals", _I),
        ("police_stations", _I), ("fire_stations", _I), ("traffic_signals", _I),
        ("water_tanks", _I), ("electric_substations", _I),
    ),
    "hospital_map": _struct(("zone_id", _L), ("hospital", _S)),
    "aqi_baselines": _struct(("zone_id", _L), ("baseline_aqi", _D)),
    "weather_feed": _struct(
        ("date", _DATE), ("zone_id", _L), ("temperature", _D), ("humidity", _D),
        ("rainfall_mm", _D), ("windspeed_kmph", _D), ("pressure_hpa", _D),
        ("visibility_km", _D), ("uv_index", _I), ("weather", _S),
    ),
    "air_quality_feed": _struct(
        ("date", _DATE), ("zone_id", _L), ("aqi", _I), ("aqi_category", _S),
        ("pm2_5", _D), ("pm10", _D), ("co", _D), ("no2", _D), ("so2", _D), ("o3", _D),
    ),
    "water_feed": _struct(
        ("date", _DATE), ("zone_id", _L), ("water_produced_liters", _D),
        ("water_consumed_liters", _D), ("leakage_liters", _D), ("tank_level_pct", _D),
        ("reservoir_level_pct", _D), ("water_quality_index", _I), ("pipe_burst", _S),
    ),
    "electricity_feed": _struct(
        ("date", _DATE), ("zone_id", _L), ("consumption_kwh", _D), ("peak_load_kwh", _D),
        ("solar_generation_kwh", _D), ("battery_level_pct", _D), ("power_outage", _S),
        ("voltage", _D), ("frequency_hz", _D),
    ),
    "traffic_feed": _struct(
        ("traffic_id", _L), ("date", _DATE), ("time", _S), ("zone_id", _L),
        ("intersection_id", _S), ("vehicle_count", _I), ("average_speed", _D),
        ("congestion_level", _S), ("accidents", _I), ("signal_status", _S),
        ("travel_time_min", _D), ("fuel_wasted_liters", _D), ("peak_hour", _S),
        ("weather", _S),
    ),
    "emergency_feed": _struct(
        ("emergency_id", _L), ("date", _DATE), ("time", _S), ("zone_id", _L),
        ("intersection_id", _S), ("incident_type", _S), ("severity", _S),
        ("response_time_min", _D), ("hospital", _S), ("ambulance", _S),
        ("police", _S), ("fire_service", _S),
    ),
    "sensor_readings": _struct(
        ("sensor_id", _S), ("timestamp", _TS), ("zone_id", _L), ("sensor_type", _S),
        ("reading", _D), ("status", _S), ("battery_level", _D), ("unit", _S),
    ),
    "dispatch_log": _struct(
        ("dispatch_id", _L), ("emergency_id", _L), ("service", _S), ("called_at", _TS),
        ("dispatched_at", _TS), ("arrived_at", _TS),
    ),
    "arrival_log": _struct(
        ("arrival_id", _L), ("feed", _S), ("recorded_at", _TS), ("arrived_at", _TS),
    ),
}

# Warehouse name of every feed column that changes on load; the rest keep
# their feed names. Unit suffixes are dropped, as the warehouse stores units
# in its data dictionary rather than in column names.
WAREHOUSE_RENAMES: dict[str, dict[str, str]] = {
    "weather_feed": {"rainfall_mm": "rainfall", "windspeed_kmph": "windspeed",
                     "pressure_hpa": "pressure", "visibility_km": "visibility"},
    "traffic_feed": {"travel_time_min": "travel_time", "fuel_wasted_liters": "fuel_wasted"},
    "water_feed": {"water_produced_liters": "water_produced",
                   "water_consumed_liters": "water_consumed", "leakage_liters": "leakage",
                   "tank_level_pct": "tank_level", "reservoir_level_pct": "reservoir_level"},
    "electricity_feed": {"consumption_kwh": "consumption", "peak_load_kwh": "peak_load",
                         "solar_generation_kwh": "solar_generation",
                         "battery_level_pct": "battery_level", "frequency_hz": "frequency"},
    "emergency_feed": {"response_time_min": "response_time"},
}

# Source feed of each warehouse table (the calendar and clock are built).
WAREHOUSE_SOURCES: dict[str, str | None] = {
    "dim_city": "city_master",
    "dim_date": None,
    "dim_time": None,
    "fact_weather": "weather_feed",
    "fact_air_quality": "air_quality_feed",
    "fact_traffic": "traffic_feed",
    "fact_water": "water_feed",
    "fact_electricity": "electricity_feed",
    "fact_emergency": "emergency_feed",
    "fact_iot": "sensor_readings",
}

# Columns a feed row must carry to be loadable (the warehouse's NOT NULL set).
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "city_master": [f.name for f in FEED_SCHEMAS["city_master"].fields],
    "weather_feed": ["date", "zone_id"],
    "air_quality_feed": ["date", "zone_id"],
    "water_feed": ["date", "zone_id"],
    "electricity_feed": ["date", "zone_id"],
    "traffic_feed": ["traffic_id", "date", "time", "zone_id", "intersection_id"],
    "emergency_feed": ["emergency_id", "date", "time", "zone_id", "intersection_id",
                       "incident_type", "severity"],
    "sensor_readings": ["sensor_id", "timestamp", "zone_id", "sensor_type"],
}

# Primary key of each feed.
PRIMARY_KEYS: dict[str, list[str]] = {
    "city_master": ["zone_id"],
    "weather_feed": ["date", "zone_id"],
    "air_quality_feed": ["date", "zone_id"],
    "water_feed": ["date", "zone_id"],
    "electricity_feed": ["date", "zone_id"],
    "traffic_feed": ["traffic_id"],
    "emergency_feed": ["emergency_id"],
    "sensor_readings": ["sensor_id", "timestamp"],
}

# Dimension references of each fact feed: zone -> dim_city, date -> dim_date,
# time -> dim_time. Telemetry links to zones only.
FOREIGN_KEYS: dict[str, list[str]] = {
    "weather_feed": ["zone", "date"],
    "air_quality_feed": ["zone", "date"],
    "water_feed": ["zone", "date"],
    "electricity_feed": ["zone", "date"],
    "traffic_feed": ["zone", "date", "time"],
    "emergency_feed": ["zone", "date", "time"],
    "sensor_readings": ["zone"],
}

ZONE_DAY_FEEDS = ["weather_feed", "air_quality_feed", "water_feed", "electricity_feed"]
FACT_FEEDS = ["weather_feed", "air_quality_feed", "traffic_feed", "water_feed",
              "electricity_feed", "emergency_feed", "sensor_readings"]
