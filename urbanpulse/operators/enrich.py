"""Row-level enrichment with the city's fixed business rules.

Each function adds derived columns to an existing fact (no rows are made up
or sampled): congestion and peak flags, fuel waste, incident risk, AQI and
sensor status labels, dispatch assignment, and the expected demand of
traffic, air quality, electricity and water with the residual against what
was observed. Lookups (city master, hospitals, AQI baselines) are small
dimensions joined by zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions.rules import (
    BAD_WEATHER, FIRE_INCIDENTS, NO_POLICE_INCIDENT, aqi_category, battery_status,
    congestion_level, is_peak_hour, slot_hour, yes_no)


def classify_traffic(traffic: DataFrame) -> DataFrame:
    """Congestion level from speed and peak-hour flag from the slot's hour."""
    hour = slot_hour(F.col("time"))
    return traffic.select(
        "traffic_id", "average_speed", hour.alias("hour"),
        congestion_level(F.col("average_speed")).alias("congestion_level"),
        yes_no(F.coalesce(is_peak_hour(hour), F.lit(False))).alias("peak_hour"),
    )


# Litres of fuel each vehicle wastes per km/h below free-flow speed.
FREE_FLOW_KMPH = 35.0
FUEL_PER_VEHICLE_KMPH = 0.0015


def fuel_waste(traffic: DataFrame) -> DataFrame:
    """Expected fuel wasted: vehicles x max(0, 35 - speed) x 0.0015 litres,
    rounded half-to-even to 2 places."""
    deficit = F.greatest(F.lit(0.0), F.lit(FREE_FLOW_KMPH) - F.col("average_speed"))
    expected = F.bround(F.col("vehicle_count") * deficit * FUEL_PER_VEHICLE_KMPH, 2)
    return traffic.select(
        "traffic_id", "vehicle_count", "average_speed", "fuel_wasted_liters",
        F.when(F.col("vehicle_count").isNotNull() & F.col("average_speed").isNotNull(),
               expected).alias("expected_fuel_liters"),
    )


# Incident probabilities per traffic record: base values and additions.
ACCIDENT_BASE = 0.003
ACCIDENT_BY_CONGESTION = {"High": 0.01, "Severe": 0.02}
ACCIDENT_BAD_WEATHER = 0.01
EMERGENCY_BASE = 0.0015
EMERGENCY_BY_CONGESTION = {"Moderate": 0.002, "High": 0.006, "Severe": 0.01}
EMERGENCY_BAD_WEATHER = 0.004
EMERGENCY_WITH_ACCIDENT = 0.1


def _lookup(col, table: dict[str, float]):
    expr = None
    for label, value in table.items():
        expr = F.when(col == label, value) if expr is None else expr.when(col == label, value)
    return expr.otherwise(0.0)


def incident_risk(traffic: DataFrame) -> DataFrame:
    """Accident and emergency probabilities from the recorded congestion
    level, bad weather (Rain, Storm, Fog) and accidents."""
    bad = F.coalesce(F.col("weather").isin(BAD_WEATHER), F.lit(False))
    congestion = F.col("congestion_level")
    accident = (F.lit(ACCIDENT_BASE) + _lookup(congestion, ACCIDENT_BY_CONGESTION)
                + F.when(bad, ACCIDENT_BAD_WEATHER).otherwise(0.0))
    emergency = (F.lit(EMERGENCY_BASE) + _lookup(congestion, EMERGENCY_BY_CONGESTION)
                 + F.when(bad, EMERGENCY_BAD_WEATHER).otherwise(0.0)
                 + F.when(F.col("accidents") == 1, EMERGENCY_WITH_ACCIDENT).otherwise(0.0))
    return traffic.select("traffic_id", accident.alias("accident_probability"),
                          emergency.alias("emergency_probability"))


def classify_air(air: DataFrame) -> DataFrame:
    """AQI category derived from the AQI value, beside the stored one."""
    return air.select("date", "zone_id", "aqi", "aqi_category",
                      aqi_category(F.col("aqi")).alias("derived_category"))


def classify_sensors(iot: DataFrame) -> DataFrame:
    """Sensor status derived from the battery level, beside the stored one."""
    return iot.select("sensor_id", "timestamp", "battery_level", "status",
                      battery_status(F.col("battery_level")).alias("derived_status"))


def dispatch_services(emergency: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Receiving hospital by zone and the services each incident needs:
    an ambulance always, police unless it is a medical emergency, the fire
    service for fires, gas leaks, collapses and electrical faults."""
    kind = F.col("incident_type")
    return emergency.select("emergency_id", "zone_id", "incident_type").join(
        hospitals.select("zone_id", "hospital"), "zone_id", "left"
    ).select(
        "emergency_id", "zone_id", "incident_type", "hospital",
        F.lit("Yes").alias("ambulance"),
        F.when(kind == NO_POLICE_INCIDENT, "No").otherwise("Yes").alias("police"),
        yes_no(F.coalesce(kind.isin(FIRE_INCIDENTS), F.lit(False))).alias("fire_service"),
    )


# Expected traffic: residents per vehicle per slot, peak and weather factors,
# and the floor of vehicles any slot carries.
RESIDENTS_PER_VEHICLE = 900.0
PEAK_FACTOR = 2.2
TRAFFIC_WEATHER_FACTOR = {"Rain": 1.1, "Storm": 1.2}
MIN_VEHICLES = 40


def expected_traffic(traffic: DataFrame, city: DataFrame) -> DataFrame:
    """Expected vehicles per record from zone population, peak hour and weather."""
    hour = slot_hour(F.col("time"))
    base = F.col("population") / RESIDENTS_PER_VEHICLE
    base = base * F.when(F.coalesce(is_peak_hour(hour), F.lit(False)), PEAK_FACTOR).otherwise(1.0)
    weather = F.col("weather")
    base = base * F.when(weather == "Rain", TRAFFIC_WEATHER_FACTOR["Rain"]) \
        .when(weather == "Storm", TRAFFIC_WEATHER_FACTOR["Storm"]).otherwise(1.0)
    # Casting a double to bigint truncates toward zero.
    expected = F.greatest(F.lit(MIN_VEHICLES).cast("bigint"), base.cast("bigint"))
    return traffic.join(city.select("zone_id", "population"), "zone_id").select(
        "traffic_id", "zone_id", "vehicle_count", expected.alias("expected_vehicles"),
    ).withColumn("residual", F.col("vehicle_count") - F.col("expected_vehicles"))


# Expected AQI: sensitivity to temperature above 25 C, wind, rain and the
# day's weather label.
AQI_TEMPERATURE_PIVOT = 25.0
AQI_PER_DEGREE = 1.2
AQI_PER_KMPH_WIND = -0.8
AQI_PER_MM_RAIN = -0.9
AQI_WEATHER_SHIFT = {"Sunny": 8.0, "Cloudy": 3.0, "Rain": -20.0, "Storm": -30.0, "Fog": 18.0}
AQI_MIN, AQI_MAX = 20, 500


def expected_aqi(air: DataFrame, weather: DataFrame, baselines: DataFrame) -> DataFrame:
    """Expected AQI from the zone baseline and the same zone-day's weather,
    rounded half-to-even and clamped to 20-500."""
    shift = _lookup(F.col("weather"), AQI_WEATHER_SHIFT)
    raw = (F.col("baseline_aqi")
           + AQI_PER_DEGREE * (F.col("temperature") - AQI_TEMPERATURE_PIVOT)
           + AQI_PER_KMPH_WIND * F.col("windspeed_kmph")
           + AQI_PER_MM_RAIN * F.col("rainfall_mm")
           + shift)
    clamped = F.least(F.greatest(F.bround(raw, 0), F.lit(float(AQI_MIN))), F.lit(float(AQI_MAX)))
    expected = F.when(raw.isNotNull(), clamped).cast("int")
    pairs = air.select("date", "zone_id", "aqi").join(
        weather.select("date", "zone_id", "temperature", "windspeed_kmph", "rainfall_mm",
                       "weather"), ["date", "zone_id"]
    ).join(baselines.select("zone_id", "baseline_aqi"), "zone_id")
    return pairs.select("date", "zone_id", "aqi", expected.alias("expected_aqi")) \
        .withColumn("residual", F.col("aqi") - F.col("expected_aqi"))


# Expected electricity: kWh per resident per day, heat and cold factors, and
# weather factors.
KWH_PER_RESIDENT = 0.02
POWER_HEAT = [(35.0, 1.4), (30.0, 1.2)]
POWER_COLD_BELOW, POWER_COLD_FACTOR = 15.0, 1.15
POWER_WEATHER_FACTOR = {"Storm": 1.08, "Rain": 1.03}


def expected_power(power: DataFrame, weather: DataFrame, city: DataFrame) -> DataFrame:
    """Expected daily consumption from population, temperature and weather."""
    temp = F.col("temperature")
    temp_factor = F.when(temp > POWER_HEAT[0][0], POWER_HEAT[0][1]) \
        .when(temp > POWER_HEAT[1][0], POWER_HEAT[1][1]) \
        .when(temp < POWER_COLD_BELOW, POWER_COLD_FACTOR).otherwise(1.0)
    w = F.col("weather")
    weather_factor = F.when(w == "Storm", POWER_WEATHER_FACTOR["Storm"]) \
        .when(w == "Rain", POWER_WEATHER_FACTOR["Rain"]).otherwise(1.0)
    expected = F.when(temp.isNotNull(),
                      F.col("population") * KWH_PER_RESIDENT * temp_factor * weather_factor)
    pairs = power.select("date", "zone_id", "consumption_kwh").join(
        weather.select("date", "zone_id", "temperature", "weather"), ["date", "zone_id"]
    ).join(city.select("zone_id", "population"), "zone_id")
    return pairs.select("date", "zone_id", "consumption_kwh", expected.alias("expected_kwh")) \
        .withColumn("residual", F.col("consumption_kwh") - F.col("expected_kwh"))


# Expected water: litres per resident per day, heat factors and a rain
# discount above 20 mm.
LITRES_PER_RESIDENT = 135.0
WATER_HEAT = [(35.0, 1.1), (30.0, 1.05)]
WATER_RAIN_ABOVE_MM, WATER_RAIN_FACTOR = 20.0, 0.96


def expected_water(water: DataFrame, weather: DataFrame, city: DataFrame) -> DataFrame:
    """Expected daily consumption from population, temperature and rainfall,
    rounded half-to-even to whole litres."""
    temp, rain = F.col("temperature"), F.col("rainfall_mm")
    base = F.col("population") * LITRES_PER_RESIDENT
    base = base * F.when(temp > WATER_HEAT[0][0], WATER_HEAT[0][1]) \
        .when(temp > WATER_HEAT[1][0], WATER_HEAT[1][1]).otherwise(1.0)
    base = base * F.when(rain > WATER_RAIN_ABOVE_MM, WATER_RAIN_FACTOR).otherwise(1.0)
    expected = F.when(temp.isNotNull() & rain.isNotNull(), F.bround(base, 0))
    pairs = water.select("date", "zone_id", "water_consumed_liters").join(
        weather.select("date", "zone_id", "temperature", "rainfall_mm"), ["date", "zone_id"]
    ).join(city.select("zone_id", "population"), "zone_id")
    return pairs.select("date", "zone_id", "water_consumed_liters",
                        expected.alias("expected_liters")) \
        .withColumn("residual", F.col("water_consumed_liters") - F.col("expected_liters"))
