"""Sensors held against the official values of their zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Official daily value that each sensor type is compared with.
WEATHER_TYPES = {"Temperature": "temperature", "Humidity": "humidity"}
AIR_TYPE, AIR_COLUMN = "AQI", "aqi"


def official_values(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Mean reported value per zone, date and comparable sensor type."""
    keys = ["zone_id", "date"]
    reported = weather.select(*keys, *[F.col(column).alias(kind) for kind, column
                                       in WEATHER_TYPES.items()]).unpivot(
        keys, list(WEATHER_TYPES), "sensor_type", "value")
    aqi = air.select(*keys, F.lit(AIR_TYPE).alias("sensor_type"),
                     F.col(AIR_COLUMN).cast("double").alias("value"))
    return reported.unionByName(aqi).where("value is not null").groupBy(*keys, "sensor_type").agg(
        F.avg("value").alias("official"))


def sensor_calibration(iot: DataFrame, weather: DataFrame, air: DataFrame,
                       city: DataFrame) -> DataFrame:
    """Per sensor, how far its daily mean is from the zone's official value:
    the mean difference, and the mean and largest absolute difference. Repeated
    readings count once; each day weighs the same."""
    readings = (iot.where(F.col("sensor_type").isin([*WEATHER_TYPES, AIR_TYPE])
                          & F.col("reading").isNotNull())
                .select("sensor_id", "timestamp", "zone_id", "sensor_type", "reading")
                .dropDuplicates(["sensor_id", "timestamp"])
                .join(city.select("zone_id"), "zone_id", "left_semi"))
    sensor = ["sensor_id", "zone_id", "sensor_type"]
    daily = readings.groupBy(*sensor, F.to_date("timestamp").alias("date")).agg(
        F.avg("reading").alias("measured"))
    gap = F.col("measured") - F.col("official")
    return daily.join(official_values(weather, air), ["zone_id", "date", "sensor_type"]) \
        .groupBy(*sensor).agg(
            F.count(F.lit(1)).alias("days"), F.avg(gap).alias("bias"),
            F.avg(F.abs(gap)).alias("mean_gap"), F.max(F.abs(gap)).alias("worst_gap"))
