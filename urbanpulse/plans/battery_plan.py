"""When each sensor's battery has to be replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.session import spread

CRITICAL_LEVEL = 25.0
# A battery's daily level rises by this much only when it is changed.
CHANGE_RISE = 20.0
# Batteries that lose less than this a day have no foreseeable end.
LEAST_LOSS = 0.001


def battery_plan(iot: DataFrame) -> DataFrame:
    """Per sensor, the days until its battery turns critical.

    The level of a day is the mean over its distinct readings. A straight line
    is fitted through the levels since the last battery change; ``days_left``
    runs from the last day with a level until that line reaches the critical
    level, is 0 when it already has, and null when the line does not fall or
    rests on one day only. Sensors that never report a level are left out.
    """
    sensor, ordered = Window.partitionBy("sensor_id"), Window.partitionBy("sensor_id").orderBy("date")
    # In order of time repeats lie side by side. Hardly any reading repeats, so a
    # hash table of them would hold all that a task scans.
    before = F.lag("timestamp").over(Window.partitionBy("sensor_id", "date").orderBy("timestamp"))
    rows = iot.count()
    levels = (iot.where("sensor_id is not null and timestamp is not null and battery_level is not null")
              .select("sensor_id", F.to_date("timestamp").alias("date"), "timestamp", "battery_level"))
    daily = (spread(levels, rows, "sensor_id", "date").withColumn("_before", before).where("_before is null or _before <> timestamp")
             .groupBy("sensor_id", "date").agg(F.avg("battery_level").alias("level")))
    daily = spread(daily, rows, "sensor_id")
    # Rounded, so that a rise of exactly the limit does not hang on its last bits.
    rise = F.round(F.col("level") - F.lag("level").over(ordered), 9)
    days = (daily.withColumn("_change", F.when(rise >= CHANGE_RISE, F.col("date")))
            .select("sensor_id", "date", "level", F.max("_change").over(sensor).alias("changed_on"),
                    F.max("date").over(sensor).alias("last_date"))
            .where("changed_on is null or date >= changed_on"))
    # Days count back from the last one, so the intercept is the line's level on it.
    day = F.datediff("date", "last_date").cast("double")
    lines = days.groupBy("sensor_id", "changed_on", "last_date").agg(
        F.max_by("level", "date").alias("last_level"),
        (-F.regr_slope("level", day)).alias("daily_loss"), F.regr_intercept("level", day).alias("_now"))
    left = F.greatest((F.col("_now") - CRITICAL_LEVEL) / F.col("daily_loss"), F.lit(0.0))
    return lines.select("sensor_id", "changed_on", "last_date", "last_level", "daily_loss",
                        F.when(F.col("daily_loss") >= LEAST_LOSS, left).alias("days_left"))
