"""Sensors whose readings moved away from those of their kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The cumulative sum of a steady sensor exceeds this in 1 % of all cases.
STEADY_LIMIT = 1.63


def sensor_shifts(iot: DataFrame, limit: float = STEADY_LIMIT) -> DataFrame:
    """Per sensor, the day on which its level most likely changed, by how much,
    and whether the change stands out (``shifted``).

    A sensor's gap is its daily mean minus the median daily mean of all sensors
    of its type, which removes seasons and weather. The change point is where
    the cumulative sum of the gaps' distances from their mean is largest (the
    first such day on ties). Sensors whose gaps are all equal are left out.
    Readings are dealt out by sensor and day, which settles both copies and daily
    means, and only one row a sensor-day is moved after that. So a chatty meter
    costs no more than others in the windows, and its days are spread over tasks.
    """
    sensor = ["sensor_id", "sensor_type"]
    dated = iot.select(*sensor, "timestamp", "reading", F.to_date("timestamp").alias("date")).where("date is not null")
    daily = (dated.repartition("sensor_id", "date").dropDuplicates(["sensor_id", "date", "timestamp"])
             .where("reading is not null and sensor_type is not null")
             .groupBy(*sensor, "date").agg(F.avg("reading").alias("level")))
    usual = F.median("level").over(Window.partitionBy("sensor_type", "date"))
    gaps = daily.select(*sensor, "date", (F.col("level") - usual).alias("gap"))
    whole, ordered = Window.partitionBy(*sensor), Window.partitionBy(*sensor).orderBy("date")
    total, n = F.sum("gap").over(whole), F.count(F.lit(1)).over(whole)
    k, before = F.row_number().over(ordered), F.sum("gap").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = gaps.select(
        *sensor, k.alias("k"), n.alias("n"), F.lead("date").over(ordered).alias("changed_on"),
        ((total - before) / (n - k) - before / k).alias("shift"), (before - k * total / n).alias("moved"),
        F.stddev_pop("gap").over(whole).alias("spread"),
        (F.max("gap").over(whole) > F.min("gap").over(whole)).alias("varies"))
    # Rounded, so that sums that differ by their last bits are still ties.
    best = steps.where("varies and k < n").groupBy(*sensor).agg(F.max_by(
        F.struct("changed_on", "shift", "moved", "spread", "n"),
        F.struct(F.round(F.abs("moved"), 9), -F.col("k"))).alias("s"))
    strength = F.abs("s.moved") / (F.col("s.spread") * F.sqrt("s.n"))
    return best.select(*sensor, "s.changed_on", "s.shift", strength.alias("strength"),
                       (strength > limit).alias("shifted"))
