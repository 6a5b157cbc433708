"""Accident risk by weather on equal terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = ["Sunny", "Cloudy", "Rain", "Storm", "Fog"]
NORMAL_95 = 1.96


def _over(top: Column, bottom: Column) -> Column:
    return F.when(bottom != 0, top / bottom)


def weather_accident_ratio(traffic: DataFrame, reference: str = "Sunny") -> DataFrame:
    """Per weather label, how many times likelier a record has an accident than
    in ``reference`` weather: the Mantel-Haenszel risk ratio over strata of equal
    zone and clock slot, with its 95 % interval.

    Busy slots see both more accidents and their own weather; comparing only
    within a stratum keeps that out of the ratio. Records are folded to one row
    for each stratum and label before anything is joined.
    """
    label = F.initcap(F.trim("weather"))
    groups = (traffic.where(F.col("zone_id").isNotNull() & F.col("accidents").isNotNull() & label.isin(LABELS))
              .select("traffic_id", "zone_id", "time", label.alias("weather"), "accidents")
              .dropDuplicates(["traffic_id"])
              .groupBy("zone_id", "time", "weather")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("accidents") > 0).alias("a")))
    base = groups.where(F.col("weather") == reference).select(
        "zone_id", F.col("time").alias("slot"), F.col("n").alias("m"), F.col("a").alias("b"))
    joined = groups.where(F.col("weather") != reference).alias("g").join(
        base.alias("s"), F.expr("g.zone_id = s.zone_id and g.time <=> s.slot"), "left").na.fill(0, ["m", "b"])
    n, m, a, b = (F.col(c).cast("double") for c in "nmab")
    total = n + m
    sums = joined.groupBy("weather").agg(
        F.sum("n").alias("records"), F.sum("a").alias("hits"), F.sum(a * m / total).alias("p"),
        F.sum(b * n / total).alias("q"),
        F.sum((n * m * (a + b) - a * b * total) / (total * total)).alias("v"))
    ratio, product = _over(F.col("p"), F.col("q")), F.col("p") * F.col("q")
    spread = F.exp(NORMAL_95 * F.sqrt(_over(F.col("v"), product)))
    return sums.select("weather", "records", "hits", ratio.alias("risk_ratio"),
                       (ratio / spread).alias("low"), (ratio * spread).alias("high"))
