"""How late feed rows arrive, to size the correction window of daily reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.slicing import CALENDAR_END, CALENDAR_START


def late_arrivals(arrivals: DataFrame, start: dt.date = CALENDAR_START,
                  end: dt.date = CALENDAR_END) -> DataFrame:
    """Per feed and day from ``start`` to ``end``: all rows, those that arrived
    after a row of a later day, and the most days any of these was behind.

    The first arrival of each day is enough to tell, so the window runs over
    one row per feed and day and not over the arrivals themselves.
    """
    rows = arrivals.where((F.col("recorded_at") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("recorded_at") < F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz"))).select(
        "feed", F.to_date("recorded_at").alias("date"), "arrived_at")
    later = Window.partitionBy("feed").orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    days = rows.groupBy("feed", "date").agg(F.min("arrived_at").alias("first")).select(
        "feed", "date", F.min("first").over(later).alias("first_later"))
    late = F.col("arrived_at") > F.col("first_later")
    behind = F.date_diff(F.to_date("arrived_at"), "date")
    return rows.join(days, ["feed", "date"]).groupBy("feed", "date").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(late).alias("late_rows"),
        F.max(F.when(late, behind)).alias("correction_days"))
