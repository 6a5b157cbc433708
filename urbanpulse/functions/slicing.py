"""Dashboard filter context: an inclusive date range and an optional zone."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2025, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
ALL_ZONES = 0


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_year(year: int, date_col: str = "date") -> Column:
    """Dates of one year, as a range that Parquet scans can skip by."""
    return F.col(date_col).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


@dataclass(frozen=True)
class Slice:
    """Selection applied to a dated fact: ``start <= date <= end`` and, unless
    ``zone`` is 0, ``zone_id = zone``.

    Dates are compared as typed literals so the predicate reaches the Parquet
    scan as a pushed filter (row groups outside the range are skipped).
    """

    start: dt.date = CALENDAR_START
    end: dt.date = CALENDAR_END
    zone: int = ALL_ZONES

    @classmethod
    def of(cls, start=CALENDAR_START, end=CALENDAR_END, zone: int = ALL_ZONES) -> "Slice":
        return cls(as_date(start), as_date(end), int(zone))

    def apply(self, fact: DataFrame, date_col: str = "date") -> DataFrame:
        selected = fact.where(F.col(date_col).between(F.lit(self.start), F.lit(self.end)))
        if self.zone != ALL_ZONES:
            selected = selected.where(F.col("zone_id") == F.lit(self.zone))
        return selected


def weather_slice(fact: DataFrame, weather: DataFrame, condition: str) -> DataFrame:
    """Keep fact rows whose (date, zone_id) reports weather ``condition``.

    A left-semi join: several matching weather rows never multiply a fact row.
    """
    days = weather.where(F.col("weather") == F.lit(condition)).select("date", "zone_id")
    return fact.join(days, ["date", "zone_id"], "left_semi")
