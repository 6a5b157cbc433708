"""Attach zone names from the city master.

The city master is a dimension (one row per zone). Joins to it are left to
Catalyst: it broadcasts the dimension while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
beyond that, and adaptive execution re-plans on the sizes actually seen.
Facts are aggregated before they meet the dimension wherever the grain
allows, so the join input stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_names(city: DataFrame) -> DataFrame:
    return city.select("zone_id", "zone")


def with_zone(df: DataFrame, city: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``zone`` after ``zone_id``; with ``how="inner"`` rows of unknown
    or null zones drop."""
    joined = df.join(zone_names(city), "zone_id", how)
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == "zone_id":
            cols.append(F.col("zone"))
    return joined.select(*cols)


def known_zones(df: DataFrame, city: DataFrame) -> DataFrame:
    """Rows whose zone_id is in the city master (a left-semi join)."""
    return df.join(city.select("zone_id"), "zone_id", "left_semi")
