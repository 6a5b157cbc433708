"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Each id of ``links`` (a, b) with component, the smallest id that it is
    connected to.

    Alternates two steps until the links no longer change: every id links its
    larger neighbours to the smallest of its neighbours, then its smaller ones.
    Both keep the components and leave each a star around its smallest id, in a
    number of rounds that grows with the logarithm of the component size. A
    hub's neighbours are reduced to their minimum before they move.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"),
                                          F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = (both.filter("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        moved = large.join(least, "u")
        edges = (moved.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .union(least.select("u", F.col("least").alias("v")))
                 .filter("u != v").distinct().checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        roots.select("v", F.col("v").alias("component")))
