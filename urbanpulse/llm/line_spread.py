"""Removal of lines that many sites repeat (menus, notices, licence lines).

How many distinct sites carry a line is estimated for every line with a
HyperLogLog sketch, which merges across partitions and stays small for a line
that stands in a third of all documents. Only lines whose estimate lies within
the sketch's error of the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 8
SKETCH_BITS = 10
# Three standard errors (1.04 / sqrt(2 ** bits)) of the sketch's estimate.
ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _key(line: Column) -> Column:
    """A 64-bit key of the line without the white space around it."""
    return F.xxhash64(F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))


def _keys(text: Column) -> Column:
    """Keys of the text's lines that hold more than white space."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.transform(lines, _key)


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The keys of ``lines`` (line, site) that stand on ``min_sites`` distinct
    sites or more."""
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"))
              .select("line", F.hll_sketch_estimate("sites").alias("sites"))
              .filter(F.col("sites") >= min_sites * (1 - ERROR)))
    sure = spread.filter(F.col("sites") > min_sites * (1 + ERROR)).select("line")
    near = spread.filter(F.col("sites") <= min_sites * (1 + ERROR)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
             .filter(F.col("count") >= min_sites).select("line"))
    return sure.union(exact)


def remove_widespread_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """For each row of ``documents`` (doc_id, text, source as the site):
    doc_id, n_lines, n_removed and the text without its widespread lines.

    Lines are compared without the white space around them; lines of white
    space alone always stay. A null source counts as one site of its own. A
    null text stays null and has no lines; a text whose every line goes
    becomes empty. Rows that repeat a doc_id are the same document and lose
    the lines of any of them. Other columns are not read.
    """
    rows = documents.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("site"))
    lines = (rows.select("doc_id", "site", F.explode(F.array_distinct(_keys(F.col("text"))))
                         .alias("line")).checkpoint())
    spread = widespread_lines(lines.select("line", "site"), min_sites)
    found = (lines.join(spread, "line", "left_semi").groupBy("doc_id")
             .agg(F.collect_set("line").alias("spread")))
    all_lines = F.split("text", "\n", -1)
    stays = F.filter(all_lines, lambda x: ~(x.rlike(r"[^\x20\x09-\x0D]")
                                            & F.array_contains("spread", _key(x))))
    cut = F.when(F.col("spread").isNull(), all_lines).otherwise(stays)
    found = found.withColumnRenamed("doc_id", "found_id")
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", "text", cut.alias("cut"))
            .select("doc_id", F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0))
                    .cast("bigint").alias("n_lines"),
                    (F.coalesce(F.size(F.split("text", "\n", -1)) - F.size("cut"), F.lit(0)))
                    .cast("bigint").alias("n_removed"),
                    F.array_join("cut", "\n").alias("text")))
