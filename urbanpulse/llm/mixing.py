"""Mixing documents to target shares of several attributes.

Iterative proportional fitting ("raking") scales the token weight of each cell
(one combination of source, language and topic) until the totals of every
attribute match their targets together. Documents are then drawn until they hold a
given share of all tokens, each with the probability of its cell. A cell that lacks
the documents for its weight gives all it has, and the others make up for it, so a
rare value never costs more than its own tokens. A hash of a document's id decides,
so that a repeated or recovered task draws the same documents.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("source", "lang", "topic")
KEPT_TOKENS = 0.7
TEMPERATURES = {"source": 0.8, "lang": 0.8, "topic": 1.0}
_UNKNOWN = "unknown"


def topic(text: Column) -> Column:
    """A coarse topic for tables without one: what kind of content the text
    mostly is, from the share of its characters."""
    def share(kept: str) -> Column:
        rest = F.length(F.regexp_replace(text, f"[{kept}]+", ""))
        return 1 - rest / F.greatest(F.length(text), F.lit(1))

    return (F.when(F.coalesce(text, F.lit("")) == "", "empty")
            .when(text.contains(" | "), "table").when(share("A-Z") > 0.3, "notice")
            .when(share("0-9") > 0.1, "data").when(share("#*$%&<>") > 0.05, "markup")
            .otherwise("prose"))


def _total(rows: DataFrame, column: str) -> Column:
    """The sum of a column of ``rows``, as one number."""
    return F.lit(float(rows.agg(F.sum(column)).first()[0] or 1))


def tempered_targets(cells: DataFrame, attribute: str, temperature: float) -> DataFrame:
    """Target share of each value of ``attribute``: its share of all tokens to
    the power ``temperature``, scaled to sum to one. Below 1, large values give
    way to small ones."""
    totals = cells.groupBy(attribute).agg(F.sum("tokens").alias("total"))
    tempered = totals.select(attribute, F.pow(F.col("total") / _total(totals, "total"),
                                              F.lit(temperature)).alias("power"))
    return tempered.select(attribute, (F.col("power") / _total(tempered, "power")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], max_gain: float = math.inf,
         tolerance: float = 1e-3, max_rounds: int = 20) -> DataFrame:
    """``cells`` (the attributes, tokens) with the columns share, of all tokens,
    and weight: the shares scaled so that each attribute's totals match its
    ``targets`` (value, target) within ``tolerance``. With a ``max_gain``, no
    cell's weight exceeds that many times its share, and targets of rare values
    may be missed. Stops at ``max_rounds`` if the targets contradict each other
    or that bound."""
    share = F.col("tokens") / _total(cells, "tokens")
    fitted = cells.withColumn("share", share).withColumn("weight", F.col("share"))
    for attribute, target in targets.items():
        fitted = fitted.join(target.withColumnRenamed("target", f"{attribute}_target"), attribute)
    fitted = fitted.checkpoint()
    for _ in range(max_rounds):
        errors = []
        for attribute in targets:
            total = F.sum("weight").over(Window.partitionBy(attribute))
            ratio = F.col(f"{attribute}_target") / total
            fitted = fitted.withColumn(f"{attribute}_ratio", ratio).withColumn(
                "weight", F.col("weight") * F.col(f"{attribute}_ratio"))
            errors.append(F.abs(F.col(f"{attribute}_ratio") - 1))
        fitted = fitted.withColumn(
            "weight", F.least("weight", F.col("share") * max_gain)).checkpoint()
        worst = fitted.agg(F.max(reduce(F.greatest, errors) if len(errors) > 1 else errors[0]))
        if (worst.first()[0] or 0) <= tolerance:
            break
    return fitted.select(*cells.columns, "share", "weight")


def drawing_rates(fitted: DataFrame, kept_tokens: float, max_rounds: int = 50) -> DataFrame:
    """``fitted`` (from :func:`rake`) with the column rate: the part of each
    cell's documents to draw, so that all hold ``kept_tokens`` of the tokens and
    cells with enough documents keep the proportions of their weights."""
    gain, scale = F.col("weight") / F.col("share"), kept_tokens
    for _ in range(max_rounds):
        full = gain * scale >= 1
        given, open_weight = fitted.agg(F.sum(F.when(full, F.col("share"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or (following := (kept_tokens - (given or 0)) / open_weight) <= scale * (1 + 1e-9):
            break
        scale = following
    return fitted.withColumn("rate", F.least(gain * scale, F.lit(1.0)))


def mix_documents(documents: DataFrame, temperatures: dict[str, float] | None = None,
                  kept_tokens: float = KEPT_TOKENS, seed: int = 7) -> DataFrame:
    """Each row of ``documents`` (doc_id, text, source, lang and, if present,
    topic) as doc_id, tokens, source, lang, topic, probability and kept, with the
    target and the expected reached share of its source, language and topic.

    Targets are the tempered shares of each source, language and topic
    (``TEMPERATURES``). The drawn documents hold about ``kept_tokens`` of all
    tokens. A value that has too few tokens for its target is drawn whole and stays
    below it, which its reached share tells. Tokens are words without white space.
    Null attributes form a value of their own; documents without a word have no
    weight and are kept. Rows that repeat a doc_id share one draw. Long texts are
    split by Spark's own functions. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != ""))
    label = F.col("topic") if "topic" in documents.columns else topic(F.col("text"))
    rows = documents.select(
        "doc_id", tokens.cast("bigint").alias("tokens"),
        *[F.coalesce(column.cast("string"), F.lit(_UNKNOWN)).alias(name)
          for name, column in zip(ATTRIBUTES, (F.col("source"), F.col("lang"), label))])
    rows = rows.checkpoint()
    cells = (rows.filter("tokens > 0").groupBy(*ATTRIBUTES).agg(F.sum("tokens").alias("tokens"))
             .checkpoint())
    targets = {attribute: tempered_targets(cells, attribute, temperature).checkpoint()
               for attribute, temperature in (temperatures or TEMPERATURES).items()}
    rates = drawing_rates(rake(cells, targets), kept_tokens).withColumn(
        "drawn", F.col("rate") * F.col("share")).checkpoint()
    drawn_tokens = _total(rates, "drawn")
    for attribute, target in targets.items():
        reached = rates.groupBy(attribute).agg((F.sum("drawn") / drawn_tokens).alias(f"{attribute}_reached"))
        rates = rates.join(reached, attribute).join(target.withColumnRenamed("target", f"{attribute}_target"), attribute)
    found = [f"{attribute}_{kind}" for attribute in targets for kind in ("target", "reached")]
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    probability = F.coalesce("rate", F.lit(1.0))
    return rows.join(rates.select(*ATTRIBUTES, "rate", *found), list(ATTRIBUTES), "left").select(
        "doc_id", "tokens", *ATTRIBUTES, probability.alias("probability"),
        (drawn < probability).alias("kept"), *found)
