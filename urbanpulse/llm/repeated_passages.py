"""Removal of passages that occur more than once anywhere in the corpus.

A byte goes when it lies in a string of ``min_bytes`` bytes that also starts at
another place. The method is prefix doubling: strings of a short length are
ranked, and pairs of a known rank and the bytes next to it give the rank at the
next length, until a string is unique or has reached the threshold.

Ranking every byte position would shuffle many times the corpus. All equal
strings of the threshold's length have their smallest hashed gram at the same
place, so only these anchors are ranked first, each for a run of neighbouring
start positions:

1. Anchors are ranked by their gram. A run whose whole surroundings occur
   again is repeated as a whole; a run whose gram is unique is finished.
2. What is left is cut into blocks of ``BLOCK`` start positions. A block is
   ranked by the bytes that all its strings share, and carries the few bytes
   on either side.
3. Each round extends the shared bytes by those on one side or the other,
   halves the blocks and ranks them by (rank before, bytes added). At blocks of
   one start position the length is the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.disk import frees_shuffles
from urbanpulse.llm.textbytes import SpanHasher, content, mix, per_text, slices
from urbanpulse.session import new_run_dir

MIN_BYTES = 400
BLOCK = 16
_PLACE = np.uint64(0xFFFFFFFF)
_RUNS = "doc_id bigint, version bigint, first int, last int, anchor int, gram bigint, around bigint"


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every window of ``size`` values."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - size + 1], ahead[size - 1:len(values)])


def _anchor_runs(text: pa.Array, min_bytes: int) -> tuple[np.ndarray, ...]:
    """For each run of start positions with a common anchor: its text, first
    and last start and anchor (within the text), the hash of the gram at the
    anchor, and of all bytes that the run's strings cover."""
    gram = max(min_bytes // 8, 1)
    data, at = content(text)
    empty = np.zeros(0, np.int64)
    if len(data) < min_bytes:
        return (empty,) * 6
    hasher = SpanHasher(data)
    grams = hasher.grams(gram)
    marked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_window_minimum(marked, min_bytes - gram + 1) & _PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(text)), np.diff(at))[:len(anchor)]
    inside = np.arange(len(anchor)) + min_bytes <= at[owner + 1]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[inside[first]], last[inside[first]]
    place, own = anchor[first], owner[first]
    around = mix(hasher(first, last + min_bytes) ^ (place - first).astype(np.uint64))
    start = at[own]
    return (own, first - start, last - start, place - start,
            grams[place].view(np.int64), around.view(np.int64))


def _runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own, first, last, anchor, gram, around = _anchor_runs(batch.column(2), min_bytes)
            rows = pa.array(own)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(rows), "version": batch.column(1).take(rows), "first": first.astype(np.int32),
                "last": last.astype(np.int32), "anchor": anchor.astype(np.int32),
                "gram": gram, "around": around})

    return texts.mapInArrow(find, _RUNS)


def _blocks(texts: DataFrame, runs: DataFrame, min_bytes: int) -> DataFrame:
    """The blocks of ``runs``: start of the block's first string, how many it
    lacks before that one, how many it has, the rank of the bytes that they
    share, and the bytes before and after those."""
    joined = _with_list(texts, runs, F.struct("first", "last", "anchor"), "inner")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = content(batch.column(2))
            hasher, runs = SpanHasher(data), batch.column(3)
            base = np.repeat(at[:-1], np.diff(np.asarray(runs.offsets)))
            runs = runs.flatten()
            first, last, anchor = (np.asarray(runs.field(k)).astype(np.int64) + base
                                   for k in range(3))
            # Blocks are counted by the distance from the anchor, so that equal
            # strings fall into blocks of the same distances.
            low, high = (anchor - last) // BLOCK, (anchor - first) // BLOCK
            run = np.repeat(np.arange(len(first)), high - low + 1)
            block = np.arange(len(run)) - np.repeat(
                np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[run]
            near, far = anchor[run] - block * BLOCK, anchor[run] - block * BLOCK - BLOCK + 1
            start, end = np.maximum(far, first[run]), np.minimum(near, last[run])
            rank = mix(hasher(near, far + min_bytes) ^ block.astype(np.uint64))
            raw = data.tobytes()
            doc = np.searchsorted(at, start, side="right") - 1
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(doc)),
                "version": batch.column(1).take(pa.array(doc)),
                "start": (start - at[doc]).astype(np.int32),
                "skipped": (start - far).astype(np.int32), "size": (end - start + 1).astype(np.int32),
                "rank": rank.view(np.int64),
                "before": pa.array([raw[a:b] for a, b in zip(start.tolist(), near.tolist())], pa.binary()),
                "after": pa.array([raw[a:b] for a, b in zip((far + min_bytes).tolist(),
                                                            (end + min_bytes).tolist())], pa.binary())})

    return joined.mapInArrow(cut, "doc_id bigint, version bigint, start int, skipped int, size int, "
                                  "rank bigint, before binary, after binary")


def _halves(blocks: DataFrame, width: int) -> DataFrame:
    """Split blocks of ``width`` start positions in two. The first half shares
    further bytes before, the second half further bytes after the shared ones."""
    half = width // 2
    lower = F.least(F.greatest(half - F.col("skipped"), F.lit(0)), F.col("size"))
    ahead = F.expr(f"substring(before, length(before) - {half - 1}, {half})")
    first = blocks.withColumn("kept", lower).filter("kept > 0").select(
        "doc_id", "version", "start", "skipped", F.col("kept").alias("size"),
        F.xxhash64("rank", F.lit(0), ahead).alias("rank"),
        F.expr(f"substring(before, 1, length(before) - {half})").alias("before"),
        F.expr("substring(after, 1, skipped + kept - 1)").alias("after"))
    second = blocks.withColumn("cut", lower).filter("size > cut").select(
        "doc_id", "version", F.expr("start + cut").cast("int").alias("start"),
        F.greatest(F.col("skipped") - half, F.lit(0)).cast("int").alias("skipped"),
        F.expr("size - cut").cast("int").alias("size"),
        F.xxhash64("rank", F.lit(1), F.expr(f"substring(after, 1, {half})")).alias("rank"),
        F.expr("substring(before, cut + 1)").alias("before"),
        F.expr(f"substring(after, {half + 1})").alias("after"))
    return first.union(second)


def _resolve(blocks: DataFrame) -> DataFrame:
    """The start positions (doc_id, version, first, last) whose strings occur in
    another place that ``blocks`` holds."""
    width, found = BLOCK, []
    around = F.xxhash64("skipped", "size", "before", "after")
    while True:
        blocks = blocks.withColumn("around", around).checkpoint()
        ranks = blocks.groupBy("rank").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("low"),
                                           F.max("around").alias("high")).filter("n > 1")
        known = blocks.join(ranks, "rank")
        found.append(known.filter("low = high").select(
            "doc_id", "version", F.col("start").alias("first"),
            (F.col("start") + F.col("size") - 1).alias("last")))
        if width == 1:
            return reduce(DataFrame.union, found)
        blocks = _halves(known.filter("low != high").drop("n", "low", "high", "around"), width)
        width //= 2


def _with_list(texts: DataFrame, rows: DataFrame, item: Column, how: str) -> DataFrame:
    """``texts`` with the items of each document's rows in one list, which the
    document's length bounds."""
    lists = rows.groupBy(F.col("doc_id").alias("of"), F.col("version").alias("as")).agg(
        F.collect_list(item).alias("items"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("as"))
    return texts.join(lists, same, how).select("doc_id", "version", "text", "items")


def repeated_positions(texts: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Runs of start positions (doc_id, version, first, last) in ``texts``
    (doc_id, version, text) whose strings of ``min_bytes`` bytes also start
    elsewhere."""
    spark, folder = texts.sparkSession, new_run_dir(texts.sparkSession, "repeated_passages")
    _runs(texts, min_bytes).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    whole = runs.groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("doc_id", "version", "first", "last", "anchor")).alias("one"))
    whole.write.parquet(f"{folder}/classes")
    whole = spark.read.parquet(f"{folder}/classes")
    again = runs.join(whole.filter("n > 1").select("gram", "around"), ["gram", "around"], "left_semi")
    mixed = whole.groupBy("gram").count().filter("count > 1").select("gram")
    partly = whole.join(mixed, "gram", "left_semi").select("one.*")
    return again.select("doc_id", "version", "first", "last").union(
        _resolve(_blocks(texts, partly, min_bytes)))


@frees_shuffles
def remove_repeated_passages(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_bytes, n_removed,
    n_spans (runs of removed bytes) and kept, the remaining UTF-8 bytes. A cut
    may fall inside a character.

    Every place of a repeated passage is removed, the first one included, and
    passages never cross documents. A null text counts as empty; one shorter
    than ``min_bytes`` stays whole. Rows that repeat a text lose all of it if it
    is long enough. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("version"),
                             text.alias("text"))
    found = _with_list(texts, repeated_positions(texts, min_bytes), F.struct("first", "last"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = content(batch.column(2))
            spans = batch.column(3)
            count = np.asarray(pc.fill_null(pc.list_value_length(spans), 0))
            base, spans = np.repeat(at[:-1], count), spans.flatten()
            first = np.asarray(spans.field(0)).astype(np.int64) + base
            end = np.asarray(spans.field(1)).astype(np.int64) + base + min_bytes
            change = np.bincount(first, minlength=len(data) + 1) \
                - np.bincount(end, minlength=len(data) + 1)
            gone = np.cumsum(change)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = at[:-1][at[:-1] < len(data)]
            opens[edges] = gone[edges]
            removed = per_text(gone, at)
            kept_at = np.append(0, np.cumsum(np.diff(at) - removed)).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(batch), [
                None, pa.py_buffer(kept_at), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(at)), pa.array(removed),
                 pa.array(per_text(opens, at)), kept],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                 "kept binary")
