"""Removal of word passages that an earlier document already holds.

A window is a run of ``min_words`` words. Equal windows are found level by
level: windows of a short length that occur once only are finished, those that
repeat are extended to twice that length, until the full length is reached or
no candidate survives.

Ranking the short windows of every position would shuffle many times the
corpus. Equal windows of the full length have the same smallest hashed window of
each shorter length, at the same place, so each level looks at these anchors
alone, and treats all neighbouring start positions with a common anchor as one
run:

1. A run whose words all occur in an earlier document goes as a whole. Its first
   holder stands for all others from then on.
2. A run whose anchor no other document has is finished.
3. Only runs that share their anchor with another document, but not all of their
   words, are candidates for the next level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.disk import frees_shuffles
from urbanpulse.llm.textbytes import SpanHasher, content, mix, slices, span_hashes, words
from urbanpulse.session import new_run_dir

MIN_WORDS = 50
SHORTEST = 12
_PLACE = np.uint64(0xFFFFFFFF)
_SECOND = np.uint64(0x2545F4914F6CDD1D)
_PIECE_WORDS = 1 << 20
# A passage of at least this share of all runs is hot; there are at most as many
# hot ones as its inverse.
_HOT_SHARE = 0.001
_KEY = ["gram", "around"]


def levels(min_words: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths, each at most twice the one before, up to ``min_words``."""
    found = [min_words]
    while found[0] > 2 * shortest:
        found.insert(0, -(-found[0] // 2))
    return found


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every window of ``size`` values."""
    n, width = len(values) - size + 1, 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:n], values[size - width:][:n])


def _anchored(values: np.ndarray, allowed: np.ndarray, size: int, min_words: int) -> tuple[np.ndarray, ...]:
    """Runs of ``allowed`` start positions with a common anchor: first and last
    start, the hash of the ``size`` words at the anchor and one of all words
    that the run's windows cover. ``values`` are word hashes."""
    hasher, other = SpanHasher(values), SpanHasher(mix(values ^ _SECOND))
    grams = hasher.grams(size)
    marked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_window_minimum(marked, min_words - size + 1) & _PLACE).astype(np.int64)
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (allowed[1:] != allowed[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[allowed[first]], last[allowed[first]]
    place = anchor[first]
    around = mix(other(first, last + min_words) ^ (place - first).astype(np.uint64))
    return first, last, grams[place], around


def _finder(size: int, min_words: int) -> Callable:
    """Finds the runs of each text (doc_id, version, text and, after the first
    level, the candidates as ranges of start positions)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = content(batch.column(2))
            starts, ends, at = words(data, at)
            hashes = span_hashes(data, starts, ends)
            # A window may start where its text has enough words left.
            change = np.zeros(len(hashes) + 1, np.int32)
            if batch.num_columns == 3:
                long = np.diff(at) >= min_words
                np.add.at(change, at[:-1][long], 1)
                np.add.at(change, at[1:][long] - min_words + 1, -1)
            else:
                ranges = batch.column(3)
                base = np.repeat(at[:-1], np.diff(np.asarray(ranges.offsets)))
                ranges = ranges.flatten()
                np.add.at(change, np.asarray(ranges.field(0)) + base, 1)
                np.add.at(change, np.asarray(ranges.field(1)) + base + 1, -1)
            allowed = np.cumsum(change[:-1]) > 0
            for low in range(0, len(hashes) - min_words + 1, _PIECE_WORDS):
                high = min(low + _PIECE_WORDS, len(hashes) - min_words + 1)
                first, last, gram, around = _anchored(
                    hashes[low:high + min_words - 1], allowed[low:high], size, min_words)
                text = np.searchsorted(at, first + low, side="right") - 1
                rows, base = pa.array(text), at[text] - low
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32)),
                     pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))],
                    ["doc_id", "version", "first", "last", *_KEY])

    return find


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """``texts`` with each document's ranges in one list, which the document's
    length bounds."""
    lists = ranges.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return texts.join(lists, ["doc_id", "version"], how).select("doc_id", "version", "text", "ranges")


def _with_class(runs: DataFrame, classes: DataFrame) -> DataFrame:
    """Join runs to their class. Hot classes, of which there are few by
    definition, come to the runs, so that no task gets all runs of one."""
    least = _HOT_SHARE * runs.count()
    hot = F.broadcast(classes.filter(F.col("n") > least))
    return runs.join(hot, _KEY).unionByName(
        runs.join(hot, _KEY, "left_anti").join(classes.filter(F.col("n") <= least), _KEY))


def earlier_windows(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Ranges of start positions (doc_id, version, first, last), counted in
    words, of the windows in ``texts`` (doc_id, version, text) that also start in
    a document with a smaller doc_id."""
    spark, folder = texts.sparkSession, new_run_dir(texts.sparkSession, "words_kept_once")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, version bigint, first int, last int, gram bigint, around bigint"
    known, candidates = texts.filter("doc_id is not null"), None
    found = []
    for size in levels(min_words):
        source = known if candidates is None else _with_ranges(known, candidates, "inner")
        runs = stored(source.mapInArrow(_finder(size, min_words), schema), f"runs_{size}")
        classes = stored(runs.groupBy(*_KEY).agg(
            F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("holder"),
            F.max("doc_id").alias("latest")), f"classes_{size}")
        anchors = classes.groupBy("gram").agg((F.min("holder") < F.max("holder")).alias("open")).filter("open")
        classes = classes.join(anchors, "gram", "left").filter("open or holder < latest")
        judged = stored(_with_class(runs, classes).filter("open or doc_id > holder").select(
            "doc_id", "version", "first", "last", (F.col("doc_id") > F.col("holder")).alias("gone")),
            f"judged_{size}")
        found.append(judged.filter("gone").drop("gone"))
        candidates = judged.filter("not gone").drop("gone")
        if candidates.isEmpty():
            break
    return reduce(DataFrame.union, found)


def _without(text: pa.Array, ranges: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words and removed words of each text, and the words left, joined by one
    space."""
    data, at = content(text)
    starts, ends, first = words(data, at)
    count = np.asarray(pc.fill_null(pc.list_value_length(ranges), 0))
    base, ranges = np.repeat(first[:-1], count), ranges.flatten()
    change = np.zeros(len(starts) + 1, np.int32)
    np.add.at(change, np.asarray(ranges.field(0)) + base, 1)
    np.add.at(change, np.asarray(ranges.field(1)) + base + min_words, -1)
    left = np.cumsum(change[:-1]) == 0
    kept = np.append(0, np.cumsum(left))[first]
    starts, ends = starts[left], ends[left]
    # The byte before a word is white space unless the word opens its text.
    leading = np.zeros(len(starts), bool)
    leading[kept[:-1][np.diff(kept) > 0]] = True
    spaces = starts[~leading] - 1
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    inside[spaces] = True
    data = data.copy()
    data[spaces] = 0x20
    size = np.append(0, np.cumsum(ends - starts + ~leading))[kept]
    out = pa.Array.from_buffers(pa.large_string(), len(text),
                                [None, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(data[inside])])
    return np.diff(first), np.diff(first) - np.diff(kept), out.cast(pa.string())


@frees_shuffles
def keep_words_once(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_words, n_removed
    and kept, the words left, joined by one space.

    A word goes when it lies in a run of ``min_words`` words that also starts in
    a document with a smaller doc_id; the first holder keeps it. Runs are judged
    on the given texts. Words are separated by ASCII white space. Null texts have
    no words; shorter ones than ``min_words`` stay whole, and so do rows without a
    doc_id, which remove nothing elsewhere either. Rows that share a doc_id do
    not remove each other's words. A long text is hashed in pieces. Other columns
    are not read. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    found = _with_ranges(texts, earlier_windows(texts, min_words), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, removed, kept = _without(batch.column(2), batch.column(3), min_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words), pa.array(removed), kept],
                ["doc_id", "n_words", "n_removed", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")
