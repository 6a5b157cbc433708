"""Exact duplicates, found with counting quotient filters.

A 64-bit fingerprint of each normalised text is split into a quotient (its
leading bits, which choose a block) and a remainder. Every partition writes a
counting quotient filter: per block, the sorted remainders and how often each
occurs. Filters of different partitions merge without loss, because merging
two sorted lists of remainders and adding the counts gives the filter of the
united input. Only documents whose fingerprint counts more than one go on to
the second step, which groups them by their bytes, so a fingerprint collision
never joins different texts.

A text that a third of all documents share counts as one entry of each
partition's filter and one partial row of each task's grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTIENT_BITS = 12
_REMAINDER_BITS = np.uint64(64 - QUOTIENT_BITS)
_SEGMENT = "block int, remainders binary, counts binary"


def normalised(text: Column) -> Column:
    """Null counts as empty; each run of ASCII white space becomes a space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _segments(fingerprints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A filter as rows, one for each block that has entries."""
    block = (fingerprints >> _REMAINDER_BITS).astype(np.int32)
    remainder = fingerprints & ((np.uint64(1) << _REMAINDER_BITS) - np.uint64(1))
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    ends = np.append(starts[1:], len(block))
    return pa.RecordBatch.from_arrays([
        pa.array(block[starts], pa.int32()),
        pa.array([remainder[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        pa.array([counts[a:b].astype(np.int64).tobytes() for a, b in zip(starts, ends)],
                 pa.binary()),
    ], ["block", "remainders", "counts"])


def _merge(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    starts = np.flatnonzero(np.diff(fingerprints, prepend=~fingerprints[:1]))
    return fingerprints[starts], np.add.reduceat(counts, starts)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = [np.asarray(b.column(0)).view(np.uint64) for b in batches if len(b)]
    if seen:
        values = np.concatenate(seen)
        yield _segments(*_merge(values, np.ones(len(values), np.int64)))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the filters of blocks that arrive in order; return fingerprints
    that count more than one. Holds one block and one batch at a time."""
    held = (np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def result(fingerprints, counts):
        many = counts > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(fingerprints[many].view(np.int64)), pa.array(counts[many])],
            ["fingerprint", "count"])

    for batch in batches:
        if not len(batch):
            continue
        remainders = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(1)]
        blocks = np.asarray(batch.column(0)).astype(np.uint64)
        values = np.concatenate(remainders) | (
            np.repeat(blocks, [len(x) for x in remainders]) << _REMAINDER_BITS)
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(2)])
        values, counts = _merge(np.concatenate([held[0], values]), np.concatenate([held[1], counts]))
        done = int(np.searchsorted(values, blocks[-1] << _REMAINDER_BITS))
        yield result(values[:done], counts[:done])
        held = values[done:], counts[done:]
    yield result(*held)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of a bigint column that occur more than once, with their
    counts."""
    blocks = fingerprints.mapInArrow(_build, _SEGMENT)
    return (blocks.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_repeated, "fingerprint bigint, count bigint"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, keep_id (the
    smallest doc_id with an equal text), group_size, kept, text_sha256.

    Texts are equal when they are identical after :func:`normalised`; a null
    text equals an empty one. Rows that repeat a doc_id together with its text
    are the same document: they are counted, and share one decision. Other
    columns are not read. An empty table gives an empty result.
    """
    texts = documents.select("doc_id", normalised(F.col("text")).alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    repeated = repeated_fingerprints(texts.select("fingerprint"))
    groups = (texts.join(repeated, "fingerprint", "left_semi")
              .groupBy("text").agg(F.min("doc_id").alias("keep_id"),
                                   F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
