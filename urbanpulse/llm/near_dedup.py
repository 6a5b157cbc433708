"""Near duplicates by weighted MinHash over TF-IDF shingles.

Each distinct text is a weighted set of five-word shingles. Improved consistent
weighted sampling draws ``BANDS * ROWS`` elements so that two texts draw the
same element with the probability of their weighted Jaccard similarity; texts
that agree on all draws of a band share a bucket. In every bucket a leader is
first compared with all members, which ties together most of a large group at a
cost that grows with its size. Then every two members that are still in different
classes are compared, so each pair that shares a bucket is either compared or
known to belong together. Large buckets are cut into blocks for that, and any two
blocks meet in a task of their own. All similarities are those of the whole
texts, and verified links are joined to classes.

Shingles weigh by the share of all documents that hold them. The share is exact
for every shingle above ``RARE``; all others weigh the same, so the table of
weights stays small and a pair is as similar in a large corpus as in a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.components import connected_components
from urbanpulse.llm.disk import frees_shuffles
from urbanpulse.llm.textbytes import SpanHasher, content, mix, slices, words
from urbanpulse.session import new_run_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 4
RARE = 0.001
_BINS = 1 << 20
_DRAWS = 1 << 16
# Buckets of up to this many texts are compared pair by pair, larger ones in
# blocks of about so many texts and bytes.
_FEW = 16
_BLOCK_TEXTS, _BLOCK_BYTES = 512, 2 << 20
_COLUMNS = 2048
# Texts are taken apart in pieces that fit the processor's cache.
_CACHED_BYTES = 256 << 10


def shingles(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, how often each occurs, and the
    offsets of the texts in them. A text of fewer than five words is one
    shingle; one without a word has none."""
    data, at = content(text)
    starts, ends, first = words(data, at)
    hashes = SpanHasher(data)(starts, ends)
    n_words = np.diff(first)
    count = np.where(n_words, np.maximum(n_words - SHINGLE + 1, 1), 0)
    edges = np.append(0, np.cumsum(count))
    owner = np.repeat(np.arange(len(count)), count)
    place = np.arange(edges[-1]) - edges[:-1][owner] + first[:-1][owner]
    last = first[1:][owner]
    key = np.zeros(len(place), np.uint64)
    padded = np.append(hashes, np.zeros(SHINGLE, np.uint64))
    for k in range(SHINGLE):
        word = np.where(place + k < last, padded[place + k], np.uint64(0))
        key = (key ^ word) * np.uint64(0x9FB21C651E98DF25)
        key ^= key >> np.uint64(32)
    key = mix(key)
    order = np.lexsort((key, owner))
    key, owner = key[order], owner[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    times = np.diff(np.append(starts, len(key)))
    return key[starts], times, np.searchsorted(owner[starts], np.arange(len(count) + 1))


def _bin(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(_BINS - 1)).astype(np.int64)


class Weights:
    """The weight of each shingle: that of ``keys`` (sorted) is in ``values``,
    any other one weighs 2."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys = np.append(keys, np.uint64(0))
        self._values = np.append(values, 2).astype(np.float32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self._keys[:-1], keys)
        return np.where(self._keys[place] == keys, self._values[place], np.float32(2))


def inverse_frequencies(texts: DataFrame) -> Weights:
    """The weight of each shingle, from 1 (in every text) to 2 (in one text, or
    in a share of up to ``RARE``), over all rows of ``texts`` (text).

    Counts by hash bin, which are never below those of their shingles, tell
    first which shingles can be frequent; only these are then counted singly.
    """
    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(_BINS, np.int64), 0
        for batch in slices(batches):
            keys = [shingles(part.column(0))[0] for part in slices(iter([batch]), max_bytes=_CACHED_BYTES)]
            total += np.bincount(_bin(np.concatenate(keys)), minlength=_BINS)
            n += len(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bin": np.append(used, -1).astype(np.int32),
                                          "n": np.append(total[used], n)})

    bins = (texts.select("text").mapInArrow(count_bins, "bin int, n bigint")
            .groupBy("bin").agg(F.sum("n").alias("n")).checkpoint())
    n_texts = max(bins.filter("bin = -1").agg(F.sum("n")).first()[0] or 0, 1)
    least = max(1.0, RARE * n_texts)
    full = np.zeros(_BINS, bool)
    full[bins.filter((F.col("bin") >= 0) & (F.col("n") > least)).toArrow()["bin"].to_numpy()] = True

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [shingles(part.column(0))[0] for part in slices(iter([batch]), max_bytes=_CACHED_BYTES)]
            keys = np.concatenate(keys)
            found, n = np.unique(keys[full[_bin(keys)]], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": found.view(np.int64), "n": n})

    frequent = (texts.select("text").mapInArrow(count_shingles, "key bigint, n bigint")
                .groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") > least).toArrow())
    keys, n = frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(keys)
    return Weights(keys[order], 1 + np.log(n_texts / n[order]) / max(np.log(n_texts / least), 1e-9))


def _tables() -> tuple[np.ndarray, ...]:
    """Random draws of the sampling scheme, shared by all tasks: r and ln c of
    Gamma(2, 1), beta uniform."""
    rng = np.random.default_rng(5)
    r = rng.gamma(2, 1, _DRAWS).astype(np.float32)
    return r, np.log(rng.gamma(2, 1, _DRAWS)).astype(np.float32), rng.random(_DRAWS, np.float32)


def signatures(keys: np.ndarray, times: np.ndarray, at: np.ndarray,
               idf: Weights) -> np.ndarray:
    """A hash of each draw for each text with shingles; ``at`` are the offsets
    of those texts.

    A draw takes the shingle of the highest score. Most shingles are rare and
    occur once, so the part of the score that depends on the weight is looked up
    for them."""
    r_table, ln_c, beta_table = _tables()
    weight = np.log(times * idf(keys)).astype(np.float32)
    usual = np.float32(np.log(2))
    other = np.flatnonzero(weight != usual)

    def level(place: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return np.floor(weight / r_table[place] + beta_table[place])

    def reach(place: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return r_table[place] * (level(place, weight) - beta_table[place] + 1)

    usual_reach = reach(np.arange(_DRAWS), usual)
    # Above every ln c, so that scores are positive and order like their bits.
    base = np.float32(8) - ln_c
    # A score and its place, counted from the end, in one number: the largest has
    # the highest score, and of equal ones the first.
    ranked = np.zeros(len(keys), np.uint64)
    ranked.view(np.uint32)[::2] = np.arange(len(keys), dtype=np.uint32)[::-1]
    score = ranked.view(np.float32)[1::2]
    out = np.zeros((len(at) - 1, BANDS * ROWS), np.uint64)
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for draw, factor in enumerate(factors):
        parts = (keys * factor).view(np.uint16).reshape(-1, 4)
        np.add(usual_reach[parts[:, 3]], base[parts[:, 2]], out=score)
        score[other] = reach(parts[other, 3], weight[other]) + base[parts[other, 2]]
        best = np.maximum.reduceat(ranked, at[:-1])
        chosen = len(keys) - 1 - (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
        drawn = level(parts[chosen, 3], weight[chosen])
        out[:, draw] = keys[chosen] ^ drawn.astype(np.int64).view(np.uint64)
    return mix(out)


def _buckets(texts: DataFrame, idf: Weights) -> DataFrame:
    """id, band and bucket of each text with a word."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=_CACHED_BYTES):
            keys, times, at = shingles(batch.column(1))
            full = np.flatnonzero(np.diff(at))
            if len(full):
                draws = signatures(keys, times, np.append(at[:-1][full], at[-1]), idf)
                draws = draws.reshape(len(full), BANDS, ROWS)
                bucket = np.zeros((len(full), BANDS), np.uint64)
                for row in range(ROWS):
                    bucket = mix(bucket + draws[:, :, row])
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).take(pa.array(np.repeat(full, BANDS))),
                    "band": np.tile(np.arange(BANDS, dtype=np.int32), len(full)),
                    "bucket": bucket.ravel().view(np.int64)})

    return texts.select("id", "text").mapInArrow(sign, "id bigint, band int, bucket bigint")


def _similarity(texts: DataFrame, pairs: DataFrame, idf: Weights) -> DataFrame:
    """``pairs`` (a, b) with the weighted Jaccard similarity of their texts, or
    the one of their plain shingle sets where that is higher: weights shall
    find further pairs and not lose any."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a", _CACHED_BYTES), "text_b", _CACHED_BYTES):
            n, sides = len(batch), []
            for column in (2, 3):
                keys, times, at = shingles(batch.column(column))
                weight = times * idf(keys)
                sides.append((keys, np.repeat(np.arange(n), np.diff(at)), weight))
            keys, owner, weight = (np.concatenate(x) for x in zip(*sides))
            order = np.lexsort((keys, owner))
            keys, owner, weight = keys[order], owner[order], weight[order]
            both = np.flatnonzero((keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1]))
            shared = np.bincount(owner[both], np.minimum(weight[both], weight[both + 1]), n)
            weighted = shared / np.maximum(np.bincount(owner, weight, n) - shared, 1e-9)
            shared = np.bincount(owner[both], minlength=n)
            plain = shared / np.maximum(np.bincount(owner, minlength=n) - shared, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.maximum(weighted, plain))],
                ["a", "b", "similarity"])

    text_a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    text_b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(text_b, "b").join(text_a, "a").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, "a bigint, b bigint, similarity double")


def block_similarity(text: pa.Array, left: np.ndarray, right: np.ndarray,
                     idf: Weights) -> np.ndarray:
    """The similarity, as in ``_similarity``, of each text of ``left`` (places
    in ``text``) to each of ``right``."""
    keys, times, at = shingles(text)
    n, size = len(text), np.diff(at)
    owner = np.repeat(np.arange(n), size)
    weight = idf(keys).astype(float)
    total = np.bincount(owner, times * weight, n)
    # The k-th occurrence of a shingle is a column of its own, so that products
    # of rows of zeros and ones sum up the smaller count of each shingle.
    occurrence = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    column = mix(np.repeat(keys, times) + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    owner, weight = np.repeat(owner, times), np.repeat(weight, times)
    order = np.argsort(column, kind="stable")
    column, owner, weight, first = column[order], owner[order], weight[order], occurrence[order] == 0
    new = np.append(True, column[1:] != column[:-1])[:len(column)]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner, weight, first = column[shared], owner[shared], weight[shared], first[shared]
    column = np.cumsum(np.append(True, column[1:] != column[:-1])[:len(column)]) - 1
    weighted, plain = np.zeros((2, len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        place = column[part] - start
        rows, value, once = np.zeros((n, _COLUMNS)), np.zeros(_COLUMNS), np.zeros(_COLUMNS)
        rows[owner[part], place] = 1
        value[place], once[place] = weight[part], first[part]
        weighted += (rows[left] * value) @ rows[right].T
        plain += (rows[left] * once) @ rows[right].T
    weighted /= np.maximum(total[left][:, None] + total[right] - weighted, 1e-9)
    plain /= np.maximum(size[left][:, None] + size[right] - plain, 1)
    return np.maximum(weighted, plain)


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a symmetric matrix of links, as many as tie together each class."""
    a, b = [], []
    waiting = linked.any(axis=0)
    while waiting.any():
        reached = np.flatnonzero(waiting)[:1]
        waiting[reached] = False
        while len(reached):
            near = linked[reached] & waiting
            fresh = np.flatnonzero(near.any(axis=0))
            a.append(reached[near[:, fresh].argmax(axis=0)])
            b.append(fresh)
            waiting[fresh] = False
            reached = fresh
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, int), np.zeros(0, int))


def _crowd_links(texts: DataFrame, crowds: DataFrame, idf: Weights, similarity: float) -> DataFrame:
    """Links (a, b, similarity) between the members of each bucket of ``crowds``
    (band, bucket, id, class) that are in different classes."""
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, classes, block, low, high = (group[c].to_numpy() for c in ("id", "class", "block", "low", "high"))
        left, right = np.flatnonzero(block == low[0]), np.flatnonzero(block == high[0])
        found = np.zeros((len(ids), len(ids)))
        if len(left) and len(right):
            text = pa.concat_arrays(group["text"].chunks)
            found[np.ix_(left, right)] = block_similarity(text, left, right, idf)
        found = np.maximum(found, found.T)
        a, b = _spanning((found >= similarity) & (classes[:, None] != classes))
        return pa.table({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b]),
                         "similarity": found[a, b]})

    # Members of a bucket's largest class need no comparison with each other, so
    # they get blocks of their own, and only pairs with another block are dealt.
    bucket = ["band", "bucket"]
    largest = crowds.groupBy(*bucket, "class").count().groupBy(*bucket).agg(
        F.max(F.struct("count", "class"))["class"].alias("largest"))
    crowds = crowds.join(largest, bucket).withColumn("main", F.col("class") == F.col("largest")).drop("largest")
    sized = crowds.join(texts.select("id", F.octet_length("text").alias("bytes")), "id")

    def needed(main: bool) -> Column:
        inside = F.when(F.col("main") == F.lit(main), 1)
        return F.ceil(F.greatest(F.count(inside) / _BLOCK_TEXTS, F.sum(inside * F.col("bytes")) / _BLOCK_BYTES)).cast("int")

    blocks = sized.groupBy(*bucket).agg(needed(True).alias("own"), needed(False).alias("rest"))
    number = F.when(F.col("main"), F.pmod(F.xxhash64("id"), "own")).otherwise(
        F.col("own") + F.pmod(F.xxhash64("id"), "rest")).cast("int")
    dealt = (crowds.join(blocks, bucket).withColumn("block", number)
             .withColumn("other", F.explode(F.sequence(F.when(F.col("main"), F.col("own")).otherwise(0),
                                                       F.col("own") + F.col("rest") - 1)))
             .select(*bucket, "id", "class", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    return (dealt.join(texts.select("id", "text"), "id").groupBy("band", "bucket", "low", "high")
            .applyInArrow(compare, "a bigint, b bigint, similarity double"))


def similar_links(texts: DataFrame, distinct: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Verified links (a, b, similarity) between the rows of ``texts`` (id,
    text) that ``distinct`` (id) names, enough to tie together each class."""
    spark = texts.sparkSession
    bucket = ["band", "bucket"]
    idf = inverse_frequencies(texts)
    members = _buckets(texts, idf).join(distinct, "id", "left_semi").checkpoint()
    crowded = members.groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("id").alias("rank"), "id"))["id"]
        .alias("leader")).filter("n > 1").drop("n")
    led = members.join(crowded, bucket).filter("id != leader").checkpoint()
    folder = new_run_dir(spark, "near_duplicates")
    (texts.join(led.select(F.explode(F.array("id", "leader")).alias("id")).distinct(), "id", "left_semi")
     .dropDuplicates(["id"]).write.parquet(folder))
    texts = spark.read.parquet(folder)

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return _similarity(texts, pairs, idf).filter(F.col("similarity") >= similarity).checkpoint()

    to_leaders = verified(led.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    classes = connected_components(to_leaders.select("a", "b"))
    rest = led.join(classes, "id", "left").select(
        *bucket, "id", F.coalesce("component", "id").alias("class")).checkpoint()
    open_buckets = rest.groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("n"), F.min("class").alias("least"), F.max("class").alias("most")
    ).filter("least < most").select(*bucket, "n")
    rest = rest.join(open_buckets, bucket).checkpoint()
    few = rest.filter(F.col("n") <= _FEW).drop("n")
    pairs = (few.withColumnRenamed("id", "a").withColumnRenamed("class", "class_a")
             .join(few.withColumnRenamed("id", "b"), bucket).filter("a < b and class_a != class"))
    in_crowds = _crowd_links(texts, rest.filter(F.col("n") > _FEW).drop("n"), idf, similarity)
    return to_leaders.union(verified(pairs.select("a", "b"))).union(
        in_crowds.checkpoint()).dropDuplicates(["a", "b"]).checkpoint()


@frees_shuffles
def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, class_id (the
    smallest doc_id of its class), class_size and kept (the document of
    class_id).

    Texts of the same words are one text whatever their white space. Texts
    without a word, null included, are no duplicates of each other and form
    classes of one. Rows that repeat a doc_id are the same document. Other
    columns are not read. An empty table gives an empty result.
    """
    text = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    keyed = documents.select("doc_id", F.when(text != "", F.md5(text)).alias("digest"))
    groups = keyed.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"))
    rows = keyed.join(groups, "digest", "left").select(
        "doc_id", "id", F.coalesce("id", "doc_id").alias("own")).checkpoint()
    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    links = similar_links(texts, rows.filter("doc_id = id").select("id").distinct(), similarity)
    rows = rows.select("doc_id", F.col("own").alias("id"))
    classes = connected_components(links.select("a", "b"))
    found = rows.join(classes, "id", "left").select("doc_id", F.coalesce("component", "id").alias("class_id"))
    sizes = found.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return found.join(sizes.withColumnRenamed("class_id", "sized"),
                      F.col("class_id").eqNullSafe(F.col("sized"))).select(
        "doc_id", "class_id", "class_size",
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
