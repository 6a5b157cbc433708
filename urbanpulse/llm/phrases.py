"""Word collocations: phrases whose words belong together.

Phrases are mined in the relational way. The occurrences of all words form a
relation sorted by piece (text between punctuation marks) and position. Phrases
of one more word come from merging the relation with itself where positions in a
piece are adjacent; grouping counts them, and a semi-join with the groups that
are frequent enough leaves the occurrences that the next length starts from.

A row of the relation is a block: some megabytes of normalised pieces of one
language, with one bit for each position, in order. Adjacent occurrences are
thus always in one block and merge without a shuffle. Only the distinct phrases
of a block are shuffled, as sorted runs of 64-bit hashes: each range of hashes is
counted over all blocks, and every block gets back which of its own are frequent.
Hashes that collide let a rare phrase through at worst, as the phrases that remain
are counted by their text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.llm.disk import frees_shuffles, setting
from urbanpulse.llm.textbytes import SpanHasher, content, mix, slices, span_hashes
from urbanpulse.session import new_run_dir

MAX_WORDS = 3
MIN_COUNT = 10
PER_LANGUAGE = 2000
# A phrase goes when a longer one holds at least this percentage of it.
COVERED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"
_BLOCK_BYTES = 4 << 20
_BLOCKS_AT_ONCE = 4
_HASHED_BYTES = 1 << 20
_RANGE_WORDS = 1 << 19
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b".,;:!?\n\x0b\x0c\r"
_NORMAL = bytes.maketrans(_UPPER + b"\t" + _MARKS, _UPPER.lower() + b" " + b"\n" * len(_MARKS))


def pieces(texts: list[bytes]) -> bytes:
    """All pieces of the texts in lower case, each on a line, their words
    separated by one space."""
    flat = _single(b"\n".join(texts).translate(_NORMAL), b" ")
    return _single(flat.replace(b" \n", b"\n").replace(b"\n ", b"\n"), b"\n").strip(b" \n")


def _single(flat: bytes, mark: bytes) -> bytes:
    """``flat`` with one ``mark`` in place of each run of them."""
    while mark * 2 in flat:
        flat = flat.replace(mark * 2, mark)
    return flat


def _cut(flat: bytes) -> Iterator[bytes]:
    """Blocks of whole pieces."""
    start = 0
    while start < len(flat):
        end = len(flat)
        if end - start > _BLOCK_BYTES:
            end = flat.rfind(b"\n", start, start + _BLOCK_BYTES)
            end = end if end > 0 else flat.find(b"\n", start + _BLOCK_BYTES)
            end = end if end > 0 else len(flat)
        yield flat[start:end]
        start = end + 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the texts of each language in blocks (lang, words, text, frequent)."""
    held, size = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            for text in _cut(pieces(texts)):
                n = text.count(b" ") + text.count(b"\n") + 1
                bits = np.packbits(np.ones(n, bool)).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang]), "words": pa.array([n]), "text": pa.array([text], pa.binary()),
                    "frequent": pa.array([bits], pa.binary())})
        held.clear()

    for batch in slices(batches):
        data, at = content(batch.column(1))
        raw = data.tobytes()
        for lang, start, end in zip(batch.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist()):
            held[lang].append(raw[start:end])
        size += len(raw)
        if size >= _BLOCK_BYTES:
            yield from flush()
            size = 0
    yield from flush()


class _Occurrences:
    """The occurrences of phrases of ``length`` words in a block, made from the
    frequent ones that are a word shorter."""

    def __init__(self, lang: str, text: bytes, frequent: bytes, length: int):
        data = np.frombuffer(text, np.uint8)
        gaps = np.flatnonzero((data == 0x20) | (data == 0x0A))
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        self._data, self._words = data, len(starts)
        bits = np.unpackbits(np.frombuffer(frequent, np.uint8), count=self._words).astype(bool)
        if length > 1:
            # Merge each occurrence with the one at the next position.
            bits[:-1] &= bits[1:]
            bits[-1] = False
        if length == 2:
            bits[:-1] &= data[gaps] == 0x20
        self.places = np.flatnonzero(bits)
        self._starts, self._ends = starts[self.places], ends[self.places + length - 1]
        tag = np.frombuffer(lang.encode(), np.uint8)
        self.keys = mix(span_hashes(data, self._starts, self._ends, _HASHED_BYTES)
                        ^ SpanHasher(tag)(np.array([0]), np.array([len(tag)])))

    def keep(self, frequent: np.ndarray) -> tuple[bytes, pa.StructArray]:
        """The bits of the occurrences whose keys are in ``frequent`` (sorted),
        and their phrases with counts."""
        place = np.searchsorted(frequent, self.keys)
        kept = np.flatnonzero(np.append(frequent, 0)[place] == self.keys) if len(frequent) else place[:0]
        bits = np.zeros(self._words, bool)
        bits[self.places[kept]] = True
        n = np.bincount(place[kept], minlength=len(frequent))
        sample = np.zeros(len(frequent), np.int64)
        sample[place[kept]] = kept
        sample, n = sample[n > 0], n[n > 0]
        starts, ends = self._starts[sample], self._ends[sample]
        at = np.append(0, np.cumsum(ends - starts))
        taken = np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts)
        phrases = pa.Array.from_buffers(pa.large_string(), len(n), [
            None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(self._data[taken])]).cast(pa.string())
        return np.packbits(bits).tobytes(), pa.StructArray.from_arrays([phrases, pa.array(n)], ["phrase", "n"])


def _counted(length: int, width: int):
    """The distinct phrases of each block and their counts there, a row (part,
    block, keys, n) for each range of ``width`` keys."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, text, frequent in zip(*(batch.column(k) for k in range(4))):
                keys, n = np.unique(_Occurrences(lang.as_py(), text.as_py(), frequent.as_py(), length).keys,
                                    return_counts=True)
                part = (keys // np.uint64(width)).astype(np.int64)
                first = np.flatnonzero(np.diff(part, prepend=-1))
                at = np.append(first, len(keys))
                yield pa.RecordBatch.from_pydict({
                    "part": part[first], "block": np.full(len(first), block.as_py()),
                    "keys": _runs(keys, at), "n": _runs(n.astype(np.uint32), at)})

    return count


def _runs(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """The runs ``values[at[i]:at[i + 1]]`` as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [
        None, pa.py_buffer((at * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _frequent(min_count: int):
    """Count the phrases of one range over all blocks, and return to each block
    (block, back) those of its keys that are frequent."""
    def select(rows: pa.Table) -> pa.Table:
        (keys, at), (n, _) = (content(rows[name].combine_chunks()) for name in ("keys", "n"))
        keys, at = keys.view(np.uint64), at // 8
        # The keys of each block are in order, which a stable sort makes use of.
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        sums = np.add.reduceat(n.view(np.uint32)[order], first, dtype=np.int64)
        enough = np.zeros(len(keys), bool)
        enough[order] = np.repeat(sums >= min_count, np.diff(first, append=len(keys)))
        kept = np.flatnonzero(enough)
        back = _runs(keys[kept], np.searchsorted(kept, at))
        return pa.table({"block": rows["block"], "back": back}).filter(pc.greater(pc.binary_length(back), 0))

    return select


def _marked(length: int):
    """Keep the occurrences of the frequent phrases, whose keys came back."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block, lang, text, frequent, back = (batch.column(k)[i] for k in range(5))
                found = _Occurrences(lang.as_py(), text.as_py(), frequent.as_py(), length)
                keys = np.frombuffer(b"".join(back.as_py() or []), np.uint64)
                bits, phrases = found.keep(np.sort(keys))
                del found
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()]), batch.column(1)[i:i + 1], batch.column(2)[i:i + 1],
                     pa.array([bits], pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0, len(phrases)], pa.int32()), phrases)],
                    ["block", "lang", "text", "frequent", "phrases"])

    return mark


def frequent_phrases(documents: DataFrame, max_words: int = MAX_WORDS,
                     min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, words, a) of up to ``max_words`` words that occur
    ``min_count`` times or more, and the number n of words of each lang."""
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "phrases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def stored_blocks(rows: DataFrame, name: str) -> DataFrame:
        # A block is some megabytes, so few of them go to Python at once.
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", _BLOCKS_AT_ONCE), \
                setting(spark, "spark.sql.parquet.columnarReaderBatchSize", _BLOCKS_AT_ONCE):
            return stored(rows, name)

    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    blocks = texts.mapInArrow(_blocks, "lang string, words bigint, text binary, frequent binary")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "words")
    totals = blocks.groupBy("lang").agg(F.sum("words").alias("n"))
    relation, found = ["block", "lang", "text", "frequent"], []
    # Hashes are even, so ranges of this width hold a bounded number of keys.
    width = (1 << 64) // (2 + (blocks.agg(F.sum("words")).first()[0] or 0) // _RANGE_WORDS) + 1
    for length in range(1, max_words + 1):
        blocks = blocks.select(*relation)
        back = (blocks.mapInArrow(_counted(length, width), "part bigint, block bigint, keys binary, n binary")
                .groupBy("part").applyInArrow(_frequent(min_count), "block bigint, back binary")
                .groupBy("block").agg(F.collect_list("back").alias("back")))
        marked = blocks.join(back, "block", "left").mapInArrow(
            _marked(length), "block bigint, lang string, text binary, frequent binary, "
                             "phrases array<struct<phrase string, n bigint>>")
        # The longest phrases are not extended, so their occurrences can go.
        last = length == max_words
        blocks = stored_blocks(marked.select("lang", "phrases") if last else marked, f"phrases_{length}")
        found.append(blocks.select("lang", F.explode("phrases").alias("p")).groupBy("lang", "p.phrase").agg(
            F.sum("p.n").alias("a")).filter(F.col("a") >= min_count).select(
            "lang", "phrase", F.lit(length).alias("words"), "a"))
    return stored(reduce(DataFrame.union, found), "counts"), totals


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)), exact for counts below 10 ** 15."""
    a, left, right = (f"cast({x} as decimal(15, 0))" for x in (a, left, right))
    return F.expr(f"({a} * {a} * cast(1000000 as decimal(7, 0))) div ({left} * {right})")


@frees_shuffles
def collocations(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 per_language: int = PER_LANGUAGE) -> DataFrame:
    """The ``per_language`` strongest phrases of each language: lang, rank,
    phrase, a (occurrences), l and r (those of its two parts), n (words of the
    language) and score.

    ``documents`` has text and lang; a null lang counts as ``und``, a null text as
    empty. A phrase of two or more words is as strong as its weakest cut into two
    parts, where the score compares its count with theirs; of equal cuts the
    first counts. Phrases that mostly occur inside a longer one are left out.
    Ties are ranked by count, then in byte order. Repeated rows count each time. A
    long text is cut into blocks between pieces; a single piece stays whole. Other
    columns are not read. An empty table gives an empty result.
    """
    counts, totals = frequent_phrases(documents, max_words, min_count)
    phrases = counts.filter("words > 1")
    inner = phrases.filter("words > 2").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"),
        F.expr("substring(phrase, instr(phrase, ' ') + 1)"))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = phrases.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
    first = F.expr("substring_index(phrase, ' ', cut)")
    cuts = (free.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("first", first).withColumn("rest", F.expr("substring(phrase, length(first) + 2)")))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn(
        "score", _score("a", "l", "r"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("w")).select("lang", "phrase", "a", "w.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_language)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
