"""Scores of texts under a class-based bigram language model.

Exchange clustering puts each word into the class where the class bigrams of
the training texts become most likely. The model then predicts the class of the
next token from the class before it, and the token from its class.

Counts cover every word of every training text. The most frequent ``MOVERS``
words, and the others in groups that share their last two bytes, exchange
classes until the training texts stop becoming more likely: a round counts in
which classes the neighbours of each unit lie, and then moves all units at once.
After that every other word with ``OFTEN`` occurrences goes to the class that
suits its own neighbours best. Only rarer words stay with their ending, so a
word that training never saw has a class too.

Texts are turned into unit numbers once; all rounds read those. Tasks know the
counts and classes of the ``HEAD`` most frequent words, a table of fixed size.
Rarer words of a text are joined with the table of all counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.llm.textbytes import SpanHasher, content, per_text, slices, words
from urbanpulse.session import new_run_dir

HEAD = 1 << 18
MOVERS = 4096
OFTEN = 10
ENDINGS = 1024
CLASSES = 96
# Rounds go on while they gain at least this much for a token (natural log).
LEAST_GAIN = 0.002
_END = 0  # unit and class of the end of a text
# Units: the end, the endings, and then words by falling frequency.
_OWN = 1 + ENDINGS
_MOVING = _OWN + MOVERS
_CHUNK = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key and the ending group of each word in lower case, and the offsets
    of the texts in them."""
    data, at = content(text)
    data = _LOWER[data]
    starts, ends, first = words(data, at)
    tail = data[ends - 1].astype(np.int64) * 257 + data[np.maximum(ends - 2, starts)]
    return SpanHasher(data)(starts, ends).view(np.int64), tail * 40503 % 65521 % ENDINGS, first


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word (key, ending) occurs in ``texts`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, ending, _ = _tokens(batch.column(0))
            distinct, place, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": distinct, "n": n,
                                              "ending": ending[place].astype(np.int32)})

    return (texts.select("text").mapInArrow(count, "key bigint, n bigint, ending int")
            .groupBy("key", "ending").agg(F.sum("n").alias("n")))


@dataclass
class Head:
    """The most frequent words, sorted by key: their counts, ending groups, and
    units (0 for those that move with their ending)."""

    keys: np.ndarray
    counts: np.ndarray
    endings: np.ndarray
    units: np.ndarray

    def find(self, keys: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count (0 if not among these) and unit of each word."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), 1 + ending
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        own = np.where(known, self.units[at], 0)
        return np.where(known, self.counts[at], 0), np.where(own > 0, own, 1 + ending)

    def with_endings(self) -> np.ndarray:
        """For each unit the one it moves with: itself, or its ending group for
        words that are not among the movers."""
        out = np.arange(max(_OWN, int(self.units.max(initial=0)) + 1))
        follows = self.units >= _MOVING
        out[self.units[follows]] = 1 + self.endings[follows]
        return out


def _head(counts: DataFrame) -> Head:
    """All words that occur as often as needed to be among ``HEAD``."""
    words_from = F.sum("count").over(Window.orderBy(F.desc("n")))
    least = (counts.groupBy("n").count().select("n", words_from.alias("words"))
             .filter(F.col("words") <= HEAD).agg(F.min("n")).first()[0])
    top = counts.filter(F.col("n") >= F.lit(least)).toArrow().to_pandas()
    top = top.sort_values(["n", "key"], ascending=[False, True])
    rank = np.arange(len(top))
    units = np.where((rank < MOVERS) | (top.n.to_numpy() >= OFTEN), _OWN + rank, 0)
    order = np.argsort(top.key.to_numpy())
    return Head(*(top[c].to_numpy()[order] for c in ("key", "n", "ending")), units[order])


def _with_ends(values: np.ndarray, first: np.ndarray, end: float) -> np.ndarray:
    return np.insert(values, first[1:], end)


def _write_units(texts: DataFrame, head: Head, path: str) -> DataFrame:
    """The units of all tokens in runs (little-endian 32-bit integers) that
    start with the last token of the run before, or with an end."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, ending, first = _tokens(batch.column(0))
            units = np.append(_END, _with_ends(head.find(keys, ending)[1], first, _END)).astype("<i4")
            runs = [units[i:i + _CHUNK + 1].tobytes() for i in range(0, len(units) - 1, _CHUNK)]
            yield pa.RecordBatch.from_pydict({"units": pa.array(runs, pa.binary())})

    texts.select("text").mapInArrow(number, "units binary").write.option("compression", "zstd").parquet(path)
    return texts.sparkSession.read.parquet(path)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for run in batch.column(0):
            yield np.frombuffer(run.as_buffer(), "<i4")


def _count_cells(runs: DataFrame, size: int, cells: Callable[[np.ndarray], list[np.ndarray]]) -> np.ndarray:
    """How often ``cells`` names each of ``size`` cells for the runs of units."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for units in _runs(batches):
            for named in cells(units):
                if size > len(named):
                    np.add.at(total, named, 1)
                else:
                    total += np.bincount(named, minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": used.astype(np.int32), "n": total[used]})

    found = (runs.mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
             .toArrow().to_pandas())
    out = np.zeros(size)
    out[found.cell] = found.n
    return out


def _neighbour_classes(runs: DataFrame, moves_with: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each moving unit follows (first half of a row) and precedes
    (second half) a token of each class."""
    def cells(units: np.ndarray) -> list[np.ndarray]:
        units = moves_with[units]
        row, own = units * 2 * CLASSES, classes[units]
        return [row[1:] + own[:-1], row[:-1] + CLASSES + own[1:]]

    return _count_cells(runs, _MOVING * 2 * CLASSES, cells).reshape(_MOVING, 2, CLASSES)


def _transitions(neighbours: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class (row) is followed by each class."""
    out = np.zeros((CLASSES, CLASSES))
    np.add.at(out.T, classes, neighbours[:, 0])
    return out


def likelihood(bigrams: np.ndarray) -> float:
    """The part of the training texts' log-likelihood, for a token, that
    depends on the classes."""
    def weigh(n: np.ndarray) -> float:
        return float(np.sum(n * np.log(np.maximum(n, 1))))

    return (weigh(bigrams) - weigh(bigrams.sum(0)) - weigh(bigrams.sum(1))) / max(bigrams.sum(), 1)


def _gains(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each class gains from a token after and before one of each class,
    and what it loses for a token."""
    smooth = bigrams + 0.1
    follows = np.log(smooth)
    return follows, follows.T, np.log(smooth.sum(0)) + np.log(smooth.sum(1))


def exchange(neighbours: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move each unit to the class in which its neighbours make it most likely;
    the end of a text keeps a class of its own."""
    after, before, total = _gains(_transitions(neighbours, classes))
    gain = neighbours[:, 0] @ after + neighbours[:, 1] @ before \
        - neighbours[:, 0].sum(1, keepdims=True) * total
    gain[:, _END] = -np.inf
    moved = np.argmax(gain, axis=1)
    moved = np.where(neighbours.sum((1, 2)) > 0, moved, classes)
    moved[_END] = _END
    return moved


def cluster(runs: DataFrame, moves_with: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes of the moving units when no further round makes the texts
    clearly more likely, and the class bigrams under them."""
    classes = np.append(_END, np.arange(_MOVING - 1) % (CLASSES - 1) + 1)
    kept, bigrams, best = classes, np.zeros((CLASSES, CLASSES)), -np.inf
    while True:
        neighbours = _neighbour_classes(runs, moves_with, classes)
        found = _transitions(neighbours, classes)
        reached = likelihood(found)
        gain = reached - best
        if gain > 0:
            kept, bigrams, best = classes, found, reached
        if gain < LEAST_GAIN:
            return kept, bigrams
        classes = exchange(neighbours, classes)


def _place_others(runs: DataFrame, moves_with: np.ndarray, classes: np.ndarray, bigrams: np.ndarray) -> np.ndarray:
    """The classes of all units: words that did not move on their own go where
    their neighbours make them most likely."""
    parts = max(-(-len(moves_with) // 16384), int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    after, before, total = _gains(bigrams)
    gains = np.vstack([after - total, before])
    gains[:, _END] = -np.inf
    own = classes[moves_with]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units in _runs(batches):
            near, row = own[units], units.astype(np.int64) * 2 * CLASSES
            cells = np.concatenate([(row[1:] + near[:-1])[units[1:] >= _MOVING],
                                    (row[:-1] + CLASSES + near[1:])[units[:-1] >= _MOVING]])
            cells, n = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": cells, "n": n.astype(np.int32)})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The units of a part are those with one remainder.
        table, part = np.zeros((len(moves_with) // parts + 1) * 2 * CLASSES), 0
        for batch in batches:
            unit, side = np.divmod(np.asarray(batch.column(0)), 2 * CLASSES)
            if len(unit):
                part = int(unit[0] % parts)
                np.add.at(table, unit // parts * 2 * CLASSES + side, np.asarray(batch.column(1)))
        table = table.reshape(-1, 2 * CLASSES)
        used = np.flatnonzero(table.any(1))
        best = 1 + np.argmax(table[used] @ gains[:, 1:], axis=1)
        yield pa.RecordBatch.from_pydict({"unit": used * parts + part, "class": best})

    part = (F.floor(F.col("cell") / (2 * CLASSES)) % parts).cast("int")
    placed = (runs.mapInArrow(count, "cell bigint, n int").repartitionById(parts, part)
              .mapInArrow(place, "unit bigint, class bigint").toArrow().to_pandas())
    out = own.copy()
    out[placed["unit"]] = placed["class"]
    return out


@dataclass
class ClassModel:
    """Log10 probabilities of the next class, and what the probability of a word
    in its class is made of. ``discount`` is taken off each word's count and left
    to words that training never saw."""

    head: Head
    classes: np.ndarray
    follows: np.ndarray
    class_tokens: np.ndarray
    unseen: np.ndarray
    discount: float
    tokens: int
    types: int


def train(texts: DataFrame, counts: DataFrame, folder: str) -> ClassModel:
    """Learn from all rows of ``texts`` (text), whose words ``counts`` holds.
    The unit numbers of the texts are written below ``folder``."""
    head = _head(counts)
    runs, moves_with = _write_units(texts, head, f"{folder}/units"), head.with_endings()
    classes, bigrams = cluster(runs, moves_with)
    if len(moves_with) > _MOVING:
        classes = _place_others(runs, moves_with, classes, bigrams)
        bigrams = _count_cells(runs, CLASSES * CLASSES, lambda units: [
            classes[units[:-1]] * CLASSES + classes[units[1:]]]).reshape(CLASSES, CLASSES)
    n = bigrams.sum()
    share = (bigrams.sum(0) + 0.5) / (n + 0.5 * CLASSES)
    follows = np.log10((bigrams + 5 * share) / (bigrams.sum(1, keepdims=True) + 5))

    endings = counts.groupBy("ending").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("types"),
        F.count(F.when(F.col("n") == 1, 1)).alias("once"),
        F.count(F.when(F.col("n") == 2, 1)).alias("twice")).toArrow().to_pandas()
    once, twice = endings.once.sum(), endings.twice.sum()
    types = np.zeros(len(classes))
    types[1 + endings.ending] = endings.types
    own = head.units > 0
    np.subtract.at(types, 1 + head.endings[own], 1)
    types[head.units[own]] = 1
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    class_types = np.bincount(classes, types, CLASSES)
    return ClassModel(head, classes, follows, np.maximum(bigrams.sum(0), 1),
                      discount * np.maximum(class_types, 1), discount, int(n),
                      int(endings.types.sum()) + (n > 0))


def _score_parts(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Per text what the head table and the classes give, and in ``rare`` the
    words whose counts are still to be looked up."""
    log_tokens, log_unseen = np.log10(model.class_tokens), np.log10(model.unseen)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, ending, first = _tokens(batch.column(1))
            n, units = model.head.find(keys, ending)
            own = model.classes[units]
            chain = np.append(_END, _with_ends(own, first, _END))
            steps = per_text(model.follows[chain[:-1], chain[1:]], first + np.arange(len(first)))
            seen = n > 0
            in_class = np.where(seen, np.log10(np.maximum(n - model.discount, 0.1)), 0) - log_tokens[own]
            owner = np.repeat(np.arange(len(batch)), np.diff(first))[~seen]
            order = np.lexsort((keys[~seen], owner))
            rare, owner, unseen = (x[order] for x in (keys[~seen], owner, log_unseen[own[~seen]]))
            new = np.ones(len(rare), bool)
            new[1:] = (rare[1:] != rare[:-1]) | (owner[1:] != owner[:-1])
            starts = np.flatnonzero(new)
            times = np.diff(np.append(starts, len(rare)))
            items = pa.StructArray.from_arrays(
                [pa.array(rare[starts]), pa.array(times), pa.array(unseen[starts])],
                ["key", "times", "unseen"])
            edges = np.searchsorted(owner[starts], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(first) + 1), pa.array(per_text(seen, first)),
                pa.array(per_text(np.log10(n + 1.0), first)),
                pa.array(steps + per_text(in_class, first)),
                pa.ListArray.from_arrays(pa.array(edges), items)],
                ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])

    return texts.select("doc_id", "text").mapInArrow(
        score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, "
               "n_known bigint, base double, score double, "
               "rare array<struct<key: bigint, times: bigint, unseen: double>>")


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text), learning from all rows of
    ``training`` (text): doc_id, n_tokens, n_known (tokens that training has),
    train_tokens, base_score and score.

    Tokens are the words, with A-Z in lower case, and one end for each text.
    Scores are log10 probabilities of the whole text: base_score by single
    tokens with one added to each count, score by the class model. A null or
    empty text is its end alone. Rows that repeat a doc_id are scored each
    on their own. Other columns are not read. Without training texts nothing is
    known, and every token has the probability of the one unknown type.
    """
    folder = new_run_dir(documents.sparkSession, "class_model")
    count_words(training).write.parquet(f"{folder}/counts")
    counts = documents.sparkSession.read.parquet(f"{folder}/counts")
    model = train(training, counts, folder)
    (_score_parts(documents, model).withColumn("row", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/parts"))
    parts = documents.sparkSession.read.parquet(f"{folder}/parts")

    n = F.coalesce("n", F.lit(0))
    rare = (parts.select("doc_id", "row", F.explode("rare").alias("word")).select("doc_id", "row", "word.*")
            .join(counts.select("key", "n"), "key", "left")
            .select("doc_id", "row", F.lit(0).alias("n_tokens"),
                    F.when(n > 0, F.col("times")).otherwise(0).alias("n_known"),
                    (F.col("times") * F.log10(n + 1.0)).alias("base"),
                    (F.col("times") * F.when(n > 0, F.log10(n - F.lit(model.discount)))
                     .otherwise(F.col("unseen"))).alias("score")))
    ends = int(model.class_tokens[_END]) if model.tokens else 0
    found = parts.drop("rare").unionByName(rare).groupBy("row", "doc_id").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    end_log = float(np.log10(ends + 1))
    return found.select(
        "doc_id", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + end_log - F.col("n_tokens")
         * float(np.log10(model.tokens + model.types + 1))).alias("base_score"), "score")
