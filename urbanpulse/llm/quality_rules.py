"""Quality rules for documents: repetition measures and a comparison of each
text with how its language is usually written.

A reference holds, for each language, the shares of character classes and of
its most common words over all documents. A text fails when either of its own
shares lies far from those of the nearest language (Jensen-Shannon distance), or
when it has too few common words of every language for its length. Short texts have too few characters and words for that, so they are judged by the
plain rules alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.llm.textbytes import SpanHasher, content, per_text, slices, words

# Character classes of a byte: small, capital, digit, punctuation, symbol,
# space, line end, letters outside ASCII (first byte), and the rest of those.
CLASSES = 9
_SKIPPED = CLASSES - 1
_CLASS = np.full(256, 3, np.uint8)
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CLASS[_SYMBOLS] = 4
_CLASS[[0x20, 0x09]] = 5
_CLASS[[0x0A, 0x0B, 0x0C, 0x0D]] = 6
_CLASS[0xC0:] = 7
_CLASS[0x80:0xC0] = _SKIPPED

WORD_BINS = 1 << 14
COMMON_WORDS = 64
WINDOW = 8
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.48
# A text has too few common words when their share is below this part of the
# language's own, by more than chance explains (in standard deviations).
LEAST_COMMON = 0.5
CHANCE = 4


def _bins(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_BINS - 1)).astype(np.int64)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(-1, keepdims=True), 1)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of share vectors in the last axis."""
    middle = (a + b) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(a > 0, a * np.log2(a / middle), 0) + np.where(b > 0, b * np.log2(b / middle), 0)
    return np.sqrt(np.clip(terms.sum(-1) / 2, 0, 1))


def language_references(documents: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each lang of ``documents``: the shares of character classes, the
    hash bins of the most common words, and the shares of those bins and of
    all other words. Every document counts; rows without lang are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            data, at = content(batch.column(1))
            starts, ends, first = words(data, at)
            bins = _bins(SpanHasher(data)(starts, ends)) + CLASSES
            langs = batch.column(0).dictionary_encode()
            own = np.asarray(langs.indices)
            of_byte, of_word = np.repeat(own, np.diff(at)), np.repeat(own, np.diff(first))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                total = totals.setdefault(lang, np.zeros(CLASSES + WORD_BINS, np.int64))
                total[:CLASSES] += np.bincount(_CLASS[data[of_byte == k]], minlength=CLASSES)
                total += np.bincount(bins[of_word == k], minlength=len(total))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()),
                                              "bin": used.astype(np.int32), "n": total[used]})

    counts = (documents.filter("lang is not null").select("lang", "text")
              .mapInArrow(count, "lang string, bin int, n bigint")
              .groupBy("lang", "bin").agg(F.sum("n").alias("n")))
    is_word = F.col("bin") >= CLASSES
    rank = F.row_number().over(Window.partitionBy("lang", is_word).orderBy(F.desc("n"), "bin"))
    total = F.sum("n").over(Window.partitionBy("lang", is_word))
    top = counts.select("lang", "bin", "n", rank.alias("rank"), total.alias("total"))
    out = {}
    for lang, rows in top.filter(F.col("rank") <= COMMON_WORDS).toArrow().to_pandas().groupby("lang"):
        classes = np.zeros(CLASSES)
        chars, common = rows[rows.bin < CLASSES], rows[rows.bin >= CLASSES]
        classes[chars.bin] = chars.n
        classes[_SKIPPED] = 0
        known = common.n.to_numpy(float)
        rest = common.total.max() - known.sum() if len(common) else 0
        out[lang] = (_shares(classes), common.bin.to_numpy() - CLASSES,
                     _shares(np.append(known, rest)))
    return out


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words stand in a window of ``WINDOW`` words that its text holds
    twice or more."""
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(hashes), bool)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    key = text[:n] * np.uint64(0xD6E8FEB86659FD93)
    for k in range(WINDOW):
        key = (key ^ hashes[k:k + n]) * np.uint64(0x9FB21C651E98DF25)
        key ^= key >> np.uint64(29)
    start = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    order = start[np.argsort(key[start], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    found = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    change = np.bincount(found, minlength=len(hashes) + 1) \
        - np.bincount(found + WINDOW, minlength=len(hashes) + 1)
    return np.cumsum(change[:-1]) > 0


def measure(text: pa.Array) -> dict[str, np.ndarray]:
    """The plain measures of each text, and the hashes of its words."""
    data, at = content(text)
    hasher = SpanHasher(data)
    starts, ends, first = words(data, at)
    hashes = hasher(starts, ends)
    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.union1d(at[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 0x0A) if len(line_ends) else line_ends
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    owner = np.searchsorted(at, line_starts, side="right") - 1
    lines = hasher(line_starts, line_ends)
    order = np.lexsort((lines, owner))
    again = (lines[order[1:]] == lines[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return {
        "n_words": np.diff(first),
        "word_chars": per_text(letters[ends] - letters[starts], first),
        "n_symbols": per_text(_SYMBOLS[data], at),
        "n_dup_lines": np.bincount(owner[order[1:]][again], minlength=len(text)),
        "n_repeat_words": per_text(_repeated_words(hashes, first), first),
        "hashes": hashes, "first": first,
    }


def _distances(text: pa.Array, hashes: np.ndarray, first: np.ndarray,
               references: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distance of each text to the nearest language, by characters and by
    words; the language is the one nearest by words. Also whether the text has
    enough common words of any language."""
    data, at = content(text)
    n = len(text)
    owner = np.repeat(np.arange(n), np.diff(at))
    counts = np.bincount(owner * CLASSES + _CLASS[data], minlength=n * CLASSES).reshape(n, CLASSES)
    counts[:, _SKIPPED] = 0
    classes, bins = _shares(counts), _bins(hashes)
    owner = np.repeat(np.arange(n), np.diff(first))
    by_class, by_word, enough = [], [], np.zeros(n, bool)
    n_words = np.diff(first)
    for shares, common, word_shares in references.values():
        place = np.full(WORD_BINS, len(common))
        place[common] = np.arange(len(common))
        size = len(common) + 1
        found = np.bincount(owner * size + place[bins], minlength=n * size).reshape(n, size)
        by_word.append(distance(_shares(found), word_shares))
        by_class.append(distance(classes, shares))
        usual = 1 - word_shares[-1]
        chance = CHANCE * np.sqrt(n_words * usual * (1 - usual))
        enough |= found[:, :-1].sum(1) >= np.minimum(LEAST_COMMON * n_words * usual, n_words * usual - chance)
    nearest = np.argmin(by_word, axis=0)
    return (np.array(by_class)[nearest, np.arange(n)], np.array(by_word)[nearest, np.arange(n)],
            enough)


def judge_quality(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text, lang): doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    class_distance and word_distance.

    A text fails the plain rules with under 20 words or when over 30 % of its
    words stand in repeated windows of eight words. It is kept if it passes
    them and is either shorter than ``MIN_WORDS`` or near a language in both
    characters and words, with enough of its common words. lang only serves to build the references; without any,
    the plain rules decide. A null text counts as empty. Rows that repeat are
    judged alike. An empty table gives an empty result.
    """
    references = language_references(documents)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = batch.column(1)
            found = measure(text)
            hashes, first = found.pop("hashes"), found.pop("first")
            failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
            near = np.ones(len(text), bool)
            by_class = by_word = np.zeros(len(text))
            if references:
                by_class, by_word, enough = _distances(text, hashes, first, references)
                near = (found["n_words"] < MIN_WORDS) | (
                    (by_class <= MAX_CLASS_DISTANCE) & (by_word <= MAX_WORD_DISTANCE) & enough)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), **{k: v.astype(np.int64) for k, v in found.items()},
                "base_failed": failed, "kept": ~failed & near,
                "class_distance": by_class, "word_distance": by_word})

    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, "
               "word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
               "base_failed boolean, kept boolean, class_distance double, word_distance double")
