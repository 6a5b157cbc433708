"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
byte trigrams tells the languages with a 1 from those with a 0. The bits a
text gets are compared with all codewords; each bit's loss counts by how
reliable that bit is for the language. A single wrong bit is corrected by the
others, and a text whose two best codewords lie close together is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.textbytes import content, slices

UNDETERMINED = "und"
FEATURE_BITS = 15
WEIGHT_ROWS = 5000  # labelled documents that rate the classifiers, at most about
_TEXT_BYTES = 1 << 20  # text read at once; its trigrams take many times that
MIN_GAP = 0.05
_GRAM = 3
_SHARPNESS = 3.0
_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language. Up to seven languages get every
    split into two groups; more get the most distant of many random codes."""
    if languages <= 7:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        bits = (splits[None, :] >> np.arange(languages - 1, -1, -1)[:, None]) & 1
        return np.where(bits == 1, 1, -1)
    rng, best, width = np.random.default_rng(11), None, int(np.ceil(12 * np.log2(languages)))
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, width))
        apart = np.min((width - code @ code.T)[~np.eye(languages, dtype=bool)])
        if abs(code.sum(0)).max() < languages and (best is None or apart > best[0]):
            best = apart, code
    return best[1]


def _features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts, and the offsets of the texts in them."""
    data, at = content(text)
    folded = _FOLD[data]
    n = max(len(folded) - _GRAM + 1, 0)
    packed = folded[:n] | folded[1:n + 1] << np.uint32(8) | folded[2:n + 2] << np.uint32(16)
    size = np.maximum(np.diff(at) - _GRAM + 1, 0)
    first = np.append(0, np.cumsum(size))
    where = np.arange(first[-1]) + np.repeat(at[:-1] - first[:-1], size)
    return (packed[where] * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)), first


@dataclass
class LanguageModel:
    """Learned values of lang, their codewords, the classifiers' weights by
    trigram, and each bit's share in a language's loss."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: pa.Array) -> np.ndarray:
        """For each text and bit, how clearly the classifier says 1 (above 0)
        or 0 (below)."""
        grams, first = _features(text)
        size = np.diff(first)
        out = np.zeros((len(text), self.codes.shape[1]))
        full = np.flatnonzero(size)
        if len(full):
            sums = np.add.reduceat(self.weights[grams], first[:-1][full], axis=0)
            out[full] = _SHARPNESS * sums / size[full, None]
        return np.clip(out, -4, 4)

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest language of each row, its score from 0 to 1, and how far
        the second language lies behind."""
        loss = np.stack([np.exp(-margins * code) @ share
                         for code, share in zip(self.codes, self.reliability)], axis=1)
        belief = np.exp(-loss)
        belief /= belief.sum(1, keepdims=True)
        ranked = np.sort(np.append(belief, np.zeros((len(belief), 1)), axis=1), axis=1)
        return np.argmin(loss, axis=1), ranked[:, -1], ranked[:, -1] - ranked[:, -2]


def train(labelled: DataFrame, weight_rows: int = WEIGHT_ROWS) -> LanguageModel:
    """Learn from the text and lang of all rows of ``labelled``; rows without
    either are left out. Trigram counts cover every row; the bits' reliability
    is measured on about ``weight_rows`` rows, chosen by a hash of the text."""
    labelled = labelled.select("lang", "text").filter("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, max_bytes=_TEXT_BYTES):
            grams, first = _features(batch.column(1))
            langs = batch.column(0).dictionary_encode()
            owner = np.repeat(np.asarray(langs.indices), np.diff(first))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                total = totals.setdefault(lang, np.zeros(1 << FEATURE_BITS, np.int64))
                total += np.bincount(grams[owner == k], minlength=len(total))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()),
                                              "gram": used.astype(np.int32), "n": total[used]})

    counts = (labelled.mapInArrow(count, "lang string, gram int, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(counts.lang.unique())
    table = np.zeros((len(languages), 1 << FEATURE_BITS))
    table[[languages.index(x) for x in counts.lang], counts.gram] = counts.n
    shares = table / np.maximum(table.sum(1, keepdims=True), 1)
    codes = codewords(len(languages))
    ones, zeros = codes == 1, codes == -1
    smooth = 1e-6
    weights = np.log((shares.T @ ones / np.maximum(ones.sum(0), 1) + smooth)
                     / (shares.T @ zeros / np.maximum(zeros.sum(0), 1) + smooth)).astype(np.float32)
    even = np.full(codes.shape, 1 / max(codes.shape[1], 1))
    model = LanguageModel(languages, codes, weights, even)
    if len(languages) > 1:
        model.reliability = _reliability(labelled, model, weight_rows)
    return model


def _reliability(labelled: DataFrame, model: LanguageModel, rows: int) -> np.ndarray:
    """For each language, the classifiers' shares of right answers, scaled to
    sum to one."""
    share = min(1.0, rows / max(labelled.count(), 1))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    bits = model.codes.shape[1]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, seen = np.zeros(model.codes.shape), np.zeros(len(model.languages))
        for batch in slices(batches, max_bytes=_TEXT_BYTES):
            own = np.asarray(pc.index_in(batch.column(0), pa.array(model.languages)))
            np.add.at(right, own, model.margins(batch.column(1)) * model.codes[own] > 0)
            np.add.at(seen, own, 1)
        lang, bit = np.divmod(np.arange(right.size), bits)
        yield pa.RecordBatch.from_pydict({"lang": lang, "bit": bit, "hits": right.ravel(),
                                          "n": seen[lang]})

    found = (sample.mapInArrow(rate, "lang bigint, bit bigint, hits double, n double")
             .groupBy("lang", "bit").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")))
    out = np.ones(model.codes.shape)
    for row in found.toArrow().to_pandas().itertuples():
        out[row.lang, row.bit] = (row.hits + 1) / (row.n + 2)
    return out / out.sum(1, keepdims=True)


def identify(documents: DataFrame, model: LanguageModel, min_gap: float = MIN_GAP) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, lang_pred, score
    (0 to 1) and ambiguous.

    A text that is null or has no letter is ``und`` with score 0 and is not
    ambiguous; so is every text if the model has learned no language. A text is
    ambiguous when the second language's score comes within ``min_gap``. Other
    columns are not read; rows that repeat get the same answer.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in slices(batches, max_bytes=_TEXT_BYTES):
            text = batch.column(1)
            known = np.asarray(pc.match_substring_regex(text, r"\p{L}")) & bool(model.languages)
            best, score, gap = (model.decode(model.margins(text)) if model.languages
                                else np.zeros((3, len(text))))
            best = np.where(known, best, len(names) - 1).astype(int)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "lang_pred": pa.array(names[best], pa.string()),
                "score": np.where(known, score, 0.0), "ambiguous": known & (gap < min_gap)})

    return documents.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                 "lang_pred string, score double, ambiguous boolean")
