"""Word passages, phrases and fill-in-the-middle texts against plain Python. All
texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanpulse.llm import fill_in_middle as middles
from urbanpulse.llm import phrases, textbytes, words_kept_once

SCHEMA = "doc_id bigint, text string, lang string, kept string, n int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, vocabulary, words))


A, B, C = prose(1, 130), prose(2, 60), prose(3, 49)
LONG = prose(4, 400_000)
TEXTS = [
    None, "", " \t\n", "one", A, f"x {A} y", f"{A}", f"{B}\n\n{A[:300]}", f"{C} z {C} {C}", f"q {C}",
    " \t".join(B.split(" ")), f"{prose(5, 30)} {' '.join(A.split(' ')[20:69])} end",
    f"{prose(6, 30)} {' '.join(A.split(' ')[20:70])} end", f"{prose(6, 30)}  {' '.join(A.split(' ')[20:71])}",
    "same " * 200, "same " * 60 + "other", LONG, f"é 漢字 🙂 {LONG[90_000:1_200_000]} end", "u" * 9_000_000,
    f"{'u' * 9_000_000} {B}", f"{B} {B}", f"{A} {B}", f"{prose(1, 90)} {B}",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "en"][i % 2], "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def kept_once(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, str]]:
    holders, out = {}, {}
    split = {i: WORDS.findall(t or "") for i, t in texts.items()}
    for i in sorted(split):
        for k in range(len(split[i]) - size + 1):
            holders.setdefault(hash(tuple(split[i][k:k + size])), i)
    for i, words in split.items():
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - size + 1):
            if holders[hash(tuple(words[k:k + size]))] < i:
                gone[k:k + size] = True
        left = " ".join(w for w, g in zip(words, gone) if not g)
        out[i] = len(words), int(gone.sum()), left
    return out


@pytest.mark.parametrize("size", [50, 7])
def test_words_of_earlier_documents_go(documents, nothing, size):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept)
             for r in words_kept_once.keep_words_once(documents, size).collect()}
    assert found == kept_once(dict(enumerate(TEXTS)), size)
    assert words_kept_once.keep_words_once(nothing, size).count() == 0


def test_random_passages_agree_with_all_windows(spark):
    rng = np.random.default_rng(8)
    texts = {i: " ".join(prose(int(rng.integers(0, 6)), 200).split(" ")[a:a + b])
             for i, (a, b) in enumerate(rng.integers(0, 150, (300, 2)))}
    rows = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id bigint, text string")
    found = words_kept_once.keep_words_once(rows).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == kept_once(texts, 50)


def test_rows_without_id_and_repeated_rows_stay_defined(spark):
    rows = spark.createDataFrame([(None, A), (1, A), (1, A), (2, A)], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in words_kept_once.keep_words_once(rows).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 130)]


def test_window_lengths_double():
    assert words_kept_once.levels(50) == [13, 25, 50]
    assert all(b <= 2 * a for n in range(1, 300) for a, b in zip(words_kept_once.levels(n), words_kept_once.levels(n)[1:]))


def test_spans_hash_alike_in_any_piece():
    data = np.frombuffer(b"ab cdefghijkl ab cdefghijkl", np.uint8)
    starts, ends = np.array([0, 3, 14, 17]), np.array([2, 13, 16, 27])
    for piece in (3, 5, 100):
        one, two, three, four = textbytes.span_hashes(data, starts, ends, piece)
        assert one == three and two == four and one != two


def mined(rows, max_words=3, least=10, top=2000):
    """lang, rank, phrase, a, l, r, n, score of all phrases by plain counting."""
    count, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                for k in range(len(words) - size + 1):
                    count[lang or "und", tuple(words[k:k + size])] += 1
    found = collections.defaultdict(list)
    frequent = {k: a for k, a in count.items() if a >= least}
    for (lang, words), a in frequent.items():
        inside = [b for (other, longer), b in frequent.items() if other == lang and len(longer) > len(words)
                  and any(longer[k:k + len(words)] == words for k in range(len(longer)))]
        if len(words) == 1 or any(100 * b >= 50 * a for b in inside):
            continue
        cuts = [(10**6 * a * a // (count[lang, words[:k]] * count[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, items in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(items)[:top], 1)}


@pytest.mark.parametrize("max_words, block", [(3, 1 << 23), (4, 3000)])
def test_phrases_equal_plain_counting(spark, nothing, monkeypatch, max_words, block):
    monkeypatch.setattr(phrases, "_BLOCK_BYTES", block)
    rng, marks = np.random.default_rng(3), [" ", " ", " ", "  ", "\t ", ". ", ", ", "\n", "\r\n", "!? "]
    vocabulary = ["New", "york", "ÉTÉ", "été", "a b", "the", "THE", "of", "🙂", "x\x01y"]
    rows = [("".join(vocabulary[int(w)] + marks[int(m)] for w, m in zip(
        np.minimum(rng.geometric(0.3, 200), 10) - 1, rng.integers(0, 10, 200))), ["en", "fr", None][i % 3])
        for i in range(40)] + [(None, "en"), ("", "de"), ("...", None), (" lone ", "it")]
    frame = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = {tuple(r) for r in phrases.collocations(frame, max_words).collect()}
    assert found == mined(rows, max_words)
    top = {tuple(r) for r in phrases.collocations(frame, max_words, per_language=5).collect()}
    assert top == mined(rows, max_words, top=5)
    assert phrases.collocations(nothing).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3 * 10**13 + 7, 4 * 10**13 + 1, 10**14 - 1
    row = spark.createDataFrame([(a, left, right)], "a bigint, l bigint, r bigint")
    assert row.select(phrases._score("a", "l", "r")).first()[0] == 10**6 * a * a // (left * right)


def middle(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < 50:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middles_equal_plain_cuts_and_restore(spark, nothing):
    rng = np.random.default_rng(5)
    parts = ["\n", "\n", "\n\n", "é", "漢字", "🙂", "plain words", "<P", "<", ">", "\r\n", prose(9, 300)]
    texts = TEXTS + ["\n", "\n\n", "a\n", "a\nb", "with <M> mark\nx", "<P<P\n>", "\n".join([LONG] * 3)]
    texts += ["".join(parts[int(k)] for k in rng.integers(0, len(parts), rng.integers(1, 60))) for _ in range(200)]
    frame = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = middles.fill_in_middle(frame)
    found = found.withColumn("restored", middles.restored(F.col("form"), F.col("output"))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: middle(i, t) for i, t in enumerate(texts)}
    assert all(r.restored == (texts[r.doc_id] or "") for r in found)
    assert middles.fill_in_middle(nothing).count() == 0
    plain = middles.fill_in_middle(frame, percent=0).filter("form != 'plain'")
    assert plain.count() == 0


def test_small_chunk_memory_changes_nothing():
    counts = middles.ChunkCounts(limit=600)
    chunks = [b"a\n", b"\n" * 5, "é\n".encode(), b"x" * 700] * 3
    assert [counts(c) for c in chunks] == [(1, 2), (5, 5), (1, 2), (0, 700)] * 3
