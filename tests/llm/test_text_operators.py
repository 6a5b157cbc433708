"""Text operators against plain Python on small, partly odd texts. All texts
are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from urbanpulse.llm import (class_lm, components, exact_dedup, language_id, line_spread, mixing,
                            near_dedup, quality_rules, repeated_passages, segment_bpe, token_files)

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, vocabulary: int = 500) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, vocabulary, words))


BASE = prose(1, 200)
NEAR = " ".join(["other", *BASE.split(" ")[1:]])
TEXTS = [None, "", " \t\n", "a", BASE, BASE, BASE.replace(" ", "  ", 3), NEAR, prose(2, 3000),
         "été à la mer <|endoftext|> İstanbul 漢字 🙂", "x" * 3000, prose(3, 90) + "\n" + BASE,
         "same line\nsame line\n\nother line\nsame line", prose(4, 40) + "\x85 \x1c b"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "en", "fr"][i % 3], f"s{i % 4}" if i % 5 else None, "x")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates(documents, nothing):
    found = by_id(exact_dedup.exact_duplicates(documents))
    same = collections.defaultdict(list)
    for i, t in enumerate(TEXTS):
        same[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    for text, ids in same.items():
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (ids[0], len(ids), i == ids[0])
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_merged_filters_equal_one_filter():
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 1 << 64, 500, np.uint64) for _ in range(4)] + [np.full(900, 7, np.uint64)]
    parts[1][:100] = parts[0][:100]
    segments = [b for p in parts
                for b in exact_dedup._build([pa.record_batch({"f": p.view(np.int64)})])]
    rows = pa.Table.from_batches(segments).sort_by("block")
    found = pa.Table.from_batches(exact_dedup._repeated(rows.to_batches(max_chunksize=50)))
    counts = collections.Counter(np.concatenate(parts).view(np.int64).tolist())
    assert dict(zip(*found.to_pydict().values())) == {k: n for k, n in counts.items() if n > 1}


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003, np.uint64).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, width), width, len(ids)) == ids).all()


def test_token_files(documents, nothing, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    manifest = token_files.write_token_files(documents, file, f"{scratch}/a", end_id=2)
    found, start = by_id(token_files.read_token_files(manifest, max_ids=700)), 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)
    empty = token_files.write_token_files(nothing, file, f"{scratch}/b")
    assert token_files.read_token_files(empty).count() == 0


def test_bpe_equals_the_library(documents, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found = by_id(segment_bpe.encode_and_decode(documents, file))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert segment_bpe.encode_and_decode(nothing, file).count() == 0


def test_widespread_lines_go(spark, nothing):
    rows = [(i, f"own {i}\n menu \n\nmenu", "en", f"site{i % 12}", "x") for i in range(40)]
    rows += [(100 + i, "rare\nmenu", "en", f"site{i % 5}", "x") for i in range(20)] + [(200, None, None, None, None)]
    found = by_id(line_spread.remove_widespread_lines(spark.createDataFrame(rows, SCHEMA)))
    assert found[3].text == "own 3\n" and found[3].n_removed == 2 and found[3].n_lines == 4
    assert found[101].text == "rare" and found[200].text is None and found[200].n_lines == 0
    assert line_spread.remove_widespread_lines(nothing).count() == 0


def test_repeated_passages(documents, nothing):
    size = 60
    texts = [(t or "").encode() for t in TEXTS]
    starts = collections.Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    found = by_id(repeated_passages.remove_repeated_passages(documents, size))
    for i, t in enumerate(texts):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - size + 1):
            if starts[t[k:k + size]] > 1:
                gone[k:k + size] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(t) else 0
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == \
            (len(t), int(gone.sum()), spans, kept)
    assert repeated_passages.remove_repeated_passages(nothing, size).count() == 0


def test_near_duplicates(documents, nothing):
    found = by_id(near_dedup.near_duplicates(documents))
    assert {found[i].class_id for i in (4, 5, 6, 7)} == {4}
    assert found[4].kept and not found[7].kept and found[4].class_size == 4
    assert all(found[i].class_id == i for i in range(len(TEXTS)) if i not in (4, 5, 6, 7))
    assert near_dedup.near_duplicates(nothing).count() == 0


def edited(words: list[str], seed: int, changes: int) -> list[str]:
    """The words with every n-th one replaced, shifted by the seed."""
    out, step = list(words), len(words) // changes
    for k in range(changes):
        out[k * step + seed % step] = f"e{seed}-{k}"
    return out


def test_copies_unlike_each_other_join_their_original(spark):
    original = prose(11, 400, 100_000).split(" ")
    texts = [original, *(edited(original, seed, 8) for seed in range(300))]
    rows = [(1000 - i, " ".join(words)) for i, words in enumerate(texts)]
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")))
    together = sum(row.class_id == found[1000].class_id for row in found.values())
    assert together >= 0.99 * len(rows)


def test_pages_of_one_template_find_their_copies(spark):
    template = prose(12, 400, 100_000).split(" ")
    pages = [edited(template, seed, 8) for seed in range(1000)]
    copies = [edited(page, 5000 + 7 * seed, 8) for seed, page in enumerate(pages)]
    rows = [(i, " ".join(words)) for i, words in enumerate(pages + copies)]
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")))
    missed = sum(found[i].class_id != found[i + 1000].class_id for i in range(1000))
    assert missed <= 3


def test_shingle_weights_do_not_fade_in_large_tables(spark):
    often = "a b c d e"
    for size in (2000, 20_000):
        rows = spark.range(size).selectExpr(
            f"concat(if(id % 10 = 0, '{often}', ''), "
            "array_join(transform(sequence(1, 60), x -> concat(' ', id, '-', x)), '')) text")
        idf = near_dedup.inverse_frequencies(rows)
        keys = [near_dedup.shingles(pa.array([text]))[0] for text in (often, "7-1 7-2 7-3 7-4 7-5")]
        assert idf(keys[0]) == pytest.approx(4 / 3) and idf(keys[1]) == 2


def test_block_similarity_counts_repeated_shingles():
    words = [prose(k, 60, 3).split(" ") for k in range(5)]
    words[3] = words[1][:55] + ["new"]
    grams = [collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4)) for w in words]
    idf = near_dedup.Weights(np.zeros(0, np.uint64), np.zeros(0))
    found = near_dedup.block_similarity(pa.array([" ".join(w) for w in words]), np.array([0, 1]),
                                        np.array([2, 3, 4]), idf)
    for i, a in enumerate((0, 1)):
        for j, b in enumerate((2, 3, 4)):
            a_, b_ = grams[a], grams[b]
            assert found[i, j] == pytest.approx(max((a_ & b_).total() / (a_ | b_).total(),
                                                    len(a_ & b_) / len(a_ | b_)))


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 5), (200, 201), (203, 202), (202, 201)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in [*range(31), 100]}, **{i: 200 for i in range(200, 204)}}


def test_quality_measures(documents, nothing):
    found = by_id(quality_rules.judge_quality(documents))
    for i, text in enumerate(TEXTS):
        words = WORDS.findall(text or "")
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert quality_rules.judge_quality(nothing).count() == 0


def test_texts_without_common_words_fail(spark):
    rng = np.random.default_rng(8)
    common = [f"c{chr(97 + k)}" for k in range(20)]

    def text(words: int, share: float) -> str:
        rare = ["".join(map(chr, rng.integers(97, 123, 5))) for _ in range(words)]
        return " ".join(str(rng.choice(common)) if rng.random() < share else w for w in rare)

    clean = [(i, text(60 if i % 2 else 600, 0.3), "en") for i in range(200)]
    strange = [(1000 + i, text(60 if i % 2 else 600, 0), None) for i in range(20)]
    found = by_id(quality_rules.judge_quality(
        spark.createDataFrame(clean + strange, "doc_id bigint, text string, lang string")))
    assert all(row.kept == (i < 1000) for i, row in found.items())


def test_class_model_base_score(documents, nothing):
    training = documents.filter("doc_id % 2 = 0")
    tokens = [[*WORDS.findall("".join(c.lower() if c.isascii() else c for c in t or "")), None] for t in TEXTS]
    counts = collections.Counter(w for t in tokens[::2] for w in t)
    total, types = sum(counts.values()), len(counts)
    found = by_id(class_lm.score_texts(documents, training))
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
            len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score <= 0
    assert class_lm.score_texts(nothing, nothing).count() == 0


def test_language_identification(spark, nothing):
    parts = {"en": "the and with tion", "fr": "que les ment été", "de": "und der ung für"}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(parts[k].split(), 30)), k, "s", "x")
            for i, k in enumerate(list(parts) * 20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.train(docs.filter("doc_id >= 30"))
    found = by_id(language_id.identify(docs, model))
    assert all(found[r[0]].lang_pred == r[2] and 0 <= found[r[0]].score <= 1 for r in rows)
    odd = spark.createDataFrame([(0, None), (1, "12 !"), (2, "")], "doc_id bigint, text string")
    assert {r.lang_pred for r in language_id.identify(odd, model).collect()} == {"und"}
    untrained = language_id.train(nothing)
    assert {r.lang_pred for r in language_id.identify(docs, untrained).collect()} == {"und"}


@pytest.mark.parametrize("languages", [1, 2, 4, 7, 8, 40])
def test_codewords_differ(languages):
    code = language_id.codewords(languages)
    assert len({tuple(row) for row in code.tolist()}) == languages


def test_mixture_meets_its_targets(spark, nothing):
    cells = spark.createDataFrame([("a", "en", 600), ("a", "fr", 200), ("b", "en", 100), ("b", "fr", 100)],
                                  "source string, lang string, tokens bigint")
    targets = {"source": spark.createDataFrame([("a", 0.7), ("b", 0.3)], "source string, target double"),
               "lang": spark.createDataFrame([("en", 0.6), ("fr", 0.4)], "lang string, target double")}
    fitted = mixing.rake(cells, targets, max_gain=10).toPandas()
    assert fitted.groupby("source").weight.sum().to_dict() == pytest.approx({"a": 0.7, "b": 0.3}, abs=2e-3)
    assert fitted.groupby("lang").weight.sum().to_dict() == pytest.approx({"en": 0.6, "fr": 0.4}, abs=2e-3)
    rows = [(i, prose(i, 20), "en", "a" if i % 10 else "b", "x") for i in range(400)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA)).toPandas()
    drawn = mixed[mixed.source == "a"]
    assert abs(drawn.kept.mean() - drawn.probability.mean()) < 0.1 and len(mixed) == 400
    assert mixing.mix_documents(nothing).count() == 0


def test_rare_languages_reach_their_targets(spark):
    rows = [(i, prose(i, 20), "en" if i % 100 < 90 else "fr" if i % 100 < 99 else "de", "a", "x")
            for i in range(1000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_documents(frame, kept_tokens=0.3).toPandas()
    reached = (mixed.tokens * mixed.probability).groupby(mixed.lang).sum()
    wanted = {"en": 0.9 ** 0.8, "fr": 0.09 ** 0.8, "de": 0.01 ** 0.8}
    wanted = {k: v / sum(wanted.values()) for k, v in wanted.items()}
    assert (reached / reached.sum()).to_dict() == pytest.approx(wanted, rel=5e-3)
    assert mixed.groupby("lang").lang_reached.first().to_dict() == pytest.approx(wanted, rel=5e-3)
    # With more tokens to draw, the rarest language gives all it has and says so.
    mixed = mixing.mix_documents(frame, kept_tokens=0.9).toPandas()
    assert (mixed.tokens * mixed.probability).sum() == pytest.approx(0.9 * mixed.tokens.sum(), rel=1e-3)
    rare = mixed[mixed.lang == "de"]
    assert rare.kept.all() and (rare.lang_reached < 0.9 * rare.lang_target).all()


@pytest.mark.parametrize("size", [2000, 20_000])
def test_one_rare_document_costs_no_others(spark, size):
    rows = [(i, "a few words", "en", "a", "x") for i in range(size)] + [(size, "quelques mots rares", "fr", "b", "x")]
    for given in (rows[:-1], rows):
        mixed = mixing.mix_documents(spark.createDataFrame(given, SCHEMA)).toPandas()
        assert mixed.kept.mean() == pytest.approx(mixing.KEPT_TOKENS, abs=0.04)


def test_raking_equals_plain_proportional_fitting(spark):
    rng = np.random.default_rng(11)
    tokens = rng.integers(1, 1000, (5, 4, 3)).astype(float)
    goals = [rng.dirichlet(np.full(n, 5.0)) for n in tokens.shape]
    names = ("source", "lang", "topic")
    cells = spark.createDataFrame([(*map(str, at), int(n)) for at, n in np.ndenumerate(tokens)],
                                  "source string, lang string, topic string, tokens bigint")
    targets = {name: spark.createDataFrame([(str(i), float(x)) for i, x in enumerate(goal)], f"{name} string, target double")
               for name, goal in zip(names, goals)}
    weight = tokens / tokens.sum()
    for _ in range(200):
        for axis, goal in enumerate(goals):
            others = tuple(k for k in range(3) if k != axis)
            weight = weight * np.expand_dims(goal / weight.sum(axis=others), others)
    fitted = mixing.rake(cells, targets, tolerance=1e-9, max_rounds=40)
    for r in fitted.collect():
        assert r.weight == pytest.approx(weight[int(r.source), int(r.lang), int(r.topic)], rel=1e-5)
    rates = mixing.drawing_rates(fitted, 0.8).toPandas()
    assert (rates.rate * rates.share).sum() == pytest.approx(0.8)
    open_cells = rates[rates.rate < 1]
    assert np.ptp(open_cells.rate * open_cells.share / open_cells.weight) < 1e-6


def test_pipeline_stages(spark, documents, nothing):
    import corpus_pipeline

    for docs in (documents, nothing):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").columns == docs.columns


def test_remembered_pieces_stay_within_their_bytes():
    from urbanpulse.llm.pieces import PieceEncoder

    calls = []
    encoder = PieceEncoder(lambda pieces: [calls.append(p) or np.array([len(p)]) for p in pieces], limit=2000)
    for round_ in range(5):
        names = [f"{round_}-{i}" * 3 for i in range(20)]
        ids, at = encoder(names, np.array([3, 0, 3]))
        assert ids.tolist() == [len(names[3]), len(names[0]), len(names[3])] and at.tolist() == [0, 1, 2, 3]
        assert len(encoder._ids) <= 40


def test_unlike_texts_in_a_large_bucket_are_compared_once_with_all(spark):
    # A template with many copies that differ in a word, and five other texts.
    copies = [(i, f"{prose(50, 60)} end{i}", 0) for i in range(1200)]
    others = [(5000 + i, prose(60 + i, 60), 5000 + i) for i in range(5)]
    others.append((6000, f"{prose(50, 60)} last", 6000))
    members = spark.createDataFrame(copies + others, "id bigint, text string, class bigint")
    idf = near_dedup.Weights(np.zeros(0, np.uint64), np.zeros(0))
    crowds = members.selectExpr("0 band", "cast(1 as bigint) bucket", "id", "class").checkpoint()
    links = near_dedup._crowd_links(members.select("id", "text"), crowds, idf, 0.8)
    found = {(r.a, r.b) for r in links.collect()}
    assert found and all(b == 6000 and a < 1200 for a, b in found)


def test_repeated_rows_are_scored_each_on_their_own(spark):
    rows = spark.createDataFrame([(1, "one two two"), (1, "one two two"), (1, "three"), (2, "one"), (None, None)],
                                 "doc_id bigint, text string")
    found = class_lm.score_texts(rows, rows).collect()
    counts = {"one": 3, "two": 4, "three": 1, None: 5}
    total = sum(counts.values())

    def base(*tokens):
        return sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in (*tokens, None))

    expected = [(4, 4, base("one", "two", "two"))] * 2 + [(2, 2, base("three")), (2, 2, base("one")), (1, 1, base())]
    assert sorted((r.n_tokens, r.n_known) for r in found) == sorted(e[:2] for e in expected)
    assert sorted(r.base_score for r in found) == pytest.approx(sorted(e[2] for e in expected))
    again = [r.score for r in found if r.n_tokens == 4]
    assert again[0] == pytest.approx(again[1])


@pytest.mark.parametrize("size", [398, 399, 400, 401, 402])
def test_passages_around_the_shortest_length_that_goes(spark, size):
    rng = np.random.default_rng(size)

    def letters(n):
        return bytes(rng.integers(97, 123, n, np.uint8)).decode()

    shared = letters(size)
    # Different neighbours on either side end the passage exactly there.
    texts = [f"{letters(700)}{a}{shared}{b}{letters(900)}" for a, b in ("AB", "CD", "EF")] + [shared, letters(500)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(repeated_passages.remove_repeated_passages(frame))
    gone = size if size >= 400 else 0
    assert [found[i].n_removed for i in range(5)] == [gone] * 4 + [0]
    assert [bytes(found[i].kept).decode() for i in range(5)] == [
        t.replace(shared, "") if gone else t for t in texts]
