"""Line removal, near duplicates and language identification against plain
Python over all lines, all pairs and held-out texts. Texts that are not read from
the tables are made up for the tests."""

from __future__ import annotations

import collections
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanpulse.llm import language_id, line_spread, near_dedup


@pytest.mark.parametrize("min_sites", [3, 8])
def test_widespread_lines_equal_plain_counting(spark, min_sites):
    rng = np.random.default_rng(min_sites)
    margins = ["", " ", "\t", "  \r"]
    rows = []
    for i in range(400):
        # Low line numbers stand on many sites, high ones on few.
        lines = np.minimum(rng.geometric(0.03, 12), 150)
        text = "\n".join(margins[rng.integers(4)] + (f"line {n}" if n % 9 else "") + margins[rng.integers(4)]
                         for n in lines)
        rows.append((i, text, f"site{rng.geometric(0.1)}" if i % 10 else None))
    rows += [(400, None, "a"), (401, "", "b"), (402, "\n\n", None)]
    sites = collections.defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(" \t\r")].add(site or "")
    wide = {line for line, found in sites.items() if line and len(found) >= min_sites}
    assert 10 < len(wide) < len(sites) - 10
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)
    found = {r.doc_id: r for r in line_spread.remove_widespread_lines(frame, min_sites).collect()}
    for i, text, _ in rows:
        kept = None if text is None else [x for x in text.split("\n") if x.strip(" \t\r") not in wide]
        assert found[i].text == (None if kept is None else "\n".join(kept))
        assert found[i].n_removed == (0 if kept is None else text.count("\n") + 1 - len(kept))


def test_near_duplicate_classes_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    texts = []
    for group in range(60):
        words = [f"g{group}-{x}" if x % 4 else f"w{x % 97}" for x in range(rng.integers(60, 300))]
        texts.append(words)
        for _ in range(rng.integers(0, 7)):
            # Up to a tenth of the words change, so similarities lie on both sides of 0.8.
            copy = list(words)
            for place in rng.integers(0, len(words), rng.integers(0, 2 + len(words) // 20)):
                copy[place] = f"c{rng.integers(1 << 40)}"
            texts.append(copy)
    shingles = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    distinct = {tuple(t): s for t, s in zip(texts, shingles)}
    holders = collections.Counter(itertools.chain.from_iterable(distinct.values()))
    weight = {s: 1 + min(1, math.log(n / len(distinct)) / math.log(near_dedup.RARE)) for s, n in holders.items()}
    own = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both, any_ = shingles[a] & shingles[b], shingles[a] | shingles[b]
        weighted = sum(weight[s] for s in both) / sum(weight[s] for s in any_) if both else 0
        if max(weighted, len(both) / len(any_)) >= near_dedup.SIMILARITY and own[a] != own[b]:
            low, high = sorted((own[a], own[b]))
            own = [low if x == high else x for x in own]
    assert 70 < len(set(own)) < len(texts) - 50
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(frame.repartition(4)).collect()}
    assert [found[i] for i in range(len(texts))] == own


def test_languages_of_unseen_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(documents.filter(~unseen))
    found = language_id.identify(documents.filter(unseen), model).select("doc_id", "lang_pred")
    labelled = documents.filter("lang is not null and text rlike '[a-zA-Z]'").select("doc_id", "lang")
    right = found.join(labelled, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                               F.count(F.lit(1))).first()
    assert right[0] >= 0.98 and right[1] > 50
