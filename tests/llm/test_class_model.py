"""The class model: its probabilities sum to one, and words go to the classes
that their neighbours ask for, rarer ones too."""

from __future__ import annotations

import numpy as np
import pytest

from urbanpulse.llm import class_lm


def _train(spark, texts, folder):
    training = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    return class_lm.train(training, class_lm.count_words(training).cache(), folder)


@pytest.fixture(scope="module")
def alternating(spark, tmp_path_factory):
    """Texts in which every word of one kind is followed by one of the other;
    more words than move on their own."""
    rng = np.random.default_rng(8)
    order = [rng.permutation(np.repeat(np.arange(2500), 24)) for _ in range(2)]
    words = np.column_stack([np.char.add("a", order[0].astype(str)), np.char.add("b", order[1].astype(str))]).ravel()
    texts = [" ".join(part) for part in np.split(words, 60)]
    return _train(spark, texts, str(tmp_path_factory.mktemp("class_model")))


def _classes_of(model, words):
    import pyarrow as pa

    keys, ending, _ = class_lm._tokens(pa.array([" ".join(words)]))
    n, units = model.head.find(keys, ending)
    assert (n == 24).all() and (units >= class_lm._OWN).all()
    return units, model.classes[units]


def test_words_of_one_kind_share_classes(alternating):
    units, first = _classes_of(alternating, [f"a{i}" for i in range(2500)])
    others, second = _classes_of(alternating, [f"b{i}" for i in range(2500)])
    assert sum((u >= class_lm._MOVING).sum() for u in (units, others)) == 5000 - class_lm.MOVERS
    kinds = np.array([np.bincount(c, minlength=class_lm.CLASSES) for c in (first, second)])
    assert kinds.min(0).sum() < 0.02 * kinds.sum()


@pytest.mark.parametrize("texts", [None, ["one two two", "three", None, "", "one one four two"]])
def test_probabilities_sum_to_one(spark, alternating, tmp_path, texts):
    model = alternating if texts is None else _train(spark, texts, str(tmp_path))
    assert (10 ** model.follows).sum(1) == pytest.approx(np.ones(class_lm.CLASSES))
    own = model.classes[np.where(model.head.units > 0, model.head.units, 1 + model.head.endings)]
    seen = np.bincount(own, model.head.counts - model.discount, class_lm.CLASSES)
    used = np.unique(own)
    assert ((seen + model.unseen) / model.class_tokens)[used] == pytest.approx(np.ones(len(used)))
    assert class_lm._END not in used
