"""Unbroken words of many letters are encoded as the tokenizers library does."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from urbanpulse.llm.segment_bpe import WordBpe


@pytest.mark.parametrize("letters", ["x", "ea", "abcdefghijklmnopqrstuvwxyz", "漢é-a"])
def test_long_words(letters):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        settings = file.read()
    library = Tokenizer.from_str(settings)
    library.no_truncation()
    library.no_padding()
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list(letters), n)) for n in (1, 2, 3, 64, 65, 1000, 100_000)]
    ids, at = WordBpe(settings).encode(pa.array([*texts, " ".join(texts)]))
    for i, text in enumerate([*texts, " ".join(texts)]):
        assert ids[at[i]:at[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids
