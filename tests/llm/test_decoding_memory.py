"""Decoding takes working memory in proportion to the text, and little of it."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa

from urbanpulse.llm.segment_bpe import WordBpe


def test_decoding_takes_little_more_memory_than_the_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = WordBpe(file.read())
    text = "national responsibility " * 40_000
    ids, at = model.encode(pa.array([text, "", text]))
    tracemalloc.start()
    try:
        decoded = model.decode(ids, at)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert decoded[0] == decoded[2] and decoded[1].as_py() == ""
    assert peak < 12 * decoded.nbytes
