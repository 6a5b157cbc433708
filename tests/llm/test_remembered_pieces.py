"""Pieces that were encoded before cost one look-up each."""

from __future__ import annotations

import numpy as np

from urbanpulse.llm.pieces import PieceEncoder


class Counted(str):
    """A text that counts how often it is looked up."""

    looked_up = 0

    def __hash__(self):
        Counted.looked_up += 1
        return super().__hash__()


def test_known_pieces_are_looked_up_once():
    encoder = PieceEncoder(lambda pieces: [np.full(len(p), len(p)) for p in pieces])
    names = [Counted("x" * i) for i in range(50)]
    encoder(names, np.arange(50))
    Counted.looked_up = 0
    ids, at = encoder(names, np.array([3, 0, 2]))
    assert Counted.looked_up == 50
    assert ids.tolist() == [3, 3, 3, 2, 2] and at.tolist() == [0, 3, 3, 5]
