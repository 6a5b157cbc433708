"""Token ids of many texts, encoding each distinct piece once.

A text is the sequence of its pieces (words with what belongs to them), and a
tokeniser that never merges across pieces gives a piece the same ids wherever
it stands. Arrow numbers the distinct pieces of a batch, a callback encodes
those that the cache lacks, and numpy lays the ids out again.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np

from urbanpulse.llm.textbytes import ragged_take

_KEPT: dict[tuple, object] = {}


def once_per_worker(kind: Callable, *args):
    """``kind(*args)``, kept for later tasks of the same Python worker so that
    they find the pieces that earlier ones encoded. One object is kept."""
    key = (kind, *args)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = kind(*args)
    return _KEPT[key]


# What a remembered piece takes besides its characters and ids.
_ENTRY_BYTES = 190


class PieceEncoder:
    """``encode`` maps a list of distinct pieces to one array of ids each.
    Remembered pieces take about ``limit`` bytes at most; their ids lie in one
    array, and a piece's number tells where."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], limit: int = 96 << 20):
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._used, self._numbers = 0, {}
        self._ids, self._at = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        found = self._encode(pieces)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._numbers.update(zip(pieces, range(len(self._at) - 1, len(self._at) - 1 + len(pieces))))
        self._ids = np.concatenate([self._ids, *found], dtype=np.uint32, casting="unsafe")
        self._at = np.append(self._at, self._at[-1] + np.cumsum(sizes))
        self._used += sum(map(len, pieces)) + 4 * int(sizes.sum()) + _ENTRY_BYTES * len(pieces)

    def __call__(self, pieces: list[str], index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids (uint32) of ``pieces[i]`` for each ``i`` of ``index``, and
        their offsets."""
        if self._used > self._limit:
            self._forget()
        number = np.fromiter(map(self._numbers.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(number < 0)
        if len(new):
            number[new] = np.arange(len(new)) + len(self._at) - 1
            self._learn([pieces[i] for i in new.tolist()])
        return ragged_take(self._ids, self._at, number[index])
