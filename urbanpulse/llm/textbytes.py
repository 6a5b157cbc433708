"""Vectorised work on the UTF-8 bytes of Arrow text columns.

The operators that read whole texts see an Arrow batch as one array of bytes
with the offset of each text. Words, lines and any other substring are spans
of that array, and every span gets a 64-bit hash in constant time from one
running sum (:class:`SpanHasher`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
# Powers up to this one stay in memory, 8 bytes each.
_KEPT_POWERS = (1 << 20) + 1
_WHITESPACE = np.zeros(256, bool)
_WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece stay near ``max_bytes``; a
    longer text stands alone. Null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        text = batch.column(at)
        if text.null_count:
            text = pc.fill_null(text, "")
            batch = batch.set_column(at, column, text)
        ends = np.cumsum(np.diff(offsets(text)))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def offsets(text: pa.Array) -> np.ndarray:
    """Byte offsets (int64) of a string array's values in its data buffer."""
    if not len(text):
        return np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(text.type) else np.int32
    raw = np.frombuffer(text.buffers()[1], kind)[text.offset:text.offset + len(text) + 1]
    return raw.astype(np.int64)


def content(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets of the texts."""
    at = offsets(text)
    data = text.buffers()[2] if len(text) else None
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def mix(value: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


@cache
def _first_powers(base: np.uint64) -> np.ndarray:
    return _computed_powers(base, _KEPT_POWERS)


def _computed_powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _first_powers(base)[:n] if n <= _KEPT_POWERS else _computed_powers(base, n)


class SpanHasher:
    """Hashes of any spans of an array of bytes, or of 64-bit hashes: equal
    contents have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = _VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * _powers(_ODD, len(data)), out=self._sums[1:])
        self._back = _powers(_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        size = (end - start).astype(np.uint64)
        return mix((self._sums[end] - self._sums[start]) * self._back[start] + size * _ODD)

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all spans of one size, by their start."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:n]) * self._back[:n])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                piece: int = SLICE_BYTES) -> np.ndarray:
    """A hash of each span; starts and ends ascend. Works through ``data`` in
    pieces, so that a long text or span does not multiply in memory."""
    found, i = np.zeros(len(starts), np.uint64), 0
    while i < len(starts):
        low = int(starts[i])
        stop = int(np.searchsorted(ends, low + piece, side="right"))
        if stop > i:
            found[i:stop] = SpanHasher(data[low:ends[stop - 1]])(starts[i:stop] - low, ends[i:stop] - low)
        else:
            stop = i + 1
            for start in range(low, int(ends[i]), piece):
                part = data[start:min(start + piece, int(ends[i]))]
                found[i:stop] = mix(found[i:stop] ^ SpanHasher(part)(np.array([0]), np.array([len(part)])))
        i = stop
    return found


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII white space) and the
    number of words before each text."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_WHITESPACE[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def ragged_take(values: np.ndarray, at: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[at[i]:at[i + 1]]`` for each ``i`` of
    ``index``; also the offsets of the runs in the result."""
    size = at[index + 1] - at[index]
    ends = np.zeros(len(index) + 1, np.int64)
    np.cumsum(size, out=ends[1:])
    where = np.arange(ends[-1], dtype=np.int64) + np.repeat(at[index] - ends[:-1], size)
    return values[where], ends


def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; ``at`` holds the offsets of the texts
    in ``values``."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]),
                    values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[at[1:]] - sums[at[:-1]]
