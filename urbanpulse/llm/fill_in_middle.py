"""Fill-in-the-middle training texts.

A text is cut between lines into prefix, middle and suffix, and its parts are
put in another order behind the marks ``<P>``, ``<S>`` and ``<M>``, so that a
model learns to write what stands between two known parts.

Where the cuts fall depends on the number of lines, so every text has to be
counted before it can be cut. A rolling hash cuts texts into chunks at places
that depend on the bytes there only: texts that share a passage share its
chunks. Each worker remembers the line ends and characters of the chunks it has
counted. A lookup compares the whole chunk, never its hash alone. Summing up
the counts of a text's chunks gives its number of lines and the chunk that
holds a cut, and only that chunk is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.textbytes import content, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHUNK_BYTES = 1024
# Chunks never cross the borders of such pieces, which bounds their size and
# the arrays of the rolling hash.
_PIECE = 1 << 20
_WINDOW = 16
_CACHE_BYTES = 32 << 20
_ENTRY_BYTES = 250
_GEAR = np.random.default_rng(13).integers(0, 1 << 32, 256, dtype=np.uint32)
_CONTINUATION = bytes(range(0x80, 0xC0))


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where a rolling hash of the last ``_WINDOW`` bytes ends a chunk."""
    found = []
    for start in range(0, len(data), _PIECE):
        rolling, width = _GEAR[data[max(start - _WINDOW + 1, 0):start + _PIECE]], 1
        while width < _WINDOW:
            # A window of twice the width is the sum of two neighbours.
            rolling[width:] += rolling[:-width] << np.uint32(width)
            width *= 2
        ends = np.flatnonzero(rolling < (1 << 32) // CHUNK_BYTES) + 1 + max(start - _WINDOW + 1, 0)
        found += [ends[ends > start], [min(start + _PIECE, len(data))]]
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.zeros(0, np.int64)


class ChunkCounts:
    """Line ends and characters of chunks, remembered by their content."""

    def __init__(self, limit: int = _CACHE_BYTES):
        self._limit, self._used = limit, 0
        self._known: dict[bytes, tuple[int, int]] = {}

    def __call__(self, chunk: bytes) -> tuple[int, int]:
        found = self._known.get(chunk)
        if found is None:
            found = chunk.count(b"\n"), len(chunk.translate(None, _CONTINUATION))
            size = len(chunk) + _ENTRY_BYTES
            if self._used + size > self._limit:
                self._known, self._used = {}, 0
            if size <= self._limit:
                self._known[chunk] = found
                self._used += size
        return found


class _Counted:
    """The texts of a batch with the running counts of their chunks."""

    def __init__(self, text: pa.Array, counts: ChunkCounts):
        data, self.at = content(text)
        self._raw = data.tobytes()
        self._ends = np.union1d(chunk_ends(data), self.at[1:])
        self._ends = self._ends[self._ends > 0]
        starts = np.append(0, self._ends[:-1])[:len(self._ends)]
        found = [counts(self._raw[a:b]) for a, b in zip(starts.tolist(), self._ends.tolist())]
        self._sums = np.zeros((len(found) + 1, 2), np.int64)
        np.cumsum(np.array(found, np.int64).reshape(-1, 2), axis=0, out=self._sums[1:])
        # The number of chunks before each text.
        self._first = np.searchsorted(self._ends, self.at, side="right")

    def text(self, i: int) -> bytes:
        return self._raw[self.at[i]:self.at[i + 1]]

    def lines(self) -> np.ndarray:
        """The number of lines of each text; the last may lack its line end."""
        ended = np.diff(self._sums[self._first, 0])
        last = np.frombuffer(b"\n" + self._raw, np.uint8)[self.at[1:]]
        return ended + ((np.diff(self.at) > 0) & (last != ord("\n")))

    def after(self, i: int, lines: int) -> tuple[int, int]:
        """Bytes and characters of text ``i`` up to the end of so many lines."""
        low, high = self._first[i], self._first[i + 1]
        wanted = self._sums[low, 0] + lines
        if lines == 0:
            return 0, 0
        if wanted > self._sums[high, 0]:
            return int(self.at[i + 1] - self.at[i]), int(self._sums[high, 1] - self._sums[low, 1])
        chunk = int(np.searchsorted(self._sums[low:high + 1, 0], wanted)) + low - 1
        start = int(self._ends[chunk - 1]) if chunk else 0
        part = np.frombuffer(self._raw, np.uint8)[start:self._ends[chunk]]
        stop = int(np.flatnonzero(part == ord("\n"))[wanted - self._sums[chunk, 0] - 1]) + 1
        ahead = len(part[:stop].tobytes().translate(None, _CONTINUATION))
        return start + stop - int(self.at[i]), int(self._sums[chunk, 1] - self._sums[low, 1]) + ahead


def _draws(doc_id: Column, seed: str) -> Column:
    """Four numbers that depend on the document and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)])


def fill_in_middle(documents: DataFrame, seed: str = "7", percent: int = 100,
                   suffix_first_percent: int = 50) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n (lines), form,
    prefix_chars, middle_chars and output.

    ``percent`` of the texts are cut; of those, ``suffix_first_percent`` get the
    form ``spm`` (suffix, prefix, middle), the others ``psm``. The rest keeps its
    text in the form ``plain`` with null lengths, and so does a text that is
    null, empty or holds one of the marks. Cuts depend on doc_id and the number
    of lines alone, so repeated rows get equal results; a null doc_id counts as
    an empty one. Parts may be empty. A long text is counted in pieces and takes
    a few times its size in memory. Other columns are not read.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in slices(batches):
            texts = _Counted(batch.column(1), counts)
            lines, rows = texts.lines(), []
            for i, (one, two, drawn, order) in enumerate(batch.column(2).to_pylist()):
                text, n = texts.text(i), int(lines[i])
                if not text or drawn % 100 >= percent or any(m in text for m in marks):
                    rows.append(("plain", None, None, text))
                    continue
                (a, a_chars), (b, b_chars) = (texts.after(i, cut) for cut in
                                              sorted((one % (n + 1), two % (n + 1))))
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                if order % 100 < suffix_first_percent:
                    form, parts = "spm", (marks[1], suffix, marks[0], prefix, marks[2], middle)
                else:
                    form, parts = "psm", (marks[0], prefix, marks[1], suffix, marks[2], middle)
                rows.append((form, a_chars, b_chars - a_chars, b"".join(parts)))
            form, prefix_chars, middle_chars, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lines), pa.array(form), pa.array(prefix_chars, pa.int64()),
                 pa.array(middle_chars, pa.int64()), pa.array(output, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = documents.select("doc_id", "text", _draws(F.col("doc_id"), seed).alias("draws"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(transform, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, "
                                      "middle_chars bigint, output string")


def restored(form: Column, output: Column) -> Column:
    """The original text of an output of :func:`fill_in_middle`."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
