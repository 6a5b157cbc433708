"""Byte-pair encoding with segment trees, and decoding.

For each word the ranks of its adjacent symbol pairs are the leaves of a
segment tree whose nodes hold the smallest rank below them, the leftmost one
on ties. The root therefore names the next merge. A merge changes at most
three leaves, each updated along its path to the root, until no pair of the
word can be merged. Words of similar length share one array, so each step
advances all of them; where only a few have a length, such as very long ones,
each is merged alone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from urbanpulse.llm.pieces import PieceEncoder, once_per_worker
from urbanpulse.llm.textbytes import content, ragged_take, slices

_NONE = np.iinfo(np.int64).max
_FEW = 16  # words of similar length that are faster merged one by one
_TEXT_BYTES = 1 << 20  # text encoded at once; working memory is many times that


# Words of Latin letters with punctuation after them: one piece for the letters
# in lower case and one for the rest, whatever the library's Unicode version.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]*)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class MergeTable:
    """Vocabulary and ranked merges of a BPE model with word ends."""

    def __init__(self, model: dict):
        self.vocab: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        letters = _byte_letters()
        self._inner = np.array([self.vocab[c] for c in letters], np.int64)
        self._last = np.array([self.vocab[c + suffix] for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([self.vocab[a] for a, _ in merges], np.int64)
        right = np.array([self.vocab[b] for _, b in merges], np.int64)
        self._merged = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        keys = left << 32 | right
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._rank_of = dict(zip(self._keys.tolist(), self._order.tolist()))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._order[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and the offsets of the words in them."""
        at = np.append(0, np.cumsum([len(w) for w in words])).astype(np.int64)
        data, sizes = np.frombuffer(b"".join(words), np.uint8), np.diff(at)
        symbols = self._inner[data]
        symbols[at[1:] - 1] = self._last[data[at[1:] - 1]]
        kept = np.ones(len(symbols), bool)
        width = 2
        while width < 2 * sizes.max(initial=0):
            rows = np.flatnonzero((sizes > width // 2) & (sizes <= width) & (sizes > 1))
            step = max(1, (1 << 18) // width)
            if len(rows) < _FEW:
                for row in rows:
                    word = symbols[at[row]:at[row + 1]]
                    word[:] = self._merge_one(word)
                    kept[at[row]:at[row + 1]] = word >= 0
                rows = rows[:0]
            for part in np.split(rows, range(step, len(rows), step)):
                if len(part):
                    where = at[part][:, None] + np.arange(width)
                    inside = np.arange(width) < sizes[part][:, None]
                    merged = self._merge_all(symbols[np.where(inside, where, 0)], inside, width)
                    symbols[where[inside]] = merged[inside]
                    kept[where[inside]] = merged[inside] >= 0
            width *= 2
        ends = np.append(0, np.cumsum(kept))
        return symbols[kept], ends[at]

    def _merge_one(self, word: np.ndarray) -> list[int]:
        """Merge the symbols of one word; those merged into one before them
        become -1. A leaf's way to the root ends where nothing changes."""
        width = 1 << (len(word) - 1).bit_length()
        tree = np.full(2 * width, _NONE, np.int64)
        rank = self._ranks(word[:-1], word[1:])
        pairs = np.flatnonzero(rank >= 0)
        tree[width + pairs] = rank[pairs] * width + pairs
        level = width
        while level > 1:
            tree[level // 2:level] = np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2])
            level //= 2
        tree, symbol = tree.tolist(), [*word.tolist(), -1]
        after, before = list(range(1, len(word) + 2)), list(range(-1, len(word)))
        ranks, none = self._rank_of, int(_NONE)

        def put(left: int, right: int) -> None:
            found = ranks.get(symbol[left] << 32 | symbol[right]) if symbol[right] >= 0 and symbol[left] >= 0 else None
            node = width + left
            tree[node] = none if found is None else found * width + left
            while node > 1:
                low = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == low:
                    break
                tree[node] = low

        while tree[1] != none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            following = after[gone]
            symbol[at], symbol[gone] = int(self._merged[rank]), -1
            after[at], before[following] = following, at
            put(gone, following)
            put(at, following)
            if before[at] >= 0:
                put(before[at], at)
        return symbol[:-1]

    def _merge_all(self, words: np.ndarray, inside: np.ndarray, width: int) -> np.ndarray:
        """Merge the symbols of each row; those merged into one before them
        become -1."""
        n = len(words)
        symbol = np.full((n, width + 1), -1, np.int64)
        symbol[:, :width][inside] = words[inside]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE, np.int64)

        def leaf(rows, left, right):
            rank = self._ranks(symbol[rows, left], symbol[rows, right])
            valid = (rank >= 0) & (symbol[rows, right] >= 0) & (symbol[rows, left] >= 0)
            return np.where(valid, rank * width + left, _NONE)

        every = np.arange(n)[:, None]
        tree[:, width:] = leaf(every, np.arange(width)[None, :], np.arange(1, width + 1)[None, :])
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2],
                                                   tree[:, level + 1:2 * level:2])
            level //= 2

        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            following = np.minimum(after[rows, gone], width)
            previous = before[rows, at]
            symbol[rows, at] = self._merged[rank]
            symbol[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            tree[rows, width + gone] = _NONE
            tree[rows, width + at] = leaf(rows, at, following)
            inner = np.flatnonzero(previous >= 0)
            tree[rows[inner], width + previous[inner]] = leaf(rows[inner], previous[inner], at[inner])
            for changed in (gone, at, np.where(previous >= 0, previous, at)):
                node = (width + changed) >> 1
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node >> 1
            rows = rows[tree[rows, 1] != _NONE]
        return symbol[:, :width]


class WordBpe:
    """Encoder and decoder of a tokenizer file whose pieces never span white
    space. Normalisation and the split into pieces are the file's own."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        self._merges = MergeTable(settings["model"])
        self._special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        # The library normalises and splits only, for which it needs no vocabulary.
        bare = {"type": "BPE", "vocab": {}, "merges": []}
        self._tokenizer = Tokenizer.from_str(json.dumps(
            settings | {"model": bare, "added_tokens": [], "post_processor": None}))
        names = sorted(self._special, key=len, reverse=True)
        self._cut = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self._bytes = {c: b for b, c in enumerate(_byte_letters())}
        self._encoder = PieceEncoder(self._encode)
        by_id = {i: t for t, i in [*self._merges.vocab.items(), *self._special.items()]}
        self._texts = pa.array([by_id.get(i, "") + " " for i in range(max(by_id) + 1)], pa.large_string())

    def _split(self, word: str) -> list[bytes | int]:
        """The pieces of a word as bytes; a special token is its id."""
        out: list[bytes | int] = []
        for part in self._cut.split(word) if self._cut and "<" in word else (word,):
            if part in self._special:
                out.append(self._special[part])
            elif part:
                normal = self._tokenizer.normalizer.normalize_str(part)
                found = self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)
                out += [bytes(map(self._bytes.__getitem__, piece)) for piece, _ in found if piece]
        return out

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        pieces: dict[bytes | int, int] = {}
        order, count = [], []
        for word in words:
            plain = _PLAIN.fullmatch(word)
            if plain and "<" not in word:
                found = [x.encode() for x in (plain[1].lower(), plain[2]) if x]
            else:
                found = self._split(word)
            order += [pieces.setdefault(p, len(pieces)) for p in found]
            count.append(len(found))
        ids, at = self._merges.encode([p if isinstance(p, bytes) else b"!" for p in pieces])
        for piece, i in pieces.items():
            if isinstance(piece, int):
                ids[at[i]] = piece
        ids, at = ragged_take(ids.astype(np.uint32), at, np.array(order, np.int64))
        edges = at[np.append(0, np.cumsum(count)).astype(np.int64)].tolist()
        return [ids[a:b] for a, b in zip(edges, edges[1:])]

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32), and the offsets of the texts in them."""
        cut = pc.ascii_split_whitespace(text)
        numbered = cut.flatten().dictionary_encode()
        ids, at = self._encoder(numbered.dictionary.to_numpy(zero_copy_only=False).tolist(),
                                np.asarray(numbered.indices).astype(np.int64))
        return ids, at[np.asarray(cut.offsets).astype(np.int64) - cut.offsets[0].as_py()]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> pa.Array:
        """The text of each run of ids: their tokens, word ends included, with
        one space between them."""
        tokens = self._texts.take(pa.array(ids))
        data, edges = content(tokens)
        size = edges[at[1:]] - edges[at[:-1]]
        last = edges[at[1:]][size > 0] - 1
        data = np.delete(data, last)
        kept = np.append(0, np.cumsum(size - (size > 0))).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(size),
                                     [None, pa.py_buffer(kept), pa.py_buffer(data)]).cast(pa.string())


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_tokens, ids
    (bytes of little-endian unsigned 32-bit integers) and decoded, the text
    that the ids stand for.

    A null text counts as empty; an empty text has no ids and decodes to an
    empty one. Rows with equal ids or texts are kept apart. Other columns are
    not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = once_per_worker(WordBpe, tokenizer_json)
        for batch in slices(batches, max_bytes=_TEXT_BYTES):
            ids, at = model.encode(batch.column(1))
            packed = pa.Array.from_buffers(pa.binary(), len(batch), [
                None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(at)), packed, model.decode(ids, at)],
                ["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
             "n_tokens bigint, ids binary, decoded string")
