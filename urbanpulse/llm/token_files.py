"""Corpora of token ids in bit-packed files.

Documents are encoded in ascending doc_id order and written as shards, one
for each partition of the id range. In a shard every id takes the fewest bits
that hold the vocabulary. Ids are packed in blocks of ``BLOCK``, so the offset
of any block, and with it any document, follows from the header, and a block
unpacks with a few numpy operations.

Shard layout (little-endian)::

    magic b"TOKBITS1", uint32 width, uint32 block size
    blocks: ceil(size * width / 8) bytes each, the last one padded with zeros
    index:  int64 doc_id, uint8 has an id, int64 start of each document
    footer: uint64 documents, uint64 ids, uint64 offset of the index

Tasks write through Arrow's file systems to a new name on every attempt. The
manifest, which Spark commits, names the shards that count; a file left by a
lost executor is never read.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.llm.pieces import PieceEncoder, once_per_worker
from urbanpulse.llm.textbytes import slices

MAGIC = b"TOKBITS1"
BLOCK = 4096
_MANIFEST = "shard int, path string, first_doc bigint, documents bigint, ids bigint"
# A space beside other white space may belong to a longer token.
_LOOSE_SPACE = r" [\s\v\p{Z}\x{85}]|[\s\v\p{Z}\x{85}] "


def pack(ids: np.ndarray, width: int) -> bytes:
    """Store each id in ``width`` bits, eight ids in ``width`` bytes; the last
    group is filled with zeros."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(groups), width), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = groups[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + width) // 8)):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids (uint32) of packed data."""
    rows = np.frombuffer(data, np.uint8).reshape(-1, width)
    out = np.empty((len(rows), 8), np.uint32)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = np.zeros(len(rows), np.uint64)
        for k in range(-(-(shift + width) // 8)):
            value |= rows[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[:count]


def _open(path: str):
    from pyarrow import fs

    if "://" not in path and not path.startswith("file:"):
        path = f"file://{os.path.abspath(path)}"
    return fs.FileSystem.from_uri(path)


class ShardWriter:
    """Appends documents to one shard, keeping at most a block of ids."""

    def __init__(self, path: str, width: int):
        system, name = _open(path)
        self._out = system.open_output_stream(name)
        self._width, self._rest = width, np.zeros(0, np.uint32)
        self._docs: list[pa.Array] = []
        self._starts: list[np.ndarray] = []
        self.documents = self.ids = 0
        self._out.write(MAGIC + struct.pack("<II", width, BLOCK))
        self._bytes = len(MAGIC) + 8

    def _write(self, data: bytes) -> None:
        self._out.write(data)
        self._bytes += len(data)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        self._docs.append(doc_ids)
        self._starts.append(starts + self.ids)
        self.documents += len(doc_ids)
        self.ids += len(ids)
        ids = np.concatenate([self._rest, ids])
        full = len(ids) // BLOCK * BLOCK
        self._write(pack(ids[:full], self._width))
        self._rest = ids[full:]

    def close(self) -> None:
        self._write(pack(self._rest, self._width))
        index = self._bytes
        docs = pa.chunked_array(self._docs, pa.int64())
        self._write(np.asarray(docs.fill_null(0), np.int64).tobytes())
        self._write(np.asarray(docs.is_valid()).astype(np.uint8).tobytes())
        self._write(np.concatenate([np.zeros(0, np.int64), *self._starts]).astype(np.int64).tobytes())
        self._write(struct.pack("<QQQ", self.documents, self.ids, index))
        self._out.close()


class ShardReader:
    """Random access to the documents of one shard."""

    def __init__(self, path: str):
        system, name = _open(path)
        self._in = system.open_input_file(name)
        head = self._in.read_at(16, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{path} is no token shard")
        self._width, self._block = struct.unpack("<II", head[8:])
        size = self._in.size()
        self.documents, self.ids, index = struct.unpack("<QQQ", self._in.read_at(24, size - 24))
        table, n = self._in.read_at(size - 24 - index, index), self.documents
        docs = np.frombuffer(table, np.int64, n)
        self.doc_ids = pa.array(docs, mask=np.frombuffer(table, np.uint8, n, 8 * n) == 0)
        self.starts = np.append(np.frombuffer(table, np.int64, n, 9 * n), self.ids)

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` up to, not including, ``last``."""
        start, end = int(self.starts[first]), int(self.starts[last])
        block = start // self._block
        at = 16 + block * (self._block * self._width // 8)
        count = end - block * self._block
        data = self._in.read_at(-(-count // 8) * self._width, at)
        return unpack(data, self._width, count)[start - block * self._block:]

    def close(self) -> None:
        self._in.close()


class TextEncoder:
    """Ids of whole texts as the tokenizers library gives them.

    The byte-level split pattern puts a boundary before every single space
    between two other characters, so texts are cut there and each distinct
    piece is encoded once. Texts with other runs of white space are encoded
    as they are.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab(with_added_tokens=True)
        self._spaced = np.zeros(max(vocab.values()) + 1, bool)
        self._spaced[[i for t, i in vocab.items() if t.startswith("\u0120")]] = True
        self._encoder = PieceEncoder(self._encode)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _encode(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece. Pieces that begin with their only space are
        encoded many at a time: only first tokens begin with a space."""
        out: list[np.ndarray | None] = [None] * len(pieces)
        spaced = [i for i, p in enumerate(pieces) if len(p) > 1 and p[0] == " "]
        lines = [spaced[i:i + 256] for i in range(0, len(spaced), 256)]
        for line, ids in zip(lines, self._whole(["".join([pieces[i] for i in x]) for x in lines])):
            starts = np.flatnonzero(self._spaced[ids])
            if len(starts) == len(line):
                for i, a, b in zip(line, starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                    out[i] = ids[a:b]
        rest = [i for i, x in enumerate(out) if x is None]
        for i, ids in zip(rest, self._whole([pieces[i] for i in rest])):
            out[i] = ids
        return out

    def __call__(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offsets of the texts in them."""
        loose = pc.match_substring_regex(text, _LOOSE_SPACE)
        cut = pc.split_pattern(pc.if_else(loose, "", text), " ")
        first = np.asarray(cut.offsets)[:-1] - cut.offsets[0].as_py()
        numbered = cut.flatten().dictionary_encode()
        words = numbered.dictionary
        # Words without a space before them come first, then those with one.
        index = np.asarray(numbered.indices).astype(np.int64) + len(words)
        index[first] -= len(words)
        used = np.zeros(2 * len(words), bool)
        used[index] = True
        bare, spaced = (words.filter(pa.array(part)) for part in np.split(used, 2))
        pieces = pa.concat_arrays([bare, pc.binary_join_element_wise("", spaced, " ")])
        ids, at = self._encoder(pieces.to_numpy(zero_copy_only=False).tolist(), (np.cumsum(used) - 1)[index])
        at = at[np.append(first, len(index))]
        if not pc.any(loose).as_py():
            return ids, at
        whole = np.flatnonzero(np.asarray(loose))
        parts = [ids[a:b] for a, b in zip(at, at[1:])]
        for i, own in zip(whole, self._whole(text.take(pa.array(whole)).to_pylist())):
            parts[i] = own
        return np.concatenate(parts), np.append(0, np.cumsum([len(x) for x in parts]))


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str,
                      end_id: int | None = None) -> DataFrame:
    """Write the ids of ``documents`` (doc_id, text) to bit-packed shards under
    the new ``folder`` and return the manifest: one row for each shard.

    Documents stand in ascending doc_id order across the shards, rows without
    doc_id first. A null or empty text has no ids but ``end_id``, which
    follows every document if given. Other columns are not read. An empty table
    gives no shard.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    largest = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(True) - 1, end_id or 0, 1)
    width = largest.bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, encode, writer, first = TaskContext.get().partitionId(), None, None, None
        for batch in slices(batches):
            if writer is None:
                path = f"{folder}/ids/{shard:06d}-{uuid.uuid4().hex}.bits"
                encode = once_per_worker(TextEncoder, tokenizer_json)
                writer, first = ShardWriter(path, width), batch.column(0)[0].as_py()
            ids, at = encode(batch.column(1))
            if end_id is not None:
                ids = np.insert(ids, at[1:], end_id)
                at = at + np.arange(len(at))
            writer.add(batch.column(0), ids, at[:-1])
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "path": [path],
                "first_doc": pa.array([first], pa.int64()),
                "documents": pa.array([writer.documents], pa.int64()),
                "ids": pa.array([writer.ids], pa.int64())})

    spark = documents.sparkSession
    system, name = _open(f"{folder}/ids")
    system.create_dir(name, recursive=True)
    (documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(write, _MANIFEST)
     .write.parquet(f"{folder}/manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame, max_ids: int = 1 << 20) -> DataFrame:
    """The documents of the shards: doc_id, start (ids of all documents before
    it), n_tokens and ids (bytes of little-endian unsigned 32-bit integers)."""
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = manifest.select("path", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = ShardReader(path)
                first = 0
                while first < shard.documents:
                    fits = np.searchsorted(shard.starts, shard.starts[first] + max_ids, "right") - 1
                    last = min(max(first + 1, int(fits)), shard.documents)
                    ids = shard.read(first, last)
                    at = shard.starts[first:last + 1]
                    data = pa.py_buffer(ids.astype("<u4"))
                    edges = pa.py_buffer(((at - at[0]) * 4).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([
                        shard.doc_ids[first:last], pa.array(at[:-1] + before),
                        pa.array(np.diff(at)),
                        pa.Array.from_buffers(pa.binary(), last - first, [None, edges, data]),
                    ], ["doc_id", "start", "n_tokens", "ids"])
                    first = last
                shard.close()

    tasks = max(1, manifest.count())
    return shards.repartition(tasks).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")

