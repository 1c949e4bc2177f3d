"""Token-id shards stored as wavelet matrices.

A shard holds the ids of a run of documents as one bit-plane per id bit, the
ids being stably parted by each bit in turn.  With a count of set bits at every
block start, one file answers: the id at a position, how often an id occurs
before a position, and where its k-th occurrence is.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import stored
from quarry.llm.tokens import encoder, share_tokenizer
from quarry.sources.tables import read_table

SHARD_TOKENS = 1 << 20  # a longer document has a shard of its own
MAGIC = b"WVM1"
BLOCK = 512  # bits between two stored counts


class WaveletMatrix:
    """A sequence of unsigned integers with access, counting and occurrence lookup."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        """``planes``: packed bits of each level, highest bit first."""
        self.length, self.planes = length, planes
        self._ones = []  # set bits before each block, and at the end the total
        for plane in planes:
            padded = np.zeros(-(-length // BLOCK) * BLOCK // 8, np.uint8)
            padded[: len(plane)] = plane
            counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1, dtype=np.int64)
            self._ones.append(np.concatenate(([0], np.cumsum(counts))))
        self._zeros = [length - int(ones[-1]) for ones in self._ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, largest = [], int(ids.max()) if len(ids) else 0
        ids = ids.astype(np.min_scalar_type(largest))
        for shift in reversed(range(largest.bit_length())):
            bits = (ids >> shift & 1).astype(bool)
            planes.append(np.packbits(bits, bitorder="little"))
            ids = np.concatenate((np.compress(~bits, ids), np.compress(bits, ids)))
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        """The file: magic, length, number of planes, then each plane's size and zstandard frame."""
        pack = zstandard.ZstdCompressor(level=1).compress
        frames = [pack(plane.tobytes()) for plane in self.planes]
        return MAGIC + struct.pack("<QI", self.length, len(frames)) + b"".join(struct.pack("<Q", len(f)) + f for f in frames)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        length, count = struct.unpack_from("<QI", data, 4)
        unpack, at, planes = zstandard.ZstdDecompressor().decompress, 16, []
        for _ in range(count):
            (size,) = struct.unpack_from("<Q", data, at)
            planes.append(np.frombuffer(unpack(data[at + 8 : at + 8 + size]), np.uint8))
            at += 8 + size
        return cls(length, planes)

    def _rank(self, level: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        block = at // BLOCK
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : -(-at // 8)], bitorder="little")
        return int(self._ones[level][block]) + int(bits[: at - block * BLOCK].sum())

    def access(self, at: int) -> int:
        """The value at position ``at``."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[at // 8]) >> at % 8 & 1, self._rank(level, at)
            at = self._zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where occurrences of ``value`` before ``end`` lie after the last level."""
        start = 0
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            a, b = self._rank(level, start), self._rank(level, end)
            start, end = (self._zeros[level] + a, self._zeros[level] + b) if value >> shift & 1 else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end`` (everywhere if None)."""
        if value >> len(self.planes):
            return 0
        start, end = self._range(value, self.length if end is None else end)
        return end - start

    def find(self, value: int, nth: int) -> int:
        """The position of occurrence number ``nth`` (from 0) of ``value``."""
        if not 0 <= nth < self.count(value):
            raise IndexError(nth)
        at = self._range(value, self.length)[0] + nth
        for level, shift in reversed(list(enumerate(reversed(range(len(self.planes)))))):
            bit = value >> shift & 1
            k = at - self._zeros[level] if bit else at
            ones = self._ones[level]
            before = ones if bit else np.arange(len(ones)) * BLOCK - ones
            block = int(np.searchsorted(before, k, "right")) - 1
            bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
            at = block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])
        return at

    def values(self) -> np.ndarray:
        """The whole sequence in order."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self._zeros))):
            bits = np.unpackbits(plane, count=self.length, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~bits] = ids[:zeros]
            above[bits] = ids[zeros:] | ids.dtype.type(1 << shift)
            ids = above
        return ids.astype(np.uint32, copy=False)


SHARD_SCHEMA = "shard bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, file binary"
SHARD_ARROW = pa.schema([("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())), ("file", pa.binary())])


def write_shards(docs: DataFrame, tokenizer: Broadcast, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode ``docs`` and write them as shard files in ascending ``doc_id`` order.

    Each row of the returned table is one shard: its number (ascending, with
    gaps), token count, document ids and lengths in order, and the wavelet
    matrix file.  Spark's own writer commits the files, so a task that runs
    again after a loss leaves no second copy.  Null and empty texts hold only
    the end id; null ids come first, repeated rows are kept; an empty table
    gives no shard.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value, cached_chunks=700_000).encode
        shard = TaskContext.get().partitionId() << 32
        doc_ids, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            file = WaveletMatrix.build(np.frombuffer(b"".join(held), "<u4")).to_bytes()
            columns = [[shard], [size // 4], [doc_ids], [[len(ids) // 4 for ids in held]], [file]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SHARD_ARROW)], schema=SHARD_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "")
                if held and size + len(ids) > 4 * shard_tokens:
                    yield close()
                    shard, doc_ids, held, size = shard + 1, [], [], 0
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids)
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(build, SHARD_SCHEMA), "token-shards")


def read_documents(shards: DataFrame) -> DataFrame:
    """The documents of shard files: ``doc_id``, ``start`` (tokens before it in all shards), ``n_tokens`` and ``ids``' CRC-32."""
    schema = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, doc_ids, lengths, file in zip(*(batch[c] for c in ("shard", "doc_ids", "doc_lengths", "file"))):
                ids = memoryview(WaveletMatrix.from_bytes(file.as_py()).values().astype("<u4", copy=False).tobytes())
                ends = np.cumsum(lengths.values.to_numpy())
                starts = ends - lengths.values.to_numpy()
                crcs = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(np.full(len(ends), shard.as_py())), doc_ids.values, pa.array(starts), lengths.values, pa.array(crcs, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    # One small row per shard of about a million tokens.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("_before"))
    decoded = shards.select("shard", "doc_ids", "doc_lengths", "file").mapInArrow(decode, "shard bigint, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return decoded.join(offsets, "shard").select("doc_id", (F.col("at") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")


def token_shards(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the whole documents table as token shards and report each document as read back from them."""
    return read_documents(write_shards(read_table(spark, sf_dir, "documents"), share_tokenizer(spark, tokenizer_path)))
