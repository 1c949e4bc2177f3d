"""Shared pieces of the text operators: bounded slices of a batch, word hashes, stored tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from quarry.session import run_dir

SLICE_BYTES = 2 << 20  # text handled at once in a task; a longer document is handled alone
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
KEPT_WORDS = 1 << 18  # entries a per-process word cache may hold before it starts anew


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes in lists of at most ``limit`` bytes (or one text); a null is empty."""
    held: list[bytes] = []
    size = 0
    for value in texts.cast(pa.large_binary()):
        text = value.as_py() or b""
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


class WordHashes(dict):
    """64-bit hash of each word met so far, as a lookup that fills itself."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive values, by its start."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out ^= hashes[i : i + count]
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def covered_by(starts: np.ndarray, length: int | np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a run that begins at one of ``starts``."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as make it unlike every column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of computing the rows again, and a lost
    executor costs nothing that was finished.  The write's shuffle files go as
    soon as it ends, since nothing reads them again.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
