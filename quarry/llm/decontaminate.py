"""Finding benchmark passages inside training documents.

Every task sorts the suffixes of the documents it holds into a suffix array
and looks each benchmark suffix up in it by binary search, which gives all
places where ten words in a row are the same.  Places that follow one another in
both texts are then joined to the longest verbatim match.  Suffixes whose first
words start no benchmark suffix are left out of the array, since no search can
end at them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import text_slices
from quarry.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20  # benchmark text searched for in one pass over the documents

# Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

MATCH = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("item", pa.string()), ("item_first", pa.int64())])
RESULT_TYPE = "struct<n_words: bigint, matches: array<struct<first: bigint, end: bigint, item: string, item_first: bigint>>>"


def words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class Needles:
    """A block of benchmark items as one sequence of word numbers; what the search needs besides is made where it runs."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.window, self.names = window, [item_id for item_id, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary.setdefault
        parts = [np.array([number(w, len(self.vocabulary) + 1) for w in ws] + [0], np.uint32) for _, ws in items]
        self.ends = np.cumsum([len(part) for part in parts], dtype=np.int64)  # a 0 after each item
        self.ids = np.concatenate([*parts, np.zeros(window, np.uint32)])

    @cached_property
    def places(self) -> np.ndarray:
        """Where windows begin: wherever one fits into its item, and at the start of a shorter item."""
        at = np.arange(len(self.ids) - self.window)
        left = self.ends[np.searchsorted(self.ends, at, "right")] - 1 - at
        begins = np.concatenate(([0], self.ends))[np.searchsorted(self.ends, at, "right")] == at
        return np.flatnonzero((left >= self.window) | (begins & (left > 0)))

    @cached_property
    def lengths(self) -> np.ndarray:
        """Words of each window."""
        return np.minimum(self.window, self.ends[np.searchsorted(self.ends, self.places, "right")] - 1 - self.places)

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest suffix that each window begins; one and the same for a window of full length."""
        rows = np.lib.stride_tricks.sliding_window_view(self.ids, self.window)[self.places].astype(">u4")
        after = np.arange(self.window) >= self.lengths[:, None]
        rows[after] = 0
        low = self._keys(rows)
        if not after.any():
            return low, low
        return low, self._keys(np.where(after, np.uint32(0xFFFFFFFF), rows).astype(">u4"))

    @cached_property
    def lead(self) -> int:
        """First words that every window has, three at most."""
        return int(min(3, self.lengths.min(initial=3)))

    @cached_property
    def starts(self) -> np.ndarray:
        """Marks what windows begin with, by a hash of their first words."""
        marks = np.zeros(1 << 22, bool)
        marks[self._codes(self.ids)[self.places]] = True
        return marks

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings in the same order."""
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").reshape(-1)

    def _codes(self, ids: np.ndarray) -> np.ndarray:
        """A 22-bit hash of the first words of every window of ``ids``."""
        count = len(ids) - self.window + 1
        code = np.zeros(count, np.uint64)
        for i in range(self.lead):
            code = (code + ids[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        return code >> np.uint64(42)

    def search(self, texts: list[bytes]) -> list[tuple[int, list[dict]]]:
        """Number of words and longest matches of each text."""
        split = [words(text) for text in texts]
        counts = np.array([len(ws) for ws in split], np.int64)
        ends = np.cumsum(counts + 1)  # a 0 after each document keeps windows inside it
        ids = np.zeros(int(ends[-1]) + self.window, np.uint32)
        find = self.vocabulary.get
        for ws, end in zip(split, ends.tolist()):
            ids[end - 1 - len(ws) : end - 1] = [find(w, 0) for w in ws]
        del split
        suffixes = np.flatnonzero(self.starts[self._codes(ids)] & (ids[: len(ids) - self.window + 1] > 0))
        keys = self._keys(np.lib.stride_tricks.sliding_window_view(ids, self.window)[suffixes].astype(">u4"))
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]

        low, high = self.keys
        first = np.searchsorted(keys, low, "left")
        found = np.searchsorted(keys, high, "right") - first
        needle = np.repeat(np.arange(len(low)), found)
        nth = np.arange(len(needle)) - np.repeat(np.cumsum(found) - found, found)
        here, there = suffixes[first[needle] + nth], self.places[needle]

        # Windows that move on by one word in both texts belong to one match.
        order = np.lexsort((here, here - there))
        here, there, size = here[order], there[order], self.lengths[needle[order]]
        fresh = np.ones(len(here), bool)
        fresh[1:] = (np.diff(here) != 1) | (np.diff(there) != 1)
        begin, last = np.flatnonzero(fresh), np.append(np.flatnonzero(fresh)[1:], len(here))[: fresh.sum()] - 1
        docs, items = np.searchsorted(ends, here[begin], "right"), np.searchsorted(self.ends, there[begin], "right")
        shift, item_shift = (ends - counts - 1)[docs], np.concatenate(([0], self.ends))[items]
        matches: list[list[dict]] = [[] for _ in texts]
        columns = (docs, here[begin] - shift, here[last] + size[last] - shift, items, there[begin] - item_shift)
        for doc, a, b, item, at in zip(*(column.tolist() for column in columns)):
            matches[doc].append({"first": a, "end": b, "item": self.names[item], "item_first": at})
        return list(zip(counts.tolist(), matches))


def share_benchmark(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[Broadcast]:
    """The benchmark in blocks of at most ``block_bytes`` of text, or one item, each sent to the executors.

    Items without a word are left out; a null ``item_id`` counts as an empty one.
    """
    context = benchmark.sparkSession.sparkContext
    blocks, held, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        text = (row["text"] or "").encode()
        if held and size + len(text) > block_bytes:
            blocks.append(context.broadcast(Needles(held)))
            held, size = [], 0
        held.append((row["item_id"] or "", words(text)))
        size += len(text)
    return [*blocks, context.broadcast(Needles(held))]


def find_passages(docs: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    """Per document: ``n_words``, its longest verbatim ``matches`` with benchmark items, and the ``items`` they are from.

    A match has ten consecutive words of an item at least, or all words of a
    shorter one; it names its first word and the one after its last, the item,
    and the word at which it begins there.
    Null and empty texts have no words and no match; repeated rows are reported
    each time.  Only ``doc_id`` and ``text`` are read.
    """

    def search(block: Broadcast) -> DataFrame:
        @F.arrow_udf(RESULT_TYPE)
        def passages(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in texts:
                rows = [row for part in text_slices(column) for row in block.value.search(part)]
                counts, matches = zip(*rows) if rows else ((), ())
                yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(matches, pa.list_(MATCH))], ["n_words", "matches"])

        return docs.select("doc_id", F.xxhash64("text").alias("_text"), passages("text").alias("_found")).select("doc_id", "_text", "_found.*")

    items = F.array_distinct("matches.item").alias("items")
    if len(blocks) == 1:
        return search(blocks[0]).select("doc_id", "n_words", "matches", items)
    every = reduce(DataFrame.unionAll, map(search, blocks)).groupBy("doc_id", "_text", "n_words")
    merged = every.agg(F.flatten(F.collect_list("matches")).alias("matches"), (F.count("*") / len(blocks)).cast("int").alias("_rows"))
    return merged.select("doc_id", "n_words", "matches", items, F.explode(F.sequence(F.lit(1), "_rows"))).drop("col")


def covered(spans: str) -> F.Column:
    """How many positions lie in any of the ranges of a column, which may overlap."""
    step = "named_struct('end', greatest(a.end, x.end), 'n', a.n + greatest(0L, x.end - greatest(a.end, x.first)))"
    return F.expr(f"aggregate(array_sort({spans}), named_struct('end', 0L, 'n', 0L), (a, x) -> {step}, a -> a.n)")


def without_passages(docs: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    """``docs`` less the documents that hold a benchmark passage; all columns stay as they are."""

    def is_clean(block: Broadcast) -> F.Column:
        @F.arrow_udf("boolean")
        def clean(texts: pa.Array) -> pa.Array:
            return pa.array([not matches for part in text_slices(texts) for _, matches in block.value.search(part)], pa.bool_())

        return clean("text")

    return reduce(lambda left, block: left.where(is_clean(block)), blocks, docs)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many benchmark items."""
    found = find_passages(read_table(spark, sf_dir, "documents"), share_benchmark(read_table(spark, sf_dir, "benchmark")))
    n_hit = covered("matches")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "matches",
    )
