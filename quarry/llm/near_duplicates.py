"""Groups of near-identical documents by SimHash fingerprints and a covering code.

Two fingerprints that differ in at most four bits differ in at most two in one
of their halves.  On 31 bits of a half the Hamming code serves as anchors: no
pattern is more than one bit from an anchor.  The pattern midway between two
halves is within one bit of both, and the anchor nearest to it within two; so
if every fingerprint goes to all anchors within two bits (one for the covering
radius, one for its share of the difference), each pair meets at some anchor.
Only fingerprints that meet are compared; where very many do, they must also
agree in a block of the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.texts import free_name, stored, text_slices
from quarry.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIECE = 4096  # fingerprints compared at once; larger groups are split
SMALL_GROUP = 16


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """64-bit SimHash of each text's shingles of four lower-cased words; 0 without a word."""
    hashes: list[int] = []
    sizes = np.zeros(len(texts), np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        if words := text.lower().split():
            joined = b" ".join(words)
            ends = np.cumsum([len(word) + 1 for word in words]) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            span = min(SHINGLE_WORDS, len(words))
            sizes[i] = len(words) - span + 1
            hashes += [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[span - 1 :].tolist())]
    out = np.zeros(len(texts), np.uint64)
    if hashes:
        values = np.array(hashes, np.uint64)
        full = np.flatnonzero(sizes)
        first = np.cumsum(sizes[full]) - sizes[full]
        for bit in range(64):
            ones = np.add.reduceat((values >> np.uint64(bit) & np.uint64(1)).astype(np.int64), first)
            out[full] |= (2 * ones > sizes[full]).astype(np.uint64) << np.uint64(bit)
    return out


def _hamming_steps() -> np.ndarray:
    """For each syndrome, the 16 flips of at most two of 31 bits that lead to a code word."""
    steps = np.zeros((32, 16), np.uint64)
    for syndrome in range(1, 32):
        pairs = {frozenset((i, i ^ syndrome)) for i in range(32)}  # position 0 stands for no flip
        steps[syndrome] = sorted(sum(1 << i - 1 for i in pair if i) for pair in pairs)
    return steps


def anchors(values: np.ndarray) -> np.ndarray:
    """The 32 anchors of each fingerprint, one row each: code words of both halves, marked with their half."""
    steps, sides = _hamming_steps(), []
    for side in (0, 1):
        half = values >> np.uint64(32 * side) & np.uint64((1 << 31) - 1)
        syndrome = np.zeros(len(values), np.uint64)
        for i in range(31):
            syndrome ^= (half >> np.uint64(i) & np.uint64(1)) * np.uint64(i + 1)
        sides.append(half[:, None] ^ steps[syndrome.astype(np.int64)] | np.uint64(side << 31))
    return np.concatenate(sides, 1)


def links_within(values: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of positions that join all values connected through steps of at most MAX_BITS, without listing all pairs."""
    links, left = [], np.arange(len(values))
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= MAX_BITS
            found = left[near].tolist()
            links += [(at, other) for other in found]
            queue += found
            left = left[~near]
    return links


def _group_links(keys: np.ndarray, values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of linked rows; rows with the same key are neighbours."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    sizes = np.diff(starts, append=len(keys))
    size_here = np.repeat(sizes, sizes)
    pairs = [np.zeros((0, 2), np.int64)]
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero((size_here[:-step] <= SMALL_GROUP) & (keys[:-step] == keys[step:]))
        at = at[np.bitwise_count(values[at] ^ values[at + step]) <= MAX_BITS]
        pairs.append(np.stack((at, at + step), 1))
    for start, size in zip(starts[sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist()):
        pairs.append(np.array(links_within(values[start : start + size]), np.int64).reshape(-1, 2) + start)
    found = np.concatenate(pairs)
    return ids[found[:, 0]], ids[found[:, 1]]


def by_blocks(common: DataFrame) -> DataFrame:
    """``key``, ``bits`` and ``id`` of fingerprints under anchors too common to compare all that meet there.

    The half that the anchor does not describe is cut into one block more than
    bits may differ, so linked fingerprints agree in a block and meet there.
    """
    low = F.col("bits").bitwiseAND(F.lit((1 << 32) - 1))
    other = F.when(F.col("anchor").bitwiseAND(F.lit(1 << 31)) == 0, F.shiftrightunsigned("bits", 32)).otherwise(low)
    edges = [32 * i // (MAX_BITS + 1) for i in range(MAX_BITS + 2)]
    blocks = [F.shiftrightunsigned(other, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(edges, edges[1:])]
    keys = F.array(*(F.xxhash64("anchor", F.lit(i), block) for i, block in enumerate(blocks)))
    return common.select(F.explode(keys).alias("key"), "bits", "id")


def _in_pieces(groups: DataFrame) -> DataFrame:
    """The same rows with groups (``key``) of more than ``PIECE`` rows split, every two pieces meeting in a group of their own."""
    pieces = groups.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces"))
    own = groups.join(stored(pieces, "block-sizes"), "key").withColumn("own", F.pmod(F.hash("bits"), F.col("pieces")))
    others = F.expr("IF(pieces = 1, array(0), filter(sequence(0, pieces - 1), x -> x <> own))")
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return own.withColumn("other", F.explode(others)).select(pair.alias("key"), "bits", "id")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ``id`` values of different fingerprints (``bits``) at most four bits apart.

    The links connect all that belongs together; not every pair is listed.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = anchors(batch["bits"].to_numpy().view(np.uint64))
            row = pa.array(np.repeat(np.arange(len(at)), at.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(at.ravel().view(np.int64)), batch["bits"].take(row), batch["id"].take(row)], ["anchor", "bits", "id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = batch if held is None else pa.concat_batches([held, batch])
            if held is None or not held.num_rows:
                continue
            keys = held["key"].to_numpy()
            # The last group may go on in the next batch.
            end = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            if end:
                a, b = _group_links(keys[:end], held["bits"].to_numpy()[:end].view(np.uint64), held["id"].to_numpy()[:end])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                held = held.slice(end)

    spread_out = distinct.select("bits", "id").mapInArrow(spread, "anchor bigint, bits bigint, id bigint")
    # Stored counts are dealt out anew for the joins, so that Spark can split a very common anchor.
    sizes = stored(spread_out.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor-sizes")
    met = spread_out.join(sizes.where(F.col("n") <= PIECE), "anchor").select(F.col("anchor").alias("key"), "bits", "id")
    common = stored(sizes.where(F.col("n") > PIECE).select("anchor"), "common-anchors")
    met = met.unionByName(_in_pieces(stored(by_blocks(spread_out.join(common, "anchor")), "common-anchor-blocks")))
    return met.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint").distinct()


def _grouped(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``key``, ``bits`` and ``component_id``, the smallest ``key`` reachable over links, of every document."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(part) for part in text_slices(texts)]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else [], pa.int64())

    marked = stored(docs.select(*dict.fromkeys(("doc_id", key)), simhash("text").alias("bits")), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min(key).alias("id"))
    groups = connected_components(fingerprint_links(distinct.where("id IS NOT NULL")))
    labels = distinct.join(groups, F.col("id") == F.col("node"), "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    labels = stored(labels, "fingerprint-groups")  # likewise for a very common fingerprint
    return marked.join(labels, "bits")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most four bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Rows without
    an id are labelled by the others, and null if there are none.  Copies meet
    in one fingerprint before anything is compared.
    """
    return _grouped(docs, "doc_id").select("doc_id", "bits", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest ``doc_id``; all columns stay as they are.

    Rows are told apart by a number of their own, so ids may repeat or be
    missing; a row without an id stays only if its whole group has none.
    """
    row = free_name(docs, "_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first")
    kept = _grouped(numbered, row).groupBy("component_id").agg(first).select(f"first.{row}")
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document in the documents table."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
