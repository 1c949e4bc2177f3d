"""Successors that both ends of an edge have in common.

The lists of successors are dealt into a grid of cells: one block of vertices by
another.  An edge is answered in the one cell that holds the lists of both its
ends, so a list travels once per block and never once per edge, and the rows
that a hub would otherwise multiply into never exist.  The edge comes out whole,
in its final form: what its ends share is far larger than the edges themselves
and would have to travel again for any later join or sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ragged import ranges

MIN_BLOCKS = 8
BLOCK_EDGES = 1 << 23  # a cell holds the lists of two blocks
LOOKUPS_AT_ONCE = 1 << 20
FLAGS = 1 << 23
LISTS, BY_DST, BY_SRC = 0, 1, 2  # successors of a vertex; edges to look up, under the end with more successors


def _block(vertex: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(vertex), F.lit(blocks)).cast("int")


def _cells(edges: DataFrame, blocks: int) -> DataFrame:
    """``[cell, role, id, others, weights]``: what every cell needs, with each list in all cells of its block."""
    lists = edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst"), asc=False).alias("others"))
    own = _block(F.col("id"), blocks)
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    cells = F.array_distinct(F.concat(F.transform(every, lambda b: own * blocks + b), F.transform(every, lambda b: b * blocks + own)))
    dealt = lists.select(F.explode(cells).alias("cell"), F.lit(LISTS).alias("role"), "id", "others", F.array().cast("array<bigint>").alias("weights"))

    sizes = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    ends = edges.select("src", "dst", "weight").join(sizes.toDF("src", "src_n"), "src").join(sizes.toDF("dst", "dst_n"), "dst")
    more_at_dst = F.col("src_n") <= F.col("dst_n")
    asked = ends.select(
        F.when(more_at_dst, F.lit(BY_DST)).otherwise(F.lit(BY_SRC)).alias("role"),
        F.when(more_at_dst, F.col("dst")).otherwise(F.col("src")).alias("id"),
        F.when(more_at_dst, F.col("src")).otherwise(F.col("dst")).alias("other"),
        "weight",
    ).withColumn("cell", _block(F.col("id"), blocks) * blocks + _block(F.col("other"), blocks))
    grouped = asked.groupBy("cell", "role", "id").agg(F.collect_list(F.struct("other", "weight")).alias("edges"))
    return dealt.unionByName(grouped.select("cell", "role", "id", F.col("edges.other").alias("others"), F.col("edges.weight").alias("weights")))


def _look_up(cell: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(src, dst, weight, count, common)`` for some edges of a cell at a time; ``common`` holds their vertices one after another."""
    role, ids = cell["role"].to_numpy(), cell["id"].to_numpy()
    others = pa.concat_arrays(cell["others"].chunks)
    values, sizes = others.flatten().to_numpy(), others.value_lengths().to_numpy().astype(np.int64)
    at = np.cumsum(sizes) - sizes
    listed, asking = np.flatnonzero(role == LISTS), np.flatnonzero(role != LISTS)
    if not len(asking):
        return
    listed = listed[np.argsort(ids[listed])]
    known = ids[listed]
    codes, names = pd.factorize(values)
    large = listed[np.searchsorted(known, ids[asking])]
    # One entry per edge from here on; ``turn`` is the place of its larger end in ``asking``.
    turn = np.repeat(np.arange(len(asking)), sizes[asking])
    end = values[ranges(at[asking], sizes[asking])]
    weights = pa.concat_arrays(cell["weights"].chunks).flatten().to_numpy()
    small = listed[np.searchsorted(known, end)]
    before = np.cumsum(sizes[small]) - sizes[small]
    slots = max(1, FLAGS // len(names))
    step = np.flatnonzero(np.diff(turn // slots) | np.diff(before // LOOKUPS_AT_ONCE)) + 1
    reached = np.zeros(slots * len(names), bool)
    for first, last in zip([0, *step], [*step, len(turn)]):
        turns = np.arange(turn[first], turn[last - 1] + 1)
        own = large[turns]
        marks = np.repeat(turns % slots * len(names), sizes[own]) + codes[ranges(at[own], sizes[own])]
        reached[marks] = True
        some, part = small[first:last], turn[first:last]
        found = codes[ranges(at[some], sizes[some])]
        hits = reached[np.repeat(part % slots * len(names), sizes[some]) + found]
        counts = np.add.reduceat(hits, before[first:last] - before[first], dtype=np.int64)
        reached[marks] = False
        rows, other = asking[part], end[first:last]
        to_large = role[rows] == BY_DST
        yield np.where(to_large, other, ids[rows]), np.where(to_large, ids[rows], other), weights[first:last], counts, names[found[hits]]


def _answers(batches: Iterator[pa.RecordBatch], with_lists: bool) -> Iterator[pa.RecordBatch]:
    for src, dst, weight, counts, common in _look_up(pa.Table.from_batches(list(batches))):
        result = pa.array(counts)
        if with_lists:
            result = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(common))
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst), pa.array(weight), result], ["src", "dst", "weight", "common" if with_lists else "n_common"])


def _answered(edges: DataFrame, with_lists: bool) -> DataFrame:
    blocks = max(MIN_BLOCKS, -(-edges.count() // BLOCK_EDGES))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _answers(batches, with_lists)

    result, none = ("common array<bigint>", F.array().cast("array<bigint>")) if with_lists else ("n_common bigint", F.lit(0).cast("bigint"))
    found = _cells(edges, blocks).groupBy("cell").applyInArrow(answer, f"src bigint, dst bigint, weight bigint, {result}")
    dead_ends = edges.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_anti")
    return found.union(dead_ends.select("src", "dst", "weight", none))


def shared_successors(edges: DataFrame) -> DataFrame:
    """``[src, dst, weight, common]``: every edge with the successors that its ends share, descending.

    ``edges`` holds each pair of ``src`` and ``dst`` once, with its ``weight``.
    """
    return _answered(edges, True)


def shared_successor_counts(edges: DataFrame) -> DataFrame:
    """``[src, dst, weight, n_common]``: every edge with the number of successors that its ends share."""
    return _answered(edges, False)
