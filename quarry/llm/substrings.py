"""Removing passages that occur more than once, by a compacted De Bruijn graph of words.

The graph's edges are all runs of 35 consecutive words.  Each edge is filed
under the run of ten words in it with the smallest hash, its anchor, so that
neighbouring edges mostly share an anchor and travel as one path, and equal
edges always share theirs.  An anchor that has the same path wherever it
occurs does not branch: its paths stay whole.  Only where paths differ are
they taken apart into edges, once for each distinct path, and joined on the
edges they have in common.  Every path knows the document and word it starts
at, which leads back to the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import WordHashes, covered_by, stored, text_slices, window_hashes
from quarry.sources.tables import read_table

EDGE_WORDS = 35
ANCHOR_WORDS = 10  # leaves 26 anchors to choose from in an edge, so a path has 26 edges at most
_PLACE_BITS = np.uint64(30)

_hashes = WordHashes()


def graph_paths(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A document's edges as paths: first edge, number of edges, anchor hash, and a hash of the path's words."""
    hashes = _hashes.of(words)
    edges, anchors = window_hashes(hashes, EDGE_WORDS), window_hashes(hashes, ANCHOR_WORDS)
    choice = EDGE_WORDS - ANCHOR_WORDS + 1
    # Smallest hash in every run of ``choice`` anchors; its place in the low bits makes the leftmost win a tie.
    least, span = anchors >> _PLACE_BITS << _PLACE_BITS | np.arange(len(anchors), dtype=np.uint64), 1
    while 2 * span <= choice:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: len(edges)], least[choice - span : choice - span + len(edges)])
    at = (least & np.uint64((1 << 30) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(first, append=len(at))
    # Two edges of a path overlap, so the first and the last one fix all its words.
    path = window_hashes(np.stack((edges[first], edges[first + count - 1], count.astype(np.uint64)), 1).ravel(), 3)[::3]
    return first, count, anchors[at[first]], path


def edge_hashes(words: list[bytes]) -> np.ndarray:
    return window_hashes(_hashes.of(words), EDGE_WORDS)


# A row of the documents table: its id, and a check of its text in case an id repeats.
_ROW = ["doc_id AS _id", "hash(text) AS _text"]
_PATH_SCHEMA = "_id bigint, _text int, first int, edges int, anchor bigint, path bigint"
_PATH_ARROW = pa.schema([("_id", pa.int64()), ("_text", pa.int32()), ("first", pa.int32()), ("edges", pa.int32()), ("anchor", pa.int64()), ("path", pa.int64())])


def document_paths(docs: DataFrame) -> DataFrame:
    """One row per path of every document with at least 35 words."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, at = [], 0
            for texts in text_slices(batch["text"]):
                for text in texts:
                    words = text.split()
                    if len(words) >= EDGE_WORDS:
                        first, count, anchor, path = graph_paths(words)
                        found.append((np.full(len(first), at), first, count, anchor.view(np.int64), path.view(np.int64)))
                    at += 1
            if found:
                rows, first, count, anchor, path = map(np.concatenate, zip(*found))
                columns = [batch["_id"].take(pa.array(rows)), batch["_text"].take(pa.array(rows)), first, count, anchor, path]
                yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, _PATH_ARROW)], schema=_PATH_ARROW)

    return docs.selectExpr(*_ROW, "text").mapInArrow(split, _PATH_SCHEMA)


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["_id"].eqNullSafe(right["_id"]) & (left["_text"] == right["_text"])


def shared_edges(docs: DataFrame, paths: DataFrame) -> DataFrame:
    """For each distinct path in ``paths``, a bit mask of its edges that other distinct paths have too."""
    distinct = paths.groupBy("anchor", "path").agg(F.min(F.struct("_id", "_text", "first", "edges")).alias("at"))
    wanted = distinct.groupBy("at._id", "at._text").agg(F.collect_list(F.struct("at.first", "at.edges", "anchor", "path")).alias("paths"))

    @F.arrow_udf("array<array<bigint>>")
    def edges_of(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in text_slices(texts):
            for text in part:
                hashes = edge_hashes(text.split()).view(np.int64)
                spans = wanted[at].values
                out.append([hashes[a : a + n] for a, n in zip(spans.field("first").to_pylist(), spans.field("edges").to_pylist())])
                at += 1
        return pa.array(out, pa.list_(pa.list_(pa.int64())))

    texts = docs.selectExpr(*_ROW, "text")
    zipped = texts.join(wanted, _same_row(texts, wanted)).select(F.explode(F.arrays_zip("paths", edges_of("text", "paths").alias("edges"))).alias("x"))
    edges = stored(zipped.select("x.paths.anchor", "x.paths.path", F.posexplode("x.edges").alias("nth", "edge")), "graph-edges")
    shared = stored(edges.groupBy("anchor", "edge").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "edge"), "graph-shared")
    return edges.join(shared, ["anchor", "edge"]).groupBy("anchor", "path").agg(F.bit_or(F.expr("shiftleft(1, nth)")).alias("mask"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where edges of ``docs`` occur again: ``_id``, ``_text``, and ``spans`` of first edge and bit mask."""
    paths = stored(document_paths(docs), "graph-paths")
    anchors = paths.groupBy("anchor").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
    # Stored counts are dealt out anew for the join, which lets Spark split the rows of a very common anchor.
    anchors = stored(anchors.where("n > 1").selectExpr("anchor", "low <> high AS branches"), "graph-anchors")
    repeated = stored(paths.join(anchors, "anchor"), "graph-repeats")
    whole = F.expr("shiftleft(1, edges) - 1")
    straight = repeated.where("NOT branches").select("_id", "_text", "first", whole.alias("mask"))
    branching = repeated.where("branches")
    copied = branching.groupBy("anchor", "path").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "path", F.lit(-1).alias("mask"))
    masks = copied.unionByName(shared_edges(docs, branching)).groupBy("anchor", "path").agg(F.bit_or("mask").alias("mask"))
    masks = stored(masks, "graph-masks")
    apart = branching.join(masks, ["anchor", "path"]).select("_id", "_text", "first", whole.bitwiseAND(F.col("mask")).alias("mask"))
    return straight.unionByName(apart).groupBy("_id", "_text").agg(F.collect_list(F.struct("first", "mask")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document's ``words`` left after removing all that lie in a repeated run of 35, and ``n_words`` before.

    A run counts as repeated if it starts anywhere else, in the same document
    or another; every copy goes, and runs are judged on the input.  Words are
    separated by ASCII white space.  Null, empty and short texts lose nothing.
    A repeated row is a copy like any other.
    """
    spans = repeated_spans(docs)

    @F.arrow_udf("struct<n_words: bigint, words: array<string>>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        counts, kept, at = [], [], 0
        for part in text_slices(texts):
            for text in part:
                words = text.split()
                if spans[at].is_valid:
                    found = spans[at].values
                    first, mask = found.field("first").to_numpy(), found.field("mask").to_numpy()
                    path, nth = np.nonzero(mask[:, None] >> np.arange(EDGE_WORDS - ANCHOR_WORDS + 1) & 1)
                    gone = covered_by(first[path] + nth, EDGE_WORDS, len(words))
                    kept.append([word for word, out in zip(words, gone.tolist()) if not out])
                else:
                    kept.append(words)
                counts.append(len(words))
                at += 1
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(kept, pa.list_(pa.string()))], ["n_words", "words"])

    texts = docs.selectExpr("doc_id", *_ROW, "text")
    return texts.join(spans, _same_row(texts, spans), "left").select("doc_id", cut("text", "spans").alias("_cut")).select("doc_id", "_cut.*")


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 repeated words are removed."""
    left = remove_repeats(read_table(spark, sf_dir, "documents"))
    return left.select(
        "doc_id",
        "n_words",
        (F.col("n_words") - F.size("words")).cast("bigint").alias("n_removed"),
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )
