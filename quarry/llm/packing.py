"""Packing documents into training sequences of a fixed token length.

``token_pieces`` cuts each document's ids into pieces no longer than a
sequence; ``pack`` gives every piece a place.  Packing works on the histogram
of piece lengths, which has at most one entry per possible length however many
documents there are: lengths are placed longest first, each onto the pattern
of sequences that is shortest so far, and only pattern counts change.  Pieces
then find their sequence by their rank among the pieces of the same length.
Where lengths do not fit together (all just over half a sequence, say), the
sequences left with much room are packed again, and pieces cut to fill them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import stored
from quarry.llm.tokens import encoder, share_tokenizer
from quarry.sources.tables import read_table

SEQUENCE_TOKENS = 1024
MUCH_ROOM = 1 / 16  # of a sequence: pieces are cut to fill gaps of this size or more
PIECES_AT_ONCE = 1_000  # a task hands its pieces on once it holds so many
CACHED_CHUNKS = 250_000  # in each cache generation; the few pieces held leave room for more than the usual number

Part = tuple[int, int]  # length of the part in a sequence, length of the piece it is the beginning of

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PIECE_ARROW = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])


def cut_pieces(batches: Iterator[pa.RecordBatch], encode: Callable[[str], bytes], capacity: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The pieces of every text in small batches, as their ids take more memory than the texts."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = encode(text.as_py() or "")
            for at in range(0, len(ids), 4 * capacity):
                piece = ids[at : at + 4 * capacity]
                rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
            if len(rows) >= PIECES_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def token_pieces(docs: DataFrame, tokenizer: Broadcast, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Each document's token ids, end id included, cut every ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, the CRC-32 of its ids, the document's token count, and with
    ``with_ids`` the ids themselves as little-endian 32-bit integers.  A null
    or empty text gives one piece with only the end id.  A repeated row gives
    its pieces again; a null ``doc_id`` stays null.
    """
    arrow = PIECE_ARROW.append(pa.field("ids", pa.binary())) if with_ids else PIECE_ARROW

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_pieces(batches, encoder(tokenizer.value, CACHED_CHUNKS).encode, capacity, arrow)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA + (", ids binary" if with_ids else ""))


def _fill(histogram: dict[int, int], capacity: int, least_part: int) -> list[tuple[int, list[Part]]]:
    """(number of sequences, parts in each) covering the whole histogram.

    The longest lengths go first, each onto the sequences with the most room.
    A piece that fits nowhere is cut if that room is at least ``least_part``:
    it fills the sequence, and its rest waits among the shorter lengths.
    Otherwise as many sequences are opened as all the tokens still to place
    would fill, so pieces of one length share sequences too.
    """
    by_room: dict[int, list[tuple[int, list[Part]]]] = defaultdict(list)
    to_place = defaultdict(int, histogram)
    waiting = sum(length * count for length, count in histogram.items())
    for length in range(max(histogram, default=0), 0, -1):
        left = to_place[length]
        while left:
            room = max((r for r, held in by_room.items() if held), default=0)
            if room >= min(length, least_part):
                count, parts = by_room[room].pop()
            else:
                room, count, parts = capacity, -(-waiting // capacity), []
            if count > left:  # only some of these sequences take the piece
                if parts:
                    by_room[room].append((count - left, parts))
                count = left
            part = min(length, room)
            by_room[room - part].append((count, [*parts, (part, length)]))
            to_place[length - part] += count
            left -= count
            waiting -= count * part
    return [pattern for held in by_room.values() for pattern in held]


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(number of sequences, piece lengths in each) covering the whole histogram, every piece in one sequence."""
    return [(count, [length for _, length in parts]) for count, parts in _fill(histogram, capacity, capacity)]


def fill_gaps(patterns: list[tuple[int, list[int]]], capacity: int) -> list[tuple[int, list[Part]]]:
    """``patterns`` with the pieces of sequences that have much room left packed again, cut where they fit nowhere."""
    least_part = max(1, int(capacity * MUCH_ROOM))
    full, loose = [], defaultdict(int)
    for count, lengths in patterns:
        if capacity - sum(lengths) < least_part:
            full.append((count, [(length, length) for length in lengths]))
        else:
            for length in lengths:
                loose[length] += count
    return full + _fill(loose, capacity, least_part)


def _slots(patterns: list[tuple[int, list[Part]]], histogram: dict[int, int]) -> np.ndarray:
    """Where pieces go: rows (length, first rank, sequence, offset, part length, first rank of the rests), sorted.

    The rest of a cut piece is ranked among the pieces of its own length, after those that came whole.
    """
    slots: list[tuple[int, ...]] = []
    taken: dict[int, int] = defaultdict(int)
    rests = defaultdict(int, histogram)
    sequence = 0
    for count, parts in patterns:
        offset = 0
        for part, length in parts:
            slots.append((length, taken[length], sequence, offset, part, rests[length - part]))
            taken[length] += count
            rests[length - part] += count
            offset += part
        sequence += count
    return np.array(sorted(slots), np.int64).reshape(-1, 6)


def _number_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the task that held each (``_task``) and its rank there among equal lengths (``_nth``)."""
    schema = pieces.selectExpr("*", "0 AS _task", "0L AS _nth").schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            nth = np.empty(batch.num_rows, np.int64)
            for i, length in enumerate(batch["length"].to_pylist()):
                nth[i] = seen[length]
                seen[length] += 1
            columns = [*batch.columns, pa.array(np.full(batch.num_rows, task, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "_task", "_nth"])

    return stored(pieces.mapInArrow(number, schema), "packing")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, no sequence over ``capacity`` tokens.

    ``pieces`` needs an integer ``length`` from 1 to ``capacity``; all other
    columns are carried along (columns already named like the two results are
    replaced, and names starting with an underscore are reserved).  Offsets in
    a sequence are gapless from 0.  An empty table gives an empty table.

    Pieces that hold their ``ids`` (see ``token_pieces``) are cut where whole
    ones would leave much room, and give one row per part; others stay whole.
    Without ``keep_ids`` the column ``ids`` is left out of the result, and only
    lengths that are cut take it through the shuffle.

    Ranks are counted per task while the pieces are written, then shifted by
    the counts of the tasks before, so no length is gathered in one place.
    """
    numbered = _number_pieces(pieces.drop("sequence_id", "offset"))
    counts = numbered.groupBy("length", "_task").agg(F.count("*").alias("_count"))
    histogram = {row["length"]: row["total"] for row in counts.groupBy("length").agg(F.sum("_count").alias("total")).collect()}
    with_ids = "ids" in numbered.columns
    patterns = packing_patterns(histogram, capacity)
    # At most one slot per length and pattern.
    slots = _slots(fill_gaps(patterns, capacity) if with_ids else [(n, [(x, x) for x in held]) for n, held in patterns], histogram)

    @F.arrow_udf("array<struct<at: bigint, length: bigint, sequence_id: bigint, offset: bigint>>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        row, at, found = np.arange(len(length)), np.zeros_like(length), []
        first = slots[:, 0] << 48 | slots[:, 1]
        while len(row):  # once, and again for the rests of pieces that are cut
            slot = slots[np.searchsorted(first, length << 48 | rank, "right") - 1]
            nth, part = rank - slot[:, 1], slot[:, 4]
            found.append(np.stack([row, at, part, slot[:, 2] + nth, slot[:, 3]]))
            cut = part < length
            row, at, length, rank = row[cut], (at + part)[cut], (length - part)[cut], (slot[:, 5] + nth)[cut]
        parts = np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)
        parts = parts[:, np.argsort(parts[0], kind="stable")]
        ends = np.searchsorted(parts[0], np.arange(len(lengths) + 1)).astype(np.int32)
        places = pa.StructArray.from_arrays([pa.array(column) for column in parts[1:]], ["at", "length", "sequence_id", "offset"])
        return pa.ListArray.from_arrays(pa.array(ends), places)

    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "_task", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_shift"))
    if with_ids and not keep_ids:
        cut_lengths = np.unique(slots[slots[:, 4] < slots[:, 0], 0]).tolist()
        numbered = numbered.withColumn("ids", F.when(F.col("length").isin(cut_lengths), F.col("ids")))
    ranked = numbered.join(shifts, ["length", "_task"])
    placed = ranked.withColumn("_part", F.explode(place(F.col("length").cast("bigint"), F.col("_nth") + F.col("_shift"))))
    part, is_cut = F.col("_part"), F.col("_part.length") < F.col("length")
    if with_ids:
        ids = F.substring("ids", (4 * part["at"] + 1).cast("int"), (4 * part["length"]).cast("int"))
        placed = placed.withColumns({
            "ids": F.when(is_cut, ids).otherwise(F.col("ids")),
            "start": F.col("start") + part["at"],
        }).withColumns({
            "ids_crc32": F.when(is_cut, F.crc32("ids")).otherwise(F.col("ids_crc32")),
            "length": part["length"],
        })
    kept = [c for c in numbered.columns if c not in ("_task", "_nth") and (keep_ids or c != "ids")]
    return placed.select(*kept, "_part.sequence_id", "_part.offset")


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where every token of ``docs`` lies in sequences of 1024 tokens, one row per piece."""
    pieces = token_pieces(docs, share_tokenizer(spark, tokenizer_path), with_ids=True)
    return pack(pieces, keep_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole documents table for training; one row per piece of a document."""
    return packed_documents(spark, read_table(spark, sf_dir, "documents"))
