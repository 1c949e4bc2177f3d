"""Phrases whose words occur together far more often than apart.

Texts become shards of word numbers, each stored as a Burrows-Wheeler transform
with its own word list.  Extending every row range of such an index by the word
before it, depth by depth, enumerates all phrases of a shard with their counts.

Counts are then summed across shards in three steps, since most phrases are rare
and the frequent ones are in most shards.  First each phrase is only a short hash
and a small count; these are added up by hash range, and every shard learns which
of its phrases may be frequent.  Those are counted in full, told apart by 96 bits
of two unrelated hashes.  Last, one of the shards that hold a frequent phrase
writes it out as text, so there is one row per phrase, however many shards there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import stored
from quarry.sources.tables import read_table

SHARD_WORDS = 1 << 21  # held by a task before it closes a shard; a longer document has one of its own
RANGE_ENTRIES = 1 << 22  # phrases of all shards together in one hash range, about
MAX_WORDS = 4
MIN_COUNT = 30
LONGER_PERCENT = 80
TOP = 2000

BREAK = 0  # number of the mark between pieces; no phrase runs across it
MARK = b"\xff"  # stands for it among words, as no UTF-8 text holds this byte
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * MARK)

SHARD_SCHEMA = "shard bigint, lang string, n_words bigint, words binary, previous binary"


class WordNumbers(dict):
    """Numbers words in the order they are met, after the break."""

    def __init__(self):
        super().__init__({MARK: BREAK})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _range_bits(entries: int) -> int:
    """How many leading bits of a hash divide ``entries`` into ranges of at most ``RANGE_ENTRIES``, about."""
    return (entries // RANGE_ENTRIES).bit_length()


def _spans(hashes: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Number, start and end of each of ``2 ** bits`` equal hash ranges that has any of the sorted ``hashes``."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    ends = np.append(np.searchsorted(hashes, starts), len(hashes)).tolist()
    return [(part, a, b) for part, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]


def _mixed(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """The hash of each phrase with one more word."""
    hashes = (hashes ^ word_hashes) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _ranks(values: np.ndarray) -> np.ndarray:
    """Each value's position among the distinct ones."""
    order = np.argsort(values)
    ranks = np.empty(len(values), np.uint64)
    ranks[order] = np.cumsum(np.diff(values[order], prepend=values[order[:1]]) != 0)
    return ranks


class PhraseIndex:
    """A sequence of word numbers, one row per position, sorted by the ``MAX_WORDS`` words from there on.

    ``previous`` holds the word before each row's position; it is all that has
    to be stored.  Rows that begin with the same phrase lie together, and
    ``next_row`` leads from a row to one whose phrase begins a word later.
    """

    def __init__(self, previous: np.ndarray):
        self.previous = previous
        self.next_row = np.argsort(previous, kind="stable")
        self.first = previous[self.next_row]

    @classmethod
    def build(cls, numbers: np.ndarray) -> PhraseIndex:
        """``numbers`` must end with a break."""
        wide, half = numbers.astype(np.uint64), np.uint64(32)
        pairs = _ranks(wide << half | np.roll(wide, -1))
        return cls(np.roll(numbers, 1)[np.argsort(pairs << half | np.roll(pairs, -2))])

    def phrases(self, word_hashes: np.ndarray, start: int, max_words: int = MAX_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For one word up to ``max_words``: first row, count and hash of every distinct phrase.

        All phrases grow at once by the word before them: rows are the same
        phrase if they begin with the same word and what follows it is the same.
        """
        group, inside, hashes = np.zeros(len(self.first), np.int64), np.ones(len(self.first), bool), np.array([start], np.uint64)
        for _ in range(max_words):
            rest = group[self.next_row]
            inside = inside[self.next_row] & (self.first != BREAK)
            fresh = np.ones(len(rest), bool)
            fresh[1:] = (self.first[1:] != self.first[:-1]) | (rest[1:] != rest[:-1])
            rows, group = np.flatnonzero(fresh), np.cumsum(fresh) - 1
            hashes = _mixed(hashes[rest[rows]], word_hashes[self.first[rows]])
            kept = inside[rows]
            yield rows[kept], np.diff(rows, append=len(rest))[kept], hashes[kept]

    def words_at(self, rows: np.ndarray, length: int) -> list[np.ndarray]:
        """Numbers of the ``length`` words that each row begins with, one array per place."""
        numbers = []
        for _ in range(length):
            numbers.append(self.first[rows])
            rows = self.next_row[rows]
        return numbers


def index_shards(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` as stored phrase indexes, one language each.

    A shard is filled by one task from the documents it reads, so no document
    is moved.  ``docs`` needs ``lang`` and ``text``; a null language is ``und``
    and a null text is empty.
    """
    arrow = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.binary()), ("previous", pa.binary())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = TaskContext.get().partitionId() << 32, {}
        sizes: dict[str, int] = {}
        pack = zstandard.ZstdCompressor(level=1).compress

        def close(lang: str) -> pa.RecordBatch:
            words, parts = held.pop(lang)
            numbers = np.concatenate(parts).astype(np.min_scalar_type(len(words)))
            del sizes[lang], parts
            row = [shard, lang, int(np.count_nonzero(numbers)), b" ".join(words), pack(PhraseIndex.build(numbers).previous.tobytes())]
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, arrow)], schema=arrow)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
                found = (text.as_py() or b"").translate(CLEAN).replace(MARK, b" \xff ").split()
                found.append(MARK)
                words, parts = held.setdefault(lang, (WordNumbers(), []))
                parts.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                sizes[lang] = sizes.get(lang, 0) + len(found)
                if sum(sizes.values()) > SHARD_WORDS:
                    yield close(max(sizes, key=sizes.__getitem__))
                    shard += 1
        for lang in list(held):
            yield close(lang)
            shard += 1

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return stored(texts.mapInArrow(build, SHARD_SCHEMA), "phrase-shards")


class StoredShard:
    """The words and the phrase index of a row of ``index_shards``."""

    def __init__(self, row: dict[str, Any]):
        self.lang, self.words = row["lang"], row["words"].split(b" ")
        self.start = f"{self.lang} ".encode()  # what the hash of every phrase begins with; no word holds a space, so none is equal to it
        self.index = PhraseIndex(np.frombuffer(zstandard.decompress(row["previous"]), np.min_scalar_type(len(self.words))))


class ShardPhrases(StoredShard):
    """All phrases of a stored shard in the order of their hashes."""

    def __init__(self, row: dict[str, Any], max_words: int):
        super().__init__(row)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        levels = list(self.index.phrases(hashes, xxhash.xxh3_64_intdigest(self.start), max_words))
        self.hashes = np.concatenate([level[2] for level in levels])
        order = np.argsort(self.hashes)
        self.hashes = self.hashes[order]
        self.rows, self.counts = (np.concatenate([level[i] for level in levels])[order] for i in (0, 1))
        self.lengths = np.repeat(np.arange(1, max_words + 1, dtype=np.uint8), [len(level[0]) for level in levels])[order]

    def checks(self, chosen: np.ndarray) -> np.ndarray:
        """32 bits of another hash of the ``chosen`` phrases, from another hash of their words."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        found = np.full(len(chosen), xxhash.xxh64_intdigest(self.start), np.uint64)
        for length in np.unique(self.lengths[chosen]).tolist():
            here = np.flatnonzero(self.lengths[chosen] == length)
            for numbers in self.index.words_at(self.rows[chosen[here]], length):
                found[here] = _mixed(found[here], hashes[numbers])
        return found.astype(np.uint32)


def _possible(shards: DataFrame, bits: int, max_words: int, min_count: int) -> DataFrame:
    """``[shard, part, n_possible, flags]``: one bit per phrase of a shard and hash range, set if all shards together may hold it often enough."""
    small = np.min_scalar_type(min_count)
    arrow = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held = ShardPhrases(row, max_words)
                spans = _spans(held.hashes, bits)
                keys = (held.hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
                counts = np.minimum(held.counts, min_count).astype(small)
                columns = [[row["shard"]] * len(spans), [s[0] for s in spans], [keys[a:b].tobytes() for _, a, b in spans], [counts[a:b].tobytes() for _, a, b in spans]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def add_up(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(value.as_py(), np.uint32) for value in table["keys"]])
        counts = np.concatenate([np.frombuffer(value.as_py(), small) for value in table["counts"]])
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] ^ 1))
        enough = np.add.reduceat(counts[order], starts, dtype=np.int64) >= min_count
        flags = np.empty(len(keys), bool)
        flags[order] = np.repeat(enough, np.diff(starts, append=len(keys)))
        parts = np.split(flags, np.cumsum([len(value.as_py()) // 4 for value in table["keys"]])[:-1])
        packed = pa.array([np.packbits(part).tobytes() for part in parts], pa.binary())
        return pa.table({"shard": table["shard"], "part": table["part"], "n_possible": pa.array([int(part.sum()) for part in parts], pa.int64()), "flags": packed})

    entries = shards.mapInArrow(hashed, "shard bigint, part bigint, keys binary, counts binary")
    return stored(entries.groupBy("part").applyInArrow(add_up, "shard bigint, part bigint, n_possible bigint, flags binary"), "phrase-flags")


def _with_parts(shards: DataFrame, parts: DataFrame) -> DataFrame:
    """Each shard with all its rows of ``parts`` as a list."""
    return shards.join(parts.groupBy("shard").agg(F.collect_list(F.struct(*parts.columns)).alias("parts")), "shard")


def _totals(shards: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``[shard, rows, lengths, totals]``: every frequent phrase once, as its first row in one of the shards that hold it."""
    bits = _range_bits(max_words * (shards.agg(F.sum("n_words")).first()[0] or 0))
    flags = _possible(shards, bits, max_words, min_count)
    wide_bits = _range_bits(4 * (flags.agg(F.sum("n_possible")).first()[0] or 0))  # an entry is four times as long here
    types = {"keys": np.uint64, "checks": np.uint32, "rows": np.uint32, "lengths": np.uint8, "counts": np.uint32}
    arrow = pa.schema([("shard", pa.int64()), ("part", pa.int64()), *((name, pa.binary()) for name in types)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held = ShardPhrases(row, max_words)
                packed = {part["part"]: np.frombuffer(part["flags"], np.uint8) for part in row["parts"]}
                chosen = np.concatenate([a + np.flatnonzero(np.unpackbits(packed[part], count=b - a)) for part, a, b in _spans(held.hashes, bits)])
                values = [held.hashes[chosen], held.checks(chosen), held.rows[chosen], held.lengths[chosen], held.counts[chosen]]
                spans = _spans(values[0], wide_bits)
                columns = [[row["shard"]] * len(spans), [s[0] for s in spans]]
                columns += [[column[a:b].tobytes() for _, a, b in spans] for column in map(np.ndarray.astype, values, types.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def add_up(table: pa.Table) -> pa.Table:
        keys, checks, rows, lengths, counts = (np.concatenate([np.frombuffer(value.as_py(), kind) for value in table[name]]) for name, kind in types.items())
        order = np.lexsort((checks, keys))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0)
        starts = np.flatnonzero(fresh)
        totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
        writer = order[starts + checks[order[starts]] % np.diff(starts, append=len(order))]  # any shard that holds it, so that all share the writing
        writer, totals = writer[totals >= min_count], totals[totals >= min_count]
        shard = np.repeat(table["shard"].to_numpy(), [len(value.as_py()) for value in table["lengths"]])[writer]
        by_shard = np.argsort(shard, kind="stable")
        ids, first = np.unique(shard[by_shard], return_index=True)
        columns = [[part.tobytes() for part in np.split(column[by_shard], first[1:])][: len(ids)] for column in (rows[writer], lengths[writer], totals)]
        return pa.table({"shard": pa.array(ids, pa.int64())} | {name: pa.array(c, pa.binary()) for name, c in zip(("rows", "lengths", "totals"), columns)})

    entries = _with_parts(shards, flags).mapInArrow(counted, "shard bigint, part bigint, " + ", ".join(f"{name} binary" for name in types))
    return stored(entries.groupBy("part").applyInArrow(add_up, "shard bigint, rows binary, lengths binary, totals binary"), "phrase-totals")


def frequent_phrases(shards: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``[lang, phrase, n_words, n]``: every phrase of at most ``max_words`` words that occurs ``min_count`` times in its language."""
    if max_words > MAX_WORDS:
        raise ValueError(f"phrases of more than {MAX_WORDS} words are not indexed")
    arrow = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n_words", pa.int32()), ("n", pa.int64())])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held = StoredShard(row)
                words = np.array(held.words, object)
                rows, lengths, totals = (
                    np.concatenate([np.frombuffer(part[name], kind) for part in row["parts"]])
                    for name, kind in (("rows", np.uint32), ("lengths", np.uint8), ("totals", np.int64))
                )
                for length in range(1, max_words + 1):
                    chosen = np.flatnonzero(lengths == length)
                    places = held.index.words_at(rows[chosen], length)
                    phrases = list(map(b" ".join, zip(*(words[numbers] for numbers in places))))
                    columns = [[held.lang] * len(chosen), phrases, np.full(len(chosen), length), totals[chosen]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    totals = _totals(shards, max_words, min_count)
    return stored(_with_parts(shards, totals).mapInArrow(written, "lang string, phrase string, n_words int, n bigint"), "phrase-counts")


def _exact(column: str | Column) -> Column:
    """A count that may be multiplied without passing its range."""
    return F.col(column).cast("decimal(20,0)") if isinstance(column, str) else column.cast("decimal(20,0)")


def collocations(counts: DataFrame, longer_percent: int = LONGER_PERCENT) -> DataFrame:
    """``[lang, phrase, a, l, r, score]`` of the phrases in ``counts`` that are no mere part of a longer one.

    A phrase cut in two occurs ``a`` times, its parts ``l`` and ``r`` times;
    its score is ``floor(2000000 * a / (l + r))`` at the cut where that is
    lowest (the first of equal ones).  It is dropped if a longer phrase around
    it occurs at least ``longer_percent`` per cent as often.  Phrases with one
    more word decide this, since those with two more cannot occur more often.
    """
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    cuts = (
        phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', k - n_words)"))
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.call_function("div", _exact("a") * F.lit(2_000_000).cast("decimal(7,0)"), _exact("l") + _exact("r"))
    lowest = (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    parts = F.array(F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring_index(phrase, ' ', 1 - n_words)"))
    around = phrases.where("n_words > 2").select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * longer_percent)
    return lowest.join(around, ["lang", "phrase"], "left").where(own).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in each language of the documents table, with all words of that language (``n``)."""
    shards = index_shards(read_table(spark, sf_dir, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = collocations(frequent_phrases(shards)).withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= TOP)
    totals = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
