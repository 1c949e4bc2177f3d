"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut in two places between units (runs of ASCII letters, and every
other character by itself), and the middle goes to the end behind a marker.
Units are found eight bytes at a time: UTF-8 text is viewed as 64-bit words,
arithmetic on whole words sets one bit at each byte that ends a unit, bit counts
summed over the words tell which word holds a cut, and the cut is then selected
inside that word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import text_slices
from quarry.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those that begin with the suffix

HIGH = np.uint64(0x8080808080808080)


def _each(byte: int) -> np.uint64:
    """A word with the same value in every byte."""
    return np.uint64(int.from_bytes(bytes([byte]) * 8, "little"))


def _following(marks: np.ndarray) -> np.ndarray:
    """Marks moved one byte forward in the text, so that a byte sees the mark of the next one."""
    moved = marks >> np.uint64(8)
    moved[:-1] |= marks[1:] << np.uint64(56)
    return moved


class ByteMarks:
    """Marked bytes of a text, one high bit each in 64-bit words, with counting and selection."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)))

    def count(self, ends: np.ndarray) -> np.ndarray:
        """Marked bytes before each byte position."""
        word, byte = ends // 8, (ends % 8).astype(np.uint64)
        inside = self.marks[word] & ((np.uint64(1) << np.uint64(8) * byte) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)

    def after(self, nth: np.ndarray) -> np.ndarray:
        """The position just after marked byte number ``nth`` (from 1)."""
        word = np.searchsorted(self.before, nth) - 1
        rest, held = nth - self.before[word], self.marks[word]
        for passed in range(1, 8):  # clear the marks that come before it in its word
            held = np.where(rest > passed, held & (held - np.uint64(1)), held)
        return 8 * word + np.bitwise_count((held & ~held + np.uint64(1)) - np.uint64(1)) // 8 + 1


def mark_text(data: bytes) -> tuple[ByteMarks, ByteMarks]:
    """The bytes of UTF-8 ``data`` that end a unit, and those that begin a character; a word of zeros follows."""
    words = np.frombuffer(data + bytes(16 - len(data) % 8), "<u8")
    lower = words & ~HIGH | _each(0x20)
    letters = lower + _each(0x80 - ord("a")) & ~(lower + _each(0x7F - ord("z"))) & ~words & HIGH
    inner = words & ~(words << np.uint64(1)) & HIGH  # 10xxxxxx goes on with a character
    ends = HIGH & ~_following(inner) & ~(letters & _following(letters))
    return ByteMarks(ends), ByteMarks(HIGH & ~inner)


def cut_units(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of units of each text, and the characters before and between cuts after ``one % (n + 1)`` and ``other % (n + 1)`` units."""
    picks = np.stack([one.to_numpy(), other.to_numpy()])
    done, rows = 0, []
    for held in text_slices(texts):
        ends, characters = mark_text(b"\0".join(held))
        sizes = np.array([len(text) for text in held], np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        first = ends.count(starts)  # the byte between two texts is a unit of its own
        n = ends.count(starts + sizes) - first
        units = np.sort(picks[:, done : done + len(held)] % (n + 1), axis=0)
        cuts = np.where(units > 0, ends.after(np.maximum(first + units, 1)), starts)
        chars = characters.count(np.concatenate(([starts], cuts)))
        rows.append(np.stack([n, *np.diff(chars, axis=0)]))
        done += len(held)
    columns = np.concatenate(rows, axis=1) if rows else np.empty((3, 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], ["n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``docs`` with ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``output``.

    Cuts and form depend on ``doc_id`` and ``seed`` alone, so a repeated run
    gives the same result.  Form ``psm`` is prefix, suffix, middle; ``spm``
    begins with the suffix; ``plain`` is the text itself, with no character
    counts, and also the form of empty texts and of those that hold a marker.
    A null text is an empty one; a null ``doc_id`` draws like an empty one.
    Other columns stay, but for columns named like the results.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]
    marked = F.contains("_text", F.lit(PREFIX)) | F.contains("_text", F.lit(SUFFIX)) | F.contains("_text", F.lit(MIDDLE))
    form = (
        F.when((F.col("_text") == "") | marked | (draws[2] % 100 >= 100 - plain_percent), "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    results = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [c for c in docs.columns if c.lower() not in results]
    cuts = F.arrow_udf(cut_units, "struct<n: bigint, prefix_chars: bigint, middle_chars: bigint>")
    cut = (
        docs.select(*kept, F.coalesce("text", F.lit("")).alias("_text"))
        .select("*", form.alias("form"), cuts("_text", draws[0], draws[1]).alias("_cut"))
    )
    before, between = F.col("_cut.prefix_chars").cast("int"), F.col("_cut.middle_chars").cast("int")
    prefix, middle = F.substring("_text", F.lit(1), before), F.substring("_text", before + 1, between)
    suffix = F.substring("_text", before + between + 1, F.length("_text"))
    output = (
        F.when(F.col("form") == "plain", F.col("_text"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    chars = [F.when(F.col("form") != "plain", F.col(f"_cut.{name}")).alias(name) for name in ("prefix_chars", "middle_chars")]
    return cut.select(*kept, "_cut.n", "form", *chars, output.alias("output"))


def restored_text(output: str, form: str) -> Column:
    """The text as it was, from the columns ``output`` and ``form``."""
    parts = F.split(F.substring(output, F.lit(len(PREFIX) + 1), F.length(output)), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    in_order = F.when(F.col(form) == "spm", F.concat(parts[1], parts[2], parts[0])).otherwise(F.concat(parts[0], parts[2], parts[1]))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(in_order)


def infilling_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange the whole documents table; report cuts and checksums of each result and of the text restored from it."""
    arranged = fill_in_middle(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return arranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
