"""Word-frequency operators over a table of text lines.

Counting is a hash aggregate with map-side combine: the most frequent words
(which dominate a skewed corpus) collapse to one row per word per map task
before the shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import WORD_PATTERN, strip_whitespace, tokenize
from quarry.operators.ranking import top_k, top_k_per_group


def words(lines: DataFrame, text: str = "value", keep: list[str] | None = None, pattern: str = WORD_PATTERN) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns of its line."""
    keep = keep or []
    return lines.select(*keep, F.explode(tokenize(F.col(text), pattern)).alias("word"))


def tokenize_lines(lines: DataFrame, line_id: str = "line_id", text: str = "value") -> DataFrame:
    """One row per occurrence: line id, 0-based position in the line, word."""
    return lines.select(line_id, F.posexplode(tokenize(F.col(text))).alias("pos", "word")).select(
        line_id, F.col("pos").cast("int").alias("pos"), "word"
    )


def word_pairs(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of every pair of adjacent words within a line: ``[first, second, n]``."""
    words = lines.select(tokenize(F.col(text)).alias("_w")).where(F.size("_w") > 1)
    pairs = F.arrays_zip(F.expr("slice(_w, 1, size(_w) - 1)").alias("first"), F.expr("slice(_w, 2, size(_w) - 1)").alias("second"))
    return words.select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, text: str = "value", by: list[str] | None = None) -> DataFrame:
    """Occurrences of every word (per ``by`` group when given)."""
    by = by or []
    return words(lines, text, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties broken by code point, numbered from 1."""
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k).select("pos", "word", "n")


def frequency_sizes(counts: DataFrame) -> DataFrame:
    """How many distinct words share each count: ``(n, n_words)``.

    There are at most about ``sqrt(2 * total occurrences)`` distinct counts,
    so this table stays small however large the corpus grows.
    """
    return counts.groupBy("n").agg(F.count(F.lit(1)).alias("n_words"))


def same_frequency_word_rows(counts: DataFrame) -> DataFrame:
    """One row per word whose count is shared by another word, with the group size.

    The count-size table is joined back on ``n``; adaptive execution
    broadcasts it when its measured size allows and otherwise splits the hot
    ``n = 1`` partition of the sort-merge join.
    """
    sizes = frequency_sizes(counts).filter(F.col("n_words") >= 2)
    return counts.join(sizes, "n").select("word", "n", "n_words")


def same_frequency_words(counts: DataFrame) -> DataFrame:
    """One row per count shared by two or more words, with the sorted word list, highest count first.

    Each row holds every word of its count; for counts held by very many
    words prefer :func:`same_frequency_word_rows`, which never gathers a group.
    """
    grouped = counts.groupBy("n").agg(
        F.count(F.lit(1)).alias("n_words"), F.sort_array(F.collect_list("word")).alias("words")
    )
    return grouped.filter(F.col("n_words") >= 2).orderBy(F.desc("n"))


def characteristic_words(lines: DataFrame, by: str, k: int = 10, text: str = "value") -> DataFrame:
    """The ``k`` words of each ``by`` group with the highest ``n * ln((D + 1) / (df + 1))``.

    ``n`` counts a word in the group, ``df`` the groups that hold it and ``D`` all
    groups.  Scores are ordered by their logarithm to nine decimals, so those that
    differ by rounding alone tie, and the word decides.
    """
    counts = word_count(lines, text, by=[by])
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    groups = lines.agg(F.count_distinct(by)).scalar()
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.ln((groups + 1) / (F.col("df") + 1)))
    return top_k_per_group(scored, [by], [F.round(F.ln("score"), 9).desc_nulls_last(), F.col("word").asc()], k)


def repeated_lines(lines: DataFrame, text: str = "value", line_id: str = "line_id") -> DataFrame:
    """Stripped, non-empty texts occurring on two or more lines, with count and first id."""
    stripped = lines.select(strip_whitespace(F.col(text)).alias("text"), F.col(line_id))
    return (
        stripped.filter(F.col("text") != "")
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("n"), F.min(line_id).alias("first_line_id"))
        .filter(F.col("n") >= 2)
    )


def line_statistics(lines: DataFrame, by: str, text: str = "value") -> DataFrame:
    """Per ``by`` group: lines, word occurrences, characters, and characters of the longest line."""
    length = F.length(text).cast("bigint")
    return lines.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")).alias("n_words"),
        F.sum(length).alias("n_chars"),
        F.max(length).alias("longest"),
    )


def distinct_words_estimate(lines: DataFrame, text: str = "value", lg_k: int = 16) -> DataFrame:
    """Exact occurrences and an HLL estimate of distinct words (one row).

    The sketch (``hll_sketch_agg``, relative error about ``1.04 / 2^(lg_k/2)``)
    merges across partitions, so no word list is ever gathered.
    """
    return words(lines, text).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("n_distinct"),
    )


def heavy_hitters(lines: DataFrame, min_share: str = "0.005", text: str = "value") -> DataFrame:
    """Words making up at least ``min_share`` of all occurrences, with their counts.

    Counts come from the partially aggregated word count, so they are exact;
    the total is a scalar subquery evaluated once.  The share is compared as
    an exact fraction (``n * den >= num * total``), never in floating point.
    """
    share = Fraction(min_share)
    counts = word_count(lines, text)
    total = counts.agg(F.sum("n")).scalar()
    keep = F.col("n") * F.lit(share.denominator) >= F.lit(share.numerator) * total
    return counts.filter(keep).select("word", F.col("n").alias("n_est"))
