"""Word-frequency jobs over the text corpus (``corpus_lines``).

Words are maximal runs of ASCII letters, digits, hyphens and apostrophes,
case-sensitive.  The ``*_SQL`` constants state the exact results in plain SQL
(DuckDB dialect) over ``corpus_lines``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.session import run_dir
from quarry.sources.files import read_lines
from quarry.sources.sinks import text_sink
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over the whole corpus."""
    return text.word_count(_lines(spark, data_dir))


def top_words_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Whole word-count job: count words, write the top ``k`` and the same-count groups.

    The counts are stored once and both reports read them, so the corpus is
    tokenized a single time.  Returns the top-``k`` rows.
    """
    out = run_dir(spark, "top_words_job")
    text.word_count(_lines(spark, data_dir)).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    top = text.top_words(counts, k)
    text_sink(top.select("word", "n"), f"{out}/top_words", order_by=None)
    groups = text.same_frequency_words(counts).select("n", "n_words", F.array_join("words", " ").alias("words"))
    text_sink(groups, f"{out}/same_frequency", order_by=[F.col("n").desc()])
    return top


def same_frequency_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts shared by two or more words, with the sorted words."""
    return text.same_frequency_words(text.word_count(_lines(spark, data_dir)))


def same_frequency_word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same grouping, one row per word."""
    return text.same_frequency_word_rows(text.word_count(_lines(spark, data_dir)))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with its line id and position."""
    return text.tokenize_lines(_lines(spark, data_dir))


def word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word per source file."""
    return text.word_count(_lines(spark, data_dir), by=["source"])


def source_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words most characteristic of each source: frequent in it, found in few others."""
    top = text.characteristic_words(_lines(spark, data_dir), "source", k)
    return top.select("source", "pos", "word", "n", "df", "score")


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every pair of adjacent words within a line of the corpus."""
    return text.word_pairs(_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts (stripped) that occur on two or more lines."""
    return text.repeated_lines(_lines(spark, data_dir))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact occurrence count and an estimated distinct-word count."""
    return text.distinct_words_estimate(_lines(spark, data_dir))


def heavy_hitter_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.5% of all occurrences."""
    return text.heavy_hitters(_lines(spark, data_dir), "0.005")


# Word occurrences in SQL (DuckDB dialect).
WORDS_CTE = r"""
words AS (
  SELECT line_id, source, unnest(regexp_extract_all(value, '[A-Za-z0-9''-]+')) AS word FROM corpus_lines
)
"""

def text_files_summary(spark: SparkSession, path: str, by: str = "source") -> DataFrame:
    """Lines, words, characters and longest line of the text files in each ``by=...`` folder under ``path``."""
    return text.line_statistics(read_lines(spark, path, folders=by), by)


WORD_COUNT_SQL = f"""WITH {WORDS_CTE}
SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word"""

WORD_COUNT_BY_SOURCE_SQL = f"""WITH {WORDS_CTE}
SELECT source, word, count(*)::BIGINT AS n FROM words GROUP BY source, word"""

SOURCE_KEYWORDS_SQL = f"""WITH {WORDS_CTE},
c AS (SELECT source, word, count(*)::BIGINT AS n FROM words GROUP BY source, word),
d AS (SELECT word, count(*)::BIGINT AS df FROM c GROUP BY word),
s AS (SELECT source, word, n, df, n * ln(((SELECT count(DISTINCT source) FROM corpus_lines) + 1) / (df + 1)) AS score
      FROM c JOIN d USING (word)),
o AS (SELECT *, row_number() OVER (PARTITION BY source
        ORDER BY CASE WHEN score > 0 THEN round(ln(score), 9) END DESC NULLS LAST, word) AS pos FROM s)
SELECT source, pos::INTEGER AS pos, word, n, df, score FROM o WHERE pos <= 10"""

TOP_WORDS_SQL = f"""WITH {WORDS_CTE}, c AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS pos, word, n
FROM c ORDER BY n DESC, word LIMIT 10"""

SAME_FREQUENCY_WORDS_SQL = f"""WITH {WORDS_CTE}, c AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
SELECT n, count(*)::BIGINT AS n_words, list_sort(list(word)) AS words FROM c GROUP BY n HAVING count(*) >= 2"""

SAME_FREQUENCY_WORD_ROWS_SQL = f"""WITH {WORDS_CTE}, c AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word),
s AS (SELECT n, count(*)::BIGINT AS n_words FROM c GROUP BY n HAVING count(*) >= 2)
SELECT word, n, n_words FROM c JOIN s USING (n)"""

TOKENIZE_LINES_SQL = r"""
SELECT line_id, (pos - 1)::INTEGER AS pos, word
FROM (SELECT line_id, unnest(regexp_extract_all(value, '[A-Za-z0-9''-]+')) AS word,
             unnest(range(1, len(regexp_extract_all(value, '[A-Za-z0-9''-]+')) + 1)) AS pos
      FROM corpus_lines)"""

WORD_PAIR_COUNT_SQL = r"""
WITH t AS (SELECT line_id, regexp_extract_all(value, '[A-Za-z0-9''-]+') AS w FROM corpus_lines),
p AS (SELECT w[i] AS first, w[i + 1] AS second FROM t, range(1, len(t.w)) r(i))
SELECT first, second, count(*)::BIGINT AS n FROM p GROUP BY ALL"""

REPEATED_LINES_SQL = r"""
WITH t AS (
  SELECT regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS text, line_id FROM corpus_lines
)
SELECT text, count(*)::BIGINT AS n, min(line_id) AS first_line_id FROM t WHERE text <> ''
GROUP BY text HAVING count(*) >= 2"""
