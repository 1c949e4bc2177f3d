"""Incremental versions of the counting and upsert jobs, fed by file streams.

Each job reads one input table as an append-only stream and keeps its result
table in the shared folder, under an identity made of the source path, so a
later run resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph, keyed, mining, text
from quarry.session import job_dir
from quarry.streaming.incremental import file_stream, run_changes, run_to_files

WORD_COUNTS_DDL = "word string, n bigint"
EDGE_WEIGHTS_DDL = "src bigint, dst bigint, weight bigint"
ITEM_COUNTS_DDL = "item bigint, freq bigint"


def _source(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _largest(value: str, *keys: str) -> Callable[[DataFrame], DataFrame]:
    """Reduces logged counts, which only grow, to the newest one of each key."""
    return lambda log: log.groupBy(*keys).agg(F.max(value).alias(value))


def word_counts_stream(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Word counts of a stream of text lines (column ``value``)."""
    updates = text.word_count(file_stream(spark, source))
    return run_changes(spark, updates, state_dir, WORD_COUNTS_DDL, "word_counts", _largest("n", "word"))


def edge_weights_stream(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Directed edge weights of a stream of route rows."""
    updates = graph.route_edges(file_stream(spark, source))
    return run_changes(spark, updates, state_dir, EDGE_WEIGHTS_DDL, "edge_weights", _largest("weight", "src", "dst"))


def item_counts_stream(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Per-item basket counts and the number of valid baskets of a stream of basket lines.

    Every valid basket contributes its items plus one null item, so a single
    aggregation counts both the baskets per item and, under the null item,
    the baskets overall.  Invalid lines are appended, unchanged, to a
    quarantine folder by a second query over the same files.
    """
    parsed = mining.parse_baskets(file_stream(spark, source))
    run_to_files(
        parsed.filter(~F.col("valid")).select("basket_id", "line"),
        f"{state_dir}/quarantine",
        f"{state_dir}/quarantine_checkpoint",
        "basket_quarantine",
    )
    with_total = F.concat(F.col("items"), F.array(F.lit(None).cast("bigint")))
    updates = (
        parsed.filter("valid")
        .select(F.explode(with_total).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    counts = run_changes(spark, updates, state_dir, ITEM_COUNTS_DDL, "item_counts", _largest("freq", "item"))
    total = counts.filter(F.col("item").isNull()).select(F.col("freq").alias("n_baskets"))
    # One row at most: the basket total.
    return (
        counts.filter(F.col("item").isNotNull())
        .crossJoin(F.broadcast(total.select(F.coalesce(F.max("n_baskets"), F.lit(0)).cast("bigint").alias("n_baskets"))))
        .select("item", F.col("freq").cast("bigint").alias("freq"), "n_baskets")
    )


def cell_upsert_stream(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """The latest-cell table kept current from a stream of cell writes, late ones included.

    No watermark is set, so a write is applied however late it arrives; the
    state store holds the winning put of every cell.
    """
    updates = keyed.latest_cells(file_stream(spark, source))
    return run_changes(spark, updates, state_dir, keyed.CELL_DDL, "cell_upsert", keyed.latest_cells)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the corpus, kept current as lines arrive."""
    source = _source(data_dir, "corpus_lines")
    return word_counts_stream(spark, source, job_dir(spark, "streaming_word_count", source))


def streaming_route_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route graph edge weights, kept current as route rows arrive."""
    source = _source(data_dir, "routes")
    return edge_weights_stream(spark, source, job_dir(spark, "streaming_route_weights", source))


def streaming_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item basket counts and the valid-basket total, kept current as lines arrive."""
    source = _source(data_dir, "basket_lines")
    return item_counts_stream(spark, source, job_dir(spark, "streaming_item_support", source))


def streaming_cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table, kept current as cell writes arrive."""
    source = _source(data_dir, "cell_puts")
    return cell_upsert_stream(spark, source, job_dir(spark, "streaming_cell_upsert", source))


ITEM_COUNTS_SQL = """
WITH tok AS (SELECT regexp_extract_all(line, '[^ \t]+') AS t FROM basket_lines),
vb AS (SELECT list_distinct(list_transform(t, lambda x: TRY_CAST(x AS BIGINT))) AS items FROM tok
       WHERE len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0)
SELECT item, count(*)::BIGINT AS freq, (SELECT count(*) FROM vb)::BIGINT AS n_baskets
FROM (SELECT unnest(items) AS item FROM vb) GROUP BY item"""
