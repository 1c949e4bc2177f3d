"""Laws that hold whatever the data: exact results ignore partitioning, totals add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import graph as graph_ops
from quarry.operators import keyed as keyed_ops
from quarry.operators import text as text_ops


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_ignore_partition_count(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/corpus_lines.parquet")
    routes = spark.read.parquet(f"{mid_dir}/routes.parquet")
    puts = spark.read.parquet(f"{mid_dir}/cell_puts.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ["1", "7"]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(
                (
                    _rows(text_ops.word_count(lines.repartition(int(parts) + 2))),
                    _rows(graph_ops.route_edges(routes.repartition(int(parts) + 3))),
                    _rows(keyed_ops.latest_cells(puts.repartition(int(parts) + 1)).drop("write_ts")),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_word_counts_sum_to_token_count(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/corpus_lines.parquet")
    total = text_ops.word_count(lines).agg(F.sum("n")).first()[0]
    estimate = text_ops.distinct_words_estimate(lines).first()
    assert total == estimate.n_tokens == text_ops.tokenize_lines(lines).count()


def test_edge_weights_sum_to_usable_routes(spark, mid_dir):
    routes = spark.read.parquet(f"{mid_dir}/routes.parquet")
    usable = routes.filter(F.col("src_airport_id").isNotNull() & F.col("dst_airport_id").isNotNull()).count()
    assert graph_ops.route_edges(routes).agg(F.sum("weight")).first()[0] == usable
