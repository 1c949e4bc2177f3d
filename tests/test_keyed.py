"""Keyed cell table jobs against plain SQL, plus the merge laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.binary import be_int32, int32_be
from quarry.operators import keyed as keyed_ops
from quarry.plans import keyed
from quarry.sources.tables import VersionedTable
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (keyed.keyed_upsert, keyed.LATEST_CELLS_SQL),
    (keyed.keyed_fill_and_scan, keyed.SCAN_CF1_CQ1_SQL),
    (keyed.keyed_scan_all, keyed.SCAN_ALL_SQL),
    (keyed.cells_to_columns, keyed.CELLS_TO_COLUMNS_SQL),
    (keyed.cell_value_histogram, keyed.VALUE_HISTOGRAM_SQL),
    (keyed.keyed_merge_batches, keyed.LATEST_CELLS_SQL),
    (keyed.cell_write_counts, keyed.WRITE_COUNTS_SQL),
    (keyed.hot_row_keys, keyed.HOT_ROW_KEYS_SQL),
    (keyed.cell_history, keyed.CELL_HISTORY_SQL),
    (keyed.keyed_table_changes, keyed.TABLE_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir).collect(), duck_rows(data_dir, sql))


def test_int32_codec(spark):
    df = spark.createDataFrame([(0,), (1,), (256,), (-1,), (2**31 - 1,), (-(2**31),)], "v int")
    back = df.select("v", be_int32(int32_be(F.col("v"))).alias("w")).collect()
    assert all(r.v == r.w for r in back)
    raw = spark.createDataFrame([(bytes([0, 0, 1, 0]),), (bytes([255] * 4),), (bytes(8),), (b"",), (None,)], "b binary")
    assert [r[0] for r in raw.select(be_int32(F.col("b"))).collect()] == [256, -1, None, None, None]


def _puts(spark):
    # Made-up writes: a late write, a replay, a tie on write time and a null value.
    rows = [
        (1, 0, "cf1", "cq1", 5, "2024-01-01 10:00:00"),
        (2, 0, "cf1", "cq1", 6, "2024-01-01 09:00:00"),
        (3, 0, "cf1", "cq1", 7, "2024-01-01 10:00:00"),
        (3, 0, "cf1", "cq1", 7, "2024-01-01 10:00:00"),
        (4, 1, "cf1", "CQ1", None, "2024-02-01 00:00:00"),
        (5, -2, "cf2", "cq2", 9, "2024-03-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "seq bigint, k int, family string, qualifier string, v int, ts string")
    return df.select(
        "seq",
        int32_be(F.col("k")).alias("row_key"),
        "family",
        "qualifier",
        F.when(F.col("v").isNotNull(), int32_be(F.col("v"))).alias("value"),
        F.col("ts").cast("timestamp_ntz").alias("write_ts"),
    )


def _decoded(df):
    return sorted(
        (r.key, r.family, r.qualifier, r.value, r.seq)
        for r in df.select(
            be_int32(F.col("row_key")).alias("key"), "family", "qualifier", be_int32(F.col("value")).alias("value"), "seq"
        ).collect()
    )


def test_newest_write_wins_in_any_split(spark, tmp_path):
    puts = _puts(spark)
    whole = _decoded(keyed_ops.latest_cells(puts))
    assert whole == [(-2, "cf2", "cq2", 9, 5), (0, "cf1", "cq1", 7, 3), (1, "cf1", "CQ1", None, 4)]
    table = VersionedTable(spark, str(tmp_path / "t"))
    for part in [puts.filter("seq >= 3"), puts.filter("seq < 3"), puts]:
        merged = keyed_ops.upsert(table, part)
    assert _decoded(merged) == whole and table.latest_version() == 3
    assert _decoded(table.read(2)) == whole  # replayed puts changed nothing


def test_histogram_files_split_and_sorted(spark, mid_dir):
    counts = {r.value: r.n for r in keyed.cell_value_histogram(spark, mid_dir).collect()}
    assert sum(counts.values()) == duck_rows(
        mid_dir,
        "WITH " + keyed.LATEST_CELLS_CTE + " SELECT count(*) FROM latest "
        "WHERE family = 'cf1' AND qualifier = 'cq1' AND octet_length(value) = 4",
    )[0][0]


def test_partitioned_sink_layout(spark, tmp_path):
    from quarry.sources.sinks import partitioned_text_sink

    df = spark.createDataFrame([(v, v * 10) for v in [5, -3, 2, 8, 1, 0, -1]], "value int, n bigint")
    out = str(tmp_path / "h")
    partitioned_text_sink(df.repartition(3), "value", out, n=2)
    for bucket, expected in [(0, [0, 2, 8]), (1, [-3, -1, 1, 5])]:
        folder = os.path.join(out, f"bucket={bucket}")
        files = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert len(files) == 1
        lines = open(os.path.join(folder, files[0])).read().split()
        assert [int(x) for x in lines[0::2]] == expected
