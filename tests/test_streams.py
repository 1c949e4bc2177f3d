"""Streaming jobs: final tables equal the batch results; restarts neither lose nor repeat input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import graph, keyed, streams, text
from quarry.sources.tables import VersionedTable
from quarry.streaming import incremental
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (streams.streaming_word_count, text.WORD_COUNT_SQL),
    (streams.streaming_route_weights, graph.ROUTE_EDGES_SQL),
    (streams.streaming_item_support, streams.ITEM_COUNTS_SQL),
    (streams.streaming_cell_upsert, keyed.LATEST_CELLS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir).collect(), duck_rows(data_dir, sql))


def _split_copy(spark, data_dir, name, folder, parts):
    """Write the table as ``parts`` files, returning the file-writing step per part."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet").withColumn("_p", F.pmod(F.xxhash64(*spark.read.parquet(f"{data_dir}/{name}.parquet").columns), F.lit(parts)))

    def write(i):
        df.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/staging-{i}")
        src = [f for f in os.listdir(f"{folder}/staging-{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/staging-{i}/{src}", f"{folder}/input/part-{i}.parquet")

    os.makedirs(f"{folder}/input", exist_ok=True)
    return write


def test_word_counts_resume_without_loss_or_repeat(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    write = _split_copy(spark, small_dir, "corpus_lines", folder, 4)
    state = f"{folder}/state"
    write(0)
    write(1)
    first = streams.word_counts_stream(spark, f"{folder}/input", state)
    assert first.count() > 0
    write(2)
    write(3)
    # A stop after the table commit but before the checkpoint's commit of the
    # last batch: Spark replays that batch, which must not be counted twice.
    commits = sorted(int(x) for x in os.listdir(f"{state}/checkpoint/commits") if x.isdigit())
    again = streams.word_counts_stream(spark, f"{folder}/input", state)
    last = max(int(x) for x in os.listdir(f"{state}/checkpoint/commits") if x.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{state}/checkpoint/commits/{name}"):
            os.remove(f"{state}/checkpoint/commits/{name}")
    replayed = streams.word_counts_stream(spark, f"{folder}/input", state)
    expected = duck_rows(small_dir, text.WORD_COUNT_SQL)
    assert commits and last > max(commits)
    assert_same_rows(again.collect(), expected)
    assert_same_rows(replayed.collect(), expected)


def test_cell_upsert_resume(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    write = _split_copy(spark, small_dir, "cell_puts", folder, 3)
    state = f"{folder}/state"
    write(2)
    streams.cell_upsert_stream(spark, f"{folder}/input", state)
    write(0)
    write(1)
    final = streams.cell_upsert_stream(spark, f"{folder}/input", state)
    assert_same_rows(final.collect(), duck_rows(small_dir, keyed.LATEST_CELLS_SQL))


@pytest.mark.parametrize("batches", [1, 2, 20])
def test_snapshots_replace_the_log(spark, odd_dir, tmp_path, monkeypatch, batches):
    monkeypatch.setattr(incremental, "SNAPSHOT_BATCHES", batches)
    folder = str(tmp_path)
    write = _split_copy(spark, odd_dir, "cell_puts", folder, 4)
    held = []
    for part in range(4):
        write(part)
        held.append(streams.cell_upsert_stream(spark, f"{folder}/input", f"{folder}/state"))
    expected = duck_rows(odd_dir, keyed.LATEST_CELLS_SQL)
    assert_same_rows(held[-1].collect(), expected)
    assert_same_rows(streams.cell_upsert_stream(spark, f"{folder}/input", f"{folder}/state").collect(), expected)
    assert held[0].count() <= len(expected)  # earlier results stay readable
    logged = VersionedTable(spark, f"{folder}/state/changes").versions()
    snapshots = VersionedTable(spark, f"{folder}/state/snapshots").versions()
    assert snapshots == logged[batches - 1 :: batches]


def test_item_stream_sets_aside_invalid_lines_once(spark, odd_dir, tmp_path):
    folder = str(tmp_path)
    write = _split_copy(spark, odd_dir, "basket_lines", folder, 2)
    state = f"{folder}/state"
    write(0)
    streams.item_counts_stream(spark, f"{folder}/input", state)
    write(1)
    streams.item_counts_stream(spark, f"{folder}/input", state)
    last = max(int(x) for x in os.listdir(f"{state}/checkpoint/commits") if x.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{state}/checkpoint/commits/{name}"):
            os.remove(f"{state}/checkpoint/commits/{name}")
    streams.item_counts_stream(spark, f"{folder}/input", state)
    rejected = spark.read.parquet(f"{state}/quarantine")
    expected = duck_rows(
        odd_dir,
        "SELECT basket_id, line FROM basket_lines WHERE len(list_filter(regexp_extract_all(line, '[^ \t]+'), "
        "lambda x: NOT regexp_full_match(x, '[0-9]+'))) > 0",
    )
    assert_same_rows(rejected.collect(), expected)
