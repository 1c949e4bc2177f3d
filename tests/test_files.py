"""Readers and sinks: writing a table out and reading it back keeps every row and null."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.sources import files
from quarry.sources.sinks import single_file_sink, text_sink
from tests.conftest import assert_same_rows

AIRPORT_DDL = (
    "airport_id bigint, name string, city string, country string, iata string, icao string, latitude double, "
    "longitude double, altitude int, timezone string, dst string, tz_database string, kind string, source string"
)


def test_declared_csv_round_trip(spark, odd_dir, tmp_path):
    airports = spark.read.parquet(f"{odd_dir}/airports.parquet")
    out = str(tmp_path / "airports")
    writer = airports.write.option("nullValue", files.NULL_SENTINEL).option("ignoreTrailingWhiteSpace", "false")
    writer.option("ignoreLeadingWhiteSpace", "false").csv(out)
    back = files.read_declared_csv(spark, out, AIRPORT_DDL)
    assert_same_rows(back.collect(), airports.select(*[c.split(" ")[0] for c in AIRPORT_DDL.split(", ")]).collect())


def test_headed_csv_infers_types(spark, tmp_path):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, 30, "MALE", 1.5), (2, None, "FEMALE", 2.25)], "id int, age int, sex string, income double")
    out = str(tmp_path / "headed")
    df.write.option("header", "true").csv(out)
    back = files.read_headed_csv(spark, out)
    assert dict(back.dtypes) == {"id": "int", "age": "int", "sex": "string", "income": "double"}
    assert_same_rows(back.collect(), df.collect())


def test_text_sink_and_lines(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/corpus_lines.parquet").select("value")
    out = str(tmp_path / "lines")
    lines.write.text(out)
    assert_same_rows(files.read_lines(spark, out).collect(), lines.collect())
    counts = spark.createDataFrame([("a", 2), ("b", None)], "word string, n bigint")
    text_sink(counts, str(tmp_path / "tsv"), order_by=["word"])
    assert sorted(r.value for r in files.read_lines(spark, str(tmp_path / "tsv")).collect()) == ["a\t2", "b\t"]


def test_single_file_sink(spark, small_dir, tmp_path):
    df = spark.read.parquet(f"{small_dir}/routes.parquet").repartition(4)
    out = str(tmp_path / "one")
    single_file_sink(df, out)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    assert spark.read.parquet(out).count() == df.count()
    assert spark.read.parquet(out).filter(F.col("src_airport_id").isNull()).count() == df.filter(
        F.col("src_airport_id").isNull()
    ).count()


def test_two_writers_cannot_both_commit_one_version(spark, tmp_path):
    from quarry.sources.tables import VersionedTable

    first, second = (VersionedTable(spark, str(tmp_path / "t")) for _ in range(2))
    first.commit(spark.range(1), 0)
    with pytest.raises(Exception, match="(?i)exist"):
        second.commit(spark.range(2), 0)
    assert second.read(0).count() == 1


def test_state_folder_is_the_configured_one(spark):
    from quarry.session import shared_dir

    assert shared_dir(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir")


def test_flight_files_keep_every_value(spark, odd_dir, tmp_path):
    from quarry.plans import flights
    from quarry.sources.sinks import delimited_sink

    airports = spark.read.parquet(f"{odd_dir}/airports.parquet")
    # Made-up texts that are hard to write in a delimited file.
    texts = ["a,b", 'say "hi"', '"', '""', "back\\slash", "end\\", '\\"', "two\nlines", "cr\r\nlf", "\r", "  spaces  ", "\ttab\t", "", None, "Zürich 東京", "\\n", "#x", "'"]
    row = airports.filter("iata IS NOT NULL").first().asDict()
    hard = spark.createDataFrame([tuple((row | {"name": t or "", "iata": t, "source": t, "airport_id": i}).values()) for i, t in enumerate(texts)], airports.schema)
    rows = airports.unionByName(hard)
    routes = spark.read.parquet(f"{odd_dir}/routes.parquet")
    delimited_sink(rows.repartition(3), str(tmp_path / "a"))
    delimited_sink(routes.select(*[c.split()[0] for c in flights.ROUTES_DDL.split(", ")]), str(tmp_path / "r"))
    back = flights.load_flight_files(spark, str(tmp_path / "a"), str(tmp_path / "r"), target=str(tmp_path / "t"))
    assert back.columns == airports.columns
    assert_same_rows(back.collect(), rows.collect())
    loaded = spark.read.parquet(str(tmp_path / "t" / "routes.parquet"))
    assert_same_rows(loaded.select(*routes.columns).collect(), routes.collect())
    assert dict(loaded.dtypes) == dict(routes.dtypes)


def _newest_quarantine(spark, job):
    from pathlib import Path

    from quarry.session import shared_dir

    runs = Path(shared_dir(spark), "quarry", job).glob("run-*")
    return spark.read.parquet(str(max(runs, key=lambda p: p.stat().st_mtime) / "rejected=true"))
