"""Keyed cell table jobs over the ``cell_puts`` write log.

The stored table is one Parquet snapshot per write, sorted by column family and
row key within each file, so a scan of one column can skip the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import keyed, ranking
from quarry.session import job_dir, run_dir
from quarry.sources.sinks import partitioned_text_sink
from quarry.sources.tables import VersionedTable, input_signature, read_table

SCAN_FAMILY = "cf1"
SCAN_QUALIFIER = "cq1"
PIVOT_QUALIFIERS = ["cq1", "cq2", "cq3"]
# First instant of the second batch in the two-batch merge job.
SECOND_BATCH_START = "2024-07-01 00:00:00"


def _puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts")


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cell of every written cell: greatest write time, then greatest sequence number."""
    return keyed.latest_cells(_puts(spark, data_dir))


def keyed_fill_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole keyed-table job: ensure the table, write every put, scan cf1:cq1 by key.

    The table lives in the shared folder under this input's identity, so a
    second run finds it and re-applies the same puts, which changes nothing.
    """
    table = VersionedTable(spark, job_dir(spark, "keyed_cells", input_signature(spark, data_dir, ["cell_puts"])))
    stored = keyed.upsert(table, _puts(spark, data_dir))
    scanned = keyed.decoded_scan(keyed.column_cells(stored, SCAN_FAMILY, SCAN_QUALIFIER))
    return scanned.select("key", "value").orderBy("key")


def keyed_scan_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest cell with key and value decoded as integers."""
    return keyed.decoded_scan(keyed.latest_cells(_puts(spark, data_dir)))


def cells_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cf1 cells as one row per key with integer columns cq1, cq2, cq3."""
    return keyed.cells_to_columns(keyed.latest_cells(_puts(spark, data_dir)), SCAN_FAMILY, PIVOT_QUALIFIERS)


def cell_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole histogram job: row keys per cf1:cq1 value, written as two key-sorted text files.

    The histogram is stored once as Parquet; the text files (``value<TAB>n``,
    split by value modulo 2) and the returned rows both read that copy.
    """
    out = run_dir(spark, "cell_value_histogram")
    cells = keyed.column_cells(keyed.latest_cells(_puts(spark, data_dir)), SCAN_FAMILY, SCAN_QUALIFIER)
    keyed.value_histogram(cells).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    partitioned_text_sink(counts.select("value", "n"), "value", f"{out}/text", n=2)
    return counts


def keyed_merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the puts before July 2024 as a table, then merge the rest into the stored table."""
    table = VersionedTable(spark, run_dir(spark, "keyed_merge_batches"))
    puts = _puts(spark, data_dir)
    first = F.col("write_ts") < F.lit(SECOND_BATCH_START).cast("timestamp_ntz")
    keyed.upsert(table, puts.filter(first))
    return keyed.upsert(table, puts.filter(~first))


def keyed_table_changes(spark: SparkSession, data_dir: str, since: str = SECOND_BATCH_START) -> DataFrame:
    """Cells added to the keyed table, or given another value, by the writes from ``since`` on."""
    return keyed.changed_cells(_puts(spark, data_dir), F.lit(since).cast("timestamp_ntz"))


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value every cell held, from when until when; an open end marks the current value."""
    return keyed.cell_periods(_puts(spark, data_dir))


def cell_write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct writes and first and last write time of every cell."""
    return keyed.write_statistics(_puts(spark, data_dir))


def hot_row_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` row keys with the most distinct writes."""
    per_key = keyed.writes_per_key(_puts(spark, data_dir))
    top = ranking.top_k(per_key, [F.col("n_writes").desc(), F.col("key").asc()], k)
    return top.select("pos", "key", "n_writes")


# Plain SQL (DuckDB dialect) for the same results.
LATEST_CELLS_CTE = """
latest AS (
  SELECT row_key, family, qualifier, value, write_ts, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY write_ts DESC, seq DESC) AS r
    FROM cell_puts) WHERE r = 1
)
"""


def _int32_sql(expr: str) -> str:
    return (
        f"CASE WHEN octet_length({expr}) = 4 THEN "
        f"(('x' || hex({expr}))::BIT::BIGINT - CASE WHEN get_bit({expr}::BIT, 0) = 1 THEN 4294967296 ELSE 0 END)::INTEGER END"
    )


LATEST_CELLS_SQL = f"WITH {LATEST_CELLS_CTE} SELECT * FROM latest"

TABLE_CHANGES_SQL = f"""WITH {LATEST_CELLS_CTE},
earlier AS (
  SELECT row_key, family, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY write_ts DESC, seq DESC) AS r
    FROM cell_puts WHERE write_ts < TIMESTAMP '{SECOND_BATCH_START}') WHERE r = 1
)
SELECT l.row_key, l.family, l.qualifier, CASE WHEN e.row_key IS NULL THEN 'added' ELSE 'changed' END AS change,
       e.value AS old_value, l.value AS new_value
FROM latest l LEFT JOIN earlier e USING (row_key, family, qualifier)
WHERE e.row_key IS NULL OR e.value IS DISTINCT FROM l.value"""

CELL_HISTORY_SQL = """
WITH written AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, write_ts ORDER BY seq DESC) AS r FROM cell_puts) WHERE r = 1
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS starts
  FROM written WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY write_ts)
)
SELECT row_key, family, qualifier, value, write_ts AS valid_from,
       lead(write_ts) OVER (PARTITION BY row_key, family, qualifier ORDER BY write_ts) AS valid_to
FROM marked WHERE starts"""

SCAN_CF1_CQ1_SQL = f"""WITH {LATEST_CELLS_CTE}
SELECT {_int32_sql('row_key')} AS key, {_int32_sql('value')} AS value FROM latest
WHERE family = 'cf1' AND qualifier = 'cq1'"""

SCAN_ALL_SQL = f"""WITH {LATEST_CELLS_CTE}
SELECT {_int32_sql('row_key')} AS key, family, qualifier, {_int32_sql('value')} AS value,
       octet_length(value)::INTEGER AS n_bytes FROM latest"""

CELLS_TO_COLUMNS_SQL = f"""WITH {LATEST_CELLS_CTE}
SELECT {_int32_sql('row_key')} AS key,
       max(CASE WHEN qualifier = 'cq1' THEN {_int32_sql('value')} END) AS cq1,
       max(CASE WHEN qualifier = 'cq2' THEN {_int32_sql('value')} END) AS cq2,
       max(CASE WHEN qualifier = 'cq3' THEN {_int32_sql('value')} END) AS cq3
FROM latest WHERE family = 'cf1' AND qualifier IN ('cq1', 'cq2', 'cq3') GROUP BY row_key"""

VALUE_HISTOGRAM_SQL = f"""WITH {LATEST_CELLS_CTE}
SELECT {_int32_sql('value')} AS value, count(*)::BIGINT AS n FROM latest
WHERE family = 'cf1' AND qualifier = 'cq1' AND octet_length(value) = 4 GROUP BY 1"""

WRITE_COUNTS_SQL = f"""
SELECT {_int32_sql('row_key')} AS key, family, qualifier, count(DISTINCT seq)::BIGINT AS n_writes,
       min(write_ts) AS first_ts, max(write_ts) AS last_ts
FROM cell_puts GROUP BY row_key, family, qualifier"""

HOT_ROW_KEYS_SQL = f"""
WITH k AS (SELECT {_int32_sql('row_key')} AS key, count(DISTINCT seq)::BIGINT AS n_writes FROM cell_puts GROUP BY row_key)
SELECT (row_number() OVER (ORDER BY n_writes DESC, key))::INTEGER AS pos, key, n_writes
FROM k ORDER BY n_writes DESC, key LIMIT 10"""
