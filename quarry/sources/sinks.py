"""Sinks: delimited text, single-file output, key-split files, quarantine tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored


def text_sink(df: DataFrame, path: str, sep: str = "\t", order_by: list[str | Column] | None = None) -> None:
    """Write one text line per row, columns joined by ``sep``.

    With ``order_by`` the output is globally sorted (a range shuffle); files
    then hold consecutive ranges of that order.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(F.concat_ws(sep, *cols).alias("value")).write.text(path)


def delimited_sink(df: DataFrame, path: str, null_value: str = "\\N") -> None:
    """Write headerless comma-separated files: every value quoted, quotes doubled, ``null_value`` for null."""
    (
        df.write.option("quoteAll", "true")
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\n")
        .csv(path)
    )


def single_file_sink(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write a result as exactly one file.

    All rows pass through one task, so use this only for results whose size is
    bounded (reports, edge lists of a bounded graph), never for fact tables.
    That task only copies: the rows are computed and stored in parallel before,
    compressed, which takes less room than a shuffle of the same rows.
    """
    rows = stored(df, "single_file")
    rows.coalesce(1).write.options(**options).format(fmt).save(path)


def bucket_of(key: Column, n: int) -> Column:
    """Non-negative ``key mod n``; non-integer keys are hashed first."""
    return F.pmod(key, F.lit(n))


def partitioned_text_sink(df: DataFrame, key: str, path: str, n: int = 2, sep: str = "\t") -> None:
    """Split rows into ``n`` files by ``key mod n``, each sorted by key.

    Each bucket lands in its own ``bucket=i`` folder as one text file of
    ``sep``-joined columns.  Shuffling on the bucket number itself (not a hash
    of it) guarantees one file per bucket.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    (
        df.withColumn("bucket", bucket_of(F.col(key), n))
        .repartition(n, "bucket")
        .sortWithinPartitions("bucket", key)
        .select("bucket", F.concat_ws(sep, *cols).alias("value"))
        .write.partitionBy("bucket")
        .text(path)
    )


def checked_sink(checked: DataFrame, rejected: Column, keep: list[str], path: str) -> DataFrame:
    """Store checked rows in one pass and return their ``keep`` columns.

    Rejected rows are stored whole, under ``rejected=true``; of the others only
    the ``keep`` columns are written.
    """
    rows = checked.withColumn("rejected", rejected)
    slim = [F.col(c) if c in keep else F.when(F.col("rejected"), F.col(c)).alias(c) for c in checked.columns]
    rows.select(*slim, "rejected").write.partitionBy("rejected").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path).select(*keep)


def quarantine_sink(rejected: DataFrame, path: str) -> None:
    """Store rejected input rows, unchanged, with their reason, as Parquet."""
    rejected.write.parquet(path)
