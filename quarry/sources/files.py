"""Readers for delimited and plain-text files.

Each returns a lazy DataFrame over the files, so column pruning and filters
reach the scan, and files are split across tasks by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The null sentinel of the airport and route files.
NULL_SENTINEL = "\\N"


def read_declared_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    null_value: str = NULL_SENTINEL,
    sep: str = ",",
    escape: str = "\\",
    multi_line: bool = False,
) -> DataFrame:
    """Headerless delimited files with declared column types.

    Fields equal to ``null_value`` and fields that do not parse as their
    declared type are null; the row is kept.  Strings keep their spaces.
    ``escape`` precedes a quote inside quoted text.  With ``multi_line`` quoted
    text may hold line breaks; each file is then read by one task, so deliver
    large data as many files.
    """
    reader = spark.read.option("multiLine", "true").option("lineSep", "\n") if multi_line else spark.read
    return (
        reader.schema(schema)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_headed_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited files whose first line names the columns; types are inferred.

    Inference reads the files once before the query runs; declare a schema
    with :func:`read_declared_csv` for large inputs.
    """
    return spark.read.option("header", "true").option("inferSchema", "true").option("sep", sep).csv(path)


def read_lines(spark: SparkSession, path: str, folders: str | None = None) -> DataFrame:
    """One row (column ``value``) per line of the text files under ``path``.

    Lines end at a line feed, a carriage return, or both together.  If the
    files lie in folders called ``name=value``, ``folders`` is that name, and
    the value becomes a column of text.
    """
    return spark.read.schema(f"value string, {folders} string").text(path) if folders else spark.read.text(path)
