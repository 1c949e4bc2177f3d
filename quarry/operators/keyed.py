"""A keyed cell table as a DataFrame: newest-write-wins upserts, scans, decoding.

A cell is ``(row_key, family, qualifier)``; a put carries ``value``,
``write_ts`` and a write sequence number ``seq``.  The winning put of a cell
has the greatest ``(write_ts, seq)``.  Because the rule is a maximum over a
total order, merging is associative, commutative and idempotent: batches can be
applied in any order or split, and replayed puts change nothing.  ``max_by`` is
a partial aggregate, so a hot row key is reduced in every map task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.binary import be_int32
from quarry.operators.ranking import dealt_in_ranges, with_neighbor
from quarry.sources.tables import VersionedTable, stored

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "write_ts", "seq"]
CELL_DDL = "row_key binary, family string, qualifier string, value binary, write_ts timestamp_ntz, seq bigint"


def latest_cells(puts: DataFrame) -> DataFrame:
    """One row per written cell holding its winning put."""
    winner = F.max_by(F.struct("value", "write_ts", "seq"), F.struct("write_ts", "seq"))
    return (
        puts.select(*CELL_COLUMNS)
        .groupBy(*CELL)
        .agg(winner.alias("_w"))
        .select(*CELL, "_w.value", "_w.write_ts", "_w.seq")
    )


def upsert(table: VersionedTable, puts: DataFrame) -> DataFrame:
    """Merge ``puts`` into a stored table, created if absent, and return it as stored.

    The merged cells are written as a new snapshot; a job that stops before it
    is complete leaves the table as it was.
    """
    table.ensure(puts.sparkSession.createDataFrame([], CELL_DDL))
    merged = latest_cells(table.read(schema=CELL_DDL).unionByName(puts.select(*CELL_COLUMNS)))
    return table.read(table.commit(merged.sortWithinPartitions("family", "row_key")), schema=CELL_DDL)


def changed_cells(puts: DataFrame, since: Column) -> DataFrame:
    """Cells that are new, or hold other bytes, compared with the table as it stood at ``since``.

    The winning put before ``since`` and the winning put of all come from one
    aggregate, so the writes are shuffled once, after a partial reduction.
    """
    order = F.struct("write_ts", "seq")
    return (
        puts.groupBy(*CELL)
        .agg(
            F.max_by(F.struct("value"), F.when(F.col("write_ts") < since, order)).alias("_old"),
            F.max_by(F.struct("value"), order).alias("_new"),
        )
        .filter(F.col("_old").isNull() | ~F.col("_old.value").eqNullSafe(F.col("_new.value")))
        .select(
            *CELL,
            F.when(F.col("_old").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
            F.col("_old.value").alias("old_value"),
            F.col("_new.value").alias("new_value"),
        )
    )


def cell_periods(puts: DataFrame) -> DataFrame:
    """``[row_key, family, qualifier, value, valid_from, valid_to]``: what each cell held, from when until when.

    Of several puts to a cell at one time the last one counts.  A period starts
    where the value differs from the one before, and ends with the next.
    """
    written = puts.groupBy(*CELL, "write_ts").agg(F.max_by(F.struct("value"), "seq").alias("_w")).select(*CELL, "write_ts", "_w.value")
    order = [*CELL, "write_ts"]

    def same_cell(other: str) -> Column:
        return F.struct(*CELL).eqNullSafe(F.struct(*[F.col(f"{other}.{c}").alias(c) for c in CELL]))

    before = with_neighbor(dealt_in_ranges(written, order), order, [*CELL, "value"], "_before")
    goes_on = F.col("_before").isNotNull() & same_cell("_before") & F.col("value").eqNullSafe(F.col("_before.value"))
    starts = stored(before.filter(~goes_on).drop("_before"), "cell_periods")
    after = with_neighbor(starts, order, order, "_after", ahead=True)
    return after.select(*CELL, "value", F.col("write_ts").alias("valid_from"), F.when(same_cell("_after"), F.col("_after.write_ts")).alias("valid_to"))


def column_cells(cells: DataFrame, family: str | None = None, qualifier: str | None = None) -> DataFrame:
    """Cells of one family and/or qualifier, matched exactly."""
    out = cells
    if family is not None:
        out = out.filter(F.col("family") == family)
    if qualifier is not None:
        out = out.filter(F.col("qualifier") == qualifier)
    return out


def decoded_scan(cells: DataFrame) -> DataFrame:
    """Cells with key and value read as 4-byte big-endian integers."""
    return cells.select(
        be_int32(F.col("row_key")).alias("key"),
        "family",
        "qualifier",
        be_int32(F.col("value")).alias("value"),
        F.octet_length("value").cast("int").alias("n_bytes"),
    )


def cells_to_columns(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per row key with one integer column per qualifier.

    A conditional aggregate per qualifier (the explicit form of a pivot), so
    the qualifier list is fixed by the caller and no distinct pass is needed.
    """
    picked = column_cells(cells, family).filter(F.col("qualifier").isin(qualifiers))
    decoded = picked.select("row_key", "qualifier", be_int32(F.col("value")).alias("v"))
    aggs = [F.max(F.when(F.col("qualifier") == q, F.col("v"))).alias(q) for q in qualifiers]
    return decoded.groupBy("row_key").agg(*aggs).select(be_int32(F.col("row_key")).alias("key"), *qualifiers)


def value_histogram(cells: DataFrame) -> DataFrame:
    """Row keys per decoded value; cells without a 4-byte value are skipped."""
    values = cells.select(be_int32(F.col("value")).alias("value")).filter(F.col("value").isNotNull())
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def write_statistics(puts: DataFrame) -> DataFrame:
    """Per cell: distinct writes (replays count once), first and last write time.

    Copies share ``seq``, so they are removed with a shuffle on ``seq`` (spread
    evenly whatever the key skew) before counting per cell with a partial
    aggregate.
    """
    once = puts.select(*CELL, "seq", "write_ts").dropDuplicates(["seq"])
    return (
        once.groupBy(*CELL)
        .agg(F.count(F.lit(1)).alias("n_writes"), F.min("write_ts").alias("first_ts"), F.max("write_ts").alias("last_ts"))
        .select(be_int32(F.col("row_key")).alias("key"), "family", "qualifier", "n_writes", "first_ts", "last_ts")
    )


def writes_per_key(puts: DataFrame) -> DataFrame:
    """Distinct writes per row key, over all families and qualifiers."""
    once = puts.select("row_key", "seq").dropDuplicates(["seq"])
    return once.groupBy("row_key").agg(F.count(F.lit(1)).alias("n_writes")).select(
        be_int32(F.col("row_key")).alias("key"), "n_writes"
    )
