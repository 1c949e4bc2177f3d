"""Structured Streaming jobs that keep a result table current.

Each job reads an append-only folder of Parquet files with the file stream
source and runs a stateful streaming aggregation: Spark's state store keeps
the current value of every key, checkpointed with the stream, and in update
mode each micro-batch yields only the keys whose value changed.  Those rows
are appended, under the micro-batch number, to a write-once change log (a
:class:`VersionedTable` with one version per batch):

* the stream checkpoint records which files each batch holds and the state
  after it, so after a stop Spark replays an unfinished batch exactly;
* a batch whose version is already committed is skipped, so a batch that was
  logged just before the stop is not logged twice.

A batch therefore writes only what it changed, never the whole table, and the
current table is the newest logged value of every key.  Once enough batches
have gathered, that table is stored as a snapshot, so reading costs the newest
snapshot and a few batches, however long the stream has been running.  Runs use
``availableNow``: process everything present, then stop; schedule the job to
keep the table current.  On a cluster, set the RocksDB state store provider
for large key sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import VersionedTable

SNAPSHOT_BATCHES = 20  # logged batches after which a run stores the whole table anew


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isFile())


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only stream of the Parquet files under folder ``path``.

    When ``path`` is a single file, its folder is watched with a file-name
    filter, since the stream source needs a folder to list.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def current_table(spark: SparkSession, state_dir: str, schema: str, newest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The newest value of every key: the last snapshot and the changes logged since.

    Snapshot ``n`` holds all batches up to number ``n``.  A run that stops
    before it is committed leaves the previous one and the log in place.
    """
    log, snapshots = VersionedTable(spark, f"{state_dir}/changes"), VersionedTable(spark, f"{state_dir}/snapshots")
    base = snapshots.latest_version()
    if base is None:
        table, since = newest(log.read_all(schema)), log.versions()
    else:
        since = log.versions(after=base)
        table = newest(snapshots.read(base, schema).unionByName(log.read_all(schema, after=base))) if since else snapshots.read(base, schema)
    if len(since) < SNAPSHOT_BATCHES:
        return table
    snapshots.commit(table, since[-1])
    return snapshots.read(since[-1], schema)


def run_changes(
    spark: SparkSession, updates: DataFrame, state_dir: str, schema: str, query_name: str, newest: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a streaming aggregation until no input is left, logging changed rows; returns the current table.

    ``updates`` is a streaming aggregation whose columns match ``schema``, and
    ``newest`` reduces logged rows to the newest value of each key, with the
    same columns.
    """
    log = VersionedTable(spark, f"{state_dir}/changes")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.has_version(batch_id):
            # Already logged: still run the batch (writing nothing) so the
            # state store commits its state for this batch.
            batch.write.format("noop").mode("overwrite").save()
            return
        log.commit(batch, batch_id)

    query = (
        updates.writeStream.queryName(query_name)
        .outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, state_dir, schema, newest)


def run_to_files(rows: DataFrame, path: str, checkpoint: str, query_name: str) -> None:
    """Append a stream's rows to Parquet files at ``path`` until no input is left.

    The file sink records committed files in its own log, so readers of
    ``path`` see every row exactly once across restarts.
    """
    query = (
        rows.writeStream.queryName(query_name)
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
