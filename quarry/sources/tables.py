"""Reading input tables and keeping versioned output tables.

``read_table`` loads one Parquet table of a data folder.  ``VersionedTable``
is a folder of immutable snapshots plus an append-only commit log; it is how
jobs "replace" or "upsert" a stored table without overwriting a table they are
reading, and how streaming jobs make each micro-batch apply exactly once.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of ``job`` and read back.

    For a result that several later steps read, or whose partition numbers must
    not change when a lost task runs again.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BucketedFiles:
    """Parquet files dealt into buckets by some columns, so that joins on them leave the rows where they are.

    Only a catalog table carries the bucket layout, so each folder has one
    under a name made from its path; a later session declares it again.
    """

    def __init__(self, spark: SparkSession, schema: str, by: list[str], buckets: int):
        self.spark, self.schema, self.by, self.buckets = spark, schema, by, buckets

    def _name(self, path: str) -> str:
        return f"quarry_buckets_{hashlib.sha1(path.encode()).hexdigest()[:16]}"

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder, one file per bucket."""
        dealt = df.repartition(self.buckets, *self.by)
        dealt.write.format("parquet").bucketBy(self.buckets, *self.by).sortBy(*self.by).option("path", path).saveAsTable(self._name(path))

    def read(self, path: str) -> DataFrame:
        by = ", ".join(self.by)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(path)} ({self.schema}) USING parquet "
            f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )
        return self.spark.table(self._name(path))


class VersionedTable:
    """Snapshots under ``{root}/data``, committed by marker files in ``{root}/commits``.

    Every write goes to a fresh attempt folder ``data/{n}-{attempt}`` and is
    made visible by creating the marker ``commits/{n}``, which names the attempt;
    of two writers of one version the second fails.  A job that
    stops before its marker leaves the previous version in place and its
    unfinished folder unread; nothing is ever overwritten or deleted.  Finding
    the newest version is one directory listing on the file system, with no
    Spark job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._attempts: dict[int, str] = {}
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @property
    def _commits(self) -> str:
        return f"{self.root}/commits"

    def _markers(self) -> dict[int, str]:
        """Committed version -> its attempt id."""
        commits = self._Path(self._commits)
        if not self._fs.exists(commits):
            return {}
        for st in self._fs.listStatus(commits):
            name = st.getPath().getName()
            if name.isdigit() and int(name) not in self._attempts and st.getLen():
                marker = self._fs.open(st.getPath())
                self._attempts[int(name)] = marker.readUTF()
                marker.close()
        return self._attempts

    def _data(self, version: int, attempt: str) -> str:
        return f"{self.root}/data/{version}-{attempt}"

    def latest_version(self) -> int | None:
        """The newest committed version, or None for a table never written."""
        markers = self._markers()
        return max(markers) if markers else None

    def exists(self) -> bool:
        return self.latest_version() is not None

    def has_version(self, version: int) -> bool:
        return version in self._markers()

    def versions(self, after: int = -1) -> list[int]:
        """The committed versions newer than ``after``, oldest first."""
        return sorted(v for v in self._markers() if v > after)

    def read_all(self, schema: str, after: int = -1) -> DataFrame:
        """Rows of every committed version newer than ``after`` together in one scan, for change logs."""
        paths = [self._data(v, self._attempts[v]) for v in self.versions(after)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, version: int | None = None, schema: str | None = None) -> DataFrame:
        """Rows of a committed version (the newest by default).

        Pass ``schema`` for tables that may be empty (an empty snapshot has no
        data file to take the schema from); it also saves a schema-inference
        pass over the files.
        """
        markers = self._markers()
        v = max(markers, default=None) if version is None else version
        if v is None or v not in markers:
            raise FileNotFoundError(f"no committed version {version} under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._data(v, markers[v]))

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as version ``version`` (the next one by default) and commit it; returns the version."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        return self.commit_with(version, lambda path, attempt: df.write.parquet(path))

    def commit_with(self, version: int, write) -> int:
        """Commit version ``version`` written by ``write(path, attempt)`` to a fresh folder.

        For outputs that are not DataFrames, such as saved models.
        """
        attempt = uuid.uuid4().hex[:12]
        write(self._data(version, attempt), attempt)
        marker = self._fs.create(self._Path(f"{self._commits}/{version}"), False)
        marker.writeUTF(attempt)
        marker.close()
        return version

    def path(self, version: int | None = None) -> str:
        """The folder holding a committed version (the newest by default)."""
        markers = self._markers()
        v = max(markers, default=None) if version is None else version
        if v is None or v not in markers:
            raise FileNotFoundError(f"no committed version {version} under {self.root}")
        return self._data(v, markers[v])

    def ensure(self, empty: DataFrame) -> int:
        """Create version 0 from ``empty`` unless the table already exists."""
        latest = self.latest_version()
        if latest is not None:
            return latest
        return self.commit(empty.limit(0), 0)


def input_signature(spark: SparkSession, data_dir: str, names: list[str]) -> tuple:
    """(name, bytes, modification time) of each input table, for job identities.

    Stored state keyed by this signature is reused only while the inputs are
    unchanged; rewriting an input table gives the job a fresh folder.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        out.append((name, int(summary.getLength()), int(status.getModificationTime())))
    return (data_dir, tuple(out))
