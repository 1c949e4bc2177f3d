"""Session settings and the shared working folder.

Jobs that write intermediate or output tables put them under one shared folder.
On a cluster that folder is the one named by ``spark.checkpoint.dir`` (it must
be visible to every executor, e.g. HDFS or an object store).  When the setting
is absent and Spark runs in local mode, a fresh folder is created and set as
the checkpoint directory; on a cluster an unset value is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quarry") -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset and
    the master is local does it create one, so tests and single-machine runs
    work without configuration.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        # Not sc.getCheckpointDir(): that is a new folder below this one in every session.
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, *identity: object) -> str:
    """A folder for one job's tables, stable for the same job and inputs.

    Re-running a job with the same identity (input paths and parameters) finds
    its earlier state, which is what lets iterative and streaming jobs resume.
    """
    digest = hashlib.sha1(repr(identity).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/quarry/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; never reused."""
    return f"{shared_dir(spark)}/quarry/{job}/run-{uuid.uuid4().hex[:12]}"
