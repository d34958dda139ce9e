"""Session defaults and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "dealscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings these jobs assume.

    Times are UTC, adaptive execution re-plans joins, coalesces small shuffle
    partitions and splits skewed join partitions, Arrow batches for the
    Python steps are capped at 64 MB, and the web UI stays off.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               # Bound the Arrow batches sent to Python (HTML pages can be large).
               .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 << 20)))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode, a fresh private folder is created and registered; on a cluster
    an unset value is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    local = tempfile.mkdtemp(prefix="dealscope-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def tables(spark: SparkSession, data_dir: str, *names: str):
    """Read stored Parquet tables ``<data_dir>/<name>.parquet``."""
    frames = [spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet") for n in names]
    return frames[0] if len(frames) == 1 else tuple(frames)
