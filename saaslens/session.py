"""Session defaults and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: instants are interpreted in UTC, and
# adaptive execution coalesces shuffle partitions and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "saaslens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster leave ``master`` unset so the launcher decides; ``shuffle_partitions``
    should be sized so one partition of the largest shuffle fits in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    pin_utc(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """All timestamps in this package are UTC instants; month keys and buckets use UTC fields."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a checkpoint folder and return it.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the context). Only a
    local-mode session, where the one machine is the whole cluster, gets a fresh scratch folder
    when none is set; on a cluster an unset folder is an error, because intermediate data must
    never go to a machine-local disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that checkpoint or write need a shared folder")
        import tempfile
        path = tempfile.mkdtemp(prefix="saaslens-")
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables (see ``ensure_checkpoint_dir``)."""
    return ensure_checkpoint_dir(spark)


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/saaslens/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be compared or printed."""
    return path[5:] if path.startswith("file:") else path


__all__ = ["build_session", "pin_utc", "shared_dir", "new_work_path", "local_path", "SESSION_DEFAULTS"]
