"""Spark session helpers and the shared work folder used for materialised results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a merge run relies on: AQE re-plans joins from measured sizes (and
# broadcasts only sides below the broadcast threshold), splits skewed join
# partitions, and timestamps are zone-less.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def build_session(master: str | None = None, app_name: str = "sitefold",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the merge jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Folder for materialised tables and crosswalks.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (shared storage, so results survive lost executors). Only a local session
    without that setting gets a fresh temporary folder; a cluster session
    without it is refused rather than writing to machine-local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sitefold-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so merge "
            "runs can write their snapshots and crosswalks")
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run; every run writes to a new location."""
    return f"{work_root(spark)}/sitefold/{label}-{uuid.uuid4().hex[:12]}"
