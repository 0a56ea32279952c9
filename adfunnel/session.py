"""Session settings and the shared folder for intermediate tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event times, adaptive execution for skewed keys and
# small shuffles, dynamic partition overwrite for date-partitioned tables.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Event rows take some twelve times their stored size in memory; a task sorts those of its files without spilling.
    "spark.sql.files.maxPartitionBytes": "32m",
}
# Defaults a caller may override when building a session: no web UI for batch jobs.
BUILD_DEFAULTS = {"spark.ui.enabled": "false"}


def build_session(master: str | None = None, app_name: str = "adfunnel", **extra: str) -> SparkSession:
    """Build or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BUILD_DEFAULTS, **SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (`SparkContext.setCheckpointDir` or `spark.checkpoint.dir`).
    Where neither is set, a session that runs on this machine alone gets a temporary folder;
    on a cluster the job fails clearly rather than writing to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adfunnel-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that stage tables."
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/adfunnel/{name}-{uuid.uuid4().hex[:12]}"
