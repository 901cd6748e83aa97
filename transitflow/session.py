"""Spark session settings and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; it is
read from the session and never replaced.  Only a local session without that
setting gets a private folder of its own, created here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: zone-less arithmetic is computed in UTC and
# adaptive execution picks join strategies and partition counts at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "transitflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, which is
    also registered as the checkpoint folder.  A cluster session without it is
    an error: a machine-local folder would not be visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach before running this job")
    folder = tempfile.mkdtemp(prefix="transitflow-")
    spark.sparkContext.setCheckpointDir(folder)  # found again by getCheckpointDir; the setting itself is fixed by now
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    path = f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
