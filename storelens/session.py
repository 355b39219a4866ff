"""Session settings and shared storage locations.

All event times in the retail feeds are UTC wall-clock text, so every job runs
with the session time zone set to UTC: calendar parts, day partitions and the
text written back then all agree with the source.

Intermediate state (checkpoints, landed tables, stored views) lives under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster the jobs
never fall back to a machine-local temporary folder: they refuse to run
without the setting. Only a single-machine (``local``) session without one
gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Make the session read and write times as UTC, and accept repeated fields in JSON."""
    # Feeds may repeat an undeclared field; of a repeated field the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by
        # every task, so it can stand in for the cluster's folder.
        root = tempfile.mkdtemp(prefix="storelens-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/storelens/{name}-{uuid.uuid4().hex[:12]}"
