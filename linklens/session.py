"""Session helpers: where jobs keep their intermediate and output tables.

Jobs that materialise a table (stored pairs, explanations, checkpoints of
iterative graph jobs) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent (a laptop or a
test session) do we fall back to a folder beside the session's warehouse and
register it as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "linklens"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes on the caller's behalf."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_linklens_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target."""
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        else:
            work_root(spark)
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return f"{work_root(spark)}/{_WORK_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"
