"""Session helpers: settings the jobs expect and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins and coalesces
# shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerloom") -> SparkSession:
    """A session for local runs: UI off, UTC, AQE on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode
    session without it gets a fresh folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(HDFS, S3, ABFS ...) before running the jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="ledgerloom-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables, below the checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(_strip_scheme(root), "work", f"{purpose}-{uuid.uuid4().hex[:12]}")


def stable_folder(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder that later runs with the same key find again (e.g. a model)."""
    root = checkpoint_root(spark)
    return os.path.join(_strip_scheme(root), "stable", purpose, key)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
