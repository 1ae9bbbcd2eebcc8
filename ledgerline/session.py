"""Session helpers: building a session and finding shared folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs rely on.  AQE re-plans joins and splits skewed
# partitions at run time; decimal money needs ANSI arithmetic with try_* guards.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def cluster_conf(total_cores: int, input_bytes: int) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of delivered sheets.

    Scans split into ~256 MiB partitions; the initial shuffle width gives
    every core a few partitions of the largest table, and AQE then coalesces small ones to
    ~256 MiB and splits partitions of a hot key (a file, SKU or brand-month
    holding a large share of the rows) in joins.
    """
    split = 256 * 1024 * 1024
    partitions = max(total_cores * 3, input_bytes // split + 1)
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(split),
        "spark.sql.files.maxRecordsPerFile": "20000000",
    }


def build_session(master: str = "local[*]", app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the warehouse jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the warehouse layers: the session's warehouse directory."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:") :]
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: ``spark.checkpoint.dir`` or the context's checkpoint dir.

    Raises when the session names none: a cluster job must not fall back to a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if root.startswith("file:"):
        root = root[len("file:") :]
    return root.rstrip("/")


def fresh_subfolder(root: str, prefix: str) -> str:
    """A new, unused folder name under ``root``."""
    return os.path.join(root, f"{prefix}-{uuid.uuid4().hex[:12]}")
