"""Where jobs keep the tables they write.

Jobs that store tables (marts, copies, loaded batches) write them as catalog
tables whose files live under the shared folder the cluster names in
``spark.checkpoint.dir``.  Each run takes a database of its own, so runs never
collide with files left by earlier sessions.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, read from the session.

    Where the setting is missing and Spark runs in local mode, a private
    temporary folder is set instead; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="martworks-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def run_location(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label)
    return f"{checkpoint_root(spark)}/martworks/{safe}_{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create an empty catalog database for one run and return its name."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label).lower()
    name = f"mw_{safe}_{uuid.uuid4().hex[:10]}"
    location = run_location(spark, label)
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return name


# Settings for large clusters, to start from and tune.  Adaptive execution
# re-plans joins from real sizes, coalesces small shuffle partitions and splits
# skewed ones; the RocksDB state store keeps streaming state off the JVM heap.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def with_scale_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`SCALE_SETTINGS` to a session builder."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
