"""Session settings and shared work folders.

Jobs that write intermediate tables, stream sinks or checkpoints put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage every executor can
reach. The library never invents that folder itself: callers (and tests) set it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; callers building their own session should keep them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "cardflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Start (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for this library's intermediate output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by every executor")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/cardflow/{name}-{uuid.uuid4().hex[:12]}"
