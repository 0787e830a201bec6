"""Where jobs write: the cluster's shared checkpoint folder.

Jobs that store tables (the raw store, staging tables, the fact table, streaming state) write under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared storage every executor can reach.
Only a local-mode session with no such setting gets a private temporary folder, created once and set as its
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="halfhour-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder (not created yet)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
