"""Where jobs keep their intermediate and output folders.

Jobs write staged results, table versions, reports and stream checkpoints
below the shared folder named by the session's ``spark.checkpoint.dir``, so
that every executor sees them and a lost executor's work can be recomputed
from files rather than from memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; raises when unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    return root.rstrip("/")


def new_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path below the shared root (not created)."""
    return "/".join([shared_root(spark), "dimstream", *parts, uuid.uuid4().hex])


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table or query name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
