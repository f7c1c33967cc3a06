"""Where stored layers, checkpoints and model files go.

Jobs that write take their root from the session's ``spark.checkpoint.dir``,
the shared folder every executor can reach on a cluster. Only when that setting
is absent (a local session, a test) is a fresh local folder made and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for written tables; set a local one only if unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="retailstar-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/retailstar/{name}-{uuid.uuid4().hex[:12]}"
