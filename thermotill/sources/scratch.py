"""Scratch locations for stream checkpoints and intermediate tables.

They live under the session's checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which on a cluster is shared storage that
survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to shared storage before running stream or iterative jobs"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/thermotill-{label}-{uuid.uuid4().hex}"
