"""Reliable locations for intermediate tables and lineage cuts.

Jobs that iterate (graph walks) or rewrite tables write intermediates under the
session's checkpoint directory, which on a cluster is shared storage named by
``spark.checkpoint.dir``. Only a local session that names none gets a fresh
private folder; on a cluster a missing setting is an error, because a folder on
one machine is not visible to the executors and does not survive their loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering a private one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        configured = tempfile.mkdtemp(prefix="hatloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable storage and return a DataFrame reading it back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
