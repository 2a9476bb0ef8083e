"""Shared scratch space for jobs that must materialise intermediate data.

Intermediate results (lineage cuts, side tables, sinks of one-off runs) go
under the cluster's shared checkpoint folder, the ``spark.checkpoint.dir``
setting of the session, never a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            root = sc_dir
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir to a location every "
            "executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/screenmart/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and return it.

    Used by iterative jobs so that a lost executor recomputes from the last
    materialised state rather than from the start of the loop.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
