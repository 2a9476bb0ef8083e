"""Runtime settings the mart's plans are designed around.

The jobs never change session settings themselves; a deployment applies
these once per session (or in its cluster defaults).  They keep adaptive
execution on, so that joins whose sides turn out small are broadcast at run
time, skewed join partitions (one title holding a large share of all
credits) are split, and small shuffle partitions are coalesced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def scale_settings(shuffle_partitions: int, partition_bytes: str = "256m") -> dict[str, str]:
    """SQL settings for a large cluster: adaptive execution, skew splitting, partition sizes.

    ``shuffle_partitions`` is the initial shuffle width; adaptive execution
    coalesces it down to partitions of about ``partition_bytes``.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_bytes,
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    }


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int, partition_bytes: str = "256m") -> None:
    """Set :func:`scale_settings` on a running session."""
    for key, value in scale_settings(shuffle_partitions, partition_bytes).items():
        spark.conf.set(key, value)
