"""Spark configuration keys and accessors used by the library."""

from __future__ import annotations

from pyspark.sql import SparkSession

ADAPTIVE_ENABLED = "spark.sql.adaptive.enabled"
BROADCAST_BYTES = "spark.batchmine.broadcastBytes"
HOT_KEY_ROWS = "spark.batchmine.hotKeyRows"
ROWS_PER_TASK = "spark.batchmine.rowsPerTask"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast rather than shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count that a key must exceed to be considered for salting."""
    return max(int(spark.conf.get(HOT_KEY_ROWS, "10000")), 1)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that one task may hold in a hash table."""
    return max(int(spark.conf.get(ROWS_PER_TASK, "2000000")), 1)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    aqe_enabled = spark.conf.get(ADAPTIVE_ENABLED).lower() == "true"
    initial_partitions = (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        if aqe_enabled
        else None
    )
    return int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS))
