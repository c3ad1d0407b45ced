"""Session configuration for iterative algorithms that join the same large table in every iteration."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from batchmine.plans.sessions import create_isolated_session
from batchmine.plans.settings import (
    ADAPTIVE_ENABLED,
    SHUFFLE_PARTITIONS,
    shuffle_partitions,
)

_MIN_ROWS_PER_PARTITION = 10_000
_TARGET_ROWS_PER_PARTITION = 1_000_000


def create_iteration_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Create an isolated session that preserves key partitioning across iterations.

    All shuffles use the same partition count: the session's, or fewer if ``row_count`` is too small
    to need that many. AQE skew handling is disabled, so callers must salt hot keys themselves.
    The configuration of ``spark`` is never modified, so other jobs and loops can run concurrently.
    """
    partitions_for_parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _MIN_ROWS_PER_PARTITION),
    )
    partitions_for_size = math.ceil(row_count / _TARGET_ROWS_PER_PARTITION)
    settings = {
        SHUFFLE_PARTITIONS: min(
            shuffle_partitions(spark),
            max(partitions_for_parallelism, partitions_for_size, 1),
        ),
        # A checkpoint preserves its partitioning only when AQE is disabled.
        ADAPTIVE_ENABLED: "false",
        # Size estimates inflate with each iteration and would trigger Bloom filters that prune nothing.
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
        # Identical iterations reuse one generated class, so the JVM only has to JIT-compile it once.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return create_isolated_session(spark, settings)
