"""Incrementally maintains monthly mean temperatures from a stream of station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, month, year
from pyspark.sql.streaming import StreamingQuery

from batchmine.operators.temperatures import (
    DEFAULT_MINIMUM_QUALITY,
    passes_quality_check,
    month_index,
)
from batchmine.plans.sessions import bind_to_session, create_isolated_session
from batchmine.plans.settings import SHUFFLE_PARTITIONS
from batchmine.sources.store import Transaction, Store, Table
from batchmine.streaming.runner import start_store_query

RUNNING_MEANS = Table(
    "monthly_means",
    "year int, month int, readings bigint, average double, late_readings bigint",
)

# Each state partition writes a file per micro-batch, and a few partitions are enough for all months.
_STATE_PARTITIONS = 4


def start_monthly_means(
    readings: DataFrame,
    store: Store,
    minimum_quality: float = DEFAULT_MINIMUM_QUALITY,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates ``RUNNING_MEANS``.

    A reading is late if its ``received_at`` falls after the month it was measured in. The state is
    only one row per month, so this uses Spark's built-in streaming aggregation. The query runs in an
    isolated session; manage it through the returned ``StreamingQuery``.
    """
    received_month = month_index(year("received_at"), month("received_at"))
    is_late = received_month > month_index(col("year"), col("month"))
    means = (
        readings.where(passes_quality_check(minimum_quality))
        .groupBy("year", "month")
        .agg(
            count("*").alias("readings"),
            avg("temperature").alias("average"),
            count_if(is_late).alias("late_readings"),
        )
    )

    def overwrite_means(txn: Transaction, batch_df: DataFrame) -> None:
        txn.require_settings(minimum_quality=minimum_quality)
        txn.replace(RUNNING_MEANS, batch_df)

    session = create_isolated_session(
        readings.sparkSession, {SHUFFLE_PARTITIONS: _STATE_PARTITIONS}
    )
    return start_store_query(
        bind_to_session(session, means),
        store,
        overwrite_means,
        interval,
        output_mode="complete",
    )
