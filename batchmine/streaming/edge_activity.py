"""Deduplicates the edge stream and counts friend and foe edges per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from batchmine.sources.edge_lists import is_friend_sign
from batchmine.sources.store import Transaction, Store, Table
from batchmine.streaming.runner import start_store_query

SEEN_EDGES = Table(
    "seen_marks",
    "day date, src bigint, dst bigint, sign_text string, created_at timestamp_ntz",
    lambda df: df.distinct(),
    lookup_key=["day", "src"],
)
DAILY_ACTIVITY = Table(
    "daily_activity",
    "day date, friend_marks bigint, foe_marks bigint, active_sources bigint",
)
UNDATED_EDGES = Table(
    "undated_edges", "src bigint, dst bigint, sign_text string, batch_no int"
)


def start_daily_activity(
    edges: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``DAILY_ACTIVITY`` from ``edges (src, dst, sign_text, created_at, batch_no)``.

    Rows are counted by event date however late they arrive, and duplicates can arrive at any time, so
    ``SEEN_EDGES`` retains the full history. Rows with a null ``created_at`` go to ``UNDATED_EDGES``.
    """
    return start_store_query(edges, store, _update_daily_activity, interval)


def _update_daily_activity(change: Transaction, edges: DataFrame) -> None:
    created_at = col("created_at")
    change.add(UNDATED_EDGES, edges.where(created_at.isNull()).drop("created_at"))
    dated_edges = edges.where(created_at.isNotNull()).withColumn(
        "day", created_at.cast("date")
    )
    batch_edges = change.add(
        SEEN_EDGES,
        dated_edges.select("day", "src", "dst", "sign_text", "created_at").distinct(),
    )
    previous_edges = change.store.history(SEEN_EDGES, batch_edges)

    is_new = col("is_new")
    is_friend = is_friend_sign(col("sign_text"))
    deltas = (
        batch_edges.rows.withColumn("is_new", lit(True))
        .unionByName(previous_edges.withColumn("is_new", lit(False)))
        .groupBy(*batch_edges.rows.columns)
        .agg(bool_and(is_new).alias("is_new"))
        .groupBy("day", "src")
        .agg(
            count_if(is_new & is_friend).alias("friend_marks"),
            count_if(is_new & ~is_friend).alias("foe_marks"),
            bool_and(is_new).cast("long").alias("active_sources"),
        )
        .drop("src")
    )
    grouped_by_day = deltas.unionByName(change.store.read(DAILY_ACTIVITY)).groupBy(
        "day"
    )
    change.replace(
        DAILY_ACTIVITY,
        grouped_by_day.agg(*(F.sum(name).alias(name) for name in deltas.columns[1:])),
    )
