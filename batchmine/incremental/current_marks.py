"""Maintains a table of the latest edge sign (friend or foe) for each vertex pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, when

from batchmine.sources.store import Store, Table


def latest_marks(marks: DataFrame) -> DataFrame:
    """Deduplicate ``(src, dst, is_friend, marked_at)``, keeping the latest edge sign for each pair.

    Null timestamps are treated as oldest, and ties resolve to foe.
    """
    latest_at = F.max("marked_at")
    latest_foe_at = F.max(when(~col("is_friend"), col("marked_at")))
    is_friend = bool_and("is_friend") | ~latest_foe_at.eqNullSafe(latest_at)
    return marks.groupBy("src", "dst").agg(
        is_friend.alias("is_friend"), latest_at.alias("marked_at")
    )


CURRENT_MARKS = Table(
    "current_marks",
    "src bigint, dst bigint, is_friend boolean, marked_at timestamp_ntz",
    latest_marks,
)


def upsert_marks(store: Store, batch_id: int | str, edges: DataFrame) -> bool:
    """Upsert a batch of ``edges (src, dst, is_friend, created_at)``; return whether the batch was new."""
    edge_signs = latest_marks(edges.withColumnRenamed("created_at", "marked_at"))
    return store.apply(batch_id, lambda txn: txn.add(CURRENT_MARKS, edge_signs))
