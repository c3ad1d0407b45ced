"""Splits a table into its ingestion batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from batchmine.plans.small import collect_bounded


def iter_deliveries(
    df: DataFrame, batch_col: str = "batch_no"
) -> Iterator[tuple[int | str, DataFrame]]:
    """Yield the ID and rows of each batch, ordered by batch ID."""
    for (batch_id,) in collect_bounded(df.select(batch_col).distinct(), "deliveries"):
        yield batch_id, df.where(col(batch_col).eqNullSafe(batch_id))
