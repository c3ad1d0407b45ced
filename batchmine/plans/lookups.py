"""Joins a large, possibly skewed fact table to a lookup table of known size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, try_divide

from batchmine.plans.lineage import MeasuredFrame, checkpoint, estimate_row_bytes
from batchmine.plans.settings import broadcast_bytes
from batchmine.plans.skew import HotKeys
from batchmine.plans.small import grand_total


def fits_broadcast(table: MeasuredFrame) -> bool:
    """Return whether the table's size is within the broadcast threshold."""
    return table.size <= broadcast_bytes(table.rows.sparkSession)


def lookup(
    facts: DataFrame,
    table: MeasuredFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``table``, using a broadcast join if it fits and a salted shuffle join otherwise.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``facts`` is itself a join,
    pass its input as ``keys_from`` so that hot key detection does not recompute that join.
    """
    if fits_broadcast(table):
        return facts.join(broadcast(table.rows), list(on), how)
    return shuffled_lookup(facts, table.rows, on, how, keys_from)


def shuffled_lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Like ``lookup``, but always use a sort-merge join with hot keys salted, regardless of table size."""
    salt_col = "_salt"
    while salt_col in map(str.lower, facts.columns + table.columns):
        salt_col += "_"
    hot_keys = HotKeys.find(facts if keys_from is None else keys_from, on, salt_col)
    joined_df = hot_keys.split(facts).join(
        hot_keys.replicate(table).hint("merge"), [*on, *hot_keys.salt_columns], how
    )
    return joined_df.drop(*hot_keys.salt_columns)


class SkewedLookupTable:
    """A reusable lookup table that uses a key frequency column to handle skewed joins.

    If the whole table is too large to broadcast, its most frequent keys are still broadcast, and only
    facts with other keys are shuffled. For natural-language words, that is a small fraction. A row
    is broadcast if its share of the total frequency exceeds its share of the broadcast threshold, so
    together those rows cannot exceed the threshold. Rows with the same key must have equal frequency and size.
    """

    def __init__(self, table: MeasuredFrame, frequency: str):
        self.table, self._common = table, None
        if not fits_broadcast(table):
            relative_frequency = try_divide(
                col(frequency), grand_total(table.rows, frequency)
            )
            threshold_bytes = broadcast_bytes(table.rows.sparkSession)
            self._common = checkpoint(
                table.rows.where(
                    relative_frequency * threshold_bytes
                    > estimate_row_bytes(table.rows)
                )
            )

    def lookup(self, facts: DataFrame, on: Sequence[str]) -> DataFrame:
        """Left-join ``facts`` to the lookup table."""
        if self._common is None:
            return lookup(facts, self.table, on, "left")
        unmatched_df = lookup(facts, self._common, on, "left_anti")
        return lookup(facts, self._common, on).unionByName(
            lookup(unmatched_df, self.table, on, "left")
        )
