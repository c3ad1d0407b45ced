"""Broadcast and repartition strategies for an inner equi-join of a fact table and a dimension table.

Both follow SQL semantics: null keys never match, and duplicate keys produce one row per matching pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from batchmine.plans.lineage import MeasuredFrame, measure
from batchmine.plans.lookups import fits_broadcast
from batchmine.plans.skew import HotKeys, key_types


def broadcast_join(
    facts: DataFrame, dimension: DataFrame | MeasuredFrame, on: str | Sequence[str]
) -> DataFrame:
    """Join by broadcasting the dimension table to avoid a shuffle.

    The dimension's size is measured first unless it is already a ``MeasuredFrame``. Falls back to
    ``repartition_join`` if it exceeds the broadcast limit.
    """
    measured = dimension if isinstance(dimension, MeasuredFrame) else measure(dimension)
    join_keys = _resolve_join_keys(facts, measured.rows, on)
    if not fits_broadcast(measured):
        return repartition_join(facts, measured.rows, join_keys)
    return facts.join(broadcast(measured.rows), join_keys)


def repartition_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Join tables of any size with a salted sort-merge join.

    Hot keys on either side are salted, and the matching rows on the other side are replicated for
    each salt value, so every matching pair is still produced exactly once.
    """
    join_keys = _resolve_join_keys(facts, dimension, on)
    fact_hot_keys = HotKeys.find(facts, join_keys, salt="_fact_salt")
    dimension_hot_keys = HotKeys.find(dimension, join_keys, salt="_dimension_salt")
    salt_cols = fact_hot_keys.salt_columns + dimension_hot_keys.salt_columns
    left = dimension_hot_keys.replicate(fact_hot_keys.split(facts))
    right = fact_hot_keys.replicate(dimension_hot_keys.split(dimension))
    return left.join(right.hint("merge"), join_keys + salt_cols).drop(*salt_cols)


def _resolve_join_keys(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str]
) -> list[str]:
    join_keys = [on] if isinstance(on, str) else list(on)
    if key_types(facts, join_keys) != key_types(dimension, join_keys):
        raise TypeError(f"The two sides give the keys {join_keys} different types")
    return join_keys
