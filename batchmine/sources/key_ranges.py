"""Min/max file pruning for Parquet files sorted by an integer or date key."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, get, lit, unix_date, when
from pyspark.sql.types import DateType

from batchmine.plans.small import nested_literal

_MAX_KEY = 2**63 - 1


class KeyRange(NamedTuple):
    """A file's path, row count and min/max key. The bounds default to the full key range."""

    path: str
    rows: int
    first: int = -_MAX_KEY - 1
    last: int = _MAX_KEY


def compute_key_ranges(df: DataFrame, key_col: str) -> list[KeyRange]:
    """Return the key range of each file with a non-null key, sorted by file name. Only the key column is read."""
    key = _ordinal(df, key_col)
    keys_by_file = (
        df.where(key.isNotNull())
        .select("_metadata.file_name", key.alias("key"))
        .groupBy("file_name")
    )
    return sorted(
        KeyRange(*row)
        for row in keys_by_file.agg(count("*"), F.min("key"), F.max("key")).collect()
    )


def prune_files_by_key(
    files: Sequence[KeyRange], keys_df: DataFrame, key_col: str
) -> list[KeyRange]:
    """Return the files whose key range contains at least one key in ``keys_df``.

    The range boundaries split the key space into intervals. Each key is mapped to its interval by binary
    search, so only the indices of matched intervals, at most two per file, are collected to the driver.
    """
    if len(files) < 2:
        return list(files)
    boundaries = sorted(
        {file.first for file in files}
        | {file.last + 1 for file in files if file.last < _MAX_KEY}
    )
    boundary_array = nested_literal(boundaries, "array<bigint>")
    key = _ordinal(keys_df, key_col)
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    interval_index = aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundary_array, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )
    matched_starts = sorted(
        boundaries[index - 1]
        for (index,) in keys_df.select(interval_index).distinct().collect()
        if index
    )
    return [
        file
        for file in files
        if bisect_left(matched_starts, file.first)
        < bisect_right(matched_starts, file.last)
    ]


def _ordinal(df: DataFrame, key_col: str) -> Column:
    is_date = isinstance(df.schema[key_col].dataType, DateType)
    return (unix_date(key_col) if is_date else col(key_col)).cast("bigint")
