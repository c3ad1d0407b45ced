"""Shared operator utilities: a session tuned for long texts, and helpers to join results back to input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from batchmine.llm.batches import SLICE_BYTES
from batchmine.plans.lineage import MeasuredFrame
from batchmine.plans.lookups import lookup
from batchmine.plans.sessions import create_isolated_session
from batchmine.plans.settings import BROADCAST_BYTES

WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["row_id", "row_version"]

_MAX_ID = (1 << 63) - 1
# Spark's default batch sizes assume small rows. Thousands of documents per batch could exhaust executor memory.
_TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
    "parquet.block.size": 32 << 20,
    BROADCAST_BYTES: 32 << 20,
}


def create_text_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session with small batch sizes for long texts, preserving the caller's explicit settings."""
    conf = spark.conf.getAll
    return create_isolated_session(
        spark,
        {name: value for name, value in _TEXT_SETTINGS.items() if name not in conf},
    )


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(column, lit("")).alias(column)


def row_key(id_column: str = "doc_id", *content_columns: str) -> dict[str, Column]:
    """Build non-null ``ROW_KEY`` columns that sort by ID, nulls last, and distinguish shared IDs by content hash."""
    version = xxhash64(id_column, *(content_columns or ["text"]))
    return {
        "row_id": coalesce(col(id_column).cast("bigint"), lit(_MAX_ID)),
        "row_version": version,
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it in a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def remove_at_indices(array: Column, indices: Column) -> Column:
    """Remove the elements at the zero-based ``indices`` from a non-empty array, in linear time."""
    return transform(
        array_except(sequence(lit(0), size(array) - 1), indices), lambda i: array[i]
    )


@dataclass(frozen=True)
class LookupJoinResult:
    """A left join result whose lookup columns are prefixed to avoid collisions. Access them with ``self[name]``."""

    rows: DataFrame
    own_columns: list[str]
    prefix: str

    def __getitem__(self, name: str) -> Column:
        return col(self.prefix + name)

    def where(self, condition: Column) -> LookupJoinResult:
        """Filter rows by a condition."""
        return LookupJoinResult(
            self.rows.where(condition), self.own_columns, self.prefix
        )

    def one_per(self, name: str) -> LookupJoinResult:
        """Deduplicate rows on the lookup column ``name``."""
        return LookupJoinResult(
            self.rows.dropDuplicates([self.prefix + name]),
            self.own_columns,
            self.prefix,
        )

    def repeated(self, count: Column) -> LookupJoinResult:
        """Repeat each row ``count`` times. A count of zero drops the row."""
        copies = explode(array_repeat(lit(0), count.cast("int")))
        return LookupJoinResult(
            self.rows.withColumn(self.prefix, copies), self.own_columns, self.prefix
        )

    def with_columns(self, **results: Column) -> DataFrame:
        """Select the input columns plus ``results``, replacing any input column with the same name."""
        overrides = {name: results.pop(name.lower(), None) for name in self.own_columns}
        base_columns = {
            name: _quoted_col(name) if result is None else result
            for name, result in overrides.items()
        }
        return self.rows.select(*alias_columns(base_columns), *alias_columns(results))


def left_join_lookup(
    df: DataFrame, table: MeasuredFrame, keys: Mapping[str, Column]
) -> LookupJoinResult:
    """Left-join a lookup table on join keys computed from ``df``, shuffling ``df`` only if the table is large."""
    prefix = (
        "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))
        + "joined_"
    )
    keyed_df = df.withColumns({prefix + name: value for name, value in keys.items()})
    prefixed = table.select(
        *(col(name).alias(prefix + name) for name in table.rows.columns)
    )
    return LookupJoinResult(
        lookup(keyed_df, prefixed, [prefix + name for name in keys], "left"),
        df.columns,
        prefix,
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
