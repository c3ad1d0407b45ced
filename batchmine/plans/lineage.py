"""Truncates lineage by materializing DataFrames in the shared directory, collecting metrics on write.

Both checkpoints and snapshots survive executor loss. Metrics are observed by the job that writes
the data, so size checks and convergence tests need no extra pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from batchmine.plans.workspace import new_scratch_path, ensure_checkpoint_dir

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8


@dataclass(frozen=True)
class MeasuredFrame:
    """A DataFrame with its row count, estimated in-memory size in bytes and additional metrics."""

    rows: DataFrame
    count: int
    size: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    def select(self, *columns: Column | str) -> MeasuredFrame:
        """Select or rename columns. The size estimate remains a valid upper bound."""
        rows = self.rows.select(*columns)
        fixed_bytes, variable_size_exprs = _size_terms(rows.schema)
        variable_bytes = (
            self.size - _size_terms(self.rows.schema)[0] * self.count
            if variable_size_exprs
            else 0
        )
        return replace(self, rows=rows, size=fixed_bytes * self.count + variable_bytes)

    def where(self, flag_col: str) -> MeasuredFrame:
        """Filter on a boolean column. A metric of the same name must hold the number of matching rows."""
        count, (fixed_bytes, _) = self.metrics[flag_col], _size_terms(self.rows.schema)
        return MeasuredFrame(
            self.rows.where(flag_col),
            count,
            self.size - fixed_bytes * (self.count - count),
        )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an expression that estimates the in-memory size of each row in bytes."""
    fixed_bytes, variable_size_exprs = _size_terms(rows.schema)
    return expr(" + ".join([f"{fixed_bytes}L", *variable_size_exprs]))


def measure(rows: DataFrame) -> MeasuredFrame:
    """Compute row count and size in one pass without materializing. Use for data that is cheap to reread."""
    return _to_measured_frame(
        rows, rows.agg(*_build_metric_columns(rows, {})).first().asDict()
    )


def checkpoint(rows: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Materialize a DataFrame as a Spark checkpoint. Use for short-lived results such as iteration state."""
    ensure_checkpoint_dir(rows.sparkSession)
    observation = Observation()
    checkpointed_df = rows.observe(
        observation, *_build_metric_columns(rows, metrics)
    ).checkpoint()
    return _to_measured_frame(checkpointed_df, observation.get)


def snapshot(
    rows: DataFrame,
    path: str | None = None,
    rows_per_file: int | None = None,
    **metrics: Column,
) -> MeasuredFrame:
    """Materialize a DataFrame as a Parquet table, by default at a new scratch path.

    Use for large results that are read several times: Parquet is compact, supports column
    pruning, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "snapshot")
    observation = Observation()
    writer = rows.observe(observation, *_build_metric_columns(rows, metrics)).write
    (
        writer.option("maxRecordsPerFile", rows_per_file) if rows_per_file else writer
    ).parquet(path)
    return _to_measured_frame(
        spark.read.schema(rows.schema).parquet(path), observation.get
    )


def _size_terms(schema: StructType) -> tuple[int, list[str]]:
    """Return the fixed bytes per row and SQL expressions for the extra bytes of variable-length columns."""
    variable_size_exprs = []
    for column in schema:
        quoted_name = "`" + column.name.replace("`", "``") + "`"
        data_type = column.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            variable_size_exprs.append(f"coalesce(octet_length({quoted_name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            variable_size_exprs.append(
                f"{_FIELD_BYTES}L * coalesce(array_size({quoted_name}) + 2, 0)"
            )
        elif isinstance(data_type, (ArrayType, MapType, StructType, VariantType)):
            variable_size_exprs.append(
                f"{_FIELD_BYTES}L * coalesce(octet_length(cast({quoted_name} AS string)), 0)"
            )
    return _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema), variable_size_exprs


def _build_metric_columns(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> list[Column]:
    aggregates = {
        "_count": F.count("*"),
        "_size": F.sum(estimate_row_bytes(rows)),
        **metrics,
    }
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _to_measured_frame(rows: DataFrame, values: Mapping[str, Any]) -> MeasuredFrame:
    metrics = dict(values)
    return MeasuredFrame(
        rows, metrics.pop("_count"), metrics.pop("_size") or 0, metrics
    )
