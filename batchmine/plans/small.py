"""Moves small, bounded datasets between Spark and the Python driver."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, from_json, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECTED_ROWS = 100_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small result, such as model labels, in sorted order. Raise rather than truncate above ``limit`` rows."""
    rows = df.orderBy(*df.columns).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows as a local relation, which needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested collection of strings and numbers as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of strings and numbers using only SQL functions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(records, f"array<{struct.simpleString()}>"))
    )


def explode_literals(values: Iterable, data_type: str) -> Column:
    """Explode a small list of literals, repeating each input row once per value."""
    return explode(lit(list(values)).cast(f"array<{data_type}>"))


def grand_total(df: DataFrame, column: Column | str) -> Column:
    """Return the sum of a column over all of ``df`` as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()
