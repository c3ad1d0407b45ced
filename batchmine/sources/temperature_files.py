"""Temperature archive files: year, month, temperature and quality, separated by tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from batchmine.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    SAFE_INT_PATTERN,
)
from batchmine.sources.lines import read_lines, validate_rows

FIELD_TYPES = {
    "year": "int",
    "month": "int",
    "temperature": "double",
    "quality": "double",
}


def read_temperatures(
    spark: SparkSession,
    path: str,
    rejects: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read ``(year, month, temperature, quality)``. Extra fields are ignored.

    Lines that do not start with these four numbers are written to ``rejects`` with save mode ``mode``,
    or fail the job if ``rejects`` is not set. Values are not checked for plausibility.
    """
    text = col("value")
    fields = split(text, "\t", len(FIELD_TYPES) + 1)
    parsed_columns = {
        name: get(fields, index).try_cast(data_type)
        for index, (name, data_type) in enumerate(FIELD_TYPES.items())
    }
    matches_safe_ints, matches_any_ints = (
        text.rlike(
            rf"\A{int_pattern}\t{int_pattern}\t{DECIMAL_PATTERN}\t{DECIMAL_PATTERN}(?:\t|\z)"
        )
        for int_pattern in (SAFE_INT_PATTERN, INTEGER_PATTERN)
    )
    is_valid = matches_safe_ints | (
        matches_any_ints
        & parsed_columns["year"].isNotNull()
        & parsed_columns["month"].isNotNull()
    )
    return (
        validate_rows(
            read_lines(spark, path), is_valid, "Malformed reading", rejects, mode
        )
        .withColumns(parsed_columns)
        .drop("value")
    )
