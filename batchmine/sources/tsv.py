"""Readers and writers for tuple-style text and for headerless, unquoted TSV that can be parsed by splitting on tabs."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from batchmine.functions.evaluation import prevent_inlining
from batchmine.functions.numbers import FLOAT_PATTERN, INTEGER_PATTERN
from batchmine.functions.text import is_single_line
from batchmine.sources.lines import (
    read_lines,
    validate_rows,
    write_lines,
    write_validated_lines,
)


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: str,
    rejects: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read tab-separated lines using a DDL ``schema``.

    Strings are read verbatim. An empty field of any other type is null, unless the column is declared
    ``NOT NULL``. Lines with the wrong number of fields or a malformed value are invalid;
    ``mode`` is the save mode for ``rejects``.
    """
    return _apply_schema(
        read_lines(spark, path), split("value", "\t"), schema, rejects, mode
    )


def write_tsv(
    df: DataFrame, path: str, mode: str = "errorifexists", rejects: str | None = None
) -> None:
    """Write one line per row, encoding null as an empty field.

    Fields are not quoted or escaped, so rows containing a tab or a line break are invalid.
    """
    columns = _cast_columns_to_string(df, null="")
    non_numeric_columns = [
        text
        for text, field in zip(columns, df.schema)
        if not isinstance(field.dataType, NumericType)
    ]
    is_valid = reduce(
        operator.and_,
        (is_single_line(text) & ~text.contains("\t") for text in non_numeric_columns),
        lit(True),
    )
    write_validated_lines(
        df,
        concat_ws("\t", *columns),
        is_valid,
        "A field holds a tab or a line break",
        path,
        mode,
        rejects,
    )


def write_tuples(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each row as a line ``(a,b)``, encoding null as ``null``. Intended for numeric and boolean columns."""
    line = concat(
        lit("("), concat_ws(",", *_cast_columns_to_string(df, null="null")), lit(")")
    )
    write_lines(df.select(line.alias("value")), path, mode)


def read_tuples(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read numeric and boolean columns written by ``write_tuples``, failing on a malformed line."""
    tuple_body = regexp_extract("value", r"\A\((.*)\)\z", 1)
    fields = when(
        tuple_body != "",
        split(regexp_replace(tuple_body, "(?<![^,])null(?![^,])", ""), ","),
    )
    return _apply_schema(read_lines(spark, path), fields, schema, None, "errorifexists")


def _cast_columns_to_string(df: DataFrame, null: str) -> list[Column]:
    return [
        coalesce(df[index].cast("string"), lit(null))
        for index in range(len(df.columns))
    ]


def _apply_schema(
    lines: DataFrame, raw_fields: Column, schema: str, rejects: str | None, mode: str
) -> DataFrame:
    """Validate each line's array of fields and cast it to the columns of the schema."""
    text_field_pairs = [
        (get("fields", index), field)
        for index, field in enumerate(StructType.fromDDL(schema))
    ]
    is_valid = reduce(
        operator.and_,
        (_is_valid_field(*pair) for pair in text_field_pairs),
        size("fields") == len(text_field_pairs),
    )
    valid_df = validate_rows(
        lines.withColumn("fields", prevent_inlining(raw_fields)),
        is_valid,
        "Malformed line",
        rejects,
        mode,
    )
    return valid_df.select(
        *(
            _cast_field(text, field).alias(field.name)
            for text, field in text_field_pairs
        )
    )


def _is_valid_field(text: Column, field: StructField) -> Column:
    is_parsable = _cast_field(text, field).isNotNull()
    if isinstance(field.dataType, NumericType):
        pattern = (
            INTEGER_PATTERN
            if isinstance(field.dataType, IntegralType)
            else FLOAT_PATTERN
        )
        is_parsable = text.rlike(rf"\A(?:{pattern})\z") & is_parsable
    return is_parsable | (text == "") if field.nullable else is_parsable


def _cast_field(text: Column, field: StructField) -> Column:
    return (
        text
        if isinstance(field.dataType, StringType)
        else when(text != "", text.try_cast(field.dataType))
    )
