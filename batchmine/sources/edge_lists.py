"""Edge-list files: ``src dst [sign]``, delimited by a single space, tab or comma."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, replace, split, when

from batchmine.functions.numbers import INTEGER_PATTERN, SAFE_BIGINT_PATTERN
from batchmine.functions.text import is_single_line
from batchmine.sources.lines import read_lines, validate_rows, validate_and_materialize

# File format: the comment prefix, the field separators, and the sign of a friend edge.
COMMENT_PREFIX = "%"
SEPARATORS = " \t,"
FRIEND_SIGN = "+1"

_SEPARATOR = f"[{SEPARATORS}]"
_OPTIONAL_EXTRA_FIELDS = rf"(?:{_SEPARATOR}[^\r\n]*+)?"
_REQUIRED_EXTRA_FIELD = rf"{_SEPARATOR}++[^\r\n]++"


def is_friend_sign(sign: Column) -> Column:
    """Return whether a sign marks a friend edge. Any other value, including null, marks a foe edge."""
    return sign.eqNullSafe(FRIEND_SIGN)


def is_comment_line(text: Column) -> Column:
    """Return whether ``text`` is a single comment line."""
    return text.startswith(COMMENT_PREFIX) & is_single_line(text)


def is_edge_line(text: Column, require_sign: bool) -> Column:
    """Return whether ``text`` is a single line starting with two 64-bit ids and, if required, a third field.

    Whitespace is not trimmed, but trailing empty fields are ignored. Only ids that are long enough
    to overflow need a cast to be validated.
    """
    suffix_pattern = _REQUIRED_EXTRA_FIELD if require_sign else _OPTIONAL_EXTRA_FIELDS
    has_safe_ids, has_integer_ids = (
        text.rlike(rf"\A{id_pattern}{_SEPARATOR}{id_pattern}{suffix_pattern}\z")
        for id_pattern in (SAFE_BIGINT_PATTERN, INTEGER_PATTERN)
    )
    src, dst, _ = _fields(text)
    return has_safe_ids | (has_integer_ids & src.isNotNull() & dst.isNotNull())


def edges_from_lines(
    lines: DataFrame,
    text_col: str = "value",
    require_sign: bool = True,
    rejects: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Replace the text column with parsed ``src``, ``dst`` and ``is_friend`` columns, skipping comments.

    Malformed lines are written to ``rejects`` with save mode ``mode``, or fail the job if ``rejects`` is not set.
    """
    text = col(text_col)
    is_valid = is_comment_line(text) | is_edge_line(text, require_sign)
    edges = validate_rows(lines, is_valid, "Malformed edge line", rejects, mode).where(
        ~is_comment_line(text)
    )
    src, dst, sign = _fields(text)
    return edges.withColumns(
        {"src": src, "dst": dst, "is_friend": is_friend_sign(sign)}
    ).drop(text_col)


def read_edges(
    spark: SparkSession,
    path: str,
    rejects: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read edge-list files as ``(src, dst)``. Extra fields are optional and ignored."""
    return edges_from_lines(
        read_lines(spark, path), require_sign=False, rejects=rejects, mode=mode
    ).drop("is_friend")


def store_edges(
    spark: SparkSession, path: str, rejects: str | None, mode: str
) -> DataFrame:
    """Parse edge-list files once and materialize the result as ``(src, dst)``."""
    text = col("value")
    is_valid = is_comment_line(text) | is_edge_line(text, require_sign=False)
    src, dst, _ = _fields(text)
    lines = read_lines(spark, path)
    # Comment lines pass validation but parse to a null src, so dropna() removes them.
    return validate_and_materialize(
        lines, is_valid, {"src": src, "dst": dst}, "Malformed edge line", rejects, mode
    ).dropna()


def read_signed_edges(
    spark: SparkSession,
    path: str,
    rejects: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read edge-list files as ``(src, dst, is_friend)``. The sign field is required."""
    return edges_from_lines(read_lines(spark, path), rejects=rejects, mode=mode)


def audit_edge_lines(
    lines: DataFrame, text_col: str, file_col: str, line_id_col: str
) -> DataFrame:
    """Count each file's lines by type and report the id of its first malformed line."""
    text = col(text_col)
    line_type = (
        when(is_edge_line(text, require_sign=True), "signed_lines")
        .when(is_edge_line(text, require_sign=False), "unsigned_lines")
        .when(is_comment_line(text), "comments")
        .otherwise("malformed_lines")
    )
    count_exprs = (
        F.sum(when(col("kind") == name, col("lines")).otherwise(0)).alias(name)
        for name in ("comments", "signed_lines", "unsigned_lines", "malformed_lines")
    )
    first_malformed = F.min(when(col("kind") == "malformed_lines", col("first")))
    return (
        lines.groupBy(file_col, line_type.alias("kind"))
        .agg(count("*").alias("lines"), F.min(line_id_col).alias("first"))
        .groupBy(file_col)
        .agg(
            F.sum("lines").alias("total_lines"),
            *count_exprs,
            first_malformed.alias("first_malformed"),
        )
    )


def _fields(text: Column) -> tuple[Column, Column, Column]:
    """Parse ``(src, dst, sign)``. Separators are normalized because a single-character split is much faster than a regex."""
    for separator in SEPARATORS[1:]:
        text = replace(text, lit(separator), lit(SEPARATORS[0]))
    fields = split(text, SEPARATORS[0], 4)
    return (
        get(fields, 0).try_cast("long"),
        get(fields, 1).try_cast("long"),
        get(fields, 2),
    )
