"""Line-based text file I/O and row validation.

The text readers and writers in this package accept a ``rejects`` directory. If it is set, invalid rows
are written there as Parquet and valid rows are processed. Otherwise, the first invalid row fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from batchmine.functions.evaluation import prevent_inlining
from batchmine.functions.text import is_single_line
from batchmine.plans.lineage import snapshot
from batchmine.sources.filesystem import resolve_save_mode

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_ROW_IDS_PER_PARTITION = 1 << 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or a directory of them, as one row per line in the ``value`` column."""
    return spark.read.text(path).select("value")


def write_lines(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    text_col: str = "value",
    rejects: str | None = None,
) -> None:
    """Write a column as one line per row. Nulls and values containing line breaks are invalid."""
    text = col(text_col)
    write_validated_lines(
        df, text, is_single_line(text), "Not a single line", path, mode, rejects
    )


def write_validated_lines(
    df: DataFrame,
    line: Column,
    is_valid: Column,
    error_message: str,
    path: str,
    mode: str,
    rejects: str | None,
) -> None:
    """Write ``line`` as UTF-8 text for the rows that pass ``validate_rows``.

    Both output paths are checked before either is written. Readers strip a byte-order mark (BOM) at
    the start of a file, so a first line that begins with one is escaped with a second BOM.
    """
    if mode not in ("append", "ignore"):
        resolve_save_mode(
            df.sparkSession, [], [path, rejects], overwrite=mode == "overwrite"
        )
    text = col("value")
    is_first_line = monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    escaped_text = when(
        is_first_line & text.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), text),
    )
    valid_df = validate_rows(df, is_valid, error_message, rejects, mode).select(
        line.alias("value")
    )
    valid_df.select(escaped_text.otherwise(text)).write.mode(mode).text(path)


def validate_rows(
    df: DataFrame, is_valid: Column, error_message: str, rejects: str | None, mode: str
) -> DataFrame:
    """Return the valid rows. Write invalid rows to ``rejects`` with the given save mode, or fail if ``rejects`` is not set.

    The fail-fast check is a filter, so it runs even when a query uses none of the parsed columns.
    """
    if rejects is None:
        row_error = concat(lit(f"{error_message}: "), struct("*").cast("string"))
        return df.where(assert_true(is_valid, row_error).isNull())
    df.where(~is_valid.eqNullSafe(True)).write.mode(mode).parquet(rejects)
    return df.where(is_valid)


def validate_and_materialize(
    df: DataFrame,
    is_valid: Column,
    parsed_columns: Mapping[str, Column],
    error_message: str,
    rejects: str | None,
    mode: str,
) -> DataFrame:
    """Validate as in ``validate_rows``, and materialize the ``parsed_columns`` of the valid rows for reuse.

    The input is read and validated once. Invalid rows are materialized in the same pass, then copied to ``rejects``.
    """
    if rejects is None:
        return snapshot(
            validate_rows(df, is_valid, error_message, None, mode)
            .withColumns(parsed_columns)
            .select(*parsed_columns)
        ).rows
    valid_flag = col("_fits")
    columns = [
        when(valid_flag, expr).alias(name) for name, expr in parsed_columns.items()
    ]
    flagged_df = df.withColumn("_fits", prevent_inlining(is_valid.eqNullSafe(True)))
    materialized_df = snapshot(
        flagged_df.select(
            *columns, valid_flag, when(~valid_flag, struct(*df.columns)).alias("_unfit")
        )
    ).rows
    materialized_df.where(~valid_flag).select("_unfit.*").write.mode(mode).parquet(
        rejects
    )
    return materialized_df.where(valid_flag).select(*parsed_columns)
