"""Classifier training and test files: a label, a tab, and comma-separated terms on each line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    rtrim,
    split,
    split_part,
    substring_index,
    when,
)

from batchmine.functions.text import is_single_line
from batchmine.sources.lines import read_lines, validate_rows, validate_and_materialize

_MALFORMED_LINE_MESSAGE = "Malformed document line"


def documents_from_lines(
    lines: DataFrame,
    text_col: str = "value",
    rejects: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Replace the text column with a parsed ``label`` and ``terms`` array, keeping values verbatim.

    Empty terms are kept unless they are trailing, and extra tab-separated fields are ignored. Lines without a
    non-empty second field are written to ``rejects`` with save mode ``mode``, or fail the job if ``rejects`` is not set.
    """
    text = col(text_col)
    return (
        validate_rows(
            lines, _is_valid_document(text), _MALFORMED_LINE_MESSAGE, rejects, mode
        )
        .withColumns(_parse_document_columns(text))
        .drop(text_col)
    )


def read_labeled_documents(
    spark: SparkSession,
    path: str,
    rejects: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read labeled text files as ``(label, terms)``."""
    return documents_from_lines(read_lines(spark, path), rejects=rejects, mode=mode)


def store_labeled_documents(
    spark: SparkSession, path: str, rejects: str | None, mode: str
) -> DataFrame:
    """Parse labeled text files once and materialize the result as ``(doc_id, label, terms)``, with a unique id per line."""
    text = col("value")
    parsed_columns = {
        "doc_id": monotonically_increasing_id(),
        **_parse_document_columns(text),
    }
    return validate_and_materialize(
        read_lines(spark, path),
        _is_valid_document(text),
        parsed_columns,
        _MALFORMED_LINE_MESSAGE,
        rejects,
        mode,
    )


def _is_valid_document(text: Column) -> Column:
    return is_single_line(text) & text.rlike(r"\A[^\t]*+\t[^\t]")


def _parse_document_columns(text: Column) -> dict[str, Column]:
    terms_csv = rtrim(split_part(text, lit("\t"), lit(2)), lit(","))
    terms = when(terms_csv == "", array()).otherwise(split(terms_csv, ","))
    return {"label": substring_index(text, "\t", 1), "terms": terms}
