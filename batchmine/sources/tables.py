"""Parquet input tables for the built-in queries, each stored as ``NAME.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchmine.sources.edge_lists import is_friend_sign

SCHEMAS = {
    "text_lines": "line_id bigint, file_name string, line_text string, batch_no int",
    "stop_words": "list_name string, word string",
    "reading_lines": "line_id bigint, file_name string, line_text string",
    "readings": (
        "reading_id bigint, station_id bigint, obs_year int, obs_month int, temperature double, "
        "quality double, received_at timestamp_ntz, batch_no int"
    ),
    "authors": "author_id bigint, author_name string",
    "books": "author_id bigint, pub_year int, title string, batch_no int",
    "edge_lines": "line_id bigint, file_name string, line_text string",
    "signed_edges": "src bigint, dst bigint, sign_text string, created_at timestamp_ntz, batch_no int",
    "initiators": "campaign string, vertex_id bigint",
    "labeled_lines": "line_id bigint, doc_set string, line_text string",
    "labeled_docs": "doc_id bigint, doc_set string, doc_label string, terms array<string>, batch_no int",
    "documents": "doc_id bigint, text string, lang string",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def as_readings(readings: DataFrame) -> DataFrame:
    """Rename the columns of ``readings`` to those expected by the temperature operators."""
    return readings.withColumnsRenamed({"obs_year": "year", "obs_month": "month"})


def as_edges(signed_edges: DataFrame) -> DataFrame:
    """Add the ``is_friend`` flag expected by the graph operators to ``signed_edges``."""
    return signed_edges.withColumn(
        "is_friend", is_friend_sign(signed_edges["sign_text"])
    )


def as_documents(labeled_docs: DataFrame) -> DataFrame:
    """Rename the columns of ``labeled_docs`` to those expected by the classifiers."""
    return labeled_docs.withColumnRenamed("doc_label", "label")
