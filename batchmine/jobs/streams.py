"""Runs a streaming query from a directory of incoming Parquet files into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchmine.sources.model_files import load_model
from batchmine.sources.store import Store
from batchmine.sources.tables import SCHEMAS, as_documents, as_readings
from batchmine.streaming.book_authors import MATCHED_BOOKS, start_book_author_join
from batchmine.streaming.classification import PREDICTIONS, start_classification
from batchmine.streaming.degrees import DEGREE_DISTRIBUTION, start_out_degrees
from batchmine.streaming.edge_activity import DAILY_ACTIVITY, start_daily_activity
from batchmine.streaming.monthly_means import RUNNING_MEANS, start_monthly_means
from batchmine.streaming.runner import read_parquet_stream
from batchmine.streaming.word_counts import WORD_COUNTS, start_word_counts

# Stream name -> (source table name, result table in the store).
STREAMS = {
    "word-counts": ("text_lines", WORD_COUNTS),
    "monthly-means": ("readings", RUNNING_MEANS),
    "out-degrees": ("signed_edges", DEGREE_DISTRIBUTION),
    "daily-activity": ("signed_edges", DAILY_ACTIVITY),
    "book-authors": ("books", MATCHED_BOOKS),
    "classification": ("labeled_docs", PREDICTIONS),
}


def run_stream(
    spark: SparkSession,
    name: str,
    inbox_path: str,
    store_path: str,
    using_path: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update a store by streaming new Parquet files from the inbox directory.

    ``using_path`` points to the authors Parquet table for ``book-authors``, or to the saved model
    directory for ``classification``.
    """
    if using_path is None and name in ("book-authors", "classification"):
        raise ValueError(
            f"The stream {name} needs the path of its authors or its model"
        )
    source_table, result_table = STREAMS[name]
    df = read_parquet_stream(spark, inbox_path, SCHEMAS[source_table], files_per_batch)
    store = Store(spark, store_path)
    match name:
        case "word-counts":
            query = start_word_counts(df, store, interval=interval)
        case "monthly-means":
            query = start_monthly_means(as_readings(df), store, interval=interval)
        case "out-degrees":
            query = start_out_degrees(df, store, interval)
        case "daily-activity":
            query = start_daily_activity(df, store, interval)
        case "book-authors":
            authors = spark.read.schema(SCHEMAS["authors"]).parquet(using_path)
            query = start_book_author_join(df, store, authors, interval)
        case "classification":
            query = start_classification(
                as_documents(df),
                store,
                load_model(spark, using_path),
                interval=interval,
            )
    query.awaitTermination()
    return store.read(result_table)
