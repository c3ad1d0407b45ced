"""Incrementally maintains word counts from a text stream."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from batchmine.operators.words import DEFAULT_STOP_WORDS, remove_stop_words, tokenize
from batchmine.sources.store import Transaction, Store, Table
from batchmine.streaming.runner import start_store_query

WORD_COUNTS = Table(
    "word_counts",
    "word string, count bigint, first_batch int",
    lambda df: df.groupBy("word").agg(
        F.sum("count").alias("count"), F.min("first_batch").alias("first_batch")
    ),
)


def start_word_counts(
    lines: DataFrame,
    store: Store,
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts word counts from ``lines (line_text, batch_no)`` into ``WORD_COUNTS``."""
    sorted_stop_words = sorted(stop_words)
    occurrences = remove_stop_words(
        tokenize(lines, "line_text"), "word", sorted_stop_words
    ).select("word", lit(1).alias("count"), col("batch_no").alias("first_batch"))

    def upsert_counts(txn: Transaction, batch_df: DataFrame) -> None:
        txn.require_settings(stop_words=sorted_stop_words)
        txn.add(WORD_COUNTS, WORD_COUNTS.merge(batch_df))

    return start_store_query(occurrences, store, upsert_counts, interval)
