"""Incrementally trains a stored Naive Bayes model without rereading earlier documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmine.operators.classifier.naive_bayes import Model, label_totals, term_counts
from batchmine.sources.store import Transaction, Store, Table

TERM_COUNTS = Table(
    "term_counts",
    "label string, term string, count bigint",
    lambda df: df.groupBy("label", "term").agg(F.sum("count").alias("count")),
)
LABEL_TOTALS = Table("label_totals", "label string, total bigint")


def merge_documents(store: Store, batch_id: int | str, documents: DataFrame) -> bool:
    """Merge a batch of labeled documents into both model tables atomically; return whether the batch was new."""

    def update(txn: Transaction) -> None:
        new_counts = txn.add(TERM_COUNTS, term_counts(documents)).rows.select(
            "label", "count"
        )
        txn.replace(
            LABEL_TOTALS, label_totals(new_counts.union(store.read(LABEL_TOTALS)))
        )

    return store.apply(batch_id, update)


def stored_model(store: Store) -> Model:
    """Load the model as of the latest commit."""
    return Model(*store.read_together(TERM_COUNTS, LABEL_TOTALS))
