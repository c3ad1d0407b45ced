"""Streaming document classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from batchmine.operators.classifier.naive_bayes import Model, build_scorer
from batchmine.sources.store import Store, Table
from batchmine.streaming.runner import start_store_query

PREDICTIONS = Table(
    "predictions", "doc_id bigint, label string, predicted string, score double"
)


def start_classification(
    documents: DataFrame,
    store: Store,
    model: Model,
    smoothing: float = 1.0,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a prediction for each row of ``documents (doc_id, label, terms)`` to ``PREDICTIONS``.

    The scorer is built once, before the first micro-batch.
    """
    scorer = build_scorer(model, smoothing)
    input_df = documents.select("doc_id", "label", "terms")
    return start_store_query(
        input_df,
        store,
        lambda txn, batch_df: txn.add(PREDICTIONS, scorer.predictions(batch_df)),
        interval,
    )
