"""Evaluation metrics for ``predictions (label, predicted)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, correct, total, accuracy_pct)``. The percentage is null if there are no predictions."""
    correct = count_if(col("label") == col("predicted"))
    total = count("*")
    return predictions.groupBy(*by).agg(
        correct.alias("correct"),
        total.alias("total"),
        try_divide(100 * correct, total).alias("accuracy_pct"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return ``(label, predicted, documents, share)``, where the shares sum to 1 for each true label."""
    share = col("documents") / F.sum("documents").over(Window.partitionBy("label"))
    return _confusion_counts(predictions).withColumn("share", share)


def precision_recall(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for every label that appears as a true or predicted label."""
    support = col("support")
    predicted = col("predictions")
    correct = col("correct")
    unpivot_expr = """stack(2, label, documents, 0L, if(label = predicted, documents, 0L), predicted, 0L, documents, 0L)
               AS (label, support, predictions, correct)"""
    return (
        _confusion_counts(predictions)
        .selectExpr(unpivot_expr)
        .groupBy("label")
        .agg(
            *(F.sum(name).alias(name) for name in ("support", "predictions", "correct"))
        )
        .withColumn("precision", try_divide(correct, predicted))
        .withColumn("recall", try_divide(correct, support))
        .withColumn("f1", 2 * correct / (support + predicted))
    )


def _confusion_counts(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("label", "predicted").agg(count("*").alias("documents"))
