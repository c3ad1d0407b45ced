"""Hyperparameter tuning and model comparison for Naive Bayes on documents ``(doc_id, label, terms)``.

Term counts are additive, so each experiment counts the training terms once, derives all its models
from those counts, and evaluates them in a single pass over the test documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, get, lit, pmod

from batchmine.operators.classifier.evaluation import accuracy
from batchmine.operators.classifier.naive_bayes import label_totals, term_counts
from batchmine.operators.classifier.scorer import Scorer
from batchmine.plans.lineage import checkpoint
from batchmine.plans.small import collect_bounded, explode_literals, local_table


def smoothing_sweep(
    train_df: DataFrame,
    test_df: DataFrame,
    smoothing_values: Sequence[float] = (0.0625, 0.25, 0.5, 1.0, 2.0),
) -> DataFrame:
    """Return the test accuracy for each smoothing value: ``(smoothing, correct, total, accuracy_pct)``."""
    variants = range(len(smoothing_values))
    counts = _replicate_per_variant(checkpoint(term_counts(train_df)).rows, variants)
    scorer = _build_scorer(
        counts,
        get(lit([float(smoothing) for smoothing in smoothing_values]), "variant"),
    )
    param_grid = local_table(
        test_df.sparkSession,
        enumerate(smoothing_values),
        "variant int, smoothing double",
    )
    return _evaluate_variants(scorer, test_df, variants, param_grid)


def cross_validation(documents: DataFrame, folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation and return ``(fold, correct, total, accuracy_pct)``.

    Documents are assigned to folds by ``pmod(doc_id, folds)``.
    """
    with_folds = documents.select(
        "doc_id", "label", "terms", pmod("doc_id", lit(folds)).cast("int").alias("fold")
    )
    counts = _replicate_per_variant(
        checkpoint(term_counts(with_folds, ["fold"])).rows, range(folds)
    ).where("variant != fold")
    predictions = _build_scorer(counts, lit(1.0)).predictions(
        with_folds.withColumnRenamed("fold", "variant")
    )
    return accuracy(predictions, ["variant"]).withColumnRenamed("variant", "fold")


def min_document_frequency_sweep(
    train_df: DataFrame, test_df: DataFrame, thresholds: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Compute the test accuracy for each minimum document frequency threshold.

    Terms whose training document frequency is below the threshold are removed from all documents.
    Returns ``(min_documents, vocabulary, correct, total, accuracy_pct)``.
    """
    thresholds = sorted(set(thresholds))
    term_stats = checkpoint(
        train_df.selectExpr(
            "label",
            "stack(2, terms, false, array_distinct(terms), true) AS (terms, once)",
        )
        .select("label", "once", explode("terms").alias("term"))
        .where("label IS NOT NULL AND term IS NOT NULL")
        .groupBy("label", "term")
        .agg(count_if(~col("once")).alias("count"), count_if("once").alias("documents"))
        .withColumn("documents", F.sum("documents").over(Window.partitionBy("term")))
    )
    scorer = _build_scorer(
        _replicate_per_variant(term_stats.rows, thresholds).where(
            "documents >= variant"
        ),
        lit(1.0),
        count_unseen=False,
    )
    param_rows = [
        (threshold, threshold, scorer.vocabulary_sizes.get(threshold, 0))
        for threshold in thresholds
    ]
    param_grid = local_table(
        test_df.sparkSession,
        param_rows,
        "variant int, min_documents int, vocabulary bigint",
    )
    return _evaluate_variants(scorer, test_df, thresholds, param_grid)


def learning_curve(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute the test accuracy after training on all documents up to and including each ``batch_no``.

    Returns ``(batch_no, trained_on, correct, total, accuracy_pct)``.
    """
    batch_sizes = collect_bounded(train_df.groupBy("batch_no").count(), "deliveries")
    batches = [row["batch_no"] for row in batch_sizes]
    counts = _replicate_per_variant(
        checkpoint(term_counts(train_df, ["batch_no"])).rows, batches
    ).where("batch_no <= variant")
    param_rows = zip(batches, batches, accumulate(row["count"] for row in batch_sizes))
    param_grid = local_table(
        test_df.sparkSession, param_rows, "variant int, batch_no int, trained_on bigint"
    )
    return _evaluate_variants(
        _build_scorer(counts, lit(1.0)), test_df, batches, param_grid
    )


def _replicate_per_variant(df: DataFrame, variants: Sequence[int]) -> DataFrame:
    return df.withColumn("variant", explode_literals(variants, "int"))


def _build_scorer(
    counts: DataFrame, smoothing: Column, count_unseen: bool = True
) -> Scorer:
    labels = label_totals(counts, ["variant"]).withColumns(
        {"smoothing": smoothing, "log_prior": lit(0.0)}
    )
    return Scorer(counts, labels, count_unseen)


def _evaluate_variants(
    scorer: Scorer, test_df: DataFrame, variants: Sequence[int], param_grid: DataFrame
) -> DataFrame:
    """Join each row of ``param_grid`` with the test accuracy of its variant."""
    predictions = scorer.predictions(
        _replicate_per_variant(test_df.select("doc_id", "label", "terms"), variants)
    )
    results = param_grid.join(accuracy(predictions, ["variant"]), "variant", "left")
    return results.fillna(0, ["correct", "total"]).drop("variant")
