"""Computes Naive Bayes scores from term counts.

With additive smoothing a, a document's score for a label sums ln((n + a) / (T + a * V)) over its term
occurrences. Here n is the term's training count for the label, T is the label's total term count,
and V is the vocabulary size. The denominator is stored in the label's ``mass`` field.

Each summand splits into ln(1 + n / a), which is zero for missing counts and can be stored sparsely,
and ln(a / mass), which depends only on the label and is multiplied by the document length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from batchmine.operators.classifier.linear import (
    TIE_DECIMALS,
    LabelLayout,
    select_best_label,
    sum_weights,
)
from batchmine.plans.lineage import checkpoint
from batchmine.plans.lookups import SkewedLookupTable
from batchmine.plans.small import collect_bounded, local_table

_LANES_SCHEMA = "variant int, block int, lanes array<struct<label: string, mass: double, smoothing: double, log_prior: double>>"


class Scorer:
    """Precomputes weights for one or more Naive Bayes models and scores documents with them.

    Each model is identified by an integer ``variant``. With multiple models, documents need a
    ``variant`` column to select their model, which lets a parameter sweep run as a single job.

    Args:
        counts: ``(variant, label, term, count)``; counts with the same key are summed.
        labels: ``(variant, label, total, smoothing, log_prior)``.
        count_unseen: whether out-of-vocabulary terms are smoothed instead of skipped.
    """

    def __init__(self, counts: DataFrame, labels: DataFrame, count_unseen: bool = True):
        active_labels = collect_bounded(labels.where(col("total") > 0), "labels")
        if not all(row.smoothing > 0 for row in active_labels):
            raise ValueError("Smoothing must be positive")
        self._count_unseen = count_unseen
        self._layout = LabelLayout(sorted({row.label for row in active_labels}))

        wide_counts = self._layout.widen(
            counts, ["variant", "term"], "count", F.sum("count")
        )
        variants = sorted({row.variant for row in active_labels})
        vocab_metrics = {
            f"terms_{variant}": expr(f"count_if(variant = {variant} AND leads)")
            for variant in variants
        }
        checkpointed = checkpoint(wide_counts, **vocab_metrics)
        self.vocabulary_sizes = {
            variant: checkpointed.metrics[f"terms_{variant}"] for variant in variants
        }

        self._lanes = broadcast(
            self._lane_constants(counts.sparkSession, active_labels)
        )
        weight_exprs = self._layout.per_lane(
            "log1p(w{i} / lanes[{i}].smoothing) AS w{i}"
        )
        joined = checkpointed.rows.join(self._lanes, ["variant", "block"])
        weights = joined.selectExpr(
            "variant", "block", "term", "frequency", "leads", *weight_exprs
        )
        self.weights = SkewedLookupTable(
            replace(checkpointed, rows=weights), "frequency"
        )

    def scores(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and label, replacing ``terms`` with ``candidate`` and ``score``."""
        return (
            self._candidates(documents).where(col("candidate").isNotNull()).drop("best")
        )

    def predictions(self, documents: DataFrame, confidence: bool = False) -> DataFrame:
        """Predict each document's label, replacing ``terms`` with the output of ``select_best_label``."""
        candidates = self._candidates(documents)
        if not confidence:
            # Rounding is slow, so first filter to scores close enough to tie with the best.
            candidates = candidates.where(
                f"best IS NULL OR score >= best - 2e-{TIE_DECIMALS}"
            )
        return select_best_label(candidates.drop("best"), confidence)

    def _lane_constants(
        self, spark: SparkSession, active_labels: Sequence[Row]
    ) -> DataFrame:
        """Build the per-lane constants for each variant and block; lanes without an active label are null."""
        constants = {variant: {} for variant in self.vocabulary_sizes}
        for row in active_labels:
            denominator = row.total + row.smoothing * self.vocabulary_sizes[row.variant]
            constants[row.variant][row.label] = (
                row.label,
                denominator,
                row.smoothing,
                row.log_prior,
            )
        rows = [
            (variant, block, [constants_by_label.get(label) for label in labels])
            for variant, constants_by_label in constants.items()
            for block, labels in enumerate(self._layout.blocks)
        ]
        return local_table(spark, rows, _LANES_SCHEMA)

    def _candidates(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and lane, with its block's ``best`` score; unused lanes are null."""
        passthrough_cols = [column for column in documents.columns if column != "terms"]
        variant_keys = ["variant"] if "variant" in passthrough_cols else []
        if len(self.vocabulary_sizes) > 1 and not variant_keys:
            raise ValueError("With several models, each document must name its variant")

        layout = self._layout
        count_col = "length" if self._count_unseen else "known"
        score_sql = (
            "w{i} + "
            + count_col
            + " * ln(lanes[{i}].smoothing / lanes[{i}].mass) + lanes[{i}].log_prior AS s{i}"
        )
        return (
            sum_weights(documents, self.weights, variant_keys, layout)
            .join(self._lanes, [*variant_keys, "block"], "left")
            .selectExpr(*passthrough_cols, "lanes", *layout.per_lane(score_sql))
            .selectExpr("*", f"{layout.greatest('s{i}')} AS best")
            .selectExpr(
                *passthrough_cols,
                "best",
                layout.unstack(candidate="lanes[{i}].label", score="s{i}"),
            )
        )
