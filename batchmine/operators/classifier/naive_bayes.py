"""Multinomial Naive Bayes, with the model stored as two count tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode_outer,
    expr,
    lit,
    ln,
    monotonically_increasing_id,
    posexplode_outer,
)

from batchmine.operators.classifier.scorer import Scorer
from batchmine.plans.lineage import checkpoint, snapshot
from batchmine.plans.lookups import lookup
from batchmine.plans.ranking import top_per_group
from batchmine.plans.small import grand_total


class Model(NamedTuple):
    """A trained model: ``term_counts (label, term, count)`` and ``label_totals (label, total)``."""

    term_counts: DataFrame
    label_totals: DataFrame

    def as_table(self) -> DataFrame:
        """Join both tables into ``(label, term, count, total)``."""
        return lookup(self.term_counts, checkpoint(self.label_totals), ["label"])


def labeled_terms(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode labeled documents into one ``(*by, label, term, count)`` row per term occurrence, with count 1."""
    # Use explode_outer: Spark adds a non-empty check before a plain explode, which evaluates derived terms twice.
    occurrences = documents.select(*by, "label", explode_outer("terms").alias("term"))
    return occurrences.where("label IS NOT NULL AND term IS NOT NULL").withColumn(
        "count", lit(1).cast("long")
    )


def term_counts(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each term per label: ``(*by, label, term, count)``."""
    return labeled_terms(documents, by).groupBy(*by, "label", "term").count()


def label_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum term occurrences (not documents) per label: ``(*by, label, total)``."""
    return counts.groupBy(*by, "label").agg(F.sum("count").alias("total"))


def label_summary(documents: DataFrame) -> DataFrame:
    """Return document and term counts per label: ``(label, documents, total, distinct_terms)``."""
    return (
        documents.select("label", posexplode_outer("terms").alias("position", "term"))
        .groupBy("label", "term")
        .agg(
            expr("count_if(coalesce(position, 0) = 0)").alias("opens"),
            F.count("term").alias("count"),
        )
        .groupBy("label")
        .agg(
            F.sum("opens").alias("documents"),
            F.sum("count").alias("total"),
            F.count("term").alias("distinct_terms"),
        )
    )


def log_priors(documents: DataFrame) -> DataFrame:
    """Compute each label's log prior from its share of the labeled documents: ``(label, log_prior)``."""
    counts = documents.where(col("label").isNotNull()).groupBy("label").count()
    return counts.select(
        "label", ln(col("count") / grand_total(counts, "count")).alias("log_prior")
    )


def train_naive_bayes(documents: DataFrame) -> Model:
    """Train a model by counting terms in a single pass over the labeled documents."""
    counts = checkpoint(term_counts(documents)).rows
    return Model(counts, label_totals(counts))


def build_scorer(
    model: Model, smoothing: float = 1.0, priors: DataFrame | None = None
) -> Scorer:
    """Build a scorer for a model, using a uniform prior unless ``priors`` from ``log_priors`` are given."""
    totals = model.label_totals
    labels = (
        totals.withColumn("log_prior", lit(0.0))
        if priors is None
        else totals.join(priors, "label")
    )
    settings = {"variant": lit(0), "smoothing": lit(float(smoothing))}
    return Scorer(
        model.term_counts.withColumn("variant", lit(0)), labels.withColumns(settings)
    )


def score_documents(
    documents: DataFrame, model: Model, smoothing: float = 1.0
) -> DataFrame:
    """Compute the log-likelihood of each document ``(doc_id, terms)`` per label: ``(doc_id, candidate, score)``."""
    return build_scorer(model, smoothing).scores(documents.select("doc_id", "terms"))


def classify(
    documents: DataFrame,
    model: Model,
    smoothing: float = 1.0,
    priors: DataFrame | None = None,
    confidence: bool = False,
) -> DataFrame:
    """Return one prediction per row: ``(doc_id, label, predicted, score)``, and optionally ``confidence``.

    ``doc_id`` must be unique and is generated if the column is missing. ``label`` is passed
    through if present.
    """
    documents = documents.select(
        *(name for name in ("doc_id", "label") if name in documents.columns), "terms"
    )
    if "doc_id" not in documents.columns:
        documents = snapshot(
            documents.select(monotonically_increasing_id().alias("doc_id"), "*")
        ).rows
    return build_scorer(model, smoothing, priors).predictions(documents, confidence)


def indicative_terms(model: Model, limit: int = 20) -> DataFrame:
    """Return the most discriminative terms for each label: ``(label, rank, term, count, lift)``.

    Lift is the ratio of a term's smoothed probability under the label to that under all other labels.
    """
    count, total = col("count"), col("total")
    other_labels_count = F.sum(count).over(Window.partitionBy("term")) - count
    odds = model.term_counts.withColumn("odds", (count + 1) / (other_labels_count + 1))
    vocab_size = model.term_counts.agg(count_distinct("term")).scalar()
    lift = (
        col("odds")
        * (grand_total(model.label_totals, "total") - total + vocab_size)
        / (total + vocab_size)
    )
    top_terms = top_per_group(odds, "label", [desc("odds"), "term"], limit)
    return top_terms.join(model.label_totals, "label").select(
        "label", "rank", "term", count, lift.alias("lift")
    )
