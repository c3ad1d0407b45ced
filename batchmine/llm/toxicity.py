"""Train a toxicity classifier with positive-unlabelled (PU) learning. No negative examples are required.

Spark computes the document frequency of each feature in the confirmed toxic examples (the
positives) and selects those that are significantly overrepresented. Each unlabelled document is
reduced to its selected features, identical feature sets are aggregated into counts, and one
classifier is trained per corpus shard against the positives. The final model averages their parameters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from batchmine.llm.batches import Columns, filter_texts, group_into_lists, map_slices
from batchmine.llm.corpus import text_or_empty
from batchmine.llm.pu_learning import Examples, fit, sigmoid
from batchmine.llm.word_features import extract_all_features, extract_listed_features
from batchmine.plans.lineage import MeasuredFrame, snapshot

THRESHOLD = 0.5

_MAX_FEATURE_BYTES = 64


@dataclass(frozen=True)
class Training:
    """Size limits and regularization settings for training a toxicity model.

    Positives are downsampled by hash to about ``max_confirmed`` if there are more than that. All
    unlabelled documents are used, ``shard_documents`` per classifier. Every feature found in at
    least two positives is counted in the corpus, with no vocabulary cap or further frequency cutoff.
    A feature is selected if its likelihood-ratio statistic reaches ``min_evidence`` and documents
    containing it are toxic at ``min_lift`` times the base rate, or at least half the time.
    It need not predict toxicity on its own: the learner decides whether a weak feature gets a weight.
    ``penalty`` is the regularization cost per unit of weight, measured in errors on positives.
    """

    max_confirmed: int = 50_000
    shard_documents: int = 50_000
    min_evidence: float = 8.0
    min_lift: float = 1.5
    penalty: float = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over binary text features, without length normalization."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, feature_ids = extract_listed_features(texts, self.features)
        return sigmoid(
            np.bincount(text_indices, self.weights[feature_ids], len(texts)) + self.bias
        )


def train_toxicity(
    toxic_docs: DataFrame,
    unlabelled_docs: DataFrame,
    prior: float,
    config: Training = Training(),
) -> ToxicityModel:
    """Train on toxic and unlabelled documents, where ``prior`` is the estimated toxic fraction of the latter.

    The toxic documents may also appear in the unlabelled data. Rows are not deduplicated, and null
    or empty texts have no features. If either input is empty or no feature is selected, the model
    predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("The share of toxic documents lies strictly between 0 and 1")
    baseline_model = ToxicityModel(
        pa.array([], pa.string()), np.zeros(0), math.log(prior / (1 - prior))
    )
    positives = _bounded_sample(toxic_docs, config.max_confirmed)
    texts = unlabelled_docs.select(
        xxhash64("doc_id", "text").alias("draw"), text_or_empty()
    )
    num_docs = texts.count()
    if not num_docs or not positives.count:
        return baseline_model
    features = _select_features(positives, texts, num_docs, prior, config)
    if not len(features):
        return baseline_model

    penalties = np.full(len(features), config.penalty * prior / positives.count)
    positive_examples = Examples.of(
        _extract_feature_sets(positives.rows, features)
        .groupBy("features")
        .count()
        .sort("features")
        .toArrow()
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        parameters = fit(
            positive_examples, Examples.of(shard.sort_by("order")), prior, penalties
        )
        nonzero_indices = np.flatnonzero(parameters)
        shard_weight = shard["count"].to_numpy().sum() / num_docs
        return pa.table(
            {
                "parameter": nonzero_indices,
                "value": parameters[nonzero_indices] * shard_weight,
            }
        )

    shard_id = pmod("draw", lit(math.ceil(num_docs / config.shard_documents))).alias(
        "shard"
    )
    feature_set_counts = (
        _extract_feature_sets(texts, features).groupBy(shard_id, "features").count()
    )
    training_data = feature_set_counts.withColumn("order", xxhash64("features"))
    shard_params = training_data.groupBy("shard").applyInArrow(
        train_shard, "parameter bigint, value double"
    )
    avg_params = np.zeros(len(features) + 1)
    for param_index, value in shard_params.groupBy("parameter").sum("value").collect():
        avg_params[param_index] = value
    weights = avg_params[:-1]
    return ToxicityModel(
        features.filter(weights > 0), weights[weights > 0], float(avg_params[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` per row, based only on its text. Null or empty texts get the model's lowest score."""
    return map_slices(
        docs.select("doc_id", text_or_empty()),
        lambda batch: {"score": model.probabilities(batch["text"])},
        "doc_id bigint, score double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns. Requires no shuffle."""
    return filter_texts(docs, lambda texts: model.probabilities(texts) < threshold)


def _bounded_sample(docs: DataFrame, limit: int) -> MeasuredFrame:
    hashed = snapshot(
        docs.select(xxhash64("doc_id", "text").alias("draw"), text_or_empty())
    )
    return (
        hashed
        if hashed.count <= limit
        else snapshot(hashed.rows.where(pmod("draw", lit(hashed.count)) < limit))
    )


def _select_features(
    positives: MeasuredFrame,
    texts: DataFrame,
    num_docs: int,
    prior: float,
    config: Training,
) -> pa.Array:
    """Collect the features that occur in multiple positives and pass the significance and lift thresholds."""
    candidates = _document_frequencies(positives.rows, "in_positives").where(
        "in_positives > 1"
    )
    frequencies = candidates.join(
        _document_frequencies(texts, "in_corpus").hint("merge"), "feature", "left"
    )
    positive_freq = col("in_positives")
    corpus_freq = coalesce("in_corpus", lit(0))
    is_significant = (
        _g_statistic(positive_freq, positives.count, corpus_freq, num_docs)
        >= config.min_evidence
    )
    # Also require a minimum lift: in a large corpus, even a slightly overrepresented common word is significant.
    min_lift = min(config.min_lift, THRESHOLD / prior)
    has_min_lift = positive_freq / positives.count >= min_lift * corpus_freq / num_docs
    selected = (
        frequencies.where(is_significant & has_min_lift).select("feature").toArrow()
    )
    return selected["feature"].combine_chunks().sort()


def _document_frequencies(texts: DataFrame, output_col: str) -> DataFrame:
    """Return each ``feature`` with its document frequency in ``output_col``."""

    def count_features(batch: pa.RecordBatch) -> Columns:
        _, feature_ids, features = extract_all_features(batch["text"])
        return {
            "feature": features,
            "count": np.bincount(feature_ids, minlength=len(features)),
        }

    counts = map_slices(
        texts.select("text"), count_features, "feature string, count bigint"
    )
    valid_counts = counts.where(octet_length("feature") <= _MAX_FEATURE_BYTES)
    return valid_counts.groupBy("feature").agg(F.sum("count").alias(output_col))


def _g_statistic(
    positive_freq: Column, num_positives: int, corpus_freq: Column, num_docs: int
) -> Column:
    """Return the G statistic of a feature's rate in the positives against its corpus rate, or 0 if not higher."""
    observed = positive_freq / (num_positives + 1)
    expected = (corpus_freq + 0.5) / (num_docs + 1)
    divergence = observed * log(observed / expected) + (1 - observed) * log(
        (1 - observed) / (1 - expected)
    )
    return when(observed > expected, 2 * num_positives * divergence).otherwise(0)


def _extract_feature_sets(texts: DataFrame, features: pa.Array) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        text_indices, feature_ids = extract_listed_features(batch["text"], features)
        return {
            "features": group_into_lists(
                feature_ids.astype(np.int32), text_indices, len(batch)
            )
        }

    return map_slices(texts, featurize_batch, "draw bigint, features array<int>")
