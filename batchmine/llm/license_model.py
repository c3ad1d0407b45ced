"""Trains a logistic regression that classifies text as a license family, an unknown license or ordinary prose."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    greatest,
    lit,
    log,
    lower,
    percentile,
    pmod,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from batchmine.llm.corpus import let
from batchmine.llm.license_notices import (
    HARD_NEGATIVES,
    FAMILIES,
    OTHER_LICENSES,
    NOTICE_TEMPLATES,
    LicenseFamily,
)
from batchmine.plans.lineage import checkpoint
from batchmine.plans.small import nested_literal, literal_table, explode_literals

NONE = "none"
UNKNOWN = "unknown"

# Stop words: excluded as unigrams, but allowed in a bigram with a content word.
FUNCTION_WORDS = frozenset(
    "a all an and any are as at be by can for from have if in into is it may must no not of on one or shall should "
    "that the this to v was with you".split()
)

_SEPARATOR = "[^a-z0-9]+"
_BRITISH, _AMERICAN = "licenc", "licens"
_CALIBRATION_FOLDS = 5
_DROPOUT_PERCENTS = (0, 0, 10, 10, 20, 20, 30, 30)
_TEMPERATURES = [2 ** (step / 4) for step in range(-8, 9)]


@dataclass(frozen=True)
class LicenseModel:
    """A multinomial logistic regression over the word n-grams in ``grams``, with templates for each class.

    ``weights[gram][class]`` and ``biases`` are already scaled by the calibrated temperature.
    ``min_probability`` is the threshold for accepting a family. Each template is a list of n-gram indices.
    """

    classes: list[str]
    grams: list[str]
    weights: list[list[float]]
    biases: list[float]
    min_probability: float
    templates: list[list[list[int]]]

    def probabilities(self, features: Column) -> Column:
        """Return the probability of each class, given a paragraph's n-gram indices."""
        return _softmax(_logits(features, self.weights, self.biases))

    def similarity(self, features: Column, label: Column) -> Column:
        """Return the largest fraction of any class template found in the paragraph, or 0 if the class has none."""
        templates = nested_literal(self.templates, "array<array<array<int>>>")[label]
        overlap_ratios = transform(
            templates,
            lambda template: size(array_intersect(template, features)) / size(template),
        )
        return coalesce(array_max(overlap_ratios), lit(0.0))


def train_license_model(
    prose: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    unknown_rate: float = 0.05,
    seed: int = 0,
) -> LicenseModel:
    """Train on synthetic notices for each family and on ``prose (paragraph)``, a bounded sample of the corpus.

    Each notice is augmented with n-gram dropout. A fifth of the examples is held out to calibrate
    the temperature and the probability threshold at which a fraction ``unknown_rate`` of the
    recognized notices would be labeled unknown. Prose that could be a notice is excluded.
    """
    spark = prose.sparkSession
    classes = [NONE, UNKNOWN, *families]
    notices = [
        (name, text)
        for name, family in families.items()
        for text in _generate_notices(family.names, family.passages)
    ]
    ngrams = sorted({ngram for _, text in notices for ngram in _extract_ngrams(text)})
    ngram_to_index = {ngram: index for index, ngram in enumerate(ngrams)}

    def featurize(text: str) -> list[int]:
        return sorted(
            ngram_to_index[ngram]
            for ngram in _extract_ngrams(text)
            if ngram in ngram_to_index
        )

    labeled_texts = [
        *notices,
        *((UNKNOWN, text) for text in _generate_notices(OTHER_LICENSES)),
        *((NONE, text) for text in HARD_NEGATIVES),
    ]
    rows = [(classes.index(label), featurize(text)) for label, text in labeled_texts]
    # Add unigram-only negatives: words indicate a notice only when adjacent, not isolated or scattered.
    for text in [
        *ngrams,
        *(name for family in families.values() for name in family.names),
    ]:
        rows.append(
            (
                classes.index(NONE),
                [index for index in featurize(text) if " " not in ngrams[index]],
            )
        )
    bigram_indices = nested_literal(
        [index for ngram, index in ngram_to_index.items() if " " in ngram], "array<int>"
    )
    prose_features = extract_paragraph_features(
        prose.distinct().select("paragraph", xxhash64("paragraph").alias("draw")),
        ngrams,
    )
    prose_negatives = prose_features.where(
        ~arrays_overlap("features", bigram_indices)
    ).withColumn("label", lit(classes.index(NONE)))
    examples = _with_dropout(spark, rows, seed).unionByName(prose_negatives)
    dataset = checkpoint(examples.repartition(1).sortWithinPartitions("draw")).rows
    is_holdout = pmod("draw", lit(_CALIBRATION_FOLDS)) == 0

    weights, biases = _fit_logistic_regression(dataset.where(~is_holdout), len(ngrams))
    temperature = _calibrate_temperature(dataset.where(is_holdout), weights, biases)
    weights, biases = [[weight / temperature for weight in row] for row in weights], [
        b / temperature for b in biases
    ]
    true_class_prob = _softmax(_logits(col("features"), weights, biases))[col("label")]
    known_family_probs = dataset.where(
        is_holdout & (col("label") > classes.index(UNKNOWN))
    ).select(true_class_prob.alias("own"))
    (min_probability,) = known_family_probs.agg(
        percentile(when(col("own") > 0.5, col("own")), unknown_rate)
    ).first()
    templates = [
        [featurize(text) for text in (*family.names, *family.passages)]
        for family in families.values()
    ]
    return LicenseModel(
        classes, ngrams, weights, biases, min_probability or 0.5, [[], [], *templates]
    )


def extract_paragraph_features(paragraphs: DataFrame, ngrams: list[str]) -> DataFrame:
    """Replace ``paragraph`` with ``features``, the indices of its n-grams. The other columns form the row's key.

    Paragraphs with no matching n-gram are dropped. Every n-gram contains a content word, so
    paragraphs with none of those words are filtered out before n-grams are generated.
    """
    spark = paragraphs.sparkSession
    keys = [name for name in paragraphs.columns if name != "paragraph"]
    normalized = replace(lower("paragraph"), lit(_BRITISH), lit(_AMERICAN))
    # A generator makes Spark split the paragraph once for both the filter and the n-grams.
    tokenized = paragraphs.select(
        *keys, explode(array(split(normalized, _SEPARATOR))).alias("words")
    )
    words = col("words")
    unigrams = nested_literal(
        [ngram for ngram in ngrams if " " not in ngram], "array<string>"
    )
    candidates = tokenized.where(arrays_overlap(words, unigrams))
    bigrams = zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda word, next_word: concat(word, lit(" "), next_word),
    )
    ngram_lookup = literal_table(spark, enumerate(ngrams), "number int, gram string")
    matches = candidates.select(
        *keys, explode(concat(words, bigrams)).alias("gram")
    ).join(broadcast(ngram_lookup), "gram")
    return matches.groupBy(*keys).agg(
        sort_array(collect_set("number")).alias("features")
    )


def _generate_notices(
    names: tuple[str, ...], passages: tuple[str, ...] = ()
) -> list[str]:
    return [
        template.format(name) for name in names for template in NOTICE_TEMPLATES
    ] + list(passages) * (len(NOTICE_TEMPLATES) // 2)


def _extract_ngrams(text: str) -> set[str]:
    words = re.sub(_SEPARATOR, " ", text.lower().replace(_BRITISH, _AMERICAN)).split()
    content_words = {
        word for word in words if word not in FUNCTION_WORDS and not word.isdigit()
    }
    return content_words | {
        " ".join(bigram)
        for bigram in pairwise(words)
        if content_words.intersection(bigram)
    }


def _with_dropout(
    spark: SparkSession, rows: list[tuple[int, list[int]]], seed: int
) -> DataFrame:
    indexed_rows = ((index, *row) for index, row in enumerate(rows))
    variants = literal_table(
        spark, indexed_rows, "example int, label int, features array<int>"
    ).select("*", posexplode(lit(list(_DROPOUT_PERCENTS))).alias("variant", "percent"))
    variant_hash = xxhash64(lit(seed), "example", "variant")
    retained_features = F.filter(
        "features",
        lambda index: pmod(xxhash64(variant_hash, index), lit(100)) >= col("percent"),
    )
    return variants.select(
        variant_hash.alias("draw"), "label", retained_features.alias("features")
    ).where("size(features) > 0")


def _fit_logistic_regression(
    examples: DataFrame, num_features: int
) -> tuple[list[list[float]], list[float]]:
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(num_features))), "names", "vector", binary=True
    )
    vectors = vectorizer.transform(
        examples.withColumn("names", col("features").cast("array<string>"))
    )
    regression = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        tol=1e-4,
        maxIter=1000,
    )
    model = regression.fit(vectors)
    return (
        model.coefficientMatrix.toArray().T.tolist(),
        model.interceptVector.toArray().tolist(),
    )


def _calibrate_temperature(
    examples: DataFrame, weights: list[list[float]], biases: list[float]
) -> float:
    scored = examples.select(
        "label", _logits(col("features"), weights, biases).alias("logits")
    )
    scored = scored.withColumn("temperature", explode_literals(_TEMPERATURES, "double"))
    true_class_prob = _softmax(
        transform("logits", lambda logit: logit / col("temperature"))
    )[col("label")]
    losses = scored.groupBy("temperature").agg(
        F.sum(-log(greatest(true_class_prob, lit(1e-300)))).alias("loss")
    )
    return losses.orderBy("loss", "temperature").first()["temperature"]


def _logits(
    features: Column, weights: list[list[float]], biases: list[float]
) -> Column:
    weight_matrix = nested_literal(weights, "array<array<double>>")
    return aggregate(
        features,
        nested_literal(biases, "array<double>"),
        lambda acc, index: zip_with(acc, weight_matrix[index], lambda a, b: a + b),
    )


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda a, b: a + b)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return let(let(logits, exponentiate), normalize)
