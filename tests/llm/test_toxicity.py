import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, when

from batchmine.llm import queries, recipes
from batchmine.llm.pu_learning import Examples, non_negative_risk
from batchmine.llm.toxicity import (
    ToxicityModel,
    Training,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from batchmine.llm.word_features import extract_all_features
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, read_rows
from tests.support import assert_same_rows, get_final_plan_operators

# Nonsense words used as placeholders for insults in these tests.
INSULTS = ["grxwump", "Flyxdrop", "QUAZZLE!"]


def generate_corpus(num_docs, first_id=0):
    """Generate (doc_id, text) rows in which every fifth document contains an insult."""
    ids = range(first_id, first_id + num_docs)
    insults = {n: "" if n % 5 else random.Random(n).choice(INSULTS) for n in ids}
    return [
        (n, f"{generate_text(n, 15)} {insult} {generate_text(-n - 0.5, 15)}")
        for n, insult in insults.items()
    ]


def test_features_are_whole_words_and_prefixes():
    doc_indices, codes, features = extract_all_features(
        pa.array(["", "“ÄBCDE”, it-it"])
    )
    assert set(doc_indices) == {1} and sorted(features.take(codes).to_pylist()) == [
        "it ",
        "äbc",
        "äbcd",
        "äbcde ",
    ]


def test_risk_is_corrected_by_prior_and_clamped_at_zero():
    positives = Examples.of(pa.table({"features": [[0]], "count": [4]}))
    unlabelled = Examples.of(pa.table({"features": [[0], []], "count": [1, 9]}))
    risk, gradient = non_negative_risk(
        positives, unlabelled, 0.1, np.array([1.0, -2.0])
    )
    assert risk == pytest.approx(0.1 / (1 + np.exp(-1)) + 0.9 / (1 + np.exp(2)))
    perturbed_risks = [
        non_negative_risk(positives, unlabelled, 0.1, [1.0, -2.0] + step)[0]
        for step in np.eye(2) * 1e-6
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_risks) - risk) / 1e-6, rel=1e-4
    )
    overfit_risk, overfit_gradient = non_negative_risk(
        positives, unlabelled, 0.5, np.array([12.0, -6.0])
    )
    assert (
        overfit_risk == pytest.approx(0.5 / (1 + np.exp(6))) and overfit_gradient[0] > 0
    )


def test_model_trained_on_few_positives_detects_insults_even_at_end_of_long_text(
    documents, as_if_huge
):
    rows = generate_corpus(900)
    model = train_toxicity(
        documents(rows[::15]),
        documents(rows),
        0.2,
        Training(max_confirmed=45, shard_documents=300),
    )
    unseen_rows = [
        *generate_corpus(100, first_id=1000),
        (0, f"{generate_text(1, 30_000)} grxwumps"),
        (None, "Grxwump"),
        (None, "Grxwump"),
    ]
    docs = documents([*unseen_rows, *EDGE_CASE_DOCUMENTS[:9]])
    expected = [
        row
        for row in docs.collect()
        if row.doc_id is not None and (row.doc_id % 5 or row.doc_id == 5)
    ]
    assert_same_rows(drop_toxic(docs, model), map(tuple, expected))


def test_model_excludes_word_common_in_both_toxic_and_clean_documents(documents):
    rows = [
        (n, f"{text} xylo" if n % 5 < 3 else text) for n, text in generate_corpus(900)
    ]
    model = train_toxicity(documents(rows[::5]), documents(rows), 0.2)
    assert (
        "grxwump " in model.features.to_pylist()
        and "xylo " not in model.features.to_pylist()
    )


def test_learns_rare_insult_among_many_frequent_features(documents):
    # Synthetic texts in which 270,000 numbers represent a shared non-toxic vocabulary.
    filler = " ".join(map(str, range(270_000)))
    rows = [(n, f"{filler} grxwump" if n < 4 else filler) for n in range(20)]
    model = train_toxicity(
        documents(rows[:5]),
        documents([*rows, *((n, "fine") for n in range(20, 50))]),
        0.08,
    )
    assert "grxwump " in model.features.to_pylist()
    assert (
        model.probabilities(pa.array(["a grxwump", "fine", filler])) >= 0.5
    ).tolist() == [True, False, False]


def test_learns_words_that_are_toxic_only_in_combination(documents):
    # Synthetic words. Each also occurs in clean texts, so under a third of the texts containing it are toxic.
    words = ["zib", "qof", "wux", "jek"]
    rows = [(n, " ".join(words) if n < 40 else words[n % 4]) for n in range(400)]
    model = train_toxicity(documents(rows[:30]), documents(rows), 0.1)
    assert (
        model.probabilities(pa.array([" ".join(words), *words])) >= 0.5
    ).tolist() == [True] + [False] * 4


@pytest.mark.parametrize(("confirmed", "unlabelled"), [(0, 0), (0, 5), (5, 0), (3, 5)])
def test_scores_fall_back_to_prior_without_training_signal(
    documents, confirmed, unlabelled
):
    model = train_toxicity(
        documents(EDGE_CASE_DOCUMENTS[:confirmed]),
        documents(EDGE_CASE_DOCUMENTS[:unlabelled]),
        0.1,
    )
    assert_same_rows(
        score_toxicity(documents(EDGE_CASE_DOCUMENTS), model),
        [(row[0], 0.1) for row in EDGE_CASE_DOCUMENTS],
    )
    assert drop_toxic(documents([]), model).collect() == []


def test_drop_toxic_runs_in_one_pass_without_shuffle(documents, as_if_huge):
    model = ToxicityModel(pa.array(["grxwump "]), np.array([9.0]), -3.0)
    docs = documents(
        [(1, "a grxwump"), (1, "fine"), (1, "fine"), (None, None)]
    ).withColumn("a.`b", array("doc_id"))
    clean_df = drop_toxic(docs, model)
    assert clean_df.dtypes == docs.dtypes and clean_df.collect() == docs.collect()[1:]
    assert "Exchange" not in get_final_plan_operators(clean_df)


def test_orphan_labels_do_not_count_toward_max_confirmed(documents, table):
    label_rows = [(n, int(n % 5 == 0)) for n in range(20_000)]
    model = recipes.build_toxicity_model(
        documents(generate_corpus(900)),
        table("doc_id bigint, toxic int", label_rows),
        Training(60),
    )
    unseen_rows = generate_corpus(100, first_id=1000)
    assert_same_rows(
        drop_toxic(documents(unseen_rows), model).select("doc_id"),
        [(n,) for n, _ in unseen_rows if n % 5],
    )


def test_holdout_labels_do_not_leak_into_training(documents, table):
    docs = documents(generate_corpus(300))
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)]
    labels = table(
        "doc_id bigint, toxic int", [*label_rows, (None, 1), (3, None), (5, 1)]
    )
    toxic = col("toxic")
    flipped_labels = labels.withColumn(
        "toxic", when(recipes.is_toxicity_holdout(), 1 - toxic).otherwise(toxic)
    )
    scores, flipped_scores = (
        score_toxicity(docs, recipes.build_toxicity_model(docs, df)).collect()
        for df in (labels, flipped_labels)
    )
    assert_same_rows(scores, flipped_scores)


def test_query_is_accurate_on_holdout_set(spark, data_dir):
    # The smaller datasets contain too few held-out toxic documents to estimate recall.
    corpus_dir = str(data_dir / "sf0.1")
    result = queries.toxicity_scores(spark, corpus_dir).collect()
    assert len(result) == len(read_rows(corpus_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(corpus_dir, "labels")}
    held_out = [row for row in result if row.held_out]
    positive_rates = [
        np.mean([row.predicted for row in held_out if labels.get(row.doc_id) == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] >= 0.8
