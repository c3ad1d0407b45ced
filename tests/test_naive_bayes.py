"""Test Naive Bayes against hand-computed scores for small documents."""

import math
import random

import pytest

from batchmine.operators.classifier.evaluation import accuracy
from batchmine.operators.classifier.linear import select_best_label
from batchmine.operators.classifier.naive_bayes import (
    classify,
    log_priors,
    build_scorer,
    score_documents,
    train_naive_bayes,
)
from batchmine.plans.settings import BROADCAST_BYTES
from batchmine.queries import classifier
from tests.expected_sql import EXPECTED_SQL
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    temporary_settings,
)

DOCUMENT_SCHEMA = "doc_id bigint, label string, terms array<string>"
TRAINING_ROWS = [
    (1, "sport", ["ball", "goal", "ball"]),
    (2, "sport", ["goal", "team"]),
    (3, "tech", ["code", "team", "code", "chip"]),
]
TEST_ROWS = [
    (4, "sport", ["ball", "goal"]),
    (5, "tech", ["code", "code", "zzz"]),
    (6, "sport", ["team"]),
]


@pytest.fixture
def model(table):
    return train_naive_bayes(table(DOCUMENT_SCHEMA, TRAINING_ROWS))


def test_scores_and_accuracy(table, model):
    scores = {
        row[:2]: row.score
        for row in score_documents(table(DOCUMENT_SCHEMA, TEST_ROWS), model).collect()
    }
    expected = {
        (4, "sport"): -2.407946,
        (4, "tech"): -4.394449,
        (5, "sport"): -6.907755,
        (5, "tech"): -4.394449,
        (6, "sport"): -1.609438,
        (6, "tech"): -1.504077,
    }
    assert scores == pytest.approx(expected, abs=1e-6)
    assert_same_rows(model.label_totals, [("sport", 5), ("tech", 4)])
    assert_same_rows(
        accuracy(classify(table(DOCUMENT_SCHEMA, TEST_ROWS), model)), [(2, 3, 200 / 3)]
    )


def test_priors_change_prediction_when_scores_are_close(table, model):
    actual = classify(
        table(DOCUMENT_SCHEMA, TEST_ROWS[2:]),
        model,
        priors=log_priors(table(DOCUMENT_SCHEMA, TRAINING_ROWS)),
    )
    assert_same_rows(
        actual, [(6, "sport", "sport", math.log(2 / 10) + math.log(2 / 3))]
    )


def test_duplicate_documents_without_ids_each_get_a_prediction(table, model):
    documents = table("label string, terms array<string>", [("x", ["chip"])] * 3)
    assert_same_rows(
        classify(documents, model, smoothing=0.5).drop("doc_id"),
        [("x", "tech", math.log(1.5 / 6.5))] * 3,
    )


def test_empty_model_predicts_empty_label(table):
    actual = classify(
        table(DOCUMENT_SCHEMA, TEST_ROWS[:1]),
        train_naive_bayes(table(DOCUMENT_SCHEMA, [(1, "a", [])])),
        confidence=True,
    )
    assert collect_rows(actual) == [(4, "sport", "", -math.inf, None)]


def test_scores_tied_at_six_decimals_select_smallest_label(table):
    scores = [
        (1, "b", -1.0000001),
        (1, "a", -1.0000004),
        (2, "b", -1.0000004),
        (2, "a", -1.0000006),
    ]
    actual = select_best_label(
        table("doc_id bigint, candidate string, score double", scores)
    )
    assert sorted(collect_rows(actual)) == [(1, "a", -1.0000004), (2, "b", -1.0000004)]


def test_weight_table_stays_sparse_with_many_labels(table):
    documents = table(
        DOCUMENT_SCHEMA,
        [
            (index, f"l{index}", ["the", f"t{index}", f"t{index}"])
            for index in range(1000)
        ],
    )
    model = train_naive_bayes(documents)
    scorer = build_scorer(model)
    assert scorer.weights.table.rows.count() == 1000 + 32 < model.term_counts.count()
    score = math.log(2 / 1004) + 2 * math.log(3 / 1004)
    expected = [
        (index, f"l{index}", f"l{index}", score) for index in range(0, 1000, 100)
    ]
    assert_same_rows(scorer.predictions(documents.where("doc_id % 100 = 0")), expected)


def test_smoothing_must_be_positive(table, model):
    with pytest.raises(ValueError, match="Smoothing"):
        classify(table(DOCUMENT_SCHEMA, TEST_ROWS), model, smoothing=0)


@pytest.mark.parametrize(
    "query",
    [
        classifier.score_documents,
        classifier.classify_new_documents,
        classifier.document_frequency_cut,
    ],
)
def test_queries_match_sql_with_many_labels_and_partial_broadcast(
    spark, tmp_path, query
):
    rng = random.Random(2)
    splits = ["train", "train", "test", "new"]
    documents = [
        (
            index,
            rng.choice(splits),
            f"l{index % 70}",
            ["the", *rng.choices("abcdefghij", k=3), f"t{index % 90}"],
            1,
        )
        for index in range(400)
    ]
    input_dir = write_tables(tmp_path, {"labeled_docs": documents})
    with temporary_settings(spark, {BROADCAST_BYTES: "15000"}):
        assert_matches_sql(query(spark, input_dir), input_dir, EXPECTED_SQL[query])


@pytest.mark.parametrize(
    "query",
    [
        classifier.cross_validation,
        classifier.learning_curve,
        classifier.classification_job,
    ],
)
def test_queries_handle_empty_training_or_test_sets(spark, tmp_path, query):
    tables = {
        "labeled_docs": [(0, "train", "", ["a"], 1), (5, "train", "x", ["a"], 2)],
        "labeled_lines": [(1, "test", "x\ta"), (2, "test", "\t,")],
    }
    input_dir = write_tables(tmp_path, tables)
    assert_matches_sql(query(spark, input_dir), input_dir, EXPECTED_SQL[query])
