"""Test that trained models outperform simple baselines on held-out data without label leakage."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import xxhash64

from batchmine.operators.classifier import softmax
from batchmine.operators.classifier.softmax import (
    SoftmaxModel,
    predict_softmax,
    train_softmax,
)
from batchmine.operators.graph.signs import predict_signs
from batchmine.queries import classifier, classifier_sql, network
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

DOCUMENT_SCHEMA = "doc_id bigint, label string, terms array<string>"
SIGNED_EDGE_SCHEMA = "src bigint, dst bigint, is_friend boolean"

HELD_OUT_EDGES_WITH_BASELINE_SQL = """
WITH marks AS (
    SELECT src, dst, bool_and(sign_text IS NOT DISTINCT FROM '+1') AS is_friend,
           md5(src || ':' || dst) < '3' AS held_out
    FROM signed_edges WHERE src <> dst GROUP BY src, dst
)
SELECT src, dst, is_friend,
       (count(*) FILTER (is_friend AND NOT held_out) OVER target + 1) / (count(*) FILTER (NOT held_out) OVER target + 2)
FROM marks WINDOW target AS (PARTITION BY dst) QUALIFY held_out"""


def area_under_roc(rows):
    pdf = pd.DataFrame(rows, columns=["src", "dst", "is_friend", "score"])
    num_pos = pdf.is_friend.sum()
    num_neg = (~pdf.is_friend).sum()
    return (pdf.score.rank()[pdf.is_friend].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def every_fifth(src, dst):
    return (src * 3 + dst) % 5 == 0


def test_sign_prediction_outperforms_positive_in_edge_ratio_baseline(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    actual = collect_rows(network.edge_sign_prediction(spark, input_dir))
    baseline = fetch_sql_rows(input_dir, HELD_OUT_EDGES_WITH_BASELINE_SQL)
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in baseline])
    assert all(0 <= row[3] <= 1 for row in actual)
    assert area_under_roc(actual) > area_under_roc(baseline)


def test_sign_prediction_outperforms_baseline_on_validation_split(table, data_dir):
    train_sql = """SELECT src, dst, bool_and(sign_text IS NOT DISTINCT FROM '+1') FROM signed_edges
                   WHERE src <> dst AND md5(src || ':' || dst) >= '3' GROUP BY src, dst"""
    training = fetch_sql_rows(data_dir / "sf0.01", train_sql)
    actual = collect_rows(
        predict_signs(
            table(SIGNED_EDGE_SCHEMA, training),
            lambda src, dst: xxhash64(src, dst) % 5 == 0,
        )
    )
    sign_counts = Counter(
        edge[1:] for edge in set(training) - {row[:3] for row in actual}
    )
    baseline = [
        (*row[:3], (sign_counts[row[1], True] + 1) / (sign_counts[row[1], False] + 1))
        for row in actual
    ]
    assert area_under_roc(actual) > area_under_roc(baseline)


def test_sign_prediction_handles_edge_case_rows(spark, tmp_path, as_if_huge):
    input_dir = write_tables(tmp_path, generate_edge_case_tables())
    actual = collect_rows(network.edge_sign_prediction(spark, input_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [
            row[:3]
            for row in fetch_sql_rows(input_dir, HELD_OUT_EDGES_WITH_BASELINE_SQL)
        ],
    )
    assert all(0 <= row[3] <= 1 for row in actual)


def test_held_out_signs_do_not_influence_predictions(table):
    rng = random.Random(1)
    edges = [
        (rng.randrange(25), dst, rng.random() < dst / 25)
        for dst in rng.choices(range(25), k=400)
    ]
    flipped = [
        (src, dst, is_friend != every_fifth(src, dst)) for src, dst, is_friend in edges
    ]
    original_df, flipped_df = (
        predict_signs(table(SIGNED_EDGE_SCHEMA, rows), every_fifth).drop("is_friend")
        for rows in (edges, flipped)
    )
    assert_same_rows(original_df, collect_rows(flipped_df))


@pytest.mark.parametrize(
    ("training", "probability"), [([], 0.5), ([(1, 3, True), (1, 4, True)], 0.75)]
)
def test_sign_prediction_handles_empty_or_single_class_training_data(
    table, training, probability
):
    actual = predict_signs(
        table(SIGNED_EDGE_SCHEMA, [(1, 2, False), (5, 5, True), *training]), every_fifth
    )
    assert collect_rows(actual) == [(1, 2, False, probability)]


def test_softmax_regression_outperforms_naive_bayes_on_sample_documents(
    spark, data_dir
):
    input_dir = str(data_dir / "sf0.01")
    actual = classifier.discriminative_text_classifier(spark, input_dir).collect()
    [(baseline_correct, total, _)] = fetch_sql_rows(
        input_dir, classifier_sql.TEST_ACCURACY
    )
    assert len({row.doc_id for row in actual}) == len(actual) == total
    assert all(0 <= row.confidence <= 1 for row in actual)
    assert sum(row.label == row.predicted for row in actual) > baseline_correct


def test_softmax_regression_ignores_test_labels_on_edge_case_rows(
    spark, tmp_path, as_if_huge
):
    tables = generate_edge_case_tables()
    test_rows = [
        row for row in tables["labeled_docs"] if row[1] == "test" and row[2] is not None
    ]
    tables["labeled_docs"] += [
        (doc_id + 5000, "test", "decoy", terms, 0)
        for doc_id, _, _, terms, _ in test_rows
    ]
    training_labels = {
        row[2] for row in tables["labeled_docs"] if row[1] == "train"
    } - {None}

    predictions = classifier.discriminative_text_classifier(
        spark, write_tables(tmp_path, tables)
    )
    actual = {
        row.doc_id: (row.predicted, row.confidence) for row in predictions.collect()
    }

    assert len(actual) == 2 * len(test_rows)
    assert all(
        predicted in training_labels and 0 <= confidence <= 1
        for predicted, confidence in actual.values()
    )
    assert all(actual[row[0]] == actual[row[0] + 5000] for row in test_rows)


def test_softmax_regression_handles_many_labels(spark, table, tmp_path):
    documents = table(
        DOCUMENT_SCHEMA,
        [(index, f"l{index % 40}", ["the", f"t{index % 40}"]) for index in range(200)],
    )
    train_softmax(documents).save(str(tmp_path / "model"))
    actual = predict_softmax(
        documents, SoftmaxModel.load(spark, str(tmp_path / "model"))
    ).collect()
    assert len(actual) == 200 and all(row.predicted == row.label for row in actual)


def test_softmax_regression_trains_both_models_on_one_row_per_term(table, results_of):
    snapshots = results_of(softmax, "snapshot")
    train_softmax(
        table(
            DOCUMENT_SCHEMA,
            [(index, "ab"[index % 2], ["the", f"t{index % 2}"]) for index in range(20)],
        )
    )
    assert {snapshot.count for snapshot in snapshots} == {3}


def test_softmax_regression_reduces_step_size_on_overshoot(table):
    documents = table(
        DOCUMENT_SCHEMA,
        [(index, "b" if index % 10 < 7 else "a", ["same"]) for index in range(500)],
    )
    actual = predict_softmax(
        documents.limit(1), train_softmax(documents, learning_rate=64)
    ).first()
    assert (actual.predicted, actual.confidence) == ("b", pytest.approx(0.7, abs=0.1))


def test_softmax_regression_converges_with_low_initial_learning_rate(table):
    documents = table(
        DOCUMENT_SCHEMA,
        [(index, "ab"[index % 2], [f"t{index % 2}"]) for index in range(100)],
    )
    actual = predict_softmax(
        documents, train_softmax(documents, learning_rate=0.5)
    ).collect()
    assert all(row.predicted == row.label and row.confidence > 0.95 for row in actual)
    with pytest.raises(ValueError, match="positive"):
        train_softmax(documents, learning_rate=0)


def test_softmax_regression_does_not_overfit_single_document_terms(table):
    documents = table(
        DOCUMENT_SCHEMA,
        [(index, "ab"[index % 2], [f"only{index}"]) for index in range(400)],
    )
    assert (
        predict_softmax(documents, train_softmax(documents))
        .where("confidence > 0.6")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], ("", 0.0)), ([(1, "b", None), (2, "a", [None])], ("a", 0.5))],
)
def test_softmax_regression_handles_empty_vocabulary(table, training, expected):
    model = train_softmax(table(DOCUMENT_SCHEMA, training))
    assert collect_rows(
        predict_softmax(table(DOCUMENT_SCHEMA, [(9, "x", ["t"])]), model)
    ) == [(9, "x", *expected)]
