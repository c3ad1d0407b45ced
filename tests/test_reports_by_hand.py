"""Test station, catalog and tuning reports against hand-computed results for small synthetic datasets."""

import pytest

from batchmine.operators import catalog, temperatures
from batchmine.operators.classifier import tuning
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, label string, terms array<string>, batch_no int"


@pytest.fixture
def readings(table):
    rows = [
        (1, 2020, 1, 0.0, 1.0),
        (1, 2020, 1, 2.0, 0.25),
        (1, 2020, 2, 5.0, 0.6),
        (1, 2021, 1, 4.0, 0.8),
    ]
    rows += [
        (1, 2021, 3, 9.0, 1.0),
        (1, 2020, 1, 40.0, 0.1),
        (1, 2020, 13, 1.0, 1.0),
        (2, 2020, 1, -8.0, 0.5),
    ]
    return table(
        "station_id bigint, year int, month int, temperature double, quality double",
        rows,
    )


@pytest.fixture
def shelf(table):
    authors = table(
        "author_id bigint, author_name string",
        [(1, "Zed"), (1, "Ann"), (2, "Bo"), (3, "Cy"), (None, "?")],
    )
    books = [
        (1, 1990, "The Sea"),
        (1, 1999, "The Sea"),
        (1, 2000, "Salt and Sea"),
        (2, 1995, None),
        (9, 1991, "Lost"),
    ]
    return authors, table("author_id bigint, pub_year int, title string", books)


def test_quality_reports(readings):
    assert_same_rows(
        temperatures.station_quality_report(readings),
        [(1, 7, 5, 1, 1, 5 / 7), (2, 1, 1, 0, 0, 1.0)],
    )
    january = (
        temperatures.quality_threshold_sweep(readings)
        .where("year = 2020 AND month = 1")
        .drop("year", "month")
    )
    assert_same_rows(january, [(0, 4, 8.5), (25, 3, -2.0), (50, 2, -4.0), (75, 1, 0.0)])


def test_rollup(readings):
    subtotals = temperatures.station_rollup(readings).where("level != 'station_year'")
    stations = [
        ("station", 1, None, 5, 4.0, 0.0, 9.0),
        ("station", 2, None, 1, -8.0, -8.0, -8.0),
    ]
    years = [
        ("year", None, 2020, 4, -0.25, -8.0, 5.0),
        ("year", None, 2021, 2, 6.5, 4.0, 9.0),
    ]
    assert_same_rows(
        subtotals, [*stations, *years, ("all", None, None, 6, 2.0, -8.0, 9.0)]
    )


def test_climate_normal_is_weighted_by_reading_and_trend_by_month(readings):
    january_anomalies = temperatures.monthly_anomalies(readings).where(
        "station_id = 1 AND month = 1"
    )
    assert_same_rows(
        january_anomalies, [(1, 2020, 1, 1.0, 2.0, -1.0), (1, 2021, 1, 4.0, 2.0, 2.0)]
    )
    assert_same_rows(temperatures.station_trend(readings), [(1, 4, 30.0), (2, 1, None)])


def test_rolling_average_uses_trailing_twelve_month_window(readings):
    actual = (
        temperatures.rolling_average(readings)
        .where("station_id = 1")
        .drop("station_id")
    )
    assert_same_rows(
        actual,
        [
            (2020, 1, 1, 2, 1.0),
            (2020, 2, 2, 3, 7 / 3),
            (2021, 1, 2, 2, 4.5),
            (2021, 3, 2, 2, 6.5),
        ],
    )


def test_fills_gaps_with_climate_normal_plus_interpolated_anomaly(readings):
    actual = (
        temperatures.fill_gaps(readings)
        .where("year = 2021 OR month = 12")
        .drop("station_id")
    )
    assert_same_rows(
        actual,
        [(2020, 12, 0, None), (2021, 1, 1, 4.0), (2021, 2, 0, 6.0), (2021, 3, 1, 9.0)],
    )


def test_bibliography_and_join_key_audit(shelf):
    expected = [
        (1, "Ann", 3, 2, 1990, 2000),
        (2, "Bo", 1, 0, 1995, 1995),
        (3, "Cy", 0, 0, None, None),
    ]
    assert_same_rows(catalog.bibliography(*shelf), expected)
    expected_issues = [
        (None, "null_key", 1, 0, 0),
        (1, "repeated_author", 2, 3, 6),
        (3, "no_books", 1, 0, 0),
    ]
    assert_same_rows(
        catalog.audit_join_keys(*shelf),
        [*expected_issues, (9, "unknown_author", 0, 1, 0)],
    )


def test_rankings_count_only_known_authors(shelf):
    expected = [
        (1990, 1, 1, "Ann", 2, 2 / 3),
        (1990, 2, 2, "Bo", 1, 1 / 3),
        (2000, 1, 1, "Ann", 1, 1.0),
    ]
    assert_same_rows(catalog.top_authors_per_decade(*shelf), expected)
    assert_same_rows(
        catalog.top_title_words(*shelf),
        [(1, 1, "Ann", "sea", 3), (1, 2, "Ann", "salt", 1)],
    )


def test_high_smoothing_favours_label_with_more_occurrences(table):
    # With smoothing s, P(x | a) = (1 + s) / (1 + 3s) and P(x | b) = (6 + s) / (8 + 3s). They cross at s = 0.25.
    train_df = table(DOCUMENT_SCHEMA, [(1, "a", ["x"], 1), (2, "b", [*"xxxxxxyz"], 1)])
    actual = tuning.smoothing_sweep(
        train_df, table(DOCUMENT_SCHEMA, [(3, "a", ["x"], 1)]), [0.2, 0.3]
    )
    assert_same_rows(actual, [(0.2, 1, 1, 100.0), (0.3, 0, 1, 0.0)])


def test_cross_validation_excludes_held_out_fold_from_training(table):
    documents = table(
        DOCUMENT_SCHEMA, [(0, "a", ["x"], 1), (1, "a", ["x"], 1), (2, "b", ["y"], 1)]
    )
    assert_same_rows(
        tuning.cross_validation(documents, folds=2), [(0, 1, 2, 50.0), (1, 1, 1, 100.0)]
    )


def test_frequency_threshold_counts_documents_and_learning_curve_accumulates_batches(
    table,
):
    train_df = table(
        DOCUMENT_SCHEMA,
        [(1, "a", ["x"], 1), (2, "a", ["x"], 2), (3, "b", ["y", "y", "y"], 2)],
    )
    test_df = table(DOCUMENT_SCHEMA, [(4, "a", ["x"], 1), (5, "b", ["y"], 1)])
    assert_same_rows(
        tuning.min_document_frequency_sweep(train_df, test_df, [1, 2]),
        [(1, 2, 2, 2, 100.0), (2, 1, 1, 2, 50.0)],
    )
    assert_same_rows(
        tuning.learning_curve(train_df, test_df),
        [(1, 1, 1, 2, 50.0), (2, 3, 2, 2, 100.0)],
    )
