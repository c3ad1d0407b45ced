"""Test text readers and writers: round trips, rejected rows and strict mode."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from batchmine.operators.classifier.naive_bayes import Model
from batchmine.plans.small import local_table
from batchmine.sources.edge_lists import read_edges, read_signed_edges
from batchmine.sources.labeled_text import read_labeled_documents
from batchmine.sources.lines import read_lines, write_lines
from batchmine.sources.model_files import (
    load_model,
    read_predictions,
    save_model,
    write_predictions,
)
from batchmine.sources.temperature_files import read_temperatures
from batchmine.sources.tsv import read_tsv, read_tuples, write_tsv, write_tuples
from tests.odd_tables import BOM, LONG_MAX, LONG_MIN
from tests.support import assert_same_rows, read_output_lines, collect_rows, write_file

MIXED_SCHEMA = "text string, number bigint, real double"
TEXT_STRATEGY = st.text(
    st.characters(codec="utf-8") | st.sampled_from(f'\t\n\r"\\# {BOM}')
)
MIXED_ROW_STRATEGY = st.tuples(
    st.none() | TEXT_STRATEGY,
    st.none() | st.integers(LONG_MIN, LONG_MAX),
    st.none() | st.floats(),
)

# Each case is (reader, valid line, expected row, synthetic malformed lines).
READER_CASES = [
    (read_edges, "+7,008", (7, 8), ["", "7", "7  8", "a b", f"{LONG_MAX + 1} 1"]),
    (read_signed_edges, "7\t8 +1,x", (7, 8, True), ["7 8", "7 8,,", " % indented"]),
    (
        read_temperatures,
        "2001\t03\t-4.5\t1\tx",
        (2001, 3, -4.5, 1.0),
        ["2001\t3\tn/a\t1", "2001 3 4 1", "99999999999\t3\t4\t1"],
    ),
    (
        read_labeled_documents,
        "a\t,b,,c,,\tx",
        ("a", ["", "b", "", "c"]),
        ["", "no tab", "a\t", "a\t\tb"],
    ),
]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(MIXED_ROW_STRATEGY, min_size=20, max_size=60))
def test_tsv_rows_round_trip_or_are_quarantined(spark, tmp_path_factory, rows):
    base_dir = tmp_path_factory.mktemp("tsv")
    write_tsv(
        local_table(spark, rows, MIXED_SCHEMA),
        f"{base_dir}/out",
        rejects=f"{base_dir}/rejects",
    )

    def is_tsv_safe(row):
        return not set(row[0] or "") & set("\t\r\n")

    assert_same_rows(
        read_tsv(spark, f"{base_dir}/out", MIXED_SCHEMA),
        [(row[0] or "", *row[1:]) for row in rows if is_tsv_safe(row)],
    )
    assert_same_rows(
        spark.read.parquet(f"{base_dir}/rejects"),
        [row for row in rows if not is_tsv_safe(row)],
    )


def test_tsv_output_is_not_quoted_or_escaped(table, tmp_path):
    write_tsv(
        table(MIXED_SCHEMA, [(' "Q" \\ é ', 1, 0.5), (None, None, None)]),
        str(tmp_path / "out"),
    )
    assert read_output_lines(tmp_path / "out") == ["\t\t", ' "Q" \\ é \t1\t0.5']


def test_write_tsv_raises_on_existing_directory_or_embedded_delimiter(table, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError):
        write_tsv(
            table(MIXED_SCHEMA, []),
            str(tmp_path / "taken"),
            rejects=str(tmp_path / "rejects"),
        )
    assert not (tmp_path / "rejects").exists()
    with pytest.raises(PySparkException, match="tab or a line break"):
        write_tsv(table(MIXED_SCHEMA, [("a\tb", 1, 1.0)]), str(tmp_path / "out"))


@pytest.mark.parametrize(
    "line",
    [
        "a\t1",
        "a\t1\t1\t1",
        "a\t 1\t1",
        "a\t1.5\t1",
        "a\t1\t1d",
        f"a\t{LONG_MAX + 1}\t1",
    ],
)
def test_malformed_tsv_line_raises_even_when_all_columns_are_pruned(
    spark, tmp_path, line
):
    with pytest.raises(PySparkException, match="Malformed line"):
        read_tsv(
            spark, write_file(tmp_path / "in.tsv", "a\t1\t1", line), MIXED_SCHEMA
        ).count()


def test_round_trip_preserves_leading_bom_in_data(spark, table, tmp_path):
    lines = [(f"{BOM}first",), (f"{BOM}second",), ("",)]
    write_lines(table("value string", lines).coalesce(1), str(tmp_path / "out"))
    assert_same_rows(read_lines(spark, str(tmp_path / "out")), lines)


def test_tuples_round_trip(spark, table, tmp_path):
    schema = "id bigint, share double, flag boolean"
    rows = [(1, 0.25, True), (None, 1e-9, None)]
    write_tuples(table(schema, rows), str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        "(1,0.25,true)",
        "(null,1.0E-9,null)",
    ]
    assert_same_rows(read_tuples(spark, str(tmp_path / "out"), schema), rows)


@pytest.mark.parametrize(("reader", "good", "row", "damaged"), READER_CASES)
def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path, reader, good, row, damaged
):
    path = write_file(tmp_path / "in.txt", good, *damaged, good)
    assert collect_rows(reader(spark, path, rejects=str(tmp_path / "rejects"))) == [
        row,
        row,
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select("value"),
        [(line,) for line in damaged],
    )
    with pytest.raises(PySparkException, match="Malformed"):
        reader(spark, path).count()


def test_save_model_overwrites_both_tables_and_load_detects_mismatch(
    spark, table, tmp_path
):
    def make_model(count):
        term_counts = table(
            "label string, term string, count bigint", [("", "", count), ("", '"x', 1)]
        )
        return Model(
            term_counts, table("label string, total bigint", [("", count + 1)])
        )

    save_model(make_model(1), str(tmp_path))
    save_model(make_model(2), str(tmp_path))
    assert_same_rows(
        load_model(spark, str(tmp_path)).as_table(), [("", "", 2, 3), ("", '"x', 1, 3)]
    )

    write_tsv(make_model(5).term_counts, str(tmp_path / "conditionals"), "overwrite")
    with pytest.raises(ValueError, match="do not match"):
        load_model(spark, str(tmp_path))


def test_predictions_round_trip_and_require_score(spark, table, tmp_path):
    rows = [("a", "", -math.inf), ("", "b", -1 / 3)]
    write_predictions(
        table("label string, predicted string, score double", rows),
        str(tmp_path / "out"),
    )
    assert sorted(
        collect_rows(read_predictions(spark, str(tmp_path / "out")))
    ) == sorted(rows)
    with pytest.raises(PySparkException, match="Malformed line"):
        read_predictions(spark, write_file(tmp_path / "cut.tsv", "a\tb\t")).count()
