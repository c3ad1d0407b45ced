"""Test that streaming jobs process each row exactly once across restarts."""

import pytest

from batchmine.jobs.streams import STREAMS, run_stream
from batchmine.operators.classifier.naive_bayes import train_naive_bayes
from batchmine.queries import (
    catalog_sql,
    classifier_sql,
    network_sql,
    temperatures_sql,
    words_sql,
)
from batchmine.sources.model_files import save_model
from batchmine.sources.tables import as_documents, load_table
from batchmine.streaming.book_authors import UNMATCHED_BOOKS
from batchmine.streaming.degrees import OUT_DEGREES, read_degree_distribution
from batchmine.streaming.edge_activity import UNDATED_EDGES
from tests.support import assert_matches_sql

EXPECTED_STREAMING_SQL = {
    "word-counts": words_sql.WORD_COUNTS_WITH_FIRST_BATCH,
    "monthly-means": temperatures_sql.AVERAGES_WITH_LATE_READINGS,
    "out-degrees": network_sql.OUT_DEGREE_HISTOGRAM,
    "daily-activity": network_sql.DAILY_ACTIVITY,
    "book-authors": catalog_sql.BOOKS_WITH_AUTHORS_AND_BATCH,
    "classification": classifier_sql.NON_TRAINING_PREDICTIONS,
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, data_dir, tmp_path, store, stop_at_commit, name
):
    input_dir = str(data_dir / "sf0.001")
    landing_dir = str(tmp_path / "inbox")
    source_df, side_input_path = (
        load_table(spark, input_dir, STREAMS[name][0]),
        f"{input_dir}/authors.parquet",
    )
    if name == "classification":
        source_df, side_input_path = source_df.where("doc_set != 'train'"), str(
            tmp_path / "model"
        )
        train_df = as_documents(load_table(spark, input_dir, "labeled_docs")).where(
            "doc_set = 'train'"
        )
        save_model(train_naive_bayes(train_df), side_input_path)

    def append_and_run(condition):
        source_df.where(condition).write.mode("append").parquet(landing_dir)
        return run_stream(spark, name, landing_dir, store.path, side_input_path)

    with stop_at_commit(1, after=True):
        append_and_run("batch_no > 2")
    with stop_at_commit(1):
        append_and_run("batch_no = 2")
    assert store.version == 1
    result = append_and_run("batch_no < 2")

    assert store.version == 3
    assert_matches_sql(
        read_degree_distribution(store) if name == "out-degrees" else result,
        input_dir,
        EXPECTED_STREAMING_SQL[name],
    )
    if name == "out-degrees":
        assert_matches_sql(
            store.read(OUT_DEGREES).where("degree > 0"),
            input_dir,
            network_sql.OUT_DEGREES,
        )
    if name == "book-authors":
        assert_matches_sql(
            store.read(UNMATCHED_BOOKS),
            input_dir,
            "FROM books ANTI JOIN authors USING (author_id)",
        )
    if name == "daily-activity":
        undated_sql = (
            "SELECT * EXCLUDE created_at FROM signed_edges WHERE created_at IS NULL"
        )
        assert_matches_sql(store.read(UNDATED_EDGES), input_dir, undated_sql)
