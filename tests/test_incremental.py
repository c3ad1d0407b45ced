"""Test incremental tables with duplicate batches, out-of-order batches and interrupted runs."""

from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from batchmine.incremental import message_state
from batchmine.incremental.current_marks import CURRENT_MARKS, upsert_marks
from batchmine.incremental.model_merge import merge_documents, stored_model
from batchmine.incremental.monthly_means import (
    CURRENT_READINGS,
    MONTHLY_MEANS,
    upsert_readings,
)
from batchmine.sources import store as store_module
from batchmine.sources.filesystem import HadoopFileSystem
from batchmine.sources.store import Store, Table
from tests.odd_tables import SAMPLED_IDS
from tests.support import assert_same_rows, collect_rows

COUNTS_TABLE = Table(
    "tally",
    "key int, count bigint",
    lambda df: df.groupBy("key").agg(F.sum("count").alias("count")),
    ["key"],
)
DOCUMENT_SCHEMA = "label string, terms array<string>"
SIGNED_EDGE_SCHEMA = (
    "src bigint, dst bigint, is_friend boolean, created_at timestamp_ntz"
)
EARLY = datetime(2023, 1, 1)
LATE = datetime(2023, 6, 1)


def make_reading(reading_id, received_at, temperature, month, quality=1.0):
    return reading_id, received_at, 1, quality, temperature, 2020, month


def test_compaction_preserves_rows_and_reduces_folder_count(store, table, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_COMPACTION", 2)
    for batch_id in range(9):
        df = table(COUNTS_TABLE.schema, [(0, 1), (1 + batch_id % 2, 10)]).coalesce(1)
        assert store.apply(batch_id, lambda txn, df=df: txn.add(COUNTS_TABLE, df))
    assert_same_rows(store.read(COUNTS_TABLE), [(0, 9), (1, 50), (2, 40)])
    assert (
        len({file.rsplit("/", 1)[0] for file in store.read(COUNTS_TABLE).inputFiles()})
        == 2
    )


def test_skips_only_previously_applied_batches(store):
    batch_ids = [5, 6, 7, "6", 9, 4, 6, "6", 8, "5", 9, 4]
    assert [
        batch_id for batch_id in batch_ids if store.apply(batch_id, lambda txn: None)
    ] == [5, 6, 7, "6", 9, 4, 8, "5"]
    assert store.version == 8


@pytest.mark.parametrize(
    ("keys", "found"),
    [([7, 20, 99], [7, 20]), (range(10, 41, 2), range(10, 41)), ([], [])],
)
def test_history_is_pruned_to_batch_key_ranges(store, table, keys, found):
    def add_keys(txn, new_keys):
        return txn.add(
            COUNTS_TABLE, table(COUNTS_TABLE.schema, [(key, 1) for key in new_keys])
        )

    def check_history(txn):
        assert_same_rows(
            store.history(COUNTS_TABLE, add_keys(txn, keys)),
            [(key, 1) for key in found],
        )

    store.apply("earlier", lambda txn: add_keys(txn, range(50)))
    assert store.apply("later", check_history)


def test_late_row_after_many_batches_reads_one_file_with_few_existence_checks(
    spark, store, table, monkeypatch
):
    monkeypatch.setattr(store_module, "ROWS_PER_SORTED_FILE", 20)
    for batch_id in range(50):
        df = spark.range(20 * batch_id, 20 * batch_id + 20, 1, 1).selectExpr(
            "id AS key", "1 AS count"
        )
        store.apply(batch_id, lambda txn, df=df: txn.add(COUNTS_TABLE, df))
    checked_paths = []
    original_exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )

    def check_history(txn):
        history_df = txn.store.history(
            COUNTS_TABLE,
            txn.add(
                COUNTS_TABLE, table(COUNTS_TABLE.schema, [(45, 1), (999, 1), (1000, 1)])
            ),
        )
        assert_same_rows(history_df, [(45, 1), (999, 1)])
        assert (
            len(
                set(history_df.inputFiles())
                & set(txn.store.read(COUNTS_TABLE).inputFiles())
            )
            == 2
        )

    assert Store(spark, store.path).apply(50, check_history) and len(checked_paths) < 16


def test_compacted_table_is_plain_parquet_and_reports_unreferenced_folders(
    spark, store, table
):
    for batch_id in range(2):
        store.apply(
            batch_id,
            lambda txn: txn.add(COUNTS_TABLE, table(COUNTS_TABLE.schema, [(1, 1)])),
        )
    assert store.unlisted_folders(COUNTS_TABLE) == []
    store.compact(COUNTS_TABLE)
    assert collect_rows(spark.read.parquet(*store.read(COUNTS_TABLE).inputFiles())) == [
        (1, 2)
    ]
    assert len(store.unlisted_folders(COUNTS_TABLE)) == 2 and not store.apply(
        1, lambda txn: None
    )


def test_concurrent_writer_cannot_overwrite_commit(store, table):
    def commit_competing_batch(txn):
        store.apply(
            "other",
            lambda other_txn: other_txn.add(
                COUNTS_TABLE, table(COUNTS_TABLE.schema, [(1, 1)])
            ),
        )

    with pytest.raises(FileExistsError):
        store.apply("mine", commit_competing_batch)
    assert collect_rows(store.read(COUNTS_TABLE)) == [(1, 1)]


def test_corrections_move_readings_and_remove_empty_months(store, table):
    initial_readings = [
        make_reading(1, EARLY, 1e300, 1),
        make_reading(2, EARLY, 0.1, 1),
        make_reading(3, EARLY, 5.0, 2),
        make_reading(4, LATE, 7.0, 4),
    ]
    corrections = [
        make_reading(1, LATE, 0.0, 3),
        make_reading(3, LATE, 5.0, 2, quality=0.1),
        make_reading(4, EARLY, 99.0, 5),
    ]
    assert upsert_readings(store, 1, table(CURRENT_READINGS.schema, initial_readings))
    assert upsert_readings(store, 2, table(CURRENT_READINGS.schema, corrections))
    assert not upsert_readings(store, 2, table(CURRENT_READINGS.schema, corrections))
    assert upsert_readings(
        store, "first, sent again", table(CURRENT_READINGS.schema, initial_readings)
    )

    assert sorted(collect_rows(store.read(MONTHLY_MEANS))) == [
        (2020, 1, 1, 0.1),
        (2020, 3, 1, 0.0),
        (2020, 4, 1, 7.0),
    ]
    assert store.read(CURRENT_READINGS).count() == 4
    with pytest.raises(ValueError, match="was built with"):
        upsert_readings(
            store, 3, table(CURRENT_READINGS.schema, []), minimum_quality=0.5
        )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_keeps_latest_edge_sign_regardless_of_batch_order(store, table, order):
    batches = [
        [
            (1, 2, True, LATE),
            (1, 3, True, EARLY),
            (1, 4, True, EARLY),
            (1, 5, True, None),
        ],
        [
            (1, 2, False, EARLY),
            (1, 3, False, EARLY),
            (1, 4, False, None),
            (1, 5, False, None),
        ],
    ]
    for batch_id in order:
        upsert_marks(store, batch_id, table(SIGNED_EDGE_SCHEMA, batches[batch_id]))
    expected = [
        (1, 2, True, LATE),
        (1, 3, False, EARLY),
        (1, 4, True, EARLY),
        (1, 5, False, None),
    ]
    assert_same_rows(store.read(CURRENT_MARKS), expected)


def test_interrupted_batch_leaves_model_tables_consistent(store, table, stop_at_commit):
    second_batch = table(DOCUMENT_SCHEMA, [("a", ["x", "y"]), ("b", ["x"])])
    merge_documents(store, 1, table(DOCUMENT_SCHEMA, [("a", ["x"])]))
    with stop_at_commit(1):
        merge_documents(store, 2, second_batch)
    assert collect_rows(stored_model(store).as_table()) == [("a", "x", 1, 1)]

    assert merge_documents(store, 2, second_batch) and not merge_documents(
        store, 2, second_batch
    )
    assert_same_rows(
        stored_model(store).as_table(),
        [("a", "x", 2, 3), ("a", "y", 1, 3), ("b", "x", 1, 1)],
    )


def test_apply_round_is_idempotent(store, table):
    message_state.store_initial_state(
        store, table("id bigint, received boolean", [(1, True), (2, False), (3, False)])
    )
    messages = table("src bigint, dst bigint", [(1, 1), (1, 2), (1, 2), (1, 9)])
    assert message_state.apply_round(
        store, 1, messages
    ) and not message_state.apply_round(store, 1, messages)
    assert_same_rows(
        message_state.get_current_state(store),
        [(1, True, 0), (2, True, 1), (3, False, None)],
    )


def test_propagation_resumes_from_last_commit(store, table, stop_at_commit):
    path = [SAMPLED_IDS[0], *range(1, 22)]
    edges = table(
        "src bigint, dst bigint", [*pairwise(path), (50, 1), (18, 2), (20, 3)]
    )
    with stop_at_commit(3):
        message_state.propagate_until_converged(
            store, edges, probability=1, rounds_per_commit=3
        )
    assert message_state.get_current_state(store).where("received").count() == 4

    with pytest.raises(ValueError, match="was built with"):
        message_state.propagate_until_converged(store, edges, probability=0.5)
    resumed = message_state.propagate_until_converged(
        store, edges.limit(0), probability=1
    )
    assert_same_rows(
        resumed,
        [
            *((vertex, True, hop) for hop, vertex in enumerate(path[:-1])),
            (50, False, None),
        ],
    )


def test_propagation_resumes_after_chain_shortcutting(store, table, stop_at_commit):
    path = [SAMPLED_IDS[0], *range(1, 100)]
    edges = table("src bigint, dst bigint", [*pairwise(path), (300, 96)])
    with stop_at_commit(11, after=True):
        message_state.propagate_until_converged(
            store, edges, probability=1, rounds_per_commit=1
        )
    assert message_state.get_current_state(store).where("received").count() == 97

    resumed = message_state.propagate_until_converged(store, edges, probability=1)
    assert_same_rows(
        resumed,
        [
            *((vertex, True, hop) for hop, vertex in enumerate(path[:-1])),
            (300, False, None),
        ],
    )
