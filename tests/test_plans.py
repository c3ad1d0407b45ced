"""Test scalability safeguards: join strategies, salting, scan counts and reliable checkpointing."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, spark_partition_id

from batchmine.operators.graph.adjacency import adjacency
from batchmine.operators.joins import broadcast_join, repartition_join
from batchmine.plans.lineage import checkpoint, measure, snapshot
from batchmine.plans.lookups import SkewedLookupTable, lookup
from batchmine.plans.ranking import rank_with_running_share
from batchmine.plans.sessions import bind_to_session, create_isolated_session
from batchmine.plans.settings import BROADCAST_BYTES
from batchmine.plans.skew import HotKeys
from batchmine.plans.small import collect_bounded
from batchmine.plans.workspace import (
    remove_scratch,
    new_scratch_path,
    ensure_checkpoint_dir,
)
from batchmine.queries import (
    catalog,
    classifier,
    network,
    propagation,
    temperatures,
    words,
)
from tests.support import (
    assert_same_rows,
    get_final_plan_operators,
    collect_rows,
    temporary_settings,
)

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
FACT_ROWS = (
    [(1, "copy")] * 60
    + [(2, f"f{index}") for index in range(5)]
    + [(None, "null")] * 30
    + [(9, "orphan")]
)
DIMENSION_ROWS = [(1, "a"), (1, "b"), (1, "b"), (None, "null"), (3, "unused")] + [
    (2, f"d{index}") for index in range(40)
]

# Expected number of table scans for each query that runs as a single plan.
EXPECTED_SCAN_COUNTS = {
    words.word_count: 1,
    words.top_words_per_file: 1,
    words.word_frequency_distribution: 1,
    words.approx_frequent_words: 1,
    words.stop_word_candidates: 3,
    temperatures.quality_floor_sweep: 1,
    temperatures.station_temperature_rollup: 1,
    temperatures.monthly_anomalies: 1,
    temperatures.rolling_annual_average: 1,
    temperatures.station_temperature_trend: 1,
    catalog.author_bibliography: 2,
    # One scan each for books, author IDs and the names of the top authors.
    catalog.top_authors_per_decade: 3,
    catalog.author_title_words: 2,
    network.out_degree_distribution: 1,
    network.graph_summary: 1,
    network.signed_degree_distributions: 1,
    network.degree_tail_fit: 1,
    network.friend_foe_ranking: 1,
    network.edge_reciprocity: 1,
    propagation.sample_edges: 1,
    classifier.label_totals: 1,
}


@pytest.fixture
def sides(table):
    return table("key int, fact string", FACT_ROWS), table(
        "key bigint, detail string", DIMENSION_ROWS
    )


def make_fake_session(master, checkpoint_dir=None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: "".join(recorded_dirs),
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf={"spark.checkpoint.dir": checkpoint_dir},
        chosen=recorded_dirs,
    )


@pytest.mark.parametrize("query", EXPECTED_SCAN_COUNTS)
def test_plans_have_expected_scans_and_no_python_udfs_or_cross_joins(
    spark, data_dir, query
):
    plan = get_final_plan_operators(query(spark, str(data_dir / "sf0.001")))
    assert plan.count("FileScan") == EXPECTED_SCAN_COUNTS[query]
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan_operators(
            temperatures.monthly_anomalies(spark, str(data_dir / "sf0.001"))
        )
    assert "GreaterThanOrEqual(quality,0.25)" in plan and "received_at" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert "row_number(), 10, Partial" in get_final_plan_operators(
        words.top_words_per_file(spark, str(data_dir / "sf0.001"))
    )


def test_joins_use_expected_strategy(sides):
    assert (
        "BroadcastHashJoin"
        in (plan := get_final_plan_operators(broadcast_join(*sides, "key")))
        and "hashpartitioning" not in plan
    )
    assert (
        "SortMergeJoin"
        in (plan := get_final_plan_operators(repartition_join(*sides, "key")))
        and "Broadcast" not in plan
    )


@pytest.mark.parametrize("join", [broadcast_join, repartition_join])
def test_salted_join_emits_each_match_once_with_skew_on_both_sides(
    sides, as_if_huge, join
):
    joined = join(*sides, "key")
    expected = [
        (key, fact, detail)
        for key, fact in FACT_ROWS
        for dim_key, detail in DIMENSION_ROWS
        if key and key == dim_key
    ]
    assert_same_rows(joined, expected)
    plan = get_final_plan_operators(joined)
    assert (
        "_fact_salt" in plan and "_dimension_salt" in plan and "Broadcast" not in plan
    )


def test_rejects_incompatible_join_key_types(table, sides):
    with pytest.raises(TypeError):
        repartition_join(sides[0], table("key string", []), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(sides, as_if_huge, how):
    facts, dimension = sides
    assert_same_rows(
        lookup(facts, measure(dimension), ["key"], how),
        collect_rows(facts.join(dimension, "key", how)),
    )


def test_repartition_join_balances_skewed_duplicate_rows(spark):
    facts = spark.range(240_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    with temporary_settings(spark, NO_COALESCING_CONF):
        joined = repartition_join(facts, spark.range(-1, 240_000).toDF("key"), "key")
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 240_000 and max(partition_sizes) < 2 * 240_000 / 8


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert (
        HotKeys.find(
            spark.range(2_000_000).selectExpr("id % 100 AS key"), ["key"]
        ).salt_columns
        == []
    )


def test_skewed_lookup_broadcasts_only_frequent_keys(spark, table):
    dimension = table(
        "key bigint, frequency bigint",
        [(0, 1000), *((key, 1) for key in range(1, 100))],
    )
    facts = table("key bigint", [(0,)] * 50 + [(5,), (500,), (None,)])
    with temporary_settings(spark, {BROADCAST_BYTES: "100"}):
        joined = SkewedLookupTable(measure(dimension), "frequency").lookup(
            facts, ["key"]
        )
    assert Counter(collect_rows(joined)) == {
        (0, 1000): 50,
        (5, 1): 1,
        (500, None): 1,
        (None, None): 1,
    }
    assert "BroadcastHashJoin" in get_final_plan_operators(
        joined
    ) and "SortMergeJoin" in get_final_plan_operators(joined)


def test_graph_iteration_shuffles_only_messages(spark):
    with adjacency(
        spark.range(50_000).selectExpr("id % 5000 AS src", "id % 4999 AS dst")
    ) as graph:
        state = checkpoint(graph.edges.groupBy(col("dst").alias("id")).count()).rows
        message_totals = graph.send(state).groupBy("dst").agg(F.sum("count"))
        plan = get_final_plan_operators(message_totals)
    assert plan.count("ENSURE_REQUIREMENTS") == 1 and "InMemoryTableScan" in plan


def test_hub_edges_are_split_across_partitions_and_cached(spark):
    with adjacency(
        spark.range(240_000).selectExpr("if(id % 3 = 0, -1, id) AS src", "id AS dst")
    ) as graph:
        partition_sizes = graph.edges.groupBy(spark_partition_id()).count()
        assert max(row["count"] for row in partition_sizes.collect()) < 240_000 / 3
        assert "InMemoryTableScan" in get_final_plan_operators(
            graph.send(spark.range(3))
        )


def test_ranks_and_running_shares_continue_across_range_partitions(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 900, 1, id) AS amount")
    with temporary_settings(spark, NO_COALESCING_CONF):
        ranked = (
            rank_with_running_share(df, [desc("amount"), "id"], "amount")
            .orderBy("rank")
            .collect()
        )
    total = sum(row.amount for row in ranked)
    running_total = 0
    assert [(row.rank, row.id) for row in ranked] == list(
        enumerate([*range(999, 899, -1), *range(900)], start=1)
    )
    for row in ranked:
        running_total += row.amount
        assert row.running_share == running_total / total


def test_snapshot_and_checkpoint_write_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized = snapshot(
        spark.range(10).selectExpr("repeat('x', 1000) AS text"),
        longest=F.max(length("text")),
    )
    assert (materialized.count, materialized.metrics) == (
        10,
        {"longest": 1000},
    ) and 10_000 < materialized.size < 11_000
    assert all(checkpoint_dir in file for file in materialized.rows.inputFiles())

    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed = checkpoint(spark.range(10))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed.rows.count() == 10
    )


def test_remove_scratch_preserves_directories_of_other_processes(spark):
    other_process_dir = Path(
        ensure_checkpoint_dir(spark), "batchmine-of-another-process"
    )
    other_process_dir.mkdir()
    scratch_path = new_scratch_path(spark, "test")
    snapshot(spark.range(1), scratch_path)
    remove_scratch(spark)
    assert other_process_dir.exists() and not Path(scratch_path).exists()


def test_cluster_requires_explicit_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_fake_session("yarn"))
    session = make_fake_session("yarn", "hdfs:///shared/")
    assert ensure_checkpoint_dir(session) == "hdfs:///shared" and session.chosen == [
        "hdfs:///shared/"
    ]
    assert Path(ensure_checkpoint_dir(make_fake_session("local[2]"))).is_dir()


def test_concurrent_graph_jobs_preserve_session_config(spark):
    original_conf = spark.conf.getAll
    barrier = Barrier(2, timeout=120)

    def run_graph_job(num_vertices):
        with adjacency(
            spark.range(num_vertices).selectExpr("id AS src", "id AS dst")
        ) as graph:
            barrier.wait()
            vertices = graph.release(graph.vertices())
            result = spark.conf.getAll, vertices.sparkSession, vertices.count()
            barrier.wait()
        return result

    with ThreadPoolExecutor(2) as pool:
        assert list(pool.map(run_graph_job, [10, 20])) == [
            (original_conf, spark, 10),
            (original_conf, spark, 20),
        ]


def test_isolated_session_inherits_config_and_binding_preserves_cache(spark):
    with temporary_settings(spark, {BROADCAST_BYTES: "7"}):
        session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert (
        session.conf.get(BROADCAST_BYTES),
        session.conf.get("spark.sql.shuffle.partitions"),
    ) == ("7", "3")
    cached = spark.range(5).cache()
    assert (
        bind_to_session(session, cached).count() == 5 and cached.storageLevel.useMemory
    )
    cached.unpersist()


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "labels", limit=5)) == 5
    with pytest.raises(ValueError, match="more than 5 labels"):
        collect_bounded(spark.range(6), "labels", limit=5)
