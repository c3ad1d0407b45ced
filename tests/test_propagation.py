"""Test vertex degrees and message propagation against hand-computed results for a small graph."""

import pytest
from pyspark.sql.functions import spark_partition_id

from batchmine.functions.draws import (
    DEFAULT_SEED,
    draw,
    is_sampled,
    vertex_sampling_key,
)
from batchmine.operators.graph import degrees, propagation, sampling
from batchmine.sources.edge_lists import read_signed_edges
from tests import brute_force
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, collect_rows, write_file

EDGE_SCHEMA = "src bigint, dst bigint"
STATE_SCHEMA = "id bigint, received boolean"
EDGE_LINES = (
    "% comment",
    "1 2 +1",
    "1\t3\t-1",
    "1,2,+1",
    "2 3 1",
    "2 7 +1",
    "3 4 +1 99",
    "4 5 +1",
    "5 5 +1",
    "5 6 -1",
    "6 1 +1",
)


@pytest.fixture
def edges(spark, tmp_path):
    return read_signed_edges(spark, write_file(tmp_path / "edges.txt", *EDGE_LINES))


def collect_receiver_ids(state):
    return {row.id for row in state.collect() if row.received}


def test_out_degrees_count_duplicates_and_self_loops_with_sinks_only_in_denominator(
    edges,
):
    assert edges.where("is_friend").count() == 7
    assert collect_rows(degrees.vertex_count(edges)) == [(7,)]
    assert_same_rows(
        degrees.out_degrees(edges), [(1, 3), (2, 2), (3, 1), (4, 1), (5, 2), (6, 1)]
    )
    assert_same_rows(
        degrees.out_degree_distribution(edges), [(1, 3 / 7), (2, 2 / 7), (3, 1 / 7)]
    )


@pytest.mark.parametrize(
    ("probability", "rounds", "expected"),
    [
        (1, 0, {1}),
        (1, 1, {1, 2, 3}),
        (1, 3, {1, 2, 3, 4, 5}),
        (0, 3, {1}),
        (1, 10**9, {1, 2, 3, 4, 5, 6}),
    ],
)
def test_propagation_advances_one_hop_per_round_until_no_messages_remain(
    table, edges, probability, rounds, expected
):
    initiators = table("id bigint", [(1,), (1,), (7,), (None,)])
    state = propagation.propagate(
        edges, initiators, probability=probability, max_rounds=rounds
    )
    assert_same_rows(state, [(source, source in expected) for source in range(1, 7)])


def test_single_round_forwards_and_receives_messages(table, edges):
    state = table(STATE_SCHEMA, [(1, True), (2, True), (3, False), (4, False)])
    messages = propagation.forward_messages(state, edges)
    assert_same_rows(messages, [(1, 2), (1, 2), (1, 3), (2, 3), (2, 7)])
    assert collect_rows(propagation.receive_messages(state, messages)) == [(3, True)]


def test_vertex_is_sampled_only_when_probability_exceeds_its_draw(table):
    key = vertex_sampling_key(DEFAULT_SEED)
    expected_draw = 0.8350012861192226
    outcomes = [
        is_sampled(key, probability)
        for probability in (0, expected_draw, expected_draw + 1e-15, 1 - 1e-15, 1)
    ]
    assert collect_rows(table("id bigint", [(1,)]).select(draw(key), *outcomes)) == [
        (expected_draw, False, False, True, True, True)
    ]


def test_propagation_respects_seed_and_ratio_regardless_of_partitioning(table):
    pairs = [edge[:2] for edge in generate_edge_case_tables()["signed_edges"]]
    sources = {src for src, _ in pairs}
    initiators = [
        source for source in sources if brute_force.draw(f"42:v:{source}") < 0.1
    ]
    adjacency = brute_force.build_adjacency(
        edge[:2] for edge in brute_force.sample_live_edges(pairs, 0.2, seed=42)
    )
    expected = sources & brute_force.bfs_distances(adjacency, initiators, 2).keys()

    assert set(initiators) < expected < sources
    for df in (
        table(EDGE_SCHEMA, pairs).coalesce(1),
        table(EDGE_SCHEMA, pairs[::-1]).repartition(7),
    ):
        assert (
            collect_receiver_ids(
                propagation.propagate(
                    df, ratio=0.1, probability=0.2, max_rounds=2, seed=42
                )
            )
            == expected
        )


def test_sampling_heavily_duplicated_edge_is_exact_and_split_across_partitions(table):
    pairs = [(1, 2)] * 20_001 + [(3, 4)] * 1024 + [(5, 6)] * 1025
    sampled = collect_rows(
        sampling.sample_edges(table(EDGE_SCHEMA, pairs)).withColumn(
            "task", spark_partition_id()
        )
    )
    assert_same_rows([row[:3] for row in sampled], brute_force.sample_live_edges(pairs))
    assert len({partition_id for src, _, _, partition_id in sampled if src == 1}) > 4


@pytest.mark.parametrize("probability", [0, 0.0005, 0.5, 1])
def test_pair_is_sampled_if_any_parallel_edge_is_sampled(table, probability):
    pairs = [
        (num_copies, dst)
        for num_copies in (1, 2, 1024, 1025, 2500)
        for dst in range(12)
        for _ in range(num_copies)
    ]
    expected = {edge[:2] for edge in brute_force.sample_live_edges(pairs, probability)}
    assert_same_rows(
        sampling.sample_pairs(table(EDGE_SCHEMA, pairs), probability, DEFAULT_SEED),
        expected,
    )


@pytest.mark.parametrize(
    "arguments", [{"ratio": -0.1}, {"probability": 1.5}, {"max_rounds": -1}]
)
def test_rejects_invalid_parameters(edges, arguments):
    with pytest.raises(ValueError):
        propagation.propagate(edges, **arguments)
