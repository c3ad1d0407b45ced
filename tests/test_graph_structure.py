"""Test the iterative graph algorithms against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql.functions import col
from batchmine.operators.graph.adjacency import Adjacency
from batchmine.operators.graph.components import connected_components
from batchmine.operators.graph.cores import core_numbers
from batchmine.operators.graph.edges import with_self_loops
from batchmine.operators.graph.pagerank import pagerank
from batchmine.operators.graph.paths import hop_distances, search
from batchmine.operators.graph.strong_components import strongly_connected_components
from batchmine.operators.graph.triangles import (
    clustering_coefficients,
    signed_triangle_census,
)
from batchmine.plans.lineage import checkpoint, snapshot
from batchmine.queries import network
from tests import brute_force
from tests.odd_tables import LONG_MAX, LONG_MIN
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

EDGE_SCHEMA = "src bigint, dst bigint"
SIGNED_EDGE_SCHEMA = "src bigint, dst bigint, is_friend boolean"


def generate_random_edges(seed):
    """Generate a sparse graph with a hub, a clique, duplicate edges, self-loops, extreme IDs and chained cycles."""
    rng = random.Random(seed)
    ids = [LONG_MIN, LONG_MAX, *range(-10, 50)]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(85)] + [
        (7, dst) for dst in ids[::2]
    ]
    pairs += [*permutations(range(100, 105), 2), (104, 3), (200, 200), *pairs[:10]]
    for start in range(300, 318, 3):
        pairs += [
            (start, start + 1),
            (start + 1, start),
            (start + 1, start + 2),
            (start + 2, start + 3),
        ]
    return pairs


def generate_path_edges(num_vertices):
    return list(
        pairwise(
            random.Random(num_vertices).sample(range(10 * num_vertices), num_vertices)
        )
    )


@pytest.fixture
def sent(monkeypatch):
    """Record the edges and messages of each ``Adjacency.send`` call."""
    calls, original_send = [], Adjacency.send

    def send_spy(graph, state):
        calls.append((graph.edges, original_send(graph, state)))
        return calls[-1][1]

    monkeypatch.setattr(Adjacency, "send", send_spy)
    return calls


ALGORITHMS = [
    (connected_components, brute_force.weak_components),
    (strongly_connected_components, brute_force.strong_components),
    (core_numbers, brute_force.core_numbers),
]


@pytest.mark.parametrize(("algorithm", "expected"), ALGORITHMS)
def test_random_graph(table, algorithm, expected):
    pairs = generate_random_edges(1)
    assert_same_rows(algorithm(table(EDGE_SCHEMA, pairs)), expected(pairs))


@pytest.mark.parametrize(("algorithm", "expected"), ALGORITHMS)
def test_random_graph_with_salted_shuffles(table, as_if_huge, algorithm, expected):
    pairs = generate_random_edges(2)
    assert_same_rows(algorithm(table(EDGE_SCHEMA, pairs)), expected(pairs))


@pytest.mark.parametrize("algorithm", [strongly_connected_components, core_numbers])
def test_empty_graph_returns_no_rows(table, algorithm):
    assert collect_rows(algorithm(table(SIGNED_EDGE_SCHEMA, []))) == []


def test_long_chain_is_one_component(table):
    chain = generate_path_edges(3000)
    ids = brute_force.vertices(chain)
    assert_same_rows(
        connected_components(table(EDGE_SCHEMA, chain)),
        [(vertex, min(ids), 3000) for vertex in ids],
    )


def test_long_cycle_with_tail_is_one_strong_component_plus_singletons(table):
    chain = generate_path_edges(600)
    pairs = [*chain, (chain[580][1], chain[0][0])]
    assert_same_rows(
        strongly_connected_components(table(EDGE_SCHEMA, pairs)),
        brute_force.strong_components(pairs),
    )


def test_core_numbers_of_dense_graph_with_long_tail(table):
    rng = random.Random(3)
    pairs = [
        (a, b) for a, b in combinations(range(150), 2) if rng.random() < a * b / 90**2
    ]
    pairs += pairwise(range(149, 170))
    expected = brute_force.core_numbers(pairs)
    assert max(core for _, core in expected) > 64
    assert_same_rows(core_numbers(table(EDGE_SCHEMA, pairs)), expected)


@pytest.mark.parametrize("shape", ["tail", "ladder"])
def test_core_numbers_converge_in_few_iterations_on_long_chains(table, sent, shape):
    rails = [(vertex, vertex + 2) for vertex in range(7, 1005)]
    ladder = rails + [(vertex, vertex + 1) for vertex in range(7, 1007, 2)]
    pairs = [
        *combinations(range(8), 2),
        *(pairwise(range(7, 3008)) if shape == "tail" else ladder),
    ]
    assert_same_rows(
        core_numbers(table(EDGE_SCHEMA, pairs)), brute_force.core_numbers(pairs)
    )
    assert len(sent) < 50


def test_only_peeled_vertices_send_messages(table, sent):
    cycle = [(vertex, (vertex + 1) % 1000) for vertex in range(1000)]
    pairs = [*cycle, *pairwise(range(999, 1010))]
    assert_same_rows(
        core_numbers(table(EDGE_SCHEMA, pairs)), brute_force.core_numbers(pairs)
    )
    _, messages = sent[6]
    assert 0 < messages.count() < 10


def test_core_numbers_of_sample_network(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    pairs = fetch_sql_rows(folder, "SELECT src, dst FROM signed_edges")
    assert_same_rows(
        network.core_numbers(spark, folder), brute_force.core_numbers(pairs)
    )


def test_strong_components_of_sample_network(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    pairs = fetch_sql_rows(folder, "SELECT src, dst FROM signed_edges")
    assert_same_rows(
        network.strongly_connected_components(spark, folder),
        brute_force.strong_components(pairs),
    )


def test_pagerank_with_custom_parameters(table):
    pairs = generate_random_edges(3)
    assert_same_rows(
        pagerank(table(EDGE_SCHEMA, pairs), damping=0.6, iterations=3),
        brute_force.pagerank(pairs, 0.6, 3),
    )


def test_pagerank_recovers_from_executor_loss(spark, table, monkeypatch):
    def checkpoint_and_simulate_executor_loss(df, **metrics):
        checkpointed = checkpoint(df, **metrics)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed

    monkeypatch.setattr(
        "batchmine.operators.graph.pagerank.checkpoint",
        checkpoint_and_simulate_executor_loss,
    )
    pairs = generate_random_edges(4)
    assert_same_rows(
        pagerank(table(EDGE_SCHEMA, pairs), iterations=3),
        brute_force.pagerank(pairs, 0.85, 3),
    )


def test_hop_distances_are_unbounded_and_follow_only_usable_edges(table):
    edges = [(src, dst, True) for src, dst in pairwise(range(30))] + [
        (0, 20, False),
        (29, 40, False),
    ]
    edges += [(vertex, vertex // 2, True) for vertex in range(30)]
    sources = table("id bigint", [(0,), (0,), (None,), (999,)])
    actual = hop_distances(
        table(SIGNED_EDGE_SCHEMA, edges), sources, usable=col("is_friend")
    )
    assert_same_rows(actual, [*((vertex, vertex) for vertex in range(30)), (40, None)])


def test_later_hops_join_only_frontier_edges(table, sent):
    pairs = [*permutations(range(60), 2), *pairwise(range(59, 66))]
    actual = hop_distances(table(EDGE_SCHEMA, pairs), table("id bigint", [(0,)]))
    assert_same_rows(
        actual,
        brute_force.bfs_distances(brute_force.build_adjacency(pairs), [0]).items(),
    )
    assert all(
        edges.count() < 20 and messages.count() <= 2 for edges, messages in sent[-3:]
    )

    sent.clear()
    cycle = [*pairs, (65, 0)]
    assert_same_rows(
        strongly_connected_components(table(EDGE_SCHEMA, cycle)),
        [(vertex, 0, 66) for vertex in range(66)],
    )
    assert all(messages.count() <= 6 for _, messages in sent[-3:])


def test_search_finds_shortest_paths_over_long_chains_in_few_iterations(table):
    directed_chain = list(pairwise(range(3000)))
    bidirectional_chain = brute_force.symmetrize_edges(pairwise(range(2999, 5000)))
    shortcut_edges = [
        (10_000 + step, 10_000 + step + offset)
        for step in range(50)
        for offset in (1, 2)
    ]
    pairs = (
        directed_chain
        + bidirectional_chain
        + shortcut_edges
        + [(20, 10_000), (10_051, 4000), (4500, 20_000)]
    )
    pairs += [*pairwise([30_000, 30_001, 30_002, 30_000, 30_003])]
    progress_updates = []

    initial_state = table("id bigint, hop int, fresh boolean", [(0, 0, True)])
    actual = search(
        snapshot(with_self_loops(table(EDGE_SCHEMA, pairs))),
        initial_state,
        1,
        lambda *progress: progress_updates.append(progress),
    )

    assert_same_rows(
        actual.groupBy("id").min("hop"),
        brute_force.bfs_distances(brute_force.build_adjacency(pairs), [0]).items(),
    )
    assert len(progress_updates) < 50


def test_triangles_around_hub(table):
    hub_edges = [(0, neighbor, True) for neighbor in range(1, 2001)]
    edges = table(
        SIGNED_EDGE_SCHEMA,
        hub_edges
        + [
            (neighbor, neighbor + 1, neighbor % 4 != 1)
            for neighbor in range(1, 2001, 2)
        ],
    )
    assert collect_rows(clustering_coefficients(edges).where("id = 0")) == [
        (0, 2000, 1000, pytest.approx(1 / 1999))
    ]
    census = [
        (0, 500, 0.5, True),
        (1, 500, 0.5, False),
        (2, 0, 0.0, True),
        (3, 0, 0.0, False),
    ]
    assert_same_rows(signed_triangle_census(edges), census)


def test_communities_converge_with_high_modularity_and_few_internal_negative_edges(
    spark, data_dir
):
    folder = str(data_dir / "sf0.01")
    signed_edges = fetch_sql_rows(
        folder, "SELECT DISTINCT src, dst, sign_text = '+1' FROM signed_edges"
    )
    rows = network.friend_communities(spark, folder).collect()
    community = {row.id: row.community for row in rows}
    positive_edges = [
        (src, dst) for src, dst, is_friend in signed_edges if is_friend and src != dst
    ]
    negative_edges = [
        (src, dst)
        for src, dst, is_friend in signed_edges
        if not is_friend and src != dst
    ]

    assert sorted(row.id for row in rows) == sorted(
        {vertex for edge in signed_edges for vertex in edge[:2]}
    )
    assert brute_force.modularity(positive_edges, community) > 0.3
    assert sum(
        community[src] == community[dst] for src, dst in negative_edges
    ) < 0.1 * len(negative_edges)

    weights = {**dict.fromkeys(positive_edges, 1), **dict.fromkeys(negative_edges, -1)}
    strengths = Counter(
        vertex for pair, weight in weights.items() if weight > 0 for vertex in pair
    )
    volumes = Counter(community[vertex] for vertex in strengths.elements())
    community_weights = defaultdict(Counter)
    for (src, dst), weight in weights.items():
        community_weights[src][community[dst]] += weight
        community_weights[dst][community[src]] += weight
    total_strength = strengths.total()

    def compute_modularity_gain(vertex, candidate):
        volume_without_vertex = volumes[candidate] - strengths[vertex] * (
            candidate == community[vertex]
        )
        return (
            community_weights[vertex][candidate]
            - strengths[vertex] * volume_without_vertex / total_strength
        )

    unconverged = [
        v
        for v, current in community.items()
        if any(
            compute_modularity_gain(v, c) > compute_modularity_gain(v, current) + 1e-6
            for c in [*community_weights[v], None]
        )
    ]
    assert len(unconverged) < 0.01 * len(community)
