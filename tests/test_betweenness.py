"""Test that betweenness is exact when all pairs or sources are sampled, and within tolerance otherwise."""

import random

import pytest

from batchmine.operators.graph import routes
from batchmine.operators.graph.betweenness import Tolerance, approx_betweenness
from batchmine.operators.graph.routes import shortest_path_shares
from batchmine.plans.lineage import snapshot
from batchmine.queries import network
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

EDGE_SCHEMA = "src bigint, dst bigint"


def test_splits_betweenness_evenly_across_tied_shortest_paths(table):
    diamond_with_tail = [(1, 2), (1, 2), (1, 3), (2, 4), (3, 4), (4, 4), (4, 5), (6, 6)]
    expected = [(1, 0.0), (2, 1 / 30), (3, 1 / 30), (4, 3 / 30), (5, 0.0), (6, 0.0)]
    assert_same_rows(
        approx_betweenness(table(EDGE_SCHEMA, diamond_with_tail)), expected
    )


def test_tight_tolerance_samples_more_batches_until_exact(table, as_if_huge):
    randrange = random.Random(3).randrange
    pairs = [
        (randrange(90), randrange(90)) for _ in range(200)
    ] + brute_force.symmetrize_edges((0, n) for n in range(90))
    actual = approx_betweenness(
        table(EDGE_SCHEMA, pairs), Tolerance(absolute=0.1, of_sum=1e-9), batch=70
    )
    assert dict(collect_rows(actual)) == pytest.approx(brute_force.betweenness(pairs))


def test_bidirectional_search_over_all_pairs_is_exact(table, as_if_huge):
    randrange = random.Random(4).randrange
    pairs = [(randrange(40), randrange(40)) for _ in range(170)]
    assert dict(
        collect_rows(approx_betweenness(table(EDGE_SCHEMA, pairs)))
    ) == pytest.approx(brute_force.betweenness(pairs))


def test_bidirectional_search_meets_at_hub_without_expanding_it(table, monkeypatch):
    step_row_counts = []

    def snapshot_spy(df, **metrics):
        materialized = snapshot(df, **metrics)
        step_row_counts.append(materialized.count if "previous" in df.columns else 0)
        return materialized

    monkeypatch.setattr(routes, "snapshot", snapshot_spy)
    star = table(
        EDGE_SCHEMA,
        [*brute_force.symmetrize_edges((0, n) for n in range(1, 2000)), (2, 5000)],
    )
    actual = shortest_path_shares(star, [(1, 5000), (3, 3), (4, 0), (5000, 1), (-1, 2)])
    assert_same_rows(actual, [(0, 0, 1.0), (0, 2, 1.0)])
    assert 0 < sum(step_row_counts) < 10


def test_disconnected_graph_is_estimated_by_source_sampling(table):
    disjoint_path_edges = [
        (3 * n + step, 3 * n + step + 1) for n in range(400) for step in range(2)
    ]
    actual = dict(
        collect_rows(approx_betweenness(table(EDGE_SCHEMA, disjoint_path_edges)))
    )
    assert sum(actual.values()) == pytest.approx(400 / (1200 * 1199), rel=0.1)
    assert all(vertex % 3 == 1 for vertex, estimate in actual.items() if estimate)


def test_path_graph_is_fully_traversed(table):
    actual = approx_betweenness(table(EDGE_SCHEMA, [(n, n + 1) for n in range(29)]))
    assert_same_rows(actual, [(n, n * (29 - n) / (30 * 29)) for n in range(30)])


@pytest.mark.parametrize("pairs", [[], [(1, 1)]])
def test_graphs_without_paths(table, pairs):
    assert collect_rows(approx_betweenness(table(EDGE_SCHEMA, pairs))) == [
        (src, 0.0) for src, _ in pairs
    ]


def test_betweenness_query_is_within_tolerance(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    expected = brute_force.betweenness(
        fetch_sql_rows(folder, "SELECT src, dst FROM signed_edges")
    )
    actual = collect_rows(network.approx_betweenness(spark, folder))
    assert sorted(vertex for vertex, _ in actual) == sorted(expected)
    assert all(
        abs(estimate - expected[vertex]) <= 0.01 + 0.2 * expected[vertex]
        for vertex, estimate in actual
    )
    assert all(estimate == 0 for vertex, estimate in actual if expected[vertex] == 0)
    assert sum(estimate for _, estimate in actual) == pytest.approx(
        sum(expected.values()), rel=0.1
    )
