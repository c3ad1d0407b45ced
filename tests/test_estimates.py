"""Test that approximate queries stay within their error bounds on sample, edge-case and empty tables."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from batchmine.operators.graph.reach import select_best_initiators
from batchmine.operators.words import approx_frequent_words
from batchmine.queries import (
    network,
    propagation,
    temperatures,
    temperatures_sql,
    words,
    words_sql,
)
from tests import brute_force
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import collect_rows, fetch_sql_rows


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        generate_edge_case_tables() if request.param == "odd" else {},
    )


@pytest.fixture(scope="module")
def pairs(folder):
    return fetch_sql_rows(folder, "SELECT src, dst FROM signed_edges")


@pytest.fixture(scope="module")
def reach(pairs):
    return brute_force.reachable_by_source(pairs)


def is_within_tolerance(estimate, expected, tolerance):
    return abs(estimate - expected) <= max(2, tolerance * expected)


def assert_frequent_words(estimates, counts):
    total = sum(counts.values())
    assert {
        word for word, count in counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert counts[word] >= 0.0005 * total
        assert abs(estimate - counts[word]) <= 0.00025 * total


def test_frequent_words(spark, folder):
    actual = dict(collect_rows(words.approx_frequent_words(spark, folder)))
    assert_frequent_words(actual, dict(fetch_sql_rows(folder, words_sql.WORD_COUNTS)))


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    lines = spark.range(300_000, numPartitions=3).selectExpr(
        "concat('rare', id, ' w', floor(sqrt(id % 62500))) AS value"
    )
    counts = Counter(f"w{int((index % 62500) ** 0.5)}" for index in range(300_000))
    counts.update(f"rare{index}" for index in range(300_000))
    assert_frequent_words(
        dict(collect_rows(approx_frequent_words(lines, "value"))), counts
    )


def test_monthly_quantiles(spark, folder):
    sql = f"SELECT year, month, list(temperature) FROM ({temperatures_sql.GOOD_READINGS}) GROUP BY ALL"
    values_by_month = {
        (year, month): sorted(values)
        for year, month, values in fetch_sql_rows(folder, sql)
    }
    actual = collect_rows(temperatures.approx_monthly_quantiles(spark, folder))

    assert sorted(row[:2] for row in actual) == sorted(values_by_month)
    for year, month, reading_count, *quantiles in actual:
        values = values_by_month[year, month]
        assert reading_count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert quantile in values
            assert bisect_left(values, quantile) <= (probability + 0.01) * reading_count
            assert (
                bisect_right(values, quantile) >= (probability - 0.01) * reading_count
            )


def test_vertex_counts(spark, folder):
    sql = """SELECT year(created_at), month(created_at), count(*), list(src) || list(dst)
                   FROM signed_edges WHERE created_at IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    actual = sorted(collect_rows(network.approx_vertex_counts(spark, folder)))
    seen_ids = set()
    for (*exact_fields, active_count, cumulative_count), (*expected, ids) in zip(
        actual, fetch_sql_rows(folder, sql), strict=True
    ):
        seen_ids.update(ids)
        assert exact_fields == expected
        assert is_within_tolerance(
            active_count, len(set(ids)), 0.05
        ) and is_within_tolerance(cumulative_count, len(seen_ids), 0.05)


def test_three_hop_reach(spark, folder, reach):
    actual = collect_rows(propagation.approx_three_hop_reach(spark, folder))
    assert sorted(source for source, _ in actual) == sorted(reach)
    assert all(estimate >= 1 for _, estimate in actual)
    assert sum(
        is_within_tolerance(estimate, len(reach[source]), 0.25)
        for source, estimate in actual
    ) >= 0.99 * len(actual)


def test_hop_plot(spark, folder, pairs):
    reach_bitsets = {
        vertex: 1 << bit for bit, vertex in enumerate(brute_force.vertices(pairs))
    }
    actual = sorted(collect_rows(propagation.approx_hop_plot(spark, folder)))

    assert [hops for hops, _ in actual] == [1, 2, 3, 4, 5, 6]
    assert actual == sorted(actual, key=lambda row: row[1])
    for _, estimate in actual:
        next_bitsets = dict(reach_bitsets)
        for src, dst in pairs:
            next_bitsets[src] |= reach_bitsets[dst]
        reach_bitsets = next_bitsets
        assert is_within_tolerance(
            estimate,
            sum(bitset.bit_count() - 1 for bitset in reach_bitsets.values()),
            0.2,
        )


def test_best_initiators(spark, folder, reach):
    actual = sorted(collect_rows(propagation.best_initiators(spark, folder)))
    assert [rank for rank, _, _ in actual] == list(range(1, min(10, len(reach)) + 1))
    assert len({source for _, source, _ in actual}) == len(actual)
    covered = set()
    for _, source, reached in actual:
        covered |= reach[source]
        assert reached == len(covered)
    assert len(covered) >= 0.98 * brute_force.greedy_max_coverage(reach, 10)


def test_selects_best_initiators_among_near_ties_with_low_precision_sketches(table):
    out_degrees = {hub: 46 if hub % 100 == 57 else 40 for hub in range(400)}
    star_edges = [
        (hub, 1000 * (hub + 1) + leaf)
        for hub, degree in out_degrees.items()
        for leaf in range(degree)
    ]
    edges = table(
        "src bigint, dst bigint", star_edges + [(leaf, leaf) for _, leaf in star_edges]
    )
    actual = select_best_initiators(
        edges, wanted=4, probability=1, rounds=1, precision=4
    ).collect()
    assert (
        sorted(row.id for row in actual) == [57, 157, 257, 357]
        and max(row.reached for row in actual) == 4 * 47
    )


def test_selects_all_sources_when_fewer_than_requested(spark, tmp_path):
    edges = [
        (src, dst, None, None, 1) for src, dst in [(1, 2)] * 9 + [(2, 1)] * 9 + [(3, 4)]
    ]
    tables_dir = write_tables(tmp_path, {"signed_edges": edges})
    assert sorted(collect_rows(propagation.best_initiators(spark, tables_dir))) == [
        (1, 1, 2),
        (2, 3, 3),
        (3, 2, 3),
    ]
