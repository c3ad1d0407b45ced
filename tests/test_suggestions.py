"""Test friend suggestions against a brute-force reference and check intermediate row counts."""

import random
from collections import Counter, defaultdict

from batchmine.operators.graph import suggestions
from batchmine.plans.settings import ROWS_PER_TASK
from tests.support import assert_same_rows, temporary_settings

SIGNED_EDGE_SCHEMA = "src bigint, dst bigint, is_friend boolean"


def expected_suggestions(edges):
    adjacency = defaultdict(set)
    negative_edges = {(src, dst) for src, dst, is_friend in edges if not is_friend}
    for src, dst, _ in edges:
        adjacency[src] |= {dst} - {src}
    friends_by_src = {
        src: {dst for dst in targets if (src, dst) not in negative_edges}
        for src, targets in adjacency.items()
    }
    for src, friends in friends_by_src.items():
        path_counts = Counter(
            dst
            for via in friends
            for dst in friends_by_src.get(via, set()) - adjacency[src] - {src}
        )
        top_candidates = sorted(path_counts, key=lambda dst: (-path_counts[dst], dst))[
            :10
        ]
        yield from (
            (src, rank, dst, path_counts[dst])
            for rank, dst in enumerate(top_candidates, start=1)
        )


def test_join_emits_one_row_per_friend_instead_of_per_path(table, results_of):
    edges = [(src, via, True) for src in range(20) for via in range(100, 110)]
    edges += [
        (via, dst, True)
        for via in range(100, 110)
        for dst in range(10 * via, 10 * via + 50)
    ]
    join_results = results_of(suggestions, "broadcast_join")
    assert_same_rows(
        suggestions.suggest_friends(table(SIGNED_EDGE_SCHEMA, edges)),
        expected_suggestions(edges),
    )
    assert 0 < sum(df.count() for df in join_results) < len(edges)


def test_suggestions_match_brute_force_with_hubs_and_chunked_aggregation(
    spark, table, as_if_huge
):
    rng = random.Random(1)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.random() < 0.8) for _ in range(300)
    ]
    edges += [(hub, dst, True) for hub in (7, 8) for dst in range(-hub, 600, hub - 6)]
    edges += [(src, hub, True) for hub in (7, 8) for src in range(0, 70, hub - 5)]
    with temporary_settings(spark, {ROWS_PER_TASK: "200"}):
        assert_same_rows(
            suggestions.suggest_friends(table(SIGNED_EDGE_SCHEMA, edges)),
            expected_suggestions(edges),
        )
