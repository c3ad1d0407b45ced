import random
from collections import Counter, defaultdict

import pytest

from batchmine.llm import queries
from batchmine.llm.mixing import cyclic_weights, listed_weights, plan_mix
from tests.llm.samples import EDGE_CASE_DOCUMENTS, read_rows, split_words
from tests.support import assert_same_rows


def compute_source_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def assert_mix_matches_targets(report, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_source_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in report], expected)
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in report
    )
    for source, target in targets.items():
        max_size = max(
            len(split_words(row[1])) * rows.count(row)
            for row in rows
            if row[2] == source
        )
        assert (
            abs(sum(row.taken for row in report if row.source == source) - target)
            <= max_size / 2 + 0.5
        )


def test_thresholds_match_full_sort_and_samples_are_nested_across_budgets(
    documents, as_if_huge
):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 9), rng.choice(["hot"] * 6 + ["rare", None]))
        for doc_id in range(6000)
    ]
    docs = documents(rows)
    mix = plan_mix(
        docs, listed_weights({"hot": 2, None: 1}, others=1), budgets=[0.1, 0.7, 2.0]
    )
    sampling_keys = {row.doc_id: row.draw for row in mix.sizes.collect()}
    prev_copies = Counter()
    for budget in mix.budgets:
        report, by_source = mix.report(budget).collect(), defaultdict(list)
        for row in sorted(report, key=lambda row: sampling_keys[row.doc_id]):
            by_source[row.source].append(row)
        total_words = sum(row.size for row in report)
        assert sum(
            source_rows[0].target for source_rows in by_source.values()
        ) == pytest.approx(budget * total_words)
        for source_rows in by_source.values():
            epochs, remaining = divmod(
                int(source_rows[0].target + 0.5), source_rows[0].source_size
            )
            for row in source_rows:
                assert row.copies == epochs + (2 * remaining > row.size)
                remaining -= row.size
        copies = Counter({row.doc_id: row.copies for row in report})
        assert (
            prev_copies
            <= copies
            == Counter(row.doc_id for row in mix.apply(docs, budget).collect())
        )
        prev_copies = copies


def test_mix_of_edge_case_documents_is_independent_of_partitioning(odd_documents):
    mix = plan_mix(odd_documents, cyclic_weights(5, 2, 1))
    report = mix.report().collect()
    assert_mix_matches_targets(report, EDGE_CASE_DOCUMENTS)
    assert_same_rows(
        plan_mix(odd_documents.repartition(3), cyclic_weights(5, 2, 1)).report(),
        map(tuple, report),
    )
    mixed_df = mix.apply(odd_documents)
    assert mixed_df.columns == odd_documents.columns and mixed_df.count() == sum(
        row.copies for row in report
    )


def test_handles_empty_input_and_rejects_invalid_budget_or_weight(documents):
    mix = plan_mix(documents([]), cyclic_weights(1))
    assert mix.report().collect() == mix.apply(documents([])).collect() == []
    with pytest.raises(ValueError, match="planned"):
        mix.report(0.5)
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents([(1, "a")]), listed_weights({"web": -1}))


def test_query_meets_all_source_targets(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(corpus_dir, "documents")
    ]
    assert_mix_matches_targets(queries.mixed_sources(spark, corpus_dir).collect(), rows)
