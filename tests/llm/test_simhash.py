import random

import pytest
import xxhash

from batchmine.llm import queries
from batchmine.llm.simhash import link_similar_fingerprints, find_near_duplicates
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, read_rows, split_words
from tests.support import assert_same_rows, get_final_plan_operators

ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def simhash(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def components(nodes, is_linked):
    groups = []
    for node in nodes:
        linked_groups = [
            group
            for group in groups
            if any(is_linked(node, member) for member in group)
        ]
        groups = [group for group in groups if group not in linked_groups] + [
            frozenset({node}).union(*linked_groups)
        ]
    return set(groups)


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def expected_report(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    report = []
    for group in components(
        {fingerprint for _, fingerprint in fingerprints}, within_hamming_distance(2)
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in fingerprints
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        report += [
            (doc_id, f"{fingerprint:016x}", min_doc_id, len(members))
            for doc_id, fingerprint in members
        ]
    return report


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_respect_hamming_distance_and_preserve_connected_components(
    table, distance
):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    while len(fingerprints) < 120:
        flipped = rng.choice(sorted(fingerprints)) ^ sum(
            1 << bit for bit in rng.sample([*range(8), 63], rng.randint(1, 5))
        )
        fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    links = set(
        map(
            tuple,
            link_similar_fingerprints(
                table("fingerprint bigint", zip(fingerprints)), distance
            ).collect(),
        )
    )
    assert all(within_hamming_distance(distance)(*link) for link in links)
    assert components(
        fingerprints, lambda a, b: (a, b) in links or (b, a) in links
    ) == components(fingerprints, within_hamming_distance(distance))


def test_deduplicates_edge_case_documents_and_skewed_group(documents, as_if_huge):
    skewed_group = [(100 + n, generate_text(1, 3000) + f" {n % 7}") for n in range(40)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (12, generate_text(10, 30_000) + " end"),
        *skewed_group,
    ]
    docs = documents(rows)
    duplicates = find_near_duplicates(docs)
    expected = expected_report(rows)
    assert_same_rows(duplicates.report(), expected)
    assert (12, 11) in {(doc_id, min_doc_id) for doc_id, _, min_doc_id, _ in expected}
    deduplicated_df = duplicates.groups().keep_one(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        zip([1, 4, 5, 6, 7, 7, None, -(2**63), 11, 100]),
    )


def test_deduplication_uses_single_join_when_ids_are_unique(documents, as_if_huge):
    docs = documents([(n, generate_text(n % 4, 30)) for n in range(7)])
    deduplicated_df = find_near_duplicates(docs).groups().keep_one(docs)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2, 3]
    plan = get_final_plan_operators(deduplicated_df)
    assert plan.count("Join") == 1 and "Aggregate" not in plan


def test_handles_empty_input(documents):
    assert find_near_duplicates(documents([])).report().collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    assert_same_rows(
        queries.simhash_components(spark, corpus_dir), expected_report(rows)
    )
