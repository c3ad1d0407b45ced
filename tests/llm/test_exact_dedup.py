import random
from collections import defaultdict

import pytest

from batchmine.llm import queries, queries_sql
from batchmine.llm.exact_dedup import (
    POLYNOMIALS,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.samples import EDGE_CASE_DOCUMENTS
from tests.support import assert_matches_sql, assert_same_rows


def expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: max((x for x in ids if x is not None), default=None)
        for text, ids in groups.items()
    }
    return [
        (doc_id, keep_ids[text], len(ids), doc_id == keep_ids[text])
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_fingerprints_match_polynomial_hash_for_any_chunk_size(documents, chunk_bytes):
    texts = ["", "\x00", "\x00\x00", "né😀" * 100]
    rows = [*enumerate(texts), (3, texts[3])]

    def hash_text(text):
        return [
            sum(byte * base**i for i, byte in enumerate(text.encode())) % prime
            for base, prime in POLYNOMIALS
        ]

    expected = [
        (doc_id, 1 + (doc_id == 3), len(text.encode()), hash_text(text))
        for doc_id, text in enumerate(texts)
    ]
    fingerprints = compute_fingerprints(documents(rows), chunk_bytes)
    assert_same_rows(
        fingerprints.select("doc_id", "rows", "length", "fingerprint"), expected
    )


def test_resolves_fingerprint_collisions_by_comparing_chunks(documents, as_if_huge):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=6)) if doc_id % 3 else "a hot text")
        for doc_id in range(240)
    ]
    docs = documents(rows)
    marked = find_exact_duplicates(docs, chunk_bytes=2, polynomials=[(1, 2)]).mark(docs)
    assert_same_rows(
        marked.select("doc_id", "keep_id", "group_size", "kept"),
        expected_dedup_rows(rows),
    )


def test_handles_edge_case_rows(odd_documents):
    groups = find_exact_duplicates(odd_documents)
    marked = groups.mark(odd_documents)
    assert marked.columns == [*odd_documents.columns, "keep_id", "group_size", "kept"]
    assert_same_rows(
        marked.select("doc_id", "keep_id", "group_size", "kept"),
        expected_dedup_rows(EDGE_CASE_DOCUMENTS),
    )
    assert_same_rows(
        groups.keep_one(odd_documents),
        {row[:-3] for row in marked.where("kept").collect()},
    )


def test_output_column_replaces_input_column_with_same_name(table):
    docs = table(
        "doc_id bigint, Kept string, text string",
        [(1, "?", "a"), (2, "?", "a"), (3, "?", "A")],
    )
    assert_same_rows(
        find_exact_duplicates(docs).mark(docs).select("doc_id", "kept"),
        [(1, False), (2, True), (3, True)],
    )


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).mark(documents([])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_copies(spark, corpus_dir), corpus_dir, queries_sql.EXACT_COPIES
    )
