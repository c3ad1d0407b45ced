from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchmine.llm import queries
from batchmine.llm.repetition import RepetitionRules, evaluate_repetition
from batchmine.llm.suffix_array import longest_repeats, repeated_spans
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, read_rows, split_words
from tests.support import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def repeated_ngram_positions(words, ngram_size):
    ngrams = [
        tuple(words[pos : pos + ngram_size])
        for pos in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(repeated_ngram_positions(words, 3))
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=24), max_size=4), st.integers(1, 5)
)
def test_suffix_array_repeats_match_brute_force(texts, min_words):
    doc_indices = np.array(
        [index for index, text in enumerate(texts) for _ in text], np.int64
    )
    repeat_lengths = longest_repeats(
        doc_indices, np.array([word for text in texts for word in text], np.int32)
    )

    def longest_repeat_at(text, pos):
        match_lengths = (
            n
            for n in range(len(text) - pos + 1)
            for other_pos in range(len(text))
            if other_pos != pos
            if text[other_pos : other_pos + n] == text[pos : pos + n]
        )
        return max(match_lengths, default=0)

    assert repeat_lengths.tolist() == [
        longest_repeat_at(text, pos) for text in texts for pos in range(len(text))
    ]
    doc_offsets = np.cumsum([0, *map(len, texts)])
    covered_positions = [
        offset + pos
        for offset, text in zip(doc_offsets, texts)
        for pos in sorted(repeated_ngram_positions(text, min_words))
    ]
    spans = list(zip(*repeated_spans(repeat_lengths, min_words)))
    assert [
        pos for start, end in spans for pos in range(start, end)
    ] == covered_positions
    assert all(doc_indices[start] == doc_indices[end - 1] for start, end in spans)


def test_metrics_match_reference_for_edge_case_documents(odd_documents):
    expected = [
        compute_base_metrics(doc_id, text) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(evaluate_repetition(odd_documents).select(BASE_COLUMNS), expected)


def test_each_threshold_rejects_independently(documents):
    def make_text_with_repeat(repeat_words, filler_words):
        return f"{generate_text(1, repeat_words)} {generate_text(2, filler_words)} {generate_text(1, repeat_words)}"

    sizes = [(15, 70), (16, 68), (200, 2000), (201, 2000)]
    rows = [
        (doc_id, make_text_with_repeat(*size))
        for doc_id, size in enumerate(sizes, start=1)
    ]
    results_by_id = {
        row.doc_id: row for row in evaluate_repetition(documents(rows)).collect()
    }
    assert [
        (row.base_failed, row.kept) for _, row in sorted(results_by_id.items())
    ] == [(False, True), (False, False)] * 2
    assert (results_by_id[1].covered_fraction, results_by_id[1].repeated_spans) == (
        0.3,
        [(0, 15), (85, 15)],
    )
    assert results_by_id[4].longest_repeat == 201


def test_rejects_long_run_of_one_word(documents):
    (row,) = evaluate_repetition(documents([(1, "spam " * 200_000)])).collect()
    assert (row.longest_repeat, row.covered_words, row.kept) == (
        199_999,
        200_000,
        False,
    )


def test_handles_empty_input_and_rejects_invalid_rules(documents):
    assert evaluate_repetition(documents([])).collect() == []
    with pytest.raises(ValueError):
        evaluate_repetition(documents([]), RepetitionRules(min_repeat_words=0))


def test_query_evaluates_all_documents_and_keeps_most(spark, corpus_dir):
    result = queries.repetition_verdicts(spark, corpus_dir).collect()
    expected = [
        compute_base_metrics(row["doc_id"], row["text"])
        for row in read_rows(corpus_dir, "documents")
    ]
    assert_same_rows(
        [tuple(row[name] for name in BASE_COLUMNS) for row in result], expected
    )
    assert not any(row.kept for row in result if row.base_failed)
    assert sum(row.kept for row in result) > 0.95 * sum(
        not row.base_failed for row in result
    )
