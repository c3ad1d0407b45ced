"""Quality filters that reject documents that are too short or too repetitive."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from batchmine.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    distinct_pairs,
    group_into_lists,
    map_slices,
    split_words,
)
from batchmine.llm.corpus import text_or_empty
from batchmine.llm.suffix_array import longest_repeats, repeated_spans

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "covered_words bigint, longest_repeat bigint, repeated_spans array<struct<start: bigint, length: bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy. All lengths are in words."""

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute metrics and apply ``rules`` per document, without a shuffle. Words are split on ASCII whitespace.

    Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``SYMBOLS``) and
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    - ``n_repeat_words``: words covered by an n-gram of length ``window_words`` that occurs at least twice.
    - ``repeated_spans``: the union of the maximal repeats of at least ``min_repeat_words``, as zero-based
      word positions, with ``covered_words`` and ``covered_fraction``; and ``longest_repeat``. Every
      occurrence counts, including the first, and occurrences may overlap.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_window_percent`` of them in repeated n-grams.
    - ``kept``: not ``base_failed``, and within ``max_covered_fraction`` and ``max_repeat_words``.

    Null or empty text gets zero for every metric and fails. A metric exactly at its threshold passes.
    Each input row produces one output row, regardless of its id; other columns are ignored.
    """
    if min(rules.window_words, rules.min_repeat_words) < 1:
        raise ValueError("A repeat has at least one word")
    metrics = map_slices(
        docs.select("doc_id", text_or_empty()),
        lambda batch: _compute_metrics(batch["text"], rules),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    coverage = col("covered_words") / greatest(n_words, lit(1))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * n_words
    )
    within_limits = (coverage <= rules.max_covered_fraction) & (
        col("longest_repeat") <= rules.max_repeat_words
    )
    return metrics.withColumns(
        {
            "covered_fraction": coverage,
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> dict[str, object]:
    doc_indices, word_ids, vocabulary = split_words(texts)
    repeat_lengths = longest_repeats(doc_indices, word_ids)

    def sum_by_doc(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices, repeat_lengths)
    window_starts, window_ends = repeated_spans(repeat_lengths, rules.window_words)
    starts, ends = repeated_spans(repeat_lengths, rules.min_repeat_words)
    n_words = sum_by_doc(doc_indices)
    relative_starts = starts - lengths_to_offsets(n_words)[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [relative_starts, ends - starts], ["start", "length"]
    )
    return {
        "n_words": n_words,
        "word_chars": sum_by_doc(
            doc_indices, pc.utf8_length(vocabulary).to_numpy()[word_ids]
        ),
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": sum_by_doc(
            doc_indices[window_starts], window_ends - window_starts
        ),
        "covered_words": sum_by_doc(doc_indices[starts], ends - starts),
        "longest_repeat": longest_repeat,
        "repeated_spans": group_into_lists(spans, doc_indices[starts], len(texts)),
    }


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    doc_lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(doc_lines.flatten()), "")
    doc_indices = pc.list_parent_indices(doc_lines).filter(has_word).to_numpy()
    line_ids = (
        doc_lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    )
    distinct_line_docs, _ = distinct_pairs(doc_indices, line_ids)
    return np.bincount(doc_indices, minlength=len(texts)) - np.bincount(
        distinct_line_docs, minlength=len(texts)
    )
