"""Find repeated word sequences in a batch of texts using a single suffix array."""

from __future__ import annotations

import numpy as np


def longest_repeats(text_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in the same text.

    This is the depth of the innermost longest common prefix (LCP) interval containing the word's
    suffix, i.e. the larger of its LCP lengths with its two neighbours in the suffix array.
    """
    if not len(word_ids):
        return np.zeros(0, np.int64)
    # Give each text its own alphabet and end sentinel so common prefixes cannot cross text boundaries.
    positions = np.arange(len(word_ids)) + text_indices
    symbols = -1 - np.arange(positions[-1] + 2)
    symbols[positions] = text_indices.astype(np.int64) << 32 | word_ids
    suffix_array, ranks = _build_suffix_array(symbols)
    lcp = np.concatenate([[0], _build_lcp_array(suffix_array, ranks), [0]])
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    return repeat_lengths[positions]


def repeated_spans(
    repeat_lengths: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of spans covered by maximal repeats of at least ``min_words`` words.

    A repeat is maximal unless it is a suffix of the repeat starting one word earlier. Overlapping
    repeats are merged; adjacent repeats and repeats from different texts remain separate.
    """
    starts = np.flatnonzero(
        (repeat_lengths >= min_words) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    if not len(starts):
        return starts, starts
    ends = starts + repeat_lengths[starts]
    is_disjoint = starts[1:] >= ends[:-1]
    return starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the ranks of all suffixes by their first 1, 2, 4, ... symbols.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    ranks = []
    keys = symbols
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied][sort_order]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32 | rank[suffixes + (1 << len(ranks))]
        )
        ranks.append(rank.copy())
    return suffix_array, ranks


def _build_lcp_array(suffix_array: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Compute the LCP length of each adjacent pair in the suffix array using binary lifting."""
    pair_indices = np.flatnonzero(np.diff(ranks[0][suffix_array]) == 0)
    left = suffix_array[pair_indices]
    right = suffix_array[pair_indices + 1]
    for level in reversed(range(len(ranks) - 1)):
        matches = np.flatnonzero(ranks[level][left] == ranks[level][right])
        left[matches] += 1 << level
        right[matches] += 1 << level
    lengths = np.zeros(len(suffix_array) - 1, np.int64)
    lengths[pair_indices] = left - suffix_array[pair_indices]
    return lengths
