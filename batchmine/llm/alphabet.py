"""Maps an open vocabulary to the finite set of emission symbols of a hidden Markov model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchmine.llm.batches import lengths_to_offsets, flatten_bytes, split_words

# Words are never empty, so the empty string can serve as the end-of-text token.
END = ""
SYMBOL_TYPE = np.dtype("<u2")

_END_SYMBOL = 0
_ENDING_BYTES = 3
_ENDING_CLASSES = 1021
MAX_OWN_SYMBOLS = np.iinfo(SYMBOL_TYPE).max - _ENDING_CLASSES


@dataclass(frozen=True)
class EncodedTexts:
    """Concatenated symbol sequences and their ``lengths``, plus dictionary-encoded words and their known counts."""

    symbols: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


@dataclass(frozen=True)
class Alphabet:
    """A vocabulary of common words and their counts, in descending order of frequency.

    The top ``own_symbols`` words and the end-of-text token each have a dedicated symbol. All other
    words, including out-of-vocabulary words, are hashed to shared symbols by suffix.
    """

    words: pa.Array
    counts: np.ndarray
    own_symbols: int

    def __len__(self) -> int:
        return 1 + _ENDING_CLASSES + self.own_symbols

    def unseen_counts(self) -> np.ndarray:
        """Return each symbol's pseudocount for unseen words."""
        symbols = np.arange(len(self))
        return ((symbols > _END_SYMBOL) & (symbols <= _ENDING_CLASSES)).astype(float)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. Out-of-vocabulary words have a count of 0."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        data, offsets = flatten_bytes(words)
        data = np.append(data, np.uint8(0))
        lengths = np.diff(offsets)
        suffixes = np.zeros(len(words), np.int64)
        for i in range(1, _ENDING_BYTES + 1):
            suffixes = suffixes << 8 | data[np.where(lengths >= i, offsets[1:] - i, -1)]
        suffix_symbols = np.where(
            lengths > 0, 1 + suffixes % _ENDING_CLASSES, _END_SYMBOL
        )
        symbols = np.where(
            ranks < self.own_symbols, 1 + _ENDING_CLASSES + ranks, suffix_symbols
        )
        return symbols.astype(SYMBOL_TYPE), np.append(self.counts, 0)[ranks]

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode texts as symbols: lowercase ASCII letters, split on ASCII whitespace and append the end symbol."""
        text_indices, codes, vocabulary = split_lowercase_words(texts)
        symbols, counts = self.look_up(vocabulary)
        n_words = np.bincount(text_indices, minlength=len(texts))
        terminated_symbols = np.insert(
            symbols[codes], lengths_to_offsets(n_words)[1:], _END_SYMBOL
        )
        return EncodedTexts(
            terminated_symbols, n_words + 1, text_indices, codes, vocabulary, counts
        )


def split_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lowercase ASCII letters, then tokenize with ``split_words``."""
    return split_words(pc.ascii_lower(texts))
