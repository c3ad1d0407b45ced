"""Extract binary word and word-prefix features from texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchmine.llm.batches import (
    to_binary_array,
    flatten_bytes,
    distinct_pairs,
    split_words,
)

# Prefix features let a classifier generalize to unseen inflections and compounds.
PREFIX_LENGTHS = range(3, 9)

_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)
_OUTER_PUNCTUATION = "¡¿«»‹›“”„‘’‚…–—·\u00a0"


def extract_all_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (text index, feature id) pairs and the vocabulary that maps ids to features."""
    text_indices, word_ids, features = _extract_word_features(texts)
    encoded = features.dictionary_encode()
    return (
        *_text_feature_pairs(text_indices, word_ids, encoded.indices),
        encoded.dictionary,
    )


def extract_listed_features(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature id) pairs, where feature ids are indices into ``vocabulary``."""
    text_indices, word_ids, features = _extract_word_features(texts)
    return _text_feature_pairs(
        text_indices, word_ids, pc.index_in(features, vocabulary)
    )


def _extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's text index and word id, plus the features of all word ids, grouped by feature type.

    Whole-word features end with a space. A prefix feature is null unless the word is longer than the prefix.
    """
    data, offsets = flatten_bytes(texts)
    text_indices, word_ids, vocabulary = split_words(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    words = pc.utf8_lower(pc.utf8_trim(vocabulary, _OUTER_PUNCTUATION))
    lengths = pc.utf8_length(words)
    null_string = pa.scalar(None, pa.string())
    prefixes = [
        pc.if_else(
            pc.greater(lengths, n), pc.utf8_slice_codeunits(words, 0, n), null_string
        )
        for n in PREFIX_LENGTHS
    ]
    return (
        text_indices,
        word_ids,
        pa.concat_arrays([pc.binary_join_element_wise(words, "", " "), *prefixes]),
    )


def _text_feature_pairs(
    text_indices: np.ndarray, word_ids: np.ndarray, feature_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    num_types = 1 + len(PREFIX_LENGTHS)
    feature_table = (
        feature_ids.fill_null(-1)
        .to_numpy()
        .reshape(num_types, len(feature_ids) // num_types)
    )
    has_features = (feature_table >= 0).any(axis=0)[word_ids]
    text_indices, word_ids = distinct_pairs(
        text_indices[has_features], word_ids[has_features]
    )
    features = feature_table.take(word_ids, axis=1)
    is_feature = features >= 0
    return distinct_pairs(
        np.broadcast_to(text_indices, features.shape)[is_feature], features[is_feature]
    )
