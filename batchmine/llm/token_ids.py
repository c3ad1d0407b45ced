"""Encode texts as token ids within a task, caching results so each distinct word is tokenized only once."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from batchmine.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1 << 19
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` JSON definition, plus each token's byte length if words can be tokenized independently."""

    definition: str
    token_bytes: np.ndarray | None

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a tokenizer file on the submitting machine. Its contents are shipped to executors with the job."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(Tokenizer.from_str(definition).to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and model["type"] == "BPE"
        )
        alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        has_bpe_options = any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        if (
            not is_byte_level
            or alters_text
            or has_bpe_options
            or not all(t["special"] for t in config["added_tokens"])
        ):
            return cls(definition, None)
        token_bytes = np.zeros(max(model["vocab"].values()) + 1, np.int32)
        token_bytes[list(model["vocab"].values())] = [
            len(token) for token in model["vocab"]
        ]
        return cls(definition, token_bytes)


class Encoder:
    """Caching encoder whose output matches tokenizing whole texts. Special token strings are treated as plain text.

    A byte-level tokenizer always starts a new token at a space followed by a visible character.
    Texts are split into words at these points, and ids are cached for up to half a million distinct words.
    """

    def __init__(self, tokenizer_file: TokenizerFile):
        self._tokenizer = Tokenizer.from_str(tokenizer_file.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = tokenizer_file.token_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._tokenize(texts.to_pylist())
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.append(_word_start_mask(data), False)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize_words(self._words[num_cached:])]
        )
        ids, id_offsets = flatten_bytes(self._ids.take(encoded.indices[num_cached:]))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], pa.binary())

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words in chunks, one call per chunk, and map the ids back to words by byte offset."""
        data, word_offsets = flatten_bytes(words)
        continues_chunk = _word_start_mask(data)[word_offsets[:-1]] & (
            np.diff(word_offsets) > 1
        )
        continues_chunk[::_WORDS_PER_CALL] = False
        raw = data.tobytes()
        chunk_offsets = word_offsets[np.append(~continues_chunk, True)].tolist()
        ids, _ = self._tokenize(
            [raw[start:end].decode() for start, end in pairwise(chunk_offsets)]
        )
        return to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces followed by a visible ASCII character or by U+00C0 to U+07FF, a range with no whitespace."""
    next_byte = data[1:]
    is_visible = ((next_byte > 0x20) & (next_byte < 0x7F)) | (
        (next_byte >= 0xC3) & (next_byte <= 0xDF)
    )
    return np.append((data[:-1] == 0x20) & is_visible, False)[: len(data)]
