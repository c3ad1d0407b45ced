import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from batchmine.llm import queries
from batchmine.llm.packing import assemble_sequences, pack_documents
from batchmine.llm.token_ids import Encoder, TokenizerFile
from tests.llm.samples import EDGE_CASE_DOCUMENTS, read_rows
from tests.support import assert_same_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "a",
    "The",
    "'s",
    "'",
    "é",
    "7",
    "!",
    "😀",
    "<|endoftext|>",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_reference_encoder(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    encoder = Encoder(TokenizerFile.read(tokenizer_path(name)))
    reference_encode = load_reference_encoder(name)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
                "".join
            ),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


def test_packing_round_trips_edge_case_documents(odd_documents):
    chunks = pack_documents(
        odd_documents.repartition(20),
        tokenizer_path(),
        sequence_tokens=100,
        end_id=50256,
    )
    sequences = sorted(assemble_sequences(chunks, 100, pad_id=7).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}
    unpacked = []
    for row in sequences:
        for offset, length, doc_id, start in row.boundaries:
            unpacked += [] if start else [(doc_id, [])]
            assert (doc_id, start) == (unpacked[-1][0], len(unpacked[-1][1]))
            unpacked[-1][1].extend(unpack_token_ids(row.ids)[offset : offset + length])
    reference_encode = load_reference_encoder()
    assert_same_rows(
        unpacked,
        [
            (doc_id, [*reference_encode(text), 50256])
            for doc_id, text, _ in EDGE_CASE_DOCUMENTS
        ],
    )


@pytest.mark.parametrize(
    ("empty_texts", "expected"), [(4, [0] * 4), (5, [0] * 5 + [7] * 11)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    documents, empty_texts, expected
):
    chunks = pack_documents(
        documents([(1, None)] * empty_texts), tokenizer_path(), sequence_tokens=16
    )
    assert (
        unpack_token_ids(assemble_sequences(chunks, 16, pad_id=7).first().ids)
        == expected
    )


def test_handles_empty_input(documents):
    assert (
        assemble_sequences(pack_documents(documents([]), tokenizer_path())).collect()
        == []
    )


def test_query_packs_every_token_once_without_gaps(spark, corpus_dir):
    reference_encode = load_reference_encoder()
    ids_by_doc = {
        row["doc_id"]: np.array([*reference_encode(row["text"]), 0], "<u4")
        for row in read_rows(corpus_dir, "documents")
    }
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    position = 0
    for chunk in sorted(
        queries.packed_sequences(spark, corpus_dir).collect(),
        key=lambda row: (row.sequence_id, row.offset),
    ):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.sequence_id, chunk.offset) == divmod(
            position, 1024
        ) and chunk.offset + chunk.length <= 1024
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length].tobytes()
        )
        packed_counts[chunk.doc_id] += chunk.length
        position += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
