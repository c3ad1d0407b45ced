"""Sequence packing: concatenate tokenized documents and split them into fixed-length training sequences.

The first pass tokenizes each document and records its start offset within its partition. Prefix sums over
the partition totals convert that to an offset in a global token stream, which the second pass splits.
Tokens are shuffled only when full sequences are assembled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from batchmine.llm.batches import Columns, to_binary_array, map_partitions
from batchmine.llm.corpus import text_or_empty
from batchmine.llm.token_ids import ID_TYPE, Encoder, TokenizerFile
from batchmine.plans.lineage import checkpoint, snapshot
from batchmine.plans.lookups import lookup

SEQUENCE_TOKENS = 1024
END_ID = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per chunk.

    The columns are ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian unsigned
    32-bit integers). Sequences are numbered consecutively from 0, and all but the last are full.

    ``end_id`` is appended to every document, so null or empty text yields only that token. Each row is
    packed as a separate document, including duplicates and rows with a null id, in input partition
    order. Tokens are materialized first, so task retries cannot change any offsets.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence has at least one token")
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    schema = "doc_id bigint, partition int, local_start bigint, doc_tokens bigint, ids binary"
    tokenized = map_partitions(
        docs.select("doc_id", text_or_empty()),
        lambda batches: _tokenize(batches, tokenizer_file, end_id),
        schema,
    )
    tokens = snapshot(tokenized).rows

    partition_totals = tokens.groupBy("partition").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    # This global window only processes one row per input partition.
    partition_offset = F.sum("tokens").over(Window.orderBy("partition")) - col("tokens")
    with_offsets = lookup(
        tokens,
        checkpoint(
            partition_totals.select("partition", partition_offset.alias("before"))
        ),
        ["partition"],
    )
    seq_len = f"{sequence_tokens}L"
    id_bytes = ID_TYPE.itemsize
    return (
        with_offsets.selectExpr(
            "doc_id", "doc_tokens", "ids", "before + local_start AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first div {seq_len}, (first + doc_tokens - 1) div {seq_len})) AS sequence_id",
        )
        .selectExpr("*", f"greatest(sequence_id * {seq_len} - first, 0) AS start")
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {seq_len} - first, doc_tokens) - start AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"(first + start) % {seq_len} AS offset",
            f"substring(ids, cast(start * {id_bytes} + 1 AS int), cast(length * {id_bytes} AS int)) AS ids",
        )
    )


def assemble_sequences(
    chunks: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = END_ID
) -> DataFrame:
    """Concatenate chunks into training-ready rows of ``(sequence_id, n_tokens, ids, boundaries)``.

    A short sequence is padded to ``sequence_tokens`` unless its length is a power of two.
    ``boundaries`` lists the ``offset``, ``length``, ``doc_id`` and ``start`` of its chunks in order.
    """
    chunk_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk_struct)).alias("pieces"),
    )
    ids = aggregate("pieces", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"]))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(sequence_tokens)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            ids,
            padded_length * ID_TYPE.itemsize,
            lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("boundaries"),
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer_file: TokenizerFile, end_id: int
) -> Iterator[Columns]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(tokenizer_file)
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        yield {
            "doc_id": batch["doc_id"],
            "partition": np.full(len(batch), partition_id, np.int32),
            "local_start": token_offset + bounds[:-1],
            "doc_tokens": np.diff(bounds),
            "ids": to_binary_array(ids, bounds),
        }
        token_offset += len(ids)
