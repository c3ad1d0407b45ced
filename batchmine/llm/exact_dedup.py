"""Finds exact duplicate documents using polynomial fingerprints and verifies each match byte by byte.

The fingerprint of bytes ``b`` is ``sum(b[i] * base**i)`` modulo a prime. A chunk that starts at
byte ``k`` therefore contributes its own fingerprint times ``base**k``, so the chunks of a large text
can be hashed by different tasks and summed in any order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    spark_partition_id,
)

from batchmine.llm.batches import (
    Columns,
    flatten_bytes,
    columns_to_dict,
    map_partitions,
)
from batchmine.llm.corpus import ROW_KEY, alias_columns, row_key, text_or_empty
from batchmine.llm.groups import DuplicateGroups
from batchmine.llm.sieve import apply_bloom_filter
from batchmine.plans.lineage import MeasuredFrame, snapshot
from batchmine.plans.lookups import lookup

CHUNK_BYTES = 1 << 16
# (base, prime) pairs, with each prime below 2**31.
POLYNOMIALS = ((1_000_003, 2_147_483_647), (911_382_323, 2_147_483_629))

_MAX_CHUNK_BYTES = 1 << 24
_MATCH_KEY = ["length", "fingerprint"]


def compute_fingerprints(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return the row key, ``doc_id``, ``rows`` count, byte ``length`` and ``fingerprint`` of each distinct document.

    The fingerprint has one residue per polynomial and does not depend on ``chunk_bytes``. Single-chunk
    texts are hashed without a shuffle; only the chunks of longer texts are repartitioned.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"A chunk has between 1 and {_MAX_CHUNK_BYTES} bytes")
    texts = _as_bytes(docs)
    is_multi_chunk = col("length") > chunk_bytes
    shuffled_chunks = _split_into_chunks(
        texts.where(is_multi_chunk), chunk_bytes
    ).repartition(*ROW_KEY, "offset", spark_partition_id())
    terms = map_partitions(
        _split_into_chunks(texts.where(~is_multi_chunk), chunk_bytes).union(
            shuffled_chunks
        ),
        lambda batches: _shifted_hashes(batches, chunk_bytes, polynomials),
        "row_id bigint, row_version bigint, doc_id bigint, length bigint, offset bigint, terms array<bigint>",
        bulk="chunk",
    )
    # A document that appears n times contributes each term n times, so divide the sum by n.
    residues = [
        f"sum(terms[{i}]) div count_if(offset = 0) % {prime}"
        for i, (_, prime) in enumerate(polynomials)
    ]
    return terms.groupBy(*ROW_KEY, "doc_id", "length").agg(
        expr("count_if(offset = 0)").alias("rows"),
        array(*map(expr, residues)).alias("fingerprint"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DuplicateGroups:
    """Group documents with identical text, without normalization. Each group keeps its largest ``doc_id``.

    The result is exact for any polynomials: texts with equal fingerprints are compared chunk by chunk,
    and hash collisions are resolved by the chunks that differ. Null and empty texts form one group.
    Duplicate rows count towards the group size, and a null id is kept only if the group has no other id.
    """
    fingerprints = snapshot(compute_fingerprints(docs, chunk_bytes, polynomials)).rows
    duplicate_keys = snapshot(
        fingerprints.groupBy(*_MATCH_KEY)
        .agg(F.sum("rows").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    candidates = snapshot(lookup(fingerprints, duplicate_keys, _MATCH_KEY, "left_semi"))
    verified = _with_chunk_differences(candidates, _as_bytes(docs), chunk_bytes)

    group_key = [*_MATCH_KEY, "differences"]
    groups = verified.groupBy(*group_key).agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    groups_with_id = snapshot(groups.withColumn("group", monotonically_increasing_id()))
    return DuplicateGroups.of(lookup(verified, groups_with_id, group_key))


def _as_bytes(docs: DataFrame) -> DataFrame:
    data = text_or_empty().cast("binary")
    length = octet_length(text_or_empty()).cast("bigint")
    return docs.select(
        *alias_columns(row_key()), "doc_id", length.alias("length"), data.alias("data")
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``data`` into one row per ``offset`` and ``chunk``. An empty text yields one empty chunk."""
    offsets = expr(f"explode(sequence(0L, greatest(length - 1, 0L), {chunk_bytes}L))")
    chunk = expr(f"substring(data, cast(offset AS int) + 1, {chunk_bytes})")
    return texts.withColumn("offset", offsets).withColumn("chunk", chunk).drop("data")


def _shifted_hashes(
    batches: Iterator[pa.RecordBatch],
    chunk_bytes: int,
    polynomials: Sequence[tuple[int, int]],
) -> Iterator[Columns]:
    primes = np.array([prime for _, prime in polynomials])

    def mod_pow(exponent: int) -> np.ndarray:
        return np.array([pow(base, exponent, prime) for base, prime in polynomials])

    powers = mod_pow(0)[:, None]
    while powers.shape[1] < chunk_bytes:
        powers = np.hstack(
            [powers, powers * mod_pow(powers.shape[1])[:, None] % primes[:, None]]
        )
    for batch in batches:
        data, bounds = flatten_bytes(batch["chunk"])
        spans = zip(
            bounds[:-1].tolist(), bounds[1:].tolist(), batch["offset"].to_pylist()
        )
        terms = [
            powers[:, : end - start]
            @ data[start:end]
            % primes
            * mod_pow(offset)
            % primes
            for start, end, offset in spans
        ]
        yield {**columns_to_dict(batch), "terms": terms}


def _with_chunk_differences(
    candidates: MeasuredFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Add ``differences``: a text's chunk variant ids at the offsets where texts sharing its fingerprint differ.

    Chunks are deduplicated by their bytes with map-side partial aggregation, so even a very large
    duplicate group shuffles only one copy of each chunk per task.
    """
    candidate_keys = candidates.select(*ROW_KEY, "fingerprint")
    chunks = _split_into_chunks(
        lookup(
            apply_bloom_filter(texts, candidate_keys, ROW_KEY), candidate_keys, ROW_KEY
        ),
        chunk_bytes,
    )
    chunk_key = [*_MATCH_KEY, "offset"]
    variants = chunks.select(*chunk_key, "chunk").distinct()
    conflicting_keys = snapshot(
        variants.groupBy(*chunk_key).count().where("count > 1").drop("count")
    )
    empty_array = array().cast("array<bigint>")
    if not conflicting_keys.count:
        return candidates.rows.withColumn("differences", empty_array)
    conflicting_chunks = snapshot(
        lookup(chunks, conflicting_keys, chunk_key, "left_semi")
    ).rows
    variants_with_id = snapshot(
        conflicting_chunks.select(*chunk_key, "chunk")
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )
    doc_variant_ids = (
        lookup(conflicting_chunks, variants_with_id, [*chunk_key, "chunk"])
        .groupBy(*ROW_KEY)
        .agg(collect_set("id").alias("ids"))
    )
    return candidates.rows.join(doc_variant_ids, ROW_KEY, "left").withColumn(
        "differences", coalesce(sort_array("ids"), empty_array)
    )
