"""Finds near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Two fingerprints are within a given distance if and only if their Hamming balls of half that radius intersect.
Each distinct fingerprint therefore emits every variant in its ball, and shuffling on the variant
groups neighbours together. The number of fingerprints per variant is bounded by the size of a ball
(65 at a distance of 2), so there are no hot keys, no matter how many duplicates a text has.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    when,
)

from batchmine.llm.batches import map_slices
from batchmine.llm.corpus import ROW_KEY, alias_columns, row_key, text_or_empty
from batchmine.llm.groups import DuplicateGroups
from batchmine.operators.graph.components import connected_components
from batchmine.plans.lineage import MeasuredFrame, snapshot
from batchmine.plans.lookups import lookup
from batchmine.plans.small import nested_literal

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class NearDuplicates:
    """Per-row fingerprints, and the fingerprint-to-component mapping for components with multiple rows."""

    prints: DataFrame
    components: MeasuredFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size`` for each row."""
        return lookup(self.prints, self.components, ["fingerprint"], "left").select(
            "doc_id",
            lower(lpad(F.hex("fingerprint"), _BITS // 4, "0")).alias("fingerprint"),
            coalesce("keep_id", "doc_id").alias("component_id"),
            coalesce("group_size", lit(1)).alias("component_size"),
        )

    def groups(self) -> DuplicateGroups:
        """Return the components with multiple rows as duplicate groups that can be applied to the documents."""
        members = lookup(self.prints, self.components, ["fingerprint"]).drop(
            "fingerprint"
        )
        return DuplicateGroups.of(
            members.groupBy(*members.columns).agg(count("*").alias("rows"))
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> NearDuplicates:
    """Group documents into connected components, linking fingerprints that differ in at most ``max_distance`` bits.

    A component's id is its smallest ``doc_id``, which is null only if all its ids are null. Null
    and blank texts have a fingerprint of zero and are linked like any other. Duplicate rows
    belong to the same component and count towards its size.
    """
    fingerprints = snapshot(compute_fingerprints(docs, shingle_words)).rows
    counts = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("rows")
    )
    vertices = snapshot(counts).rows
    edges = snapshot(link_similar_fingerprints(vertices, max_distance)).rows
    component_ids = connected_components(edges).selectExpr(
        "id AS fingerprint", "component"
    )
    duplicates = vertices.join(component_ids, "fingerprint", "left").where(
        "rows > 1 OR component IS NOT NULL"
    )
    members = snapshot(
        duplicates.withColumn("group", coalesce("component", "fingerprint"))
    ).rows
    group_stats = members.groupBy("group").agg(
        F.min("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    components = lookup(
        members.select("fingerprint", "group"), snapshot(group_stats), ["group"]
    )
    return NearDuplicates(fingerprints, snapshot(components))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the row key, ``doc_id`` and a 64-bit ``fingerprint`` for each row.

    Texts are lowercased (A to Z only) and split on ASCII whitespace. A bit is set if it is set in
    the XXH64 of more than half the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def hash_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        packed = b"".join(
            _simhash(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        )
        return {"fingerprint": np.frombuffer(packed, np.int64)}

    texts = docs.select(*alias_columns(row_key()), "doc_id", text_or_empty())
    return map_slices(
        texts,
        hash_batch,
        "row_id bigint, row_version bigint, doc_id bigint, fingerprint bigint",
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified ``(src, dst)`` edges connecting all pairs of the distinct fingerprints within ``max_distance``.

    Fingerprints that share a variant are linked to a single hub rather than pairwise. For an
    odd distance, the hub must be within ``max_distance // 2`` bits of the variant.
    """
    if max_distance < 0:
        raise ValueError("The distance cannot be negative")
    hub_radius = max_distance // 2
    ball_radius = (max_distance + 1) // 2
    bit_masks = [*(1 << bit for bit in range(_BITS - 1)), -(1 << _BITS - 1)]
    flip_masks = [
        sum(masks)
        for n_flips in range(ball_radius + 1)
        for masks in combinations(bit_masks, n_flips)
    ]
    fp = col("fingerprint")
    variant = col("variant")
    flips = fingerprints.select(
        fp, explode(nested_literal(flip_masks, "array<bigint>")).alias("flip")
    )
    hub = F.min(when(bit_count(fp.bitwiseXOR(variant)) <= hub_radius, fp)).over(
        Window.partitionBy(variant)
    )
    edges = flips.select(fp, fp.bitwiseXOR(col("flip")).alias("variant")).select(
        hub.alias("src"), fp.alias("dst")
    )
    return (
        edges.where("src != dst")
        .distinct()
        .where(f"bit_count(src ^ dst) <= {max_distance}")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
