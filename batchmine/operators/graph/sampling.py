"""Deterministic vertex and edge sampling. Each decision depends only on the seed and the vertex or edge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    least,
    lit,
    sequence,
    when,
)

from batchmine.functions.draws import (
    DEFAULT_SEED,
    edge_sampling_key,
    is_sampled,
    vertex_sampling_key,
)
from batchmine.operators.graph.edges import is_self_loop, source_vertices
from batchmine.plans.settings import shuffle_partitions

# Default experiment parameters: the fraction of source vertices that initiate the message, the
# probability that an edge forwards it, and the number of hops.
DEFAULT_INITIATOR_RATIO = 0.00125
DEFAULT_FORWARDING_PROBABILITY = 0.5
DEFAULT_ROUNDS = 3

_TRIES_PER_CHUNK = 1024


def select_initiators(
    vertices: DataFrame,
    ratio: float = DEFAULT_INITIATOR_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag a deterministic random sample of ``vertices (id)`` as initiators: ``(id, received)``."""
    return vertices.select(
        "id", is_sampled(vertex_sampling_key(seed), ratio).alias("received")
    )


def sample_edges(
    edges: DataFrame,
    probability: float = DEFAULT_FORWARDING_PROBABILITY,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Deterministically sample each edge row with the given probability: ``(*by, src, dst, k)``.

    ``k`` is the 1-based index of a pair's parallel edges within each ``by`` group. Adding input
    rows never removes a row from the sample.
    """
    pairs = edges.groupBy(*by, "src", "dst").agg(count("*").alias("tries"))
    return (
        explode_attempts(pairs)
        .where(is_sampled(edge_sampling_key(seed), probability))
        .drop("tries")
    )


def sample_pairs(
    edges: DataFrame, probability: float, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct pairs with at least one row sampled by ``sample_edges``: ``(*by, src, dst)``.

    Evaluation short-circuits at a pair's first sampled row, so each pair costs about
    ``1 / probability`` draws regardless of how many parallel edges it has.
    """
    tries = col("tries")

    def is_selected(k: Column) -> Column:
        return is_sampled(edge_sampling_key(seed, k), probability)

    def any_selected(chunk_start: Column) -> Column:
        return exists(
            sequence(chunk_start, least(tries, chunk_start + _TRIES_PER_CHUNK - 1)),
            is_selected,
        )

    chunks = sequence(lit(1), tries, lit(_TRIES_PER_CHUNK))
    pairs = edges.groupBy(*by, "src", "dst").agg(count("*").alias("tries"))
    return pairs.where(
        when(tries == 1, is_selected(tries)).otherwise(exists(chunks, any_selected))
    ).drop(tries)


def live_edges(edges: DataFrame, probability: float, seed: int) -> DataFrame:
    """Return sampled pairs of distinct vertices plus one self-loop per source, as required by ``adjacency``."""
    self_loops = source_vertices(edges).selectExpr("id AS src", "id AS dst")
    return sample_pairs(edges.where(~is_self_loop()), probability, seed).unionByName(
        self_loops
    )


def explode_attempts(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per attempt, with ``k`` ranging from 1 to ``tries``.

    Generating indices from counts avoids a sort and allows the attempts of a skewed pair to be
    distributed across tasks in chunks.
    """
    tries = col("tries")
    chunk_start = col("first")
    unchunked = pairs.withColumn(
        "k", explode(when(tries <= _TRIES_PER_CHUNK, sequence(lit(1), tries)))
    )
    chunked = (
        pairs.where(tries > _TRIES_PER_CHUNK)
        .withColumn("first", explode(sequence(lit(1), tries, lit(_TRIES_PER_CHUNK))))
        .repartition(shuffle_partitions(pairs.sparkSession), "src", "dst", chunk_start)
        .withColumn(
            "k",
            explode(
                sequence(chunk_start, least(tries, chunk_start + _TRIES_PER_CHUNK - 1))
            ),
        )
    )
    return unchunked.unionByName(chunked.drop("first"))
