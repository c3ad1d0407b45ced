"""Graph jobs on edge-list files. Reruns overwrite existing output only after the new result is materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchmine.functions.draws import DEFAULT_SEED
from batchmine.operators.graph.degrees import out_degree_distribution
from batchmine.operators.graph.propagation import propagate
from batchmine.operators.graph.sampling import (
    DEFAULT_FORWARDING_PROBABILITY,
    DEFAULT_INITIATOR_RATIO,
    DEFAULT_ROUNDS,
)
from batchmine.plans.lineage import checkpoint
from batchmine.sources.edge_lists import read_signed_edges, store_edges
from batchmine.sources.filesystem import resolve_save_mode
from batchmine.sources.tsv import read_tuples, write_tuples


def run_out_degree_distribution(
    spark: SparkSession, input_path: str, output_path: str, rejects: str | None = None
) -> DataFrame:
    """Compute the out-degree distribution and write it as (degree,probability) lines."""
    mode = resolve_save_mode(
        spark, [input_path], [output_path, rejects], overwrite=True
    )
    distribution = checkpoint(
        out_degree_distribution(read_signed_edges(spark, input_path, rejects, mode))
    )
    write_tuples(distribution.rows, output_path, mode)
    return read_tuples(spark, output_path, "degree bigint, probability double")


def run_message_propagation(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    ratio: float = DEFAULT_INITIATOR_RATIO,
    probability: float = DEFAULT_FORWARDING_PROBABILITY,
    rounds: int = DEFAULT_ROUNDS,
    seed: int = DEFAULT_SEED,
    rejects: str | None = None,
) -> DataFrame:
    """Simulate message propagation and optionally write the vertex state as (id,received) lines."""
    mode = resolve_save_mode(
        spark, [input_path], [output_path, rejects], overwrite=True
    )
    edges = store_edges(spark, input_path, rejects, mode)
    state = propagate(
        edges, ratio=ratio, probability=probability, max_rounds=rounds, seed=seed
    )
    if output_path:
        write_tuples(state, output_path, mode)
    return state
