"""Message propagation queries over ``edge_lines`` and ``signed_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from batchmine.incremental import message_state
from batchmine.jobs.network import run_message_propagation
from batchmine.operators.graph import paths, propagation, reach, sampling
from batchmine.operators.graph.edges import source_vertices
from batchmine.plans.workspace import new_scratch_path
from batchmine.queries.staging import create_scratch_store, stage_lines
from batchmine.sources.tables import as_edges, load_table


def message_propagation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read edge-list files and flag the source vertices that receive a message within three hops."""
    work_dir = new_scratch_path(spark, "propagation")
    edges_path = stage_lines(load_table(spark, folder, "edge_lines"), work_dir)
    return run_message_propagation(spark, edges_path, rejects=f"{work_dir}/rejects")


def propagate(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the source vertices that receive a message within three hops."""
    return propagation.propagate(_load_edges(spark, folder))


def select_initiators(spark: SparkSession, folder: str) -> DataFrame:
    """Flag a small deterministic sample of the source vertices as initiators."""
    return sampling.select_initiators(source_vertices(_load_edges(spark, folder)))


def sample_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 50% sample of the edge rows."""
    return sampling.sample_edges(_load_edges(spark, folder))


def forward_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages sent by the vertices in ``initiators``."""
    initiators = _load_initiators(spark, folder).withColumn("received", lit(True))
    return propagation.forward_messages(initiators, _load_edges(spark, folder))


def receive_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Update a persisted state table with the messages sent by the vertices in ``initiators``."""
    edges = _load_edges(spark, folder)
    store = create_scratch_store(spark, "message-state")
    initiators = (
        _load_initiators(spark, folder)
        .select("id", lit(True).alias("received"))
        .distinct()
    )
    message_state.store_initial_state(
        store, source_vertices(edges).join(initiators, "id", "left").fillna(False)
    )
    message_state.apply_round(
        store,
        1,
        propagation.forward_messages(message_state.get_current_state(store), edges),
    )
    newly_reached = col("hop").eqNullSafe(1).alias("newly_reached")
    return message_state.get_current_state(store).select(
        "id", "received", newly_reached
    )


def campaign_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices each campaign reaches within three hops, with their minimum hop count."""
    return propagation.propagate_campaigns(
        _load_edges(spark, folder), _load_initiators(spark, folder)
    )


def propagation_round_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report sent, lost and redundant messages for each hop."""
    return propagation.round_report(_load_edges(spark, folder))


def propagation_until_quiet(spark: SparkSession, folder: str) -> DataFrame:
    """Run resumable message propagation until convergence."""
    return message_state.propagate_until_converged(
        create_scratch_store(spark, "message-state"), _load_edges(spark, folder)
    )


def propagation_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reach across forwarding probabilities, using all edges or only friend edges."""
    return propagation.reach_sweep(_load_edges(spark, folder))


def initiator_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reached vertices attributed to each initiator."""
    return propagation.initiator_attribution(_load_edges(spark, folder))


def best_initiators(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 initiators to maximize their combined reach over the source vertices."""
    return reach.select_best_initiators(_load_edges(spark, folder))


def hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's hop distance over friend edges from the nearest vertex in ``initiators``."""
    return paths.hop_distances(
        _load_edges(spark, folder),
        _load_initiators(spark, folder),
        usable=col("is_friend"),
    )


def approx_three_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many source vertices a message from each source would reach within three hops."""
    return reach.approx_reach(_load_edges(spark, folder))


def approx_hop_plot(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of vertex pairs within k hops, for k from 1 to 6."""
    return reach.approx_hop_plot(_load_edges(spark, folder))


def _load_edges(spark: SparkSession, folder: str) -> DataFrame:
    return as_edges(load_table(spark, folder, "signed_edges"))


def _load_initiators(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "initiators").withColumnRenamed("vertex_id", "id")
