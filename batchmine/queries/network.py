"""Degree, edge sign and graph structure queries over ``edge_lines`` and ``signed_edges``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from batchmine.functions.draws import is_sampled
from batchmine.incremental.current_marks import CURRENT_MARKS, upsert_marks
from batchmine.incremental.deliveries import iter_deliveries
from batchmine.jobs.network import run_out_degree_distribution
from batchmine.operators import summaries
from batchmine.operators.graph import (
    betweenness,
    communities,
    components,
    cores,
    degrees,
    edges,
    pagerank,
    signs,
    strong_components,
    suggestions,
    triangles,
)
from batchmine.plans.lineage import snapshot
from batchmine.plans.workspace import new_scratch_path
from batchmine.queries.staging import create_scratch_store, stage_lines, stage_stream
from batchmine.sources import edge_lists, tsv
from batchmine.sources.tables import as_edges, load_table
from batchmine.streaming.degrees import read_degree_distribution, start_out_degrees
from batchmine.streaming.edge_activity import DAILY_ACTIVITY, start_daily_activity

HOLDOUT_FRACTION = 3 / 16


def out_degree_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the out-degree distribution from edge-list files and write it to a text file."""
    work_dir = new_scratch_path(spark, "out-degrees")
    edges_path = stage_lines(load_table(spark, folder, "edge_lines"), work_dir)
    return run_out_degree_distribution(
        spark, edges_path, f"{work_dir}/output", rejects=f"{work_dir}/rejects"
    )


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Read signed and unsigned edge-list lines as pairs of vertex IDs."""
    work_dir = new_scratch_path(spark, "edges")
    return edge_lists.read_edges(
        spark,
        stage_lines(load_table(spark, folder, "edge_lines"), work_dir),
        f"{work_dir}/rejects",
    )


def read_signed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Parse edge-list lines into edges with a friend flag, quarantining malformed lines."""
    lines = load_table(spark, folder, "edge_lines")
    return edge_lists.edges_from_lines(
        lines, "line_text", rejects=new_scratch_path(spark, "rejects")
    ).drop("file_name")


def edge_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the comments, edges and malformed lines in each edge-list file."""
    return edge_lists.audit_edge_lines(
        load_table(spark, folder, "edge_lines"), "line_text", "file_name", "line_id"
    )


def write_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the out-degrees as ``(id,degree)`` lines and read them back."""
    path = new_scratch_path(spark, "out-degrees")
    tsv.write_tuples(out_degrees(spark, folder), path)
    return tsv.read_tuples(spark, path, "id bigint, degree bigint")


def vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return all distinct vertex IDs."""
    return edges.vertex_ids(_load_edges(spark, folder))


def source_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices with at least one outgoing edge."""
    return edges.source_vertices(_load_edges(spark, folder))


def vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count all vertices."""
    return degrees.vertex_count(_load_edges(spark, folder))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the out-degree of each source vertex."""
    return degrees.out_degrees(_load_edges(spark, folder))


def out_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of vertices with each out-degree."""
    return degrees.out_degree_distribution(_load_edges(spark, folder))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the in-degree and out-degree of every vertex."""
    return degrees.vertex_degrees(_load_edges(spark, folder))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for the graph."""
    return degrees.graph_summary(_load_edges(spark, folder))


def signed_degree_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the degree distributions by edge direction and sign."""
    return degrees.signed_degree_distributions(_load_edges(spark, folder))


def degree_tail_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit power laws to the tails of the degree distributions."""
    return degrees.fit_degree_power_law(_load_edges(spark, folder))


def friend_foe_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the 100 most liked and the 100 most disliked accounts."""
    return signs.friend_foe_ranking(_load_edges(spark, folder))


def edge_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often friend and foe edges are reciprocated, and with which sign."""
    return signs.reciprocity(_load_edges(spark, folder))


def edge_sign_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict edge signs for a deterministic holdout set using the remaining edges."""
    return signs.predict_signs(_load_edges(spark, folder), _is_held_out)


def signed_triangle_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count balanced and unbalanced triangles."""
    return triangles.signed_triangle_census(_load_edges(spark, folder))


def clustering_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the local clustering coefficient of each vertex."""
    return triangles.clustering_coefficients(_load_edges(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    return components.connected_components(_load_edges(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components of the graph."""
    return strong_components.strongly_connected_components(_load_edges(spark, folder))


def friend_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Score accounts by PageRank over the friend edges."""
    return pagerank.pagerank(_load_edges(spark, folder), usable=col("is_friend"))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the k-core number of each vertex."""
    return cores.core_numbers(_load_edges(spark, folder))


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities, favouring friend edges within them and foe edges between them."""
    return communities.friend_communities(_load_edges(spark, folder))


def friend_suggestion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store each account's top 10 friend-of-friend suggestions, excluding accounts it already has an edge to."""
    return snapshot(
        suggestions.suggest_friends(_load_edges(spark, folder)),
        new_scratch_path(spark, "suggestions"),
    ).rows


def approx_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each account's betweenness centrality to identify brokers."""
    return betweenness.approx_betweenness(_load_edges(spark, folder))


def approx_vertex_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly sketches and use them to estimate the active and cumulative vertex counts."""
    sketch_snapshot = snapshot(
        summaries.monthly_vertex_sketches(_load_edges(spark, folder)),
        new_scratch_path(spark, "vertex-sketches"),
    )
    return summaries.approx_vertex_counts(sketch_snapshot.rows)


def current_edge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert edge batches to maintain the latest sign for each ``(src, dst)`` pair."""
    store = create_scratch_store(spark, "current-marks")
    for batch_no, batch_df in iter_deliveries(_load_edges(spark, folder)):
        upsert_marks(store, batch_no, batch_df)
    return store.read(CURRENT_MARKS)


def stream_out_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the out-degree distribution from an edge stream."""
    store = create_scratch_store(spark, "out-degrees")
    start_out_degrees(
        stage_stream(load_table(spark, folder, "signed_edges")), store
    ).awaitTermination()
    return read_degree_distribution(store)


def stream_daily_edge_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update daily counts of edges and active source vertices from an edge stream."""
    store = create_scratch_store(spark, "daily-activity")
    start_daily_activity(
        stage_stream(load_table(spark, folder, "signed_edges")), store
    ).awaitTermination()
    return store.read(DAILY_ACTIVITY)


def _is_held_out(src: Column, dst: Column) -> Column:
    return is_sampled(concat_ws(":", src, dst), HOLDOUT_FRACTION)


def _load_edges(spark: SparkSession, folder: str) -> DataFrame:
    return as_edges(load_table(spark, folder, "signed_edges"))
