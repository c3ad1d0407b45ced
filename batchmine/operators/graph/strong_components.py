"""Strongly connected components using simultaneous forward-backward search (Slota et al., 2014).

Vertices are ranked by a one-to-one hash of their id, and some act as seeds. Each vertex tracks the
minimum rank of the seeds that reach it (``upstream``) and of the seeds it reaches (``downstream``).
If the two are equal, the vertex is in that seed's component. Vertices in the same component always
share both values, so the next search only uses edges between unresolved vertices with matching values.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    least,
    lit,
    when,
    xxhash64,
)

from batchmine.operators.graph.adjacency import Adjacency, adjacency
from batchmine.operators.graph.edges import (
    is_self_loop,
    join_endpoints,
    label_groups_by_min_id,
)
from batchmine.plans.lineage import MeasuredFrame, checkpoint, snapshot
from batchmine.plans.lookups import lookup

# Small-world networks converge within this many steps; only deeper graphs incur the cost of pointer jumping.
_STEPS_BEFORE_JUMPING = 16
_STEPS_PER_JUMP = 2
_TRIMMING_STEPS = 6
_LOWEST_RANK = -(2**63)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the minimum id in its component: ``(id, component, component_size)``.

    The first search uses a single high-degree seed, which removes the giant component with few
    messages. Later searches use every vertex that may be on a cycle as a seed.
    """
    remaining_edges = edges.select("src", "dst")
    with adjacency(_add_reverse_edges(remaining_edges)) as graph:
        rank = _vertex_rank(graph)
        search_results = [
            _search_from_seeds(
                graph, graph.vertices(), rank, is_seed=rank == _LOWEST_RANK
            )
        ]
    while (
        unresolved_edges := snapshot(
            _filter_unresolved_edges(remaining_edges, search_results[-1])
        )
    ).count:
        remaining_edges = unresolved_edges.rows
        with adjacency(_add_reverse_edges(remaining_edges)) as graph:
            search_results.append(
                _search_from_seeds(
                    graph, _trim_acyclic_vertices(graph), rank, is_seed=lit(True)
                )
            )

    component_key = coalesce(
        expr("max(if(upstream = downstream, upstream, NULL))"), rank
    )
    members = (
        reduce(DataFrame.unionByName, search_results)
        .groupBy("id")
        .agg(component_key.alias("group"))
    )
    return label_groups_by_min_id(checkpoint(members).rows, "component")


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return forward edges (``along``), reverse edges (``against``) and a self-loop per vertex (both flags)."""
    stacked = edges.selectExpr(
        """stack(4, src, dst, true, false, dst, src, false, true, src, src, true, true, dst, dst, true, true)
           AS (src, dst, along, against)"""
    )
    return stacked.groupBy("src", "dst").agg(
        bool_or("along").alias("along"), bool_or("against").alias("against")
    )


def _vertex_rank(graph: Adjacency) -> Column:
    """Return a one-to-one hash of ``id`` that is lowest for the vertex maximizing min(in-degree, out-degree)."""
    degree = least(count_if("along"), count_if("against")).alias("two_way")
    pivot = (
        graph.edges.groupBy("src")
        .agg(degree)
        .orderBy(desc("two_way"), "src")
        .select(xxhash64("src"))
        .first()
    )
    return xxhash64("id").bitwiseXOR((pivot[0] if pivot else 0) ^ _LOWEST_RANK)


def _trim_acyclic_vertices(graph: Adjacency) -> DataFrame:
    """Drop vertices with no in-edges or no out-edges for a fixed number of iterations and return the rest."""
    keep = expr(
        "bool_or(src = dst) AND bool_or(along AND src != dst) AND bool_or(against AND src != dst) AS stays"
    )
    vertices = graph.vertices()
    for _ in range(_TRIMMING_STEPS):
        vertices = (
            graph.send(vertices)
            .groupBy(col("dst").alias("id"))
            .agg(keep)
            .where("stays")
        )
    return checkpoint(vertices).rows


def _search_from_seeds(
    graph: Adjacency, vertices: DataFrame, rank: Column, is_seed: Column
) -> DataFrame:
    """Propagate seed ranks within ``vertices`` until convergence: ``(id, upstream, downstream)``.

    A value is null if no seed is reachable in that direction.
    """
    seed_rank = when(is_seed, rank)
    seeded = vertices.select(
        "id",
        seed_rank.alias("upstream"),
        seed_rank.alias("downstream"),
        is_seed.alias("fresh"),
    )
    ranks = checkpoint(seeded).rows
    for step in count(1):
        updated_ranks = checkpoint(
            _propagate_ranks(graph, ranks), fresh=count_if("fresh")
        )
        if not updated_ranks.metrics["fresh"]:
            return graph.release(updated_ranks.rows)
        is_jump_due = step >= _STEPS_BEFORE_JUMPING and step % _STEPS_PER_JUMP == 0
        ranks = (
            _apply_pointer_jumping(updated_ranks, rank)
            if is_jump_due
            else updated_ranks.rows
        )


def _propagate_ranks(graph: Adjacency, ranks: DataFrame) -> DataFrame:
    """Run one propagation step. Only vertices whose ranks changed in the previous step send messages."""
    aggregates = (
        "min(if(along, upstream, NULL)) AS from_above",
        "min(if(against, downstream, NULL)) AS from_below",
    )
    upstream = "least(upstream, from_above)"
    downstream = "least(downstream, from_below)"
    return graph.exchange(ranks, *map(expr, aggregates)).selectExpr(
        "id",
        f"{upstream} AS upstream",
        f"{downstream} AS downstream",
        f"NOT ({upstream} <=> upstream AND {downstream} <=> downstream) AS fresh",
    )


def _apply_pointer_jumping(ranks: MeasuredFrame, rank: Column) -> DataFrame:
    """Make every vertex a seed and merge in the values of its lowest-ranked seed to shortcut long paths."""
    result = ranks.rows
    for column in ("upstream", "downstream"):
        seeds = ranks.select(rank.alias(column), col(column).alias("further"))
        min_rank = least(column, "further", rank)
        updates = {
            "fresh": col("fresh") | ~min_rank.eqNullSafe(col(column)),
            column: min_rank,
        }
        result = (
            lookup(result, seeds, [column], "left", keys_from=ranks.rows)
            .withColumns(updates)
            .drop("further")
        )
    return snapshot(result).rows


def _filter_unresolved_edges(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    unresolved = checkpoint(ranks.where("(upstream = downstream) IS NOT TRUE"))
    ranked = join_endpoints(
        edges.where(~is_self_loop()), unresolved, ["upstream", "downstream"]
    )
    return ranked.where(
        "src_upstream <=> dst_upstream AND src_downstream <=> dst_downstream"
    ).select("src", "dst")
