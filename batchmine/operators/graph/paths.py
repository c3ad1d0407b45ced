"""Shortest paths along directed edges, measured in hops."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from batchmine.operators.graph.adjacency import (
    STEPS_PER_CHECKPOINT,
    Adjacency,
    adjacency,
)
from batchmine.operators.graph.edges import is_self_loop, with_self_loops
from batchmine.plans.lineage import MeasuredFrame, checkpoint, snapshot
from batchmine.plans.lookups import lookup

# A frontier is considered small when the ratio of vertex count to frontier size exceeds this value.
_SMALL_FRONTIER_THRESHOLD = 16
_CHECKPOINTS_BEFORE_SHORTCUTS = 9


def hop_distances(
    edges: DataFrame, start_vertices: DataFrame, usable: Column | None = None
) -> DataFrame:
    """Return each vertex's minimum distance from ``start_vertices (id)`` over ``usable`` edges as ``(id, hops)``.

    ``hops`` is null for unreachable vertices. Start ids that are not in the graph are ignored.
    """
    graph_edges = snapshot(with_self_loops(edges, usable))
    reached = search(
        graph_edges,
        start_vertices.selectExpr("id", "0 AS hop", "true AS fresh").distinct(),
    )
    vertices = graph_edges.rows.where(is_self_loop()).selectExpr(
        "src AS id", "int(NULL) AS hop"
    )
    return vertices.union(reached).groupBy("id").agg(F.min("hop").alias("hops"))


def search(
    edges: MeasuredFrame,
    reached: DataFrame,
    steps_per_report: int = STEPS_PER_CHECKPOINT,
    on_progress: Callable[
        [DataFrame, bool], object
    ] = lambda distances, is_finished: None,
) -> DataFrame:
    """Run a breadth-first search from the ``fresh`` rows of ``reached (id, hop, fresh)`` until convergence.

    Only vertices with a self-loop are included. Returns ``(id, hop)`` for each reached vertex and
    periodically calls ``on_progress`` with the results so far.

    Each step joins only the frontier's out-edges. Most of a network is reached within a few hops,
    but the long tail can take many more, so settled vertices and their edges are pruned once the
    frontier is small. Long searches also add shortcut edges, at doubling intervals, that traverse
    a chain of any length in one step.
    """
    edges = edges.select("src", "dst", expr("int(src != dst) AS length"))
    settled = []
    steps = count(1)
    next_shortcut_step = _CHECKPOINTS_BEFORE_SHORTCUTS * steps_per_report
    while True:
        with adjacency(edges) as graph:
            state = _checkpoint_state(
                graph.vertices().join(reached.hint("merge"), "id", "left"), lit(False)
            )
            for step in steps:
                is_settled = coalesce(
                    col("hop") <= lit(state.metrics["nearest"]), lit(False)
                )
                state = _checkpoint_state(
                    _expand_frontier(graph, state.rows), is_settled
                )
                is_finished = not state.metrics["fresh"]
                if is_finished or step % steps_per_report == 0:
                    distances = graph.release(
                        reduce(
                            DataFrame.union,
                            settled,
                            state.rows.select("id", "hop").dropna(),
                        )
                    )
                    on_progress(distances, is_finished)
                    if is_finished:
                        return distances
                if step == next_shortcut_step or _should_prune(state):
                    break
            settled.append(state.rows.where(is_settled).select("id", "hop"))
            reached = state.rows.where(~is_settled)
            edges = snapshot(graph.release(graph.send(reached.select("id"))))
        if step == next_shortcut_step:
            next_shortcut_step *= 2
            edges = snapshot(
                edges.rows.where("length <= 1").unionByName(
                    _build_shortcut_edges(edges.rows.where("length = 1"))
                )
            )


def _expand_frontier(graph: Adjacency, state: DataFrame) -> DataFrame:
    candidates = graph.exchange(state, expr("min(hop + length) AS offer"))
    return candidates.selectExpr(
        "id", "least(hop, offer) AS hop", "NOT (least(hop, offer) <=> hop) AS fresh"
    )


def _checkpoint_state(state: DataFrame, is_settled: Column) -> MeasuredFrame:
    min_frontier_hop = expr("min(if(fresh, hop, NULL))")
    return checkpoint(
        state,
        fresh=count_if("fresh"),
        nearest=min_frontier_hop,
        done=count_if(is_settled),
    )


def _should_prune(state: MeasuredFrame) -> bool:
    """Return whether the frontier is small and at least half of the vertices are settled.

    Each pruning pass at least halves the vertex count, so the total cost is about twice that of the first.
    """
    return (
        2 * state.metrics["done"]
        >= state.count
        > _SMALL_FRONTIER_THRESHOLD * state.metrics["fresh"]
    )


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Build edges ``(src, dst, length)`` from the start of each one-way or two-way chain to each of its vertices.

    An edge continues a chain if its source has exactly one in-edge, excluding the reverse edge. Each
    such edge tracks a path starting at ``origin``, whose predecessor is ``previous``. Pointer jumping
    doubles these paths until only cycles remain unresolved.
    """
    predecessors = edges.groupBy("dst").agg(
        F.count("*").alias("ways"), F.min("src").alias("a"), F.max("src").alias("b")
    )
    low_in_degree = checkpoint(
        predecessors.where("ways <= 2").selectExpr("dst AS src", "a", "b")
    )
    previous_expr = "CASE WHEN a = dst THEN nullif(b, dst) WHEN b = dst OR a = b THEN a END AS previous"
    chain_edges = (
        lookup(edges, low_in_degree, ["src"])
        .selectExpr("src", "dst", "length", "src AS origin", previous_expr)
        .dropna()
    )

    paths = snapshot(chain_edges, open=F.count("previous"))
    prev_unresolved_count = None
    while paths.metrics["open"] not in (0, prev_unresolved_count):
        prefixes = paths.select(
            *map(
                expr,
                (
                    "src previous",
                    "dst origin",
                    "length more",
                    "origin next_origin",
                    "previous next_previous",
                ),
            )
        )
        extended_paths = lookup(
            paths.rows, prefixes, ["previous", "origin"], "left"
        ).selectExpr(
            "src",
            "dst",
            "length + coalesce(more, int(previous IS NOT NULL)) AS length",
            "coalesce(next_origin, previous, origin) AS origin",
            "next_previous AS previous",
        )
        paths, prev_unresolved_count = (
            snapshot(extended_paths, open=F.count("previous")),
            paths.metrics["open"],
        )
    return paths.rows.where("previous IS NULL AND origin != dst").selectExpr(
        "origin AS src", "dst", "length"
    )
