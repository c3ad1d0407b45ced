"""All shortest paths between given vertex pairs, using balanced bidirectional breadth-first search.

Each pair expands the frontier with fewer edges to traverse until its two searches meet (Borassi and
Natale, "KADABRA", ESA 2016). In a small-world network, a pair therefore traverses roughly sqrt(|E|)
edges, and expands a hub only if the other frontier has as many edges. Finished pairs are dropped
from the state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, struct

from batchmine.operators.graph.adjacency import out_edges
from batchmine.plans.lineage import checkpoint, snapshot
from batchmine.plans.lookups import lookup
from batchmine.plans.small import local_table

# ``outward`` is true for the forward search from a pair's source and false for the backward search from its target.
_SEARCH_STATE_KEY = ["pair", "outward", "id", "hops"]


def shortest_path_shares(
    edges: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the fraction of each pair's shortest directed paths that pass through each intermediate vertex.

    Returns ``(pair, id, share)``, where ``pair`` is the index into ``pairs``. ``edges`` must be distinct.
    Pairs whose endpoints are equal, adjacent, unknown or not connected are omitted. Path length is unbounded.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (outward, id, dst)"
    )
    degrees = snapshot(
        bidirectional_edges.groupBy("outward", "id").agg(count("*").alias("degree"))
    )
    with_dst_degree = lookup(
        bidirectional_edges,
        degrees.select("outward", col("id").alias("dst"), "degree"),
        ["outward", "dst"],
        "left",
    )
    arcs = snapshot(
        with_dst_degree.select(_directed_vertex_key().alias("src"), "dst", "degree")
    ).rows

    endpoint_rows = [
        (pair_index, vertex == src, vertex)
        for pair_index, (src, dst) in enumerate(pairs)
        if src != dst
        for vertex in (src, dst)
    ]
    endpoints = local_table(
        edges.sparkSession, endpoint_rows, "pair int, outward boolean, id bigint"
    )
    start_vertices = degrees.rows.join(broadcast(endpoints), ["outward", "id"])
    return _backtrack_paths(
        *_run_bidirectional_search(
            arcs,
            start_vertices.selectExpr("*", "0 AS hops", "1D AS paths", "true AS fresh"),
        )
    )


def _directed_vertex_key() -> Column:
    return struct("outward", "id")


def _run_bidirectional_search(
    arcs: DataFrame, start_vertices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the vertices where the searches met, and all traversed edges.

    Each traversed edge has the search state key, the ``previous`` vertex and that vertex's ``paths`` count.
    """
    visited = start_vertices.selectExpr("*", "double(NULL) AS met_paths")
    meeting_points = []
    traversed_edges = []
    with out_edges(arcs) as send:
        state = snapshot(_select_frontiers(visited), moves=count_if("moves"))
        while state.count or not traversed_edges:
            frontier = state.where("moves").select(
                "pair",
                "outward",
                "paths",
                expr("id AS previous"),
                expr("hops + 1 AS hops"),
                _directed_vertex_key().alias("id"),
            )
            traversed_edges.append(
                snapshot(send(frontier).drop("src").withColumnRenamed("dst", "id")).rows
            )
            visited = snapshot(_update_visited(state.rows, traversed_edges[-1])).rows
            meeting_points.append(visited.where("met_paths IS NOT NULL"))
            state = snapshot(_select_frontiers(visited), moves=count_if("moves"))
    return snapshot(reduce(DataFrame.union, meeting_points)).rows, reduce(
        DataFrame.unionByName, traversed_edges
    )


def _select_frontiers(visited: DataFrame) -> DataFrame:
    """Drop pairs whose searches met or exhausted a frontier, and set ``moves`` on each pair's cheaper frontier."""
    cost_exprs = [
        f"struct(sum(if(fresh AND outward = {outward}, degree, NULL)) AS edges, max(hops * int(outward = {outward})) AS hops)"
        f" AS {name}"
        for outward, name in (("true", "forth"), ("false", "back"))
    ]
    pair_stats = visited.groupBy("pair").agg(
        *map(expr, cost_exprs), count("met_paths").alias("met")
    )
    directions = pair_stats.where(
        "met = 0 AND forth.edges > 0 AND back.edges > 0"
    ).selectExpr("pair", "forth <= back AS turn")
    # Safe to broadcast: there is at most one row per input pair.
    return visited.join(broadcast(directions), "pair").selectExpr(
        *_SEARCH_STATE_KEY,
        "paths",
        "degree",
        "fresh",
        "fresh AND outward = turn AS moves",
    )


def _update_visited(state: DataFrame, traversed_edges: DataFrame) -> DataFrame:
    """Add each pair's newly visited vertices, and set ``met_hops`` and ``met_paths`` where its searches meet."""
    state_cols = ["outward", "hops", "paths", "degree"]
    updates = traversed_edges.groupBy("pair", "id").agg(
        *(
            (F.sum if name == "paths" else F.max)(name).alias(f"new_{name}")
            for name in state_cols
        )
    )
    return state.join(updates, ["pair", "id"], "full").selectExpr(
        "pair",
        "id",
        *(f"if(outward IS NULL, new_{name}, {name}) AS {name}" for name in state_cols),
        "coalesce(fresh AND NOT moves, true) AS fresh",
        *(
            f"if(outward != new_outward, new_{name}, NULL) AS met_{name}"
            for name in ("hops", "paths")
        ),
    )


def _backtrack_paths(
    meeting_points: DataFrame, traversed_edges: DataFrame
) -> DataFrame:
    """Backtrack from the meeting points to both endpoints, computing each vertex's share of the paths.

    ``weight`` is the vertex's share of the pair's shortest paths divided by the number of paths leading to it.
    """
    path_totals = checkpoint(
        meeting_points.groupBy("pair").agg(expr("sum(paths * met_paths) AS total"))
    )
    with_totals = lookup(meeting_points, path_totals, ["pair"])
    shares = [
        with_totals.where("hops > 0").selectExpr(
            "pair", "id", "paths * met_paths / total AS share"
        )
    ]
    directions_expr = "stack(2, outward, hops, met_paths / total, NOT outward, met_hops, paths / total)"
    level = with_totals.selectExpr(
        "pair", "id", f"{directions_expr} AS (outward, hops, weight)"
    )
    state = checkpoint(
        level.withColumn("goes_on", col("hops") > 1), goes_on=count_if("goes_on")
    )
    while state.metrics["goes_on"]:
        path_edges = lookup(
            traversed_edges,
            state.where("goes_on").select(*_SEARCH_STATE_KEY, "weight"),
            _SEARCH_STATE_KEY,
        )
        predecessors = path_edges.selectExpr(
            "pair", "outward", "previous AS id", "hops - 1 AS hops", "paths", "weight"
        )
        level = predecessors.groupBy(*_SEARCH_STATE_KEY, "paths").agg(
            F.sum("weight").alias("weight")
        )
        state = snapshot(
            level.withColumn("goes_on", col("hops") > 1), goes_on=count_if("goes_on")
        )
        shares.append(state.rows.selectExpr("pair", "id", "paths * weight AS share"))
    return reduce(DataFrame.union, shares)
