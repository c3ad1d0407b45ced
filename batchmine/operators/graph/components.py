"""Weakly connected components of the graph (edge direction is ignored)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, least

from batchmine.operators.graph.edges import (
    flatten_levels,
    join_endpoints,
    links,
    label_groups_by_min_id,
)
from batchmine.plans.lineage import MeasuredFrame, checkpoint, snapshot
from batchmine.plans.lookups import fits_broadcast, lookup

# Broadcasting the parent table allows several pointer jumps in one job without a shuffle.
_JUMPS_PER_BROADCAST = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)``, identifying each component by its minimum vertex id.

    Each vertex points to its minimum-id neighbour, the resulting trees are contracted to single
    vertices, and the process repeats on the contracted graph. The vertex count at least halves every
    two levels, and in a social network the first level removes nearly all edges.
    """
    remaining_edges = edges.select("src", "dst")
    levels = []
    while True:
        levels.append(_find_tree_roots(remaining_edges))
        root_edges = join_endpoints(remaining_edges, levels[-1], ["group"]).selectExpr(
            "src_group src", "dst_group dst"
        )
        contracted = snapshot(links(root_edges))
        if not contracted.count:
            return label_groups_by_min_id(flatten_levels(levels), "component")
        remaining_edges = contracted.rows


def _find_tree_roots(edges: DataFrame) -> MeasuredFrame:
    """Return ``(id, group)``, where ``group`` is the root reached by following minimum-id neighbour pointers.

    Each round of pointer jumping at least halves the remaining path lengths, so long chains are cheap.
    """
    endpoints = edges.select(
        explode(array("src", "dst")).alias("id"), least("src", "dst").alias("group")
    )
    pointers = checkpoint(endpoints.groupBy("id").agg(F.min("group").alias("group")))
    while True:
        parents = pointers.select(
            col("id").alias("group"), col("group").alias("parent")
        )
        updated = pointers.rows
        for _ in range(_JUMPS_PER_BROADCAST if fits_broadcast(parents) else 1):
            joined = lookup(updated.select("id", "group"), parents, ["group"])
            updated = joined.selectExpr(
                "id", "parent AS group", "parent != group AS moved"
            )
        pointers = snapshot(updated, moved=count_if("moved"))
        if not pointers.metrics["moved"]:
            return pointers
