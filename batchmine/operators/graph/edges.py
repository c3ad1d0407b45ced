"""Edge table transformations shared by the graph operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from batchmine.plans.lineage import MeasuredFrame, checkpoint
from batchmine.plans.lookups import lookup


def is_self_loop() -> Column:
    """Return a predicate that matches edges from a vertex to itself."""
    return expr("src = dst")


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct ids of all edge endpoints as ``(id)``."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def source_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct ids of vertices with at least one out-edge as ``(id)``."""
    return edges.select(col("src").alias("id")).distinct()


def with_self_loops(edges: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return the distinct ``(src, dst)`` matching ``condition``, plus a self-loop for every input vertex."""
    flagged = edges.select(
        "src", "dst", (lit(True) if condition is None else condition).alias("keep")
    )
    stacked = flagged.selectExpr(
        "stack(3, src, dst, keep, src, src, true, dst, dst, true) AS (src, dst, keep)"
    )
    return stacked.where("keep").select("src", "dst").distinct()


def links(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as ``(src, dst)`` with ``src < dst``, excluding self-loops."""
    return (
        edges.where(~is_self_loop())
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def signed_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return ``links`` with the edge sign in each direction as ``(src, dst, forth, back)``.

    A sign is true if all edges in that direction are friend edges, false if any is not, and null if none exist.
    """
    src, dst = col("src"), col("dst")
    return (
        edges.where(~is_self_loop())
        .groupBy(least(src, dst).alias("low"), greatest(src, dst).alias("high"))
        .agg(
            bool_and(when(src < dst, col("is_friend"))).alias("forth"),
            bool_and(when(src > dst, col("is_friend"))).alias("back"),
        )
        .withColumnsRenamed({"low": "src", "high": "dst"})
    )


def join_endpoints(
    edges: DataFrame, vertices: MeasuredFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join ``vertices`` to both endpoints, adding ``columns`` as ``src_COLUMN`` and ``dst_COLUMN``."""
    joined = edges
    for endpoint in ("src", "dst"):
        prefixed_cols = [
            col(column).alias(f"{endpoint}_{column}") for column in columns
        ]
        joined = lookup(
            joined,
            vertices.select(col("id").alias(endpoint), *prefixed_cols),
            [endpoint],
            keys_from=edges,
        )
    return joined


def flatten_levels(levels: Sequence[MeasuredFrame]) -> DataFrame:
    """Map each id to its top-level group. Each ``(id, group)`` level groups the previous level's groups."""
    upper = levels[-1]
    for lower in reversed(levels[:-1]):
        parents = upper.select(col("id").alias("group"), col("group").alias("parent"))
        resolved = lookup(lower.rows.select("id", "group"), parents, ["group"], "left")
        upper = checkpoint(
            resolved.select("id", coalesce("parent", "group").alias("group"))
        )
    return upper.rows.select("id", "group")


def label_groups_by_min_id(members: DataFrame, label_col: str) -> DataFrame:
    """Label each group in ``(id, group)`` with its minimum id, returning ``(id, LABEL_COL, LABEL_COL_size)``."""
    groups = members.groupBy("group").agg(
        F.min("id").alias(label_col), count("*").alias(f"{label_col}_size")
    )
    return lookup(members, checkpoint(groups), ["group"]).select(
        "id", label_col, f"{label_col}_size"
    )
