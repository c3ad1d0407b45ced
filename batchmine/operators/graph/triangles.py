"""Triangle counting on the undirected graph.

Each edge is oriented away from its lower-degree endpoint. With m edges, this bounds every vertex's
out-degree by sqrt(2m), even for hubs. Each triangle is then found exactly once by intersecting the
oriented adjacency lists of an edge's endpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from batchmine.functions.evaluation import prevent_inlining
from batchmine.operators.graph.edges import (
    is_self_loop,
    join_endpoints,
    signed_undirected_edges,
)
from batchmine.plans.lineage import MeasuredFrame, checkpoint, snapshot
from batchmine.plans.lookups import lookup


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Compute each vertex's local clustering coefficient: ``(id, neighbours, triangles, coefficient)``."""
    undirected = snapshot(
        edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    ).rows
    degrees = _count_neighbours(undirected)
    triangles = _find_triangles(undirected.withColumn("is_foe", lit(False)), degrees)
    triangle_vertices = triangles.select(
        size("thirds").alias("closed"),
        posexplode(concat(array("first", "second"), "thirds")).alias("position", "id"),
    )
    counts = triangle_vertices.groupBy("id").agg(
        expr("sum(if(position < 2, closed, 1))").alias("triangles")
    )
    degree = col("neighbours").cast("double")
    coefficient = when(degree < 2, 0.0).otherwise(
        2 * col("triangles") / (degree * (degree - 1))
    )
    return (
        degrees.rows.join(counts, "id", "left")
        .fillna(0, ["triangles"])
        .withColumn("coefficient", coefficient)
    )


def signed_triangle_census(edges: DataFrame) -> DataFrame:
    """Count triangles by number of foe edges, returning four rows: ``(foe_links, triangles, share, balanced)``.

    An undirected edge is a foe edge unless every directed edge between its endpoints is a friend edge.
    """
    is_foe = expr("forth <=> false OR back <=> false")
    undirected = snapshot(
        signed_undirected_edges(edges).select("src", "dst", is_foe.alias("is_foe"))
    ).rows
    counts_per_edge = (
        _find_triangles(undirected, _count_neighbours(undirected))
        .select(
            array_contains("first_foes", col("second")).alias("is_foe"),
            size("thirds").alias("all"),
            array_intersect("first_foes", "thirds").alias("first_foes"),
            array_intersect("second_foes", "thirds").alias("second_foes"),
        )
        .withColumn("two", size(array_intersect("first_foes", "second_foes")))
        .withColumn("one", size("first_foes") + size("second_foes") - 2 * col("two"))
        .withColumn("none", col("all") - col("one") - col("two"))
    )
    counts = counts_per_edge.selectExpr(
        "sum(all) AS total",
        """array(sum(if(is_foe, 0, none)), sum(if(is_foe, none, one)),
                 sum(if(is_foe, one, two)), sum(if(is_foe, two, 0))) AS counts""",
    )
    return counts.select(
        "total", posexplode("counts").alias("foe_links", "found")
    ).select(
        "foe_links",
        coalesce("found", lit(0)).alias("triangles"),
        try_divide("found", "total").alias("share"),
        (col("foe_links") % 2 == 0).alias("balanced"),
    )


def _count_neighbours(edges: DataFrame) -> MeasuredFrame:
    endpoints = edges.select(
        explode(array("src", "dst")).alias("id"), is_self_loop().alias("is_loop")
    )
    return checkpoint(
        endpoints.groupBy("id").agg(count_if(~col("is_loop")).alias("neighbours"))
    )


def _find_triangles(edges: DataFrame, degrees: MeasuredFrame) -> DataFrame:
    """Return triangles as base edges ``(first, second)`` with an array of closing vertices, ``thirds``.

    ``first_foes`` and ``second_foes`` hold the foes in each endpoint's oriented adjacency list.
    """
    src_is_lower = "(src_neighbours < dst_neighbours OR src_neighbours = dst_neighbours AND src < dst)"
    adjacency_lists = checkpoint(
        join_endpoints(edges.where(~is_self_loop()), degrees, ["neighbours"])
        .selectExpr(
            f"if({src_is_lower}, src, dst) AS id",
            f"if({src_is_lower}, dst, src) AS other",
            "is_foe",
        )
        .groupBy("id")
        .agg(
            collect_list("other").alias("others"),
            collect_list(when(col("is_foe"), col("other"))).alias("foes"),
        )
    )

    def alias(name: str) -> MeasuredFrame:
        return adjacency_lists.select(
            col("id").alias(name),
            col("others").alias(f"{name}_others"),
            col("foes").alias(f"{name}_foes"),
        )

    joined = lookup(
        alias("first").rows.withColumn("second", explode("first_others")),
        alias("second"),
        ["second"],
    )
    common_neighbours = prevent_inlining(
        array_intersect("second_others", "first_others")
    )
    return joined.withColumn("thirds", common_neighbours).where(size("thirds") > 0)
