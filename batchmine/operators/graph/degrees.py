"""Vertex degrees and degree distributions. Duplicate edges and self-loops are counted.

Each analysis scans the edges once. Degrees are partially aggregated before the shuffle, so
high-degree vertices do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit, ln

from batchmine.operators.graph.edges import vertex_ids
from batchmine.plans.small import explode_literals, grand_total


def vertex_count(edges: DataFrame) -> DataFrame:
    """Return the exact vertex count as a single row ``(vertices)``."""
    return vertex_ids(edges).agg(count("*").alias("vertices"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return the out-degree of each vertex with at least one out-edge as ``(id, degree)``."""
    return edges.groupBy(col("src").alias("id")).agg(count("*").alias("degree"))


def all_out_degrees(edges: DataFrame) -> DataFrame:
    """Return the out-degree of every vertex as ``(id, degree)``, including sinks with degree 0."""
    return (
        _explode_endpoints(edges).groupBy("id").agg(count_if("is_out").alias("degree"))
    )


def with_degree_probabilities(histogram: DataFrame) -> DataFrame:
    """Add a ``probability`` column with the fraction of vertices that have each degree."""
    return histogram.withColumn(
        "probability", col("vertices") / grand_total(histogram, "vertices")
    )


def out_degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the fraction of all vertices with each positive out-degree as ``(degree, probability)``.

    The probabilities sum to less than 1 if some vertices have no out-edge.
    """
    histogram = (
        all_out_degrees(edges).groupBy("degree").agg(count("*").alias("vertices"))
    )
    return (
        with_degree_probabilities(histogram).where(col("degree") > 0).drop("vertices")
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return each vertex's degrees as ``(id, out_degree, in_degree, friends_out, friends_in)``."""
    is_out = col("is_out")
    is_friend = col("is_friend")
    return (
        _explode_endpoints(edges)
        .groupBy("id")
        .agg(
            count_if(is_out).alias("out_degree"),
            count_if(~is_out).alias("in_degree"),
            count_if(is_out & is_friend).alias("friends_out"),
            count_if(~is_out & is_friend).alias("friends_in"),
        )
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """Return one row of vertex, source, sink, edge, pair and self-loop counts, plus out-degree statistics."""
    pair_counts = edges.groupBy("src", "dst").agg(
        count("*").alias("rows"), count_if("is_friend").alias("friends")
    )
    vertex_stats = (
        _explode_endpoints(pair_counts)
        .groupBy("id")
        .agg(
            expr("sum(if(is_out, rows, 0))").alias("edges"),
            count_if("is_out").alias("distinct_pairs"),
            expr("sum(if(is_out AND src = dst, rows, 0))").alias("self_loops"),
            expr("sum(if(is_out, friends, 0))").alias("friend_edges"),
        )
    )
    return vertex_stats.agg(
        count("*").alias("vertices"),
        count_if(col("edges") > 0).alias("sources"),
        count_if(col("edges") == 0).alias("sinks"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in vertex_stats.columns[1:]
        ),
        F.max("edges").alias("max_out_degree"),
        avg("edges").alias("mean_out_degree"),
    )


def signed_degree_distributions(edges: DataFrame) -> DataFrame:
    """Compute the out-degree and in-degree distributions over all, friend and foe edges.

    Returns ``(direction, kind, degree, vertices, probability)`` for positive degrees. Probabilities
    are always relative to the total vertex count.
    """
    histogram = (
        vertex_degrees(edges)
        .selectExpr("""stack(6,
                'out', 'all', out_degree, 'out', 'friend', friends_out, 'out', 'foe', out_degree - friends_out,
                'in', 'all', in_degree, 'in', 'friend', friends_in, 'in', 'foe', in_degree - friends_in
            ) AS (direction, kind, degree)""")
        .groupBy("direction", "kind", "degree")
        .agg(count("*").alias("vertices"))
    )
    total_vertices = grand_total(
        histogram, expr("if(direction = 'out' AND kind = 'all', vertices, 0)")
    )
    return histogram.where(col("degree") > 0).withColumn(
        "probability", col("vertices") / total_vertices
    )


def fit_degree_power_law(
    edges: DataFrame, min_degrees: Sequence[int] = (5, 10, 20, 50)
) -> DataFrame:
    """Fit a power-law exponent to the tail of the degree distribution for each minimum degree.

    Returns ``(direction, min_degree, tail_vertices, tail_share, exponent)``. The exponent is the
    approximate maximum-likelihood estimate for discrete data (Clauset, Shalizi and Newman, 2009).
    """
    num_vertices = col("vertices")
    min_degree = col("min_degree")
    histogram = (
        _explode_endpoints(edges)
        .groupBy("id")
        .agg(
            count_if("is_out").alias("out_degree"),
            count_if(~col("is_out")).alias("in_degree"),
        )
        .selectExpr(
            "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("vertices"))
    )
    total_vertices = grand_total(histogram, expr("if(direction = 'out', vertices, 0)"))
    return (
        histogram.withColumn("min_degree", explode_literals(min_degrees, "int"))
        .where(col("degree") >= min_degree)
        .groupBy("direction", min_degree)
        .agg(
            F.sum(num_vertices).alias("tail_vertices"),
            F.sum(num_vertices * ln(col("degree") / (min_degree - 0.5))).alias(
                "log_excess"
            ),
        )
        .withColumn("tail_share", col("tail_vertices") / total_vertices)
        .withColumn("exponent", 1 + col("tail_vertices") / col("log_excess"))
        .drop("log_excess")
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Emit two rows per edge, one for each endpoint ``id``, with ``is_out`` true for the source."""
    return edges.selectExpr("*", "stack(2, src, true, dst, false) AS (id, is_out)")
