"""Approximate monthly statistics computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    year,
)

from batchmine.operators.temperatures import (
    DEFAULT_MINIMUM_QUALITY,
    passes_quality_check,
)


def approx_monthly_quantiles(
    readings: DataFrame,
    minimum_quality: float = DEFAULT_MINIMUM_QUALITY,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly quantiles of quality-filtered readings: ``(year, month, readings, p05, p50, p95)``.

    Each quantile is an observed temperature with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy)
    return (
        readings.where(passes_quality_check(minimum_quality))
        .groupBy("year", "month")
        .agg(count("*").alias("readings"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: col("quantiles")[index]
                for index, name in enumerate(("p05", "p50", "p95"))
            }
        )
        .drop("quantiles")
    )


def monthly_vertex_sketches(edges: DataFrame, precision: int = 14) -> DataFrame:
    """Aggregate timestamped ``edges (src, dst, created_at)`` by month: ``(year, month, edges, sketch)``.

    The HyperLogLog sketch of a month's vertices takes at most 2^precision bytes. The default has a
    standard error of 0.8%.
    """
    return (
        edges.where(col("created_at").isNotNull())
        .select(
            year("created_at").alias("year"),
            month("created_at").alias("month"),
            "src",
            "dst",
        )
        .withColumn("id", explode(array("src", "dst")))
        .groupBy("year", "month")
        .agg(
            expr("count(*) DIV 2").alias("edges"),
            hll_sketch_agg("id", precision).alias("sketch"),
        )
    )


def approx_vertex_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct vertex counts from monthly sketches.

    Returns ``(year, month, edges, active_vertices, vertices_so_far)``. The window processes one row
    per calendar month regardless of the number of edges.
    """
    cumulative_window = Window.orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "year",
        "month",
        "edges",
        hll_sketch_estimate("sketch").alias("active_vertices"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "vertices_so_far"
        ),
    )
