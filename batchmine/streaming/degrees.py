"""Incrementally maintains out-degrees and their distribution from an edge stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from batchmine.operators.graph.degrees import all_out_degrees, with_degree_probabilities
from batchmine.sources.store import Transaction, Store, Table
from batchmine.streaming.runner import start_store_query

# Both tables include vertices with degree 0 because they count toward the distribution's denominator.
OUT_DEGREES = Table(
    "out_degrees",
    "id bigint, degree bigint",
    lambda df: df.groupBy("id").agg(F.sum("degree").alias("degree")),
    lookup_key=["id"],
)
DEGREE_DISTRIBUTION = Table(
    "degree_distribution", "degree bigint, vertices bigint, probability double"
)


def start_out_degrees(
    edges: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates ``OUT_DEGREES`` and ``DEGREE_DISTRIBUTION``.

    The distribution is updated incrementally: each vertex in a micro-batch moves from its old degree
    bucket to its new one.
    """
    return start_store_query(
        edges.select("src", "dst"), store, _update_out_degrees, interval
    )


def read_degree_distribution(store: Store) -> DataFrame:
    """Return ``(degree, vertices, probability)`` for every positive degree, as of the latest commit."""
    return store.read(DEGREE_DISTRIBUTION).where(col("degree") > 0)


def _update_out_degrees(change: Transaction, edges: DataFrame) -> None:
    degree_deltas = change.add(OUT_DEGREES, all_out_degrees(edges))
    previous_degrees = change.store.history(OUT_DEGREES, degree_deltas).withColumn(
        "before", col("degree")
    )
    histogram = (
        degree_deltas.rows.unionByName(previous_degrees, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.sum("degree").alias("after"), F.sum("before").alias("before"))
        .selectExpr("stack(2, after, 1L, before, -1L) AS (degree, vertices)")
        .where(col("degree").isNotNull())
        .unionByName(change.store.read(DEGREE_DISTRIBUTION).drop("probability"))
        .groupBy("degree")
        .agg(F.sum("vertices").alias("vertices"))
    )
    change.replace(
        DEGREE_DISTRIBUTION,
        with_degree_probabilities(histogram).where(col("vertices") > 0),
    )
