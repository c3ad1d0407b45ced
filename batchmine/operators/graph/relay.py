"""Propagate HyperLogLog sketches along edges without shuffling one sketch per edge.

Vertices are hash-partitioned into blocks whose sketches fit in one task. A sketch is shuffled once to
each block containing any of its receivers, along with the receiver list, and merged there in memory.
The result stays co-partitioned with the routing table for the next hop.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    hll_union_agg,
    lit,
    pmod,
    sort_array,
)

from batchmine.operators.graph.edges import is_self_loop
from batchmine.plans.iteration import create_iteration_session
from batchmine.plans.lineage import MeasuredFrame
from batchmine.plans.packed import repartition_packed
from batchmine.plans.sessions import bind_to_session, create_isolated_session
from batchmine.plans.settings import hot_key_rows, rows_per_task, shuffle_partitions
from batchmine.plans.skew import HotKeys

_SHORT_ROW_BYTES = 64


@dataclass(frozen=True)
class MessageRouter:
    """Routes sketches using cached ``routes (block, id, target, is_popular, receivers)``, partitioned by sender block."""

    routes: DataFrame
    blocks: int
    has_popular: bool

    def place(self, sketches: DataFrame) -> DataFrame:
        """Repartition ``(id, sketch)`` rows by vertex block."""
        bound_sketches = bind_to_session(self.routes.sparkSession, sketches)
        return bound_sketches.withColumn(
            "block", _block_id("id", self.blocks)
        ).repartitionById(self.blocks, "block")

    def merge(self, sketches: DataFrame) -> DataFrame:
        """Return the union of the incoming sketches for each vertex."""
        union_agg = hll_union_agg("sketch").alias("sketch")
        routed = sketches.hint("shuffle_hash").join(self.routes, ["block", "id"])
        messages = routed.where("NOT is_popular").select(
            "target", "receivers", "sketch"
        )
        if self.has_popular:
            # Pre-aggregate sketches for hot-key receivers before the shuffle to avoid overloading their blocks.
            hot_messages = routed.where("is_popular").withColumn(
                "receiver", explode("receivers")
            )
            pre_aggregated = hot_messages.groupBy("block", "target", "receiver").agg(
                union_agg
            )
            messages = messages.union(
                pre_aggregated.select("target", array("receiver"), "sketch")
            )
        shuffled = repartition_packed(
            messages.withColumnRenamed("target", "block"),
            self.blocks,
            "block",
            "sketch",
        )
        return (
            shuffled.select("block", explode("receivers").alias("id"), "sketch")
            .groupBy("block", "id")
            .agg(union_agg)
        )


@contextmanager
def relay(edges: MeasuredFrame, precision: int) -> Iterator[MessageRouter]:
    """Yield a ``MessageRouter`` for ``edges``, which must include a self-loop at every vertex.

    Checkpoint results before leaving the ``with`` block.
    """
    sketches_per_task = max(
        rows_per_task(edges.rows.sparkSession) * _SHORT_ROW_BYTES >> precision, 1
    )
    spark_conf = {
        # Avoid reshuffling rows that are already partitioned by a subset of the join keys.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        # Above this many groups, Spark falls back to sorting one sketch per edge. Allow for uneven block sizes.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": math.ceil(
            1.25 * sketches_per_task
        ),
    }
    spark = create_isolated_session(
        create_iteration_session(edges.rows.sparkSession, edges.count), spark_conf
    )
    edges_df = bind_to_session(spark, edges.rows)
    min_blocks_for_memory = math.ceil(
        edges_df.where(is_self_loop()).count() / sketches_per_task
    )
    num_blocks = max(
        min_blocks_for_memory,
        min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    hot_keys = (
        HotKeys.find(edges_df, ["dst"])
        if edges.count > hot_key_rows(spark)
        else HotKeys(["dst"], {})
    )
    route_keys = {
        "block": _block_id("src", num_blocks),
        "target": _block_id("dst", num_blocks),
        "is_popular": hot_keys.is_hot(edges_df),
    }
    partitioned = (
        edges_df.withColumns(route_keys)
        .repartitionById(num_blocks, "block")
        .withColumnRenamed("src", "id")
    )
    routes = (
        partitioned.groupBy("id", *route_keys)
        .agg(sort_array(collect_list("dst")).alias("receivers"))
        .persist()
    )
    try:
        yield MessageRouter(routes, num_blocks, bool(hot_keys.pieces))
    finally:
        routes.unpersist()


def _block_id(vertex_col: str, num_blocks: int) -> Column:
    return pmod(F.hash(vertex_col), lit(num_blocks))
