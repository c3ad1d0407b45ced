"""Pre-partitioned edges for iterative algorithms that repeatedly join them to vertex state.

One superstep is ``graph.send(state)`` followed by a ``groupBy`` on the destination vertex.
Each stateful vertex has a self-loop that carries its value into the next superstep. The previous
state is therefore read only once, and several supersteps can run as one Spark job. When few
vertices are active, ``graph.exchange`` shuffles only their messages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from batchmine.operators.graph.edges import is_self_loop, source_vertices
from batchmine.plans.iteration import create_iteration_session
from batchmine.plans.lineage import MeasuredFrame, measure, snapshot
from batchmine.plans.lookups import fits_broadcast
from batchmine.plans.sessions import bind_to_session
from batchmine.plans.settings import hot_key_rows
from batchmine.plans.skew import HotKeys

STEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class Adjacency:
    """Cached edges, partitioned and sorted by ``src``, with high-degree vertices (hubs) salted to reduce skew.

    The edges belong to an isolated session, as do derived DataFrames until they are passed to ``release``.
    """

    edges: DataFrame
    hubs: HotKeys
    caller: SparkSession

    def release(self, df: DataFrame) -> DataFrame:
        """Rebind a DataFrame to the caller's original session."""
        return bind_to_session(self.caller, df)

    def vertices(self) -> DataFrame:
        """Return the vertices that have a self-loop: ``(id)``."""
        return source_vertices(self.edges.where(is_self_loop()))

    def send(self, state: DataFrame) -> DataFrame:
        """Join each vertex in ``state (id, ...)`` to its outgoing edges."""
        src_state = self.hubs.replicate(state.withColumnRenamed("id", "src"))
        return self.edges.join(
            src_state.hint("merge"), ["src", *self.hubs.salt_columns]
        ).drop(*self.hubs.salt_columns)

    def exchange(self, state: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate messages from active (``fresh``) vertices and left join them to ``state (id, fresh, ...)``.

        Aggregates are null for vertices that receive no messages. Only the edges of active vertices
        are joined, and state that is already partitioned by id is not shuffled.
        """
        messages = (
            self.send(state.where("fresh"))
            .groupBy(col("dst").alias("id"))
            .agg(*agg_exprs)
        )
        return state.join(messages.hint("merge"), "id", "left")


@contextmanager
def adjacency(edges: DataFrame | MeasuredFrame) -> Iterator[Adjacency]:
    """Partition and cache edges, including self-loops, within a context. Checkpoint results before exiting.

    Within the context, a superstep shuffles its messages but not the edges, and shuffles the state
    only if there are hubs. Cached partitions lost to an executor failure are recomputed from the
    materialized edges.
    """
    measured_edges = edges if isinstance(edges, MeasuredFrame) else snapshot(edges)
    spark = measured_edges.rows.sparkSession
    edges_df = bind_to_session(
        create_iteration_session(spark, measured_edges.count), measured_edges.rows
    )
    hubs = (
        HotKeys.find(edges_df, ["src"])
        if measured_edges.count > hot_key_rows(spark)
        else HotKeys(["src"], {})
    )
    partition_keys = ["src", *hubs.salt_columns]
    cached = (
        hubs.split(edges_df)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .persist()
    )
    try:
        yield Adjacency(cached, hubs, spark)
    finally:
        cached.unpersist()


@contextmanager
def out_edges(edges: DataFrame) -> Iterator[Callable[[MeasuredFrame], DataFrame]]:
    """Yield an equivalent of ``Adjacency.send`` for shallow traversals whose frontier may stay small.

    A broadcast join avoids shuffling the edges while the frontier is small enough. The edges are
    partitioned lazily, and only once, when a frontier exceeds the broadcast threshold.
    """
    with ExitStack() as stack:
        get_adjacency = cache(lambda: stack.enter_context(adjacency(measure(edges))))

        def send(frontier: MeasuredFrame) -> DataFrame:
            if fits_broadcast(frontier):
                return edges.join(
                    broadcast(frontier.rows.withColumnRenamed("id", "src")), "src"
                )
            return get_adjacency().send(frontier.rows)

        yield send
