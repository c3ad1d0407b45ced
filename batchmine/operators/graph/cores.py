"""K-core decomposition of the undirected graph.

The k-core is the subgraph left after repeatedly removing (peeling) vertices with degree less than k.
Peeling for each k in turn would take thousands of supersteps, so each vertex instead tracks a range
``[low, high)`` of possible core numbers, and each pass peels at several thresholds in that range
at once. The first pass tests powers of two. Later passes split each range into equal subranges
and need only the edges whose endpoints are in the same range. Chains, which would lose one
vertex per superstep, are detected by pointer jumping and removed in bulk.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, get, lit

from batchmine.operators.graph.adjacency import (
    STEPS_PER_CHECKPOINT,
    Adjacency,
    adjacency,
)
from batchmine.operators.graph.components import connected_components
from batchmine.operators.graph.edges import is_self_loop
from batchmine.plans.lineage import MeasuredFrame, checkpoint, snapshot
from batchmine.plans.lookups import lookup
from batchmine.plans.sessions import bind_to_session, create_isolated_session
from batchmine.plans.settings import shuffle_partitions

# SQL templates for a vertex's j-th threshold; threshold 0 equals its ``low``.
_EXPONENTIAL_THRESHOLD_SQL = "(shiftleft(1L, {j}) DIV 2)"
_NUM_SUBRANGES = 16
_LINEAR_THRESHOLD_SQL = f"(low + {{j}} * ceil((high - low) / {_NUM_SUBRANGES}))"
_CHECKPOINTS_PER_CASCADE = 8
# Constraint propagation through the many aliased slack columns would take longer than the supersteps themselves.
_STEP_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(id, core)``, where ``core`` is the largest k for which the vertex is in the k-core."""
    undirected_edges = snapshot(
        edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )
    core_upper_bound = math.isqrt(2 * undirected_edges.count) + 1
    with adjacency(_symmetrize_edges(undirected_edges)) as graph:
        degrees = graph.edges.groupBy(col("src").alias("id")).agg(
            count_if(~is_self_loop()).alias("support")
        )
        initial_ranges = degrees.withColumns(
            {"low": lit(0), "high": lit(core_upper_bound)}
        )
        passes = [
            _narrow_core_ranges(
                graph,
                initial_ranges,
                _EXPONENTIAL_THRESHOLD_SQL,
                core_upper_bound.bit_length(),
            )
        ]
        undirected_edges = _filter_edges_within_ranges(
            graph, passes[-1].where("unsure")
        )

    while (unresolved := passes[-1].where("unsure")).count:
        with adjacency(_symmetrize_edges(undirected_edges)) as graph:
            passes.append(
                _narrow_core_ranges(
                    graph,
                    unresolved.rows,
                    _LINEAR_THRESHOLD_SQL,
                    min(_NUM_SUBRANGES, passes[-1].metrics["widest"]) - 1,
                )
            )
            undirected_edges = _filter_edges_within_ranges(
                graph, passes[-1].where("unsure")
            )

    resolved = reduce(
        DataFrame.union, (ranges.rows.where("NOT unsure") for ranges in passes)
    )
    return resolved.select("id", col("low").cast("int").alias("core"))


def _symmetrize_edges(edges: MeasuredFrame) -> MeasuredFrame:
    symmetric_edges = edges.rows.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    return MeasuredFrame(symmetric_edges, 2 * edges.count, 2 * edges.size)


def _filter_edges_within_ranges(
    graph: Adjacency, ranges: MeasuredFrame
) -> MeasuredFrame | None:
    """Return the distinct undirected edges whose endpoints share a range, or None if ``ranges`` is empty."""
    if not ranges.count:
        return None
    candidate_edges = graph.release(
        graph.send(ranges.rows.select("id", "low")).where("src < dst")
    )
    dst_ranges = ranges.select(col("id").alias("dst"), "low")
    return snapshot(
        lookup(candidate_edges, dst_ranges, ["dst", "low"], "left_semi").select(
            "src", "dst"
        )
    )


def _narrow_core_ranges(
    graph: Adjacency, ranges: DataFrame, threshold_sql: str, num_thresholds: int
) -> MeasuredFrame:
    """Narrow each of ``ranges (id, low, high, support)`` to the interval between two consecutive thresholds.

    ``support`` is the number of neighbours whose core number is at least the vertex's ``low``.
    """
    thresholds = {
        f"slack{j}": threshold_sql.format(j=j) for j in range(1, num_thresholds + 1)
    }
    initial_state = ranges.selectExpr(
        "id",
        " + ".join(f"int({k} < high)" for k in thresholds.values()) + " AS before",
        *(
            f"if({k} < high, support - {k}, -1) AS {slack_col}"
            for slack_col, k in thresholds.items()
        ),
    )
    low_sql = threshold_sql.format(j="level")
    high_sql = threshold_sql.format(j="(level + 1)")
    narrowed = ranges.join(
        _peel(graph, initial_state, list(thresholds)).hint("merge"), "id"
    ).selectExpr(
        "id",
        f"{low_sql} AS low",
        f"least(high, {high_sql}) AS high",
        f"coalesce({low_sql} + slack, support) AS support",
    )
    width = col("high") - col("low")
    flagged = graph.release(narrowed).withColumn("unsure", width > 1)
    return snapshot(flagged, unsure=count_if("unsure"), widest=F.max(width))


def _peel(
    graph: Adjacency, initial_state: DataFrame, slack_cols: list[str]
) -> DataFrame:
    """Return ``(id, level, slack)``: the number of thresholds each vertex passes, and its slack at the highest.

    Slack is the number of neighbours a vertex can lose before it falls below a threshold.
    Once a superstep removes no vertices at a threshold, the vertices at that level have converged.
    """
    state = _with_level(initial_state, slack_cols)
    converged = []
    for num_checkpoints in count(1):
        checkpointed = _peel_until_checkpoint(graph, state, slack_cols)
        is_active = expr(
            f"level < before OR getbit({checkpointed.metrics['peeling'] or 0}L, level) = 1"
        )
        converged.append(checkpointed.rows.where(~is_active))
        if not checkpointed.metrics["peeling"]:
            return reduce(DataFrame.union, converged).select(
                "id", "level", _last_slack(slack_cols).alias("slack")
            )
        state = checkpointed.rows.where(is_active)
        if num_checkpoints % _CHECKPOINTS_PER_CASCADE == 0:
            state = _cascade_removals(graph, state, slack_cols)
            converged = [snapshot(reduce(DataFrame.union, converged)).rows]


def _peel_until_checkpoint(
    graph: Adjacency, state: DataFrame, slack_cols: list[str]
) -> MeasuredFrame:
    """Run peeling supersteps up to the next checkpoint.

    Each superstep reads the state twice, which doubles the query plan and squares its size estimate.
    """
    cached = state = bind_to_session(
        create_isolated_session(graph.edges.sparkSession, _STEP_SETTINGS), state
    ).persist()
    # With a single partition, both reads would run in the same task, where Spark cannot execute a sort twice.
    eager = shuffle_partitions(state.sparkSession) == 1
    try:
        # Materialize the cache so Spark has accurate size statistics.
        cached.count()
        for _ in range(STEPS_PER_CHECKPOINT):
            # Lazy checkpoints only truncate the plan; Spark writes just the last one in each job.
            state = _with_level(
                _propagate_removals(graph, state.checkpoint(eager), slack_cols),
                slack_cols,
            )
        return checkpoint(
            state, peeling=expr("bit_or(shiftleft(2L, before) - shiftleft(2L, level))")
        )
    finally:
        cached.unpersist()


def _cascade_removals(
    graph: Adjacency, state: DataFrame, slack_cols: list[str]
) -> DataFrame:
    """Remove all zero-slack vertices connected to a newly removed vertex by a path of zero-slack vertices.

    Each would be removed as soon as its neighbour on that path was. Pendant chains are the
    most common case, but the rule holds at every threshold.
    """
    has_failed = expr("level < before").alias("has_failed")
    candidates_df = state.where(has_failed | (_last_slack(slack_cols) == 0)).select(
        "id", "before", has_failed
    )
    candidates = snapshot(graph.release(candidates_df))
    outgoing_edges = graph.release(graph.send(candidates.rows))
    subgraph_edges = snapshot(
        lookup(
            outgoing_edges,
            candidates.select(col("id").alias("dst"), "before"),
            ["dst", "before"],
            "left_semi",
        )
    )
    components = checkpoint(
        connected_components(subgraph_edges.rows).join(candidates.rows, "id")
    ).rows
    affected_components = checkpoint(
        components.where("has_failed").select("component").distinct()
    )
    to_remove = lookup(
        components.where("NOT has_failed"),
        affected_components,
        ["component"],
        "left_semi",
    )
    flagged = state.join(
        to_remove.selectExpr("id", "before AS doomed_at").hint("merge"), "id", "left"
    )
    slack_updates = {
        slack_col: expr(f"if(doomed_at = {j}, -1, {slack_col})")
        for j, slack_col in enumerate(slack_cols, start=1)
    }
    return snapshot(
        _with_level(flagged.withColumns(slack_updates).drop("doomed_at"), slack_cols)
    ).rows


def _last_slack(slack_cols: list[str]) -> Column:
    return get(array(*slack_cols), col("level") - 1)


def _with_level(state: DataFrame, slack_cols: list[str]) -> DataFrame:
    return state.withColumn(
        "level", expr(" + ".join(f"int({slack_col} >= 0)" for slack_col in slack_cols))
    )


def _propagate_removals(
    graph: Adjacency, state: DataFrame, slack_cols: list[str]
) -> DataFrame:
    """Decrement neighbours' slack at each threshold where a vertex was just removed. No other vertices are shuffled."""
    indexed_cols = list(enumerate(slack_cols, start=1))
    messages = graph.send(state.where("level < before").select("id", "level", "before"))
    decrement_exprs = (
        expr(f"count_if(level < {j} AND {j} <= before) AS lost{j}")
        for j, _ in indexed_cols
    )
    decrements = messages.groupBy(col("dst").alias("id")).agg(*decrement_exprs)
    slack_updates = (
        f"{slack_col} - coalesce(lost{j}, 0) AS {slack_col}"
        for j, slack_col in indexed_cols
    )
    return state.join(decrements.hint("merge"), "id", "left").selectExpr(
        "id", "level AS before", *slack_updates
    )
