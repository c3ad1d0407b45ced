"""PageRank by power iteration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from batchmine.operators.graph.adjacency import adjacency
from batchmine.operators.graph.edges import is_self_loop, with_self_loops
from batchmine.plans.lineage import checkpoint


def pagerank(
    edges: DataFrame,
    usable: Column | None = None,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Compute each vertex's PageRank ``(id, score)`` over the distinct ``usable`` edges, ignoring self-loops.

    The scores of dangling vertices (no such out-edge) are redistributed to all vertices, so scores sum to 1.
    """
    with adjacency(with_self_loops(edges, usable)) as graph:
        degrees = graph.edges.groupBy(col("src").alias("id")).agg(
            count_if(~is_self_loop()).alias("links")
        )
        vertices = checkpoint(
            degrees.withColumn("inflow", lit(0.0)),
            dead_ends=expr("count_if(links = 0)"),
        )
        # Each score is the sum of the vertex's incoming contributions plus a uniform base score.
        state, dangling_inflow, base_score = (
            vertices.rows,
            0.0,
            1 / max(vertices.count, 1),
        )
        for _ in range(iterations if vertices.count else 0):
            contribs = state.selectExpr(
                "id",
                "links",
                f"try_divide({damping}D * ({base_score}D + inflow), links) AS part",
            )
            incoming = graph.send(contribs).groupBy(col("dst").alias("id"))
            next_state = incoming.agg(
                expr("max(if(src = dst, links, 0)) AS links"),
                expr("sum(if(src = dst, 0, part)) AS inflow"),
            )
            dangling_mass = base_score * vertices.metrics["dead_ends"] + dangling_inflow
            base_score = (1 - damping + damping * dangling_mass) / vertices.count
            checkpointed = checkpoint(
                next_state, stranded=expr("sum(if(links = 0, inflow, 0))")
            )
            state, dangling_inflow = checkpointed.rows, checkpointed.metrics["stranded"]
    return graph.release(state).select(
        "id", (col("inflow") + base_score).alias("score")
    )
