"""Approximates betweenness centrality by sampling shortest paths.

Sampling vertex pairs is cheapest, because a bidirectional search visits only a small part of the graph.
When few pairs are connected, it estimates total betweenness poorly, so the algorithm falls back to
full breadth-first searches (BFS) from sampled sources (Brandes and Pich, 2007).

Sources are processed in batches. A forward pass counts shortest paths level by level, and a backward
pass accumulates each vertex's dependency. A BFS level has rows ``(id, team, mask, amounts)``, where ``team``
identifies a group of sources. Each source has one lane: a mask bit that is set if the vertex is at exactly
that distance from the source, and an amount that is 0 otherwise. One message therefore covers a whole group.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, least, lit, xxhash64

from batchmine.functions.draws import DEFAULT_SEED
from batchmine.operators.graph.adjacency import Adjacency, adjacency
from batchmine.operators.graph.edges import is_self_loop, source_vertices, vertex_ids
from batchmine.operators.graph.routes import shortest_path_shares
from batchmine.plans.lineage import MeasuredFrame, checkpoint, snapshot
from batchmine.plans.small import local_table

_SOURCES_PER_GROUP = 32
_KEY = ["id", "team"]
_Z_SCORE = 3.5
# Sample variance does not reflect unsampled sources, so the sample must be large enough to expect this
# many hits in any set of sources that could shift an estimate by the absolute tolerance.
_EXPECTED_HITS = 5
# Probability that pair sampling exceeds the error tolerance for a given vertex.
_FAILURE_PROBABILITY = 1e-6
# Sampled pairs are held on the driver. Tolerances that require more pairs fall back to source sampling.
_MAX_SAMPLED_PAIRS = 100_000


@dataclass(frozen=True)
class Tolerance:
    """Error bounds: ``absolute + relative * value`` per estimate, and relative error ``of_sum`` for their sum."""

    absolute: float = 0.01
    relative: float = 0.2
    of_sum: float = 0.1


def approx_betweenness(
    edges: DataFrame,
    tolerance: Tolerance = Tolerance(),
    batch: int = 512,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each vertex's betweenness centrality over directed paths: ``(id, estimated_betweenness)``.

    Pair dependencies are summed over all ordered pairs and normalized by ``N * (N - 1)``. Self-loops and
    duplicate edges are ignored, and path length is unbounded. The per-vertex tolerance determines how many
    pairs are sampled. If their sum is not within tolerance, batches of sources are processed until all standard
    errors are well within the tolerance. The result is exact once all pairs or all sources are sampled.
    """
    if batch < 1 or tolerance.absolute <= 0:
        raise ValueError("The batch size and the absolute tolerance must be positive")
    distinct_edges = snapshot(
        edges.where(~is_self_loop()).select("src", "dst").distinct()
    )
    vertices = checkpoint(vertex_ids(edges))
    sources = checkpoint(source_vertices(distinct_edges.rows))
    totals = _estimate_from_pairs(distinct_edges, sources, tolerance, seed)
    if totals is None:
        totals = _estimate_from_sources(
            distinct_edges, vertices, sources, tolerance, batch, seed
        )
    estimate = least(
        F.sum("total") / max(vertices.count * (vertices.count - 1), 1), lit(1.0)
    )
    all_vertex_totals = vertices.rows.selectExpr("id", "0D AS total").union(totals)
    return all_vertex_totals.groupBy("id").agg(estimate.alias("estimated_betweenness"))


def _estimate_from_pairs(
    edges: MeasuredFrame, sources: MeasuredFrame, tolerance: Tolerance, seed: int
) -> DataFrame | None:
    """Estimate unnormalized betweenness ``(id, total)`` from pairs, or return None if the tolerance cannot be met."""
    targets = checkpoint(edges.rows.selectExpr("dst AS id").distinct())
    population_size = sources.count * targets.count
    sample_size = min(_required_sample_size(tolerance), population_size)
    if not 0 < sample_size <= _MAX_SAMPLED_PAIRS:
        return None
    dependencies = snapshot(
        shortest_path_shares(
            edges.rows, _sample_pairs(sources, targets, sample_size, seed)
        )
    ).rows
    pair_totals = [
        total for _, total in dependencies.groupBy("pair").sum("share").collect()
    ]
    if sample_size < population_size and not _is_sum_within_tolerance(
        pair_totals, sample_size, population_size, tolerance
    ):
        return None
    return dependencies.select(
        "id", (col("share") * (population_size / sample_size)).alias("total")
    )


def _required_sample_size(tolerance: Tolerance) -> int:
    """Return the sample size Bernstein's inequality requires for the worst-case true value, on any graph."""
    values = [0.0, *(0.99**step for step in range(2000))]
    errors = [tolerance.absolute + tolerance.relative * value for value in values]
    worst_case_factor = max(
        2 * (value + error / 3) / error**2 for value, error in zip(values, errors)
    )
    return max(math.ceil(worst_case_factor * math.log(2 / _FAILURE_PROBABILITY)), 2)


def _sample_pairs(
    sources: MeasuredFrame, targets: MeasuredFrame, sample_size: int, seed: int
) -> list[tuple[int, int]]:
    """Sample index pairs uniformly without replacement, then map only the sampled indices to vertex ids."""
    rng = random.Random(seed)
    index_pairs = set()
    endpoints = []
    while len(index_pairs) < sample_size:
        index_pairs.add((rng.randrange(sources.count), rng.randrange(targets.count)))
    for side, (vertices, indices) in enumerate(
        zip((sources, targets), zip(*sorted(index_pairs)))
    ):
        unique_indices = sorted(set(indices))
        sampled_rows = (
            vertices.rows.orderBy(xxhash64(lit(seed), lit(side), "id"), "id")
            .limit(len(unique_indices))
            .collect()
        )
        vertex_by_index = {
            index: row.id for index, row in zip(unique_indices, sampled_rows)
        }
        endpoints.append([vertex_by_index[index] for index in indices])
    return list(zip(*endpoints))


def _estimate_from_sources(
    edges: MeasuredFrame,
    vertices: MeasuredFrame,
    sources: MeasuredFrame,
    tolerance: Tolerance,
    batch: int,
    seed: int,
) -> DataFrame:
    """Estimate unnormalized betweenness ``(id, total)``, sampling batches of sources until the tolerance is met."""
    vertex_stats = vertices.select("id", expr("0D AS total"), expr("0D AS squares"))
    permuted_sources, sample_size, source_totals = (
        sources.rows.orderBy(xxhash64(lit(seed), "id"), "id"),
        0,
        [],
    )
    reversed_edges = edges.select(col("dst").alias("src"), col("src").alias("dst"))
    with adjacency(edges) as graph, adjacency(reversed_edges) as reversed_graph:
        while sample_size < sources.count and not _is_within_tolerance(
            vertex_stats, source_totals, sample_size, sources.count, tolerance
        ):
            source_ids = [
                row.id
                for row in permuted_sources.offset(sample_size).limit(batch).collect()
            ]
            levels = _count_shortest_paths(graph, source_ids)
            grouped = reduce(
                DataFrame.union,
                _accumulate_dependencies(reversed_graph, levels),
                vertex_stats.rows,
            ).groupBy("id")
            vertex_stats = checkpoint(
                grouped.agg(
                    F.sum("total").alias("total"), F.sum("squares").alias("squares")
                )
            )
            source_totals += _dependency_totals_per_source(levels)
            sample_size += len(source_ids)
    return vertex_stats.rows.select(
        "id", (col("total") * (sources.count / max(sample_size, 1))).alias("total")
    )


def _count_shortest_paths(graph: Adjacency, source_ids: list[int]) -> list[DataFrame]:
    """Return the BFS levels from distance 0, with each source's shortest path count in ``amounts``."""
    lane_assignments = [
        (vertex, *divmod(index, _SOURCES_PER_GROUP))
        for index, vertex in enumerate(source_ids)
    ]
    sources = local_table(
        graph.edges.sparkSession, lane_assignments, "id bigint, team int, lane int"
    )
    initial_counts_sql = f"transform(sequence(0, {_SOURCES_PER_GROUP - 1}), other -> double(other = lane)) AS amounts"
    frontier = checkpoint(
        sources.selectExpr(*_KEY, "1L << lane AS mask", initial_counts_sql)
    )
    levels = []
    visited = frontier.rows.selectExpr(*_KEY, "mask AS seen")
    while frontier.count:
        levels.append(frontier.rows)
        messages = _propagate_level(graph, frontier.rows).join(
            visited.hint("merge"), _KEY, "left"
        )
        unvisited = messages.selectExpr(
            *_KEY, "mask & ~coalesce(seen, 0) AS mask", "amounts"
        ).where("mask != 0")
        masked_counts = expr(
            "transform(amounts, (amount, lane) -> if(bit_get(mask, lane) = 1, amount, 0D))"
        )
        frontier = checkpoint(unvisited.withColumn("amounts", masked_counts))
        masks = visited.union(frontier.rows.select(*_KEY, "mask"))
        # A checkpoint would retain Spark's size estimate, which the join above squares at every level.
        visited = snapshot(masks.groupBy(*_KEY).agg(bit_or("seen").alias("seen"))).rows
    return levels


def _accumulate_dependencies(
    reversed_graph: Adjacency, levels: list[DataFrame]
) -> list[DataFrame]:
    """Return ``(id, total, squares)`` per level: the sum and sum of squares of dependencies per source group."""
    level_stats, successors = [], levels[-1].limit(0)
    for level in reversed(levels[1:]):
        messages = _propagate_level(reversed_graph, successors).selectExpr(
            *_KEY, "amounts AS returned"
        )
        joined = level.join(messages.hint("merge"), _KEY, "left")
        dependencies = joined.withColumn(
            "returned",
            expr(f"coalesce(returned, array_repeat(0D, {_SOURCES_PER_GROUP}))"),
        ).selectExpr(
            *_KEY,
            "mask",
            "zip_with(amounts, returned, (paths, back) -> if(paths > 0, 1 / paths + back, 0D)) AS amounts",
            "zip_with(amounts, returned, (paths, back) -> paths * back) AS shares",
        )
        sum_exprs = {
            "total": expr("aggregate(shares, 0D, (so_far, share) -> so_far + share)"),
            "squares": expr(
                "aggregate(shares, 0D, (so_far, share) -> so_far + share * share)"
            ),
        }
        successors = checkpoint(dependencies.withColumns(sum_exprs).drop("shares")).rows
        level_stats.append(successors.select("id", "total", "squares"))
    return level_stats


def _propagate_level(graph: Adjacency, level: DataFrame) -> DataFrame:
    """Propagate a level by one hop and sum the messages per lane, using map-side partial aggregation."""
    amounts = expr(
        f"array({', '.join(f'sum(amounts[{lane}])' for lane in range(_SOURCES_PER_GROUP))}) AS amounts"
    )
    return (
        graph.send(level)
        .groupBy(col("dst").alias("id"), "team")
        .agg(bit_or("mask").alias("mask"), amounts)
    )


def _dependency_totals_per_source(levels: list[DataFrame]) -> list[int]:
    """Return each source's total dependency; a target at distance ``d`` adds ``d - 1`` intermediate vertices."""
    annotated_levels = (
        level.withColumn("behind", lit(max(distance - 1, 0)))
        for distance, level in enumerate(levels)
    )
    path_counts = reduce(DataFrame.union, annotated_levels).selectExpr(
        "team", "behind", "posexplode(amounts) AS (lane, paths)"
    )
    return [
        total
        for *_, total in path_counts.where("paths > 0")
        .groupBy("team", "lane")
        .sum("behind")
        .collect()
    ]


def _margin_of_error_factor(sample_size: int, population_size: int) -> float:
    """Return the factor that converts a sample's root sum of squared deviations to its sum's margin of error.

    Includes the finite population correction for sampling without replacement.
    """
    return _Z_SCORE * math.sqrt(
        (1 - sample_size / population_size) * sample_size / (sample_size - 1)
    )


def _is_sum_within_tolerance(
    values: list[float], sample_size: int, population_size: int, tolerance: Tolerance
) -> bool:
    """Check whether the sample sum is within tolerance. Zeros may be omitted, but an empty list returns False."""
    total = sum(values)
    sum_of_squares = sum(x * x for x in values)
    margin = _margin_of_error_factor(sample_size, population_size) * math.sqrt(
        max(sum_of_squares - total * total / sample_size, 0)
    )
    return bool(values) and margin <= tolerance.of_sum * (total - margin)


def _is_within_tolerance(
    vertex_stats: MeasuredFrame,
    source_totals: list[int],
    sample_size: int,
    num_sources: int,
    tolerance: Tolerance,
) -> bool:
    """Check whether the sum and all per-vertex estimates are within tolerance after ``sample_size`` sources."""
    if sample_size < max(
        2, _EXPECTED_HITS / tolerance.absolute
    ) or not _is_sum_within_tolerance(
        source_totals, sample_size, num_sources, tolerance
    ):
        return False
    margins = _margin_of_error_factor(sample_size, num_sources) * expr(
        f"sqrt(greatest(squares - total * total / {sample_size}, 0))"
    )
    scaled_abs_tolerance = (
        tolerance.absolute
        * vertex_stats.count
        * (vertex_stats.count - 1)
        * sample_size
        / num_sources
    )
    return vertex_stats.rows.where(
        margins > scaled_abs_tolerance + tolerance.relative * (col("total") - margins)
    ).isEmpty()
