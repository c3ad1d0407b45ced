"""Estimate message reach with HyperLogLog sketches.

Materializing every vertex's neighbourhood takes space quadratic in the vertex count. Instead, each
vertex keeps a fixed-size sketch and merges its neighbours' sketches once per hop (HyperANF; Boldi,
Rosa and Vigna, 2011). A sketch with 2^precision registers has a relative standard error of about
1.04 / sqrt(2^precision), and is practically exact for small sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from batchmine.functions.draws import DEFAULT_SEED
from batchmine.operators.graph.adjacency import Adjacency, adjacency
from batchmine.operators.graph.edges import with_self_loops
from batchmine.operators.graph.relay import relay
from batchmine.operators.graph.sampling import (
    DEFAULT_FORWARDING_PROBABILITY,
    DEFAULT_ROUNDS,
    live_edges,
)
from batchmine.plans.lineage import checkpoint, snapshot
from batchmine.plans.small import local_table

DEFAULT_PRECISION = 9

# A multi-source search tracks each source as one bit of a signed 64-bit integer.
_SOURCES_PER_SEARCH = 63
_BATCHES_PER_PRECISION = 3
_PRECISION_STEP = 3
_MAX_PRECISION = 21


def approx_hop_plot(
    edges: DataFrame, max_hops: int = 6, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Estimate how many ordered pairs of distinct vertices are within each hop count: ``(hops, estimated_pairs)``."""
    pair_count = F.sum(hll_sketch_estimate("sketch") - 1)
    estimates = []
    graph_edges = snapshot(with_self_loops(edges))
    with relay(graph_edges, precision) as router:
        sketches = router.place(_sketch_senders(graph_edges.rows, precision))
        for _ in range(max_hops):
            checkpointed = checkpoint(sketches, pairs=pair_count)
            estimates.append(checkpointed.metrics["pairs"] or 0)
            sketches = router.merge(checkpointed.rows)
    monotonic_estimates = enumerate(accumulate(estimates, max), start=1)
    return local_table(
        edges.sparkSession, monotonic_estimates, "hops int, estimated_pairs bigint"
    )


def approx_reach(
    edges: DataFrame,
    probability: float = DEFAULT_FORWARDING_PROBABILITY,
    rounds: int = DEFAULT_ROUNDS,
    seed: int = DEFAULT_SEED,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Estimate how many sources each source would reach as the only initiator: ``(id, estimated_reach)``."""
    with adjacency(
        live_edges(edges, probability, seed).selectExpr("dst AS src", "src AS dst")
    ) as reverse_graph:
        return reverse_graph.release(
            checkpoint(
                _estimate_reach(
                    reverse_graph, reverse_graph.vertices(), rounds, precision
                )
            ).rows
        )


def select_best_initiators(
    edges: DataFrame,
    wanted: int = 10,
    probability: float = DEFAULT_FORWARDING_PROBABILITY,
    rounds: int = DEFAULT_ROUNDS,
    seed: int = DEFAULT_SEED,
    precision: int = DEFAULT_PRECISION,
    tolerance: float = 0.03,
) -> DataFrame:
    """Greedily select sources to maximize their combined reach, returning ``(rank, id, reached)``.

    Sketches estimate each source's marginal gain, then the top candidates are evaluated exactly in
    batches. A source is selected only when its gain is within ``tolerance`` of the highest upper bound
    of any other source (its exact gain, or its estimate plus three standard errors). If many sources
    are nearly tied, the sketch precision is increased. ``reached`` is exact and cumulative.
    """
    spark = edges.sparkSession
    sampled_edges = snapshot(live_edges(edges, probability, seed))
    reverse_edges = sampled_edges.select(
        col("dst").alias("src"), col("src").alias("dst")
    )
    gains: dict[int, int] = {}
    with adjacency(sampled_edges) as graph, adjacency(reverse_edges) as reverse_graph:
        sources = checkpoint(graph.vertices())
        uncovered, wanted = sources.rows, min(wanted, sources.count)
        while len(gains) < wanted:
            estimates = _estimate_reach(reverse_graph, uncovered, rounds, precision)
            unselected = sources.rows.where(~col("id").isin(list(gains))).join(
                estimates.hint("merge"), "id", "left"
            )
            batches = _iter_candidate_batches(
                checkpoint(unselected.fillna(0)).rows, precision
            )
            incumbent, max_discarded_gain = [], 0
            max_batches = _BATCHES_PER_PRECISION if precision < _MAX_PRECISION else None
            for batch, remaining_upper_bound in islice(batches, max_batches):
                candidates = incumbent + batch
                reach_masks = _compute_reach_masks(graph, candidates, rounds)
                masks = checkpoint(
                    uncovered.join(reach_masks.hint("merge"), "id", "left").fillna(
                        0, ["mask"]
                    )
                ).rows
                min_gain = (1 - tolerance) * max(
                    remaining_upper_bound, max_discarded_gain
                )
                selected, exact_gains = _pick_greedily(
                    masks, len(candidates), wanted - len(gains), min_gain
                )
                if selected:
                    gains.update(
                        {candidates[bit]: gain for bit, gain in selected.items()}
                    )
                    uncovered = _filter_uncovered(masks, selected).select("id")
                    break
                incumbent, max_discarded_gain = [
                    candidates[exact_gains.index(max(exact_gains))]
                ], max(max_discarded_gain, sorted(exact_gains)[-2])
            else:
                precision = min(precision + _PRECISION_STEP, _MAX_PRECISION)
    ranked_initiators = zip(range(1, wanted + 1), gains, accumulate(gains.values()))
    return local_table(spark, ranked_initiators, "rank int, id bigint, reached bigint")


def _sketch_senders(messages: DataFrame, precision: int) -> DataFrame:
    return messages.groupBy(col("dst").alias("id")).agg(
        hll_sketch_agg("src", precision).alias("sketch")
    )


def _merge_sketches(graph: Adjacency, sketches: DataFrame) -> DataFrame:
    return (
        graph.send(sketches)
        .groupBy(col("dst").alias("id"))
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def _estimate_reach(
    reverse_graph: Adjacency, targets: DataFrame, rounds: int, precision: int
) -> DataFrame:
    """Estimate the number of ``targets`` within ``rounds`` hops of each source, omitting sources with none."""
    if rounds < 1:
        raise ValueError(f"A message needs at least one round to travel, not {rounds}")
    sketches = _sketch_senders(reverse_graph.send(targets), precision)
    for _ in range(rounds - 1):
        sketches = _merge_sketches(reverse_graph, sketches)
    return sketches.select("id", hll_sketch_estimate("sketch").alias("estimated_reach"))


def _iter_candidate_batches(
    estimates: DataFrame, precision: int
) -> Iterator[tuple[list[int], float]]:
    """Yield batches of sources by descending estimate, each with an upper bound on any later source's gain.

    Each batch leaves one mask bit free for the best candidate from earlier batches.
    """
    batch_size = _SOURCES_PER_SEARCH - 1
    error_factor = 1 + 3 * 1.04 / 2 ** (precision / 2)
    estimate = col("estimated_reach")
    remaining = estimates
    while (
        len(top_rows := remaining.orderBy(estimate.desc(), "id").take(batch_size + 1))
        > batch_size
    ):
        next_id, next_estimate = top_rows.pop()
        yield [row.id for row in top_rows], next_estimate * error_factor
        remaining = estimates.where(
            (estimate < next_estimate)
            | ((estimate == next_estimate) & (col("id") >= next_id))
        )
    yield [row.id for row in top_rows], 0


def _compute_reach_masks(
    graph: Adjacency, candidates: list[int], rounds: int
) -> DataFrame:
    """Return ``(id, mask)``, where bit i of the mask is set if the i-th candidate reaches the vertex."""
    initial_masks = [(candidate, 1 << bit) for bit, candidate in enumerate(candidates)]
    masks = local_table(
        graph.edges.sparkSession, initial_masks, "id bigint, mask bigint"
    )
    for _ in range(rounds):
        masks = (
            graph.send(masks)
            .groupBy(col("dst").alias("id"))
            .agg(bit_or("mask").alias("mask"))
        )
    return masks


def _pick_greedily(
    masks: DataFrame, num_candidates: int, wanted: int, min_gain: float
) -> tuple[dict[int, int], list[int]]:
    """Return the selected candidates as ``{bit: exact gain}``, and the last computed gains of all candidates."""
    selected: dict[int, int] = {}
    counts_sql = ", ".join(
        f"count_if(getbit(mask, {bit}) = 1)" for bit in range(num_candidates)
    )
    while len(selected) < min(wanted, num_candidates):
        (gains,) = (
            _filter_uncovered(masks, selected)
            .selectExpr(f"array({counts_sql})")
            .first()
        )
        best_bit = max(
            (bit for bit in range(num_candidates) if bit not in selected),
            key=gains.__getitem__,
        )
        if gains[best_bit] < min_gain:
            break
        selected[best_bit] = gains[best_bit]
    return selected, gains


def _filter_uncovered(masks: DataFrame, selected: dict[int, int]) -> DataFrame:
    return masks.where(f"mask & {sum(1 << bit for bit in selected)}L = 0")
