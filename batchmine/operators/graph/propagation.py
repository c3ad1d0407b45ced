"""How a chain message spreads from initiators, when each edge forwards it with some probability.

This is the independent cascade model (Kempe, Kleinberg and Tardos, 2003). Whether an edge row is
live, and would forward, depends only on the seed and the row, so a run draws just the edges out of
the vertices it reaches. Only sources, the vertices with an out-edge, take part; a message to any
other vertex is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from batchmine.functions.draws import (
    DEFAULT_SEED,
    validate_probability,
    draw,
    edge_sampling_key,
)
from batchmine.operators.graph.adjacency import out_edges
from batchmine.operators.graph.edges import source_vertices
from batchmine.operators.graph.sampling import (
    DEFAULT_FORWARDING_PROBABILITY,
    DEFAULT_INITIATOR_RATIO,
    DEFAULT_ROUNDS,
    explode_attempts,
    sample_edges,
    sample_pairs,
    select_initiators,
)
from batchmine.plans.lineage import MeasuredFrame, checkpoint, snapshot
from batchmine.plans.lookups import lookup
from batchmine.plans.small import explode_literals, local_table

_SCOPES = ("all", "friend")


def forward_messages(state: DataFrame, edges: DataFrame) -> DataFrame:
    """One message ``(src, dst)`` per edge row out of a vertex flagged in ``state (id, received)``."""
    senders = checkpoint(
        state.where("received").select(col("id").alias("src")).distinct()
    )
    return lookup(edges.select("src", "dst"), senders, ["src"], "left_semi")


def receive_messages(state: DataFrame, messages: DataFrame) -> DataFrame:
    """The vertices of ``state (id, received)`` that ``messages`` reach for the first time."""
    recipients = messages.select(col("dst").alias("id")).distinct()
    return (
        state.where(~col("received"))
        .join(recipients, "id")
        .select("id", lit(True).alias("received"))
    )


def propagate(
    edges: DataFrame,
    initiators: DataFrame | None = None,
    ratio: float = DEFAULT_INITIATOR_RATIO,
    probability: float = DEFAULT_FORWARDING_PROBABILITY,
    max_rounds: int = DEFAULT_ROUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Which sources get the message within ``max_rounds`` hops: ``(id, received)``.

    The message starts at ``initiators (id)`` or else at a drawn ``ratio`` of the sources. The run
    ends early when no message remains.
    """
    sources = _build_initial_state(edges, ratio, seed)
    starts = (
        sources.where("received")
        if initiators is None
        else checkpoint(initiators.select("id").distinct())
    )
    reached = _simulate_cascade(edges, starts, max_rounds, probability, seed)[-1]
    return sources.rows.join(reached, "id", "left").select(
        "id", col("hop").isNotNull().alias("received")
    )


def propagate_campaigns(
    edges: DataFrame,
    initiators: DataFrame,
    probability: float = DEFAULT_FORWARDING_PROBABILITY,
    max_rounds: int = DEFAULT_ROUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Whom each campaign of ``initiators (campaign, id)`` reaches, and when: ``(campaign, id, hop)``.

    All campaigns travel in the same jobs without affecting each other. They share the live edges,
    which are therefore drawn once, up front.
    """
    live = snapshot(sample_pairs(edges, probability, seed)).rows
    starts = checkpoint(initiators.select("campaign", "id").distinct())
    reached = _simulate_cascade(
        live, starts, max_rounds, probability=1, seed=seed, by=["campaign"]
    )[-1]
    return reached.join(source_vertices(edges), "id").select("campaign", "id", "hop")


def initiator_attribution(
    edges: DataFrame,
    ratio: float = DEFAULT_INITIATOR_RATIO,
    probability: float = DEFAULT_FORWARDING_PROBABILITY,
    max_rounds: int = DEFAULT_ROUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Credit each reached source to its nearest initiator: ``(initiator, credited, max_hop)``.

    Of equally near initiators the one with the smallest id is credited.
    """
    sources = _build_initial_state(edges, ratio, seed)
    reached = _simulate_cascade(
        edges, sources.where("received"), max_rounds, probability, seed
    )[-1]
    credited = reached.join(sources.rows, "id").groupBy("initiator")
    return credited.agg(count("*").alias("credited"), F.max("hop").alias("max_hop"))


def round_report(
    edges: DataFrame,
    ratio: float = DEFAULT_INITIATOR_RATIO,
    probability: float = DEFAULT_FORWARDING_PROBABILITY,
    rounds: int = DEFAULT_ROUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One row per round of forwarding, with its senders, its messages and the fate of their recipients."""
    sources = _build_initial_state(edges, ratio, seed)
    states = _simulate_cascade(
        edges, sources.where("received"), rounds, probability, seed, sample=sample_edges
    )
    figures = {
        "senders": "count_if(is_source AND hop = round_no - 1)",
        "messages": "coalesce(sum(messages), 0)",
        "recipients": "count_if(messages > 0)",
        "lost": "count_if(messages > 0 AND is_source IS NULL)",
        "already_reached": "count_if(messages > 0 AND is_source AND hop < round_no)",
        "newly_reached": "count_if(is_source AND hop = round_no)",
    }
    every_round = local_table(
        edges.sparkSession, zip(range(1, rounds + 1)), "round_no int"
    )
    return (
        _union_with_index(states, "round_no")
        .where(col("round_no") > 0)
        .join(sources.rows.withColumn("is_source", lit(True)), "id", "left")
        .unionByName(every_round, allowMissingColumns=True)
        .groupBy("round_no")
        .agg(*(expr(figure).alias(name) for name, figure in figures.items()))
    )


def reach_sweep(
    edges: DataFrame,
    probabilities_pct: Sequence[int] = (10, 25, 50, 100),
    ratio: float = DEFAULT_INITIATOR_RATIO,
    rounds: int = DEFAULT_ROUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reach over ``all`` and over ``friend`` edges: ``(scope, probability_pct, rounds, reached)``.

    One search answers for all probabilities. Each vertex keeps, over all paths to it, the smallest
    value of the path's largest draw; it is reached under every probability above that value.
    """
    sources = _build_initial_state(edges, ratio, seed)
    states = [
        sources.where("received").select(
            "id", *(lit(-1.0).alias(scope) for scope in _SCOPES)
        )
    ]
    with out_edges(edges.select("src", "dst", "is_friend")) as send:
        for _ in range(rounds):
            states.append(
                checkpoint(
                    _relax_reach_thresholds(states[-1].rows, send(states[-1]), seed)
                )
            )

    settings = product(_SCOPES, probabilities_pct, range(1, rounds + 1), [False])
    no_hits = local_table(
        edges.sparkSession,
        settings,
        "scope string, probability_pct int, rounds int, hit boolean",
    )
    return (
        _union_with_index([state.rows for state in states], "rounds")
        .where(col("rounds") > 0)
        .join(sources.rows, "id")
        .unpivot("rounds", list(_SCOPES), "scope", "needed")
        .withColumn(
            "probability_pct", explode_literals(sorted(set(probabilities_pct)), "int")
        )
        .select(
            "scope",
            "probability_pct",
            "rounds",
            (col("needed") < col("probability_pct") / 100).alias("hit"),
        )
        .unionByName(no_hits)
        .groupBy("scope", "probability_pct", "rounds")
        .agg(count_if("hit").alias("reached"))
    )


def _relax_reach_thresholds(needed: DataFrame, sent: DataFrame, seed: int) -> DataFrame:
    """Extend all paths by one edge. A pair's first ``friends`` tries are those of its friend edges."""
    counts = count("*").alias("tries"), count_if("is_friend").alias("friends")
    offers = (
        explode_attempts(sent.groupBy("src", "dst", *_SCOPES).agg(*counts))
        .withColumn("draw", draw(edge_sampling_key(seed)))
        .selectExpr(
            "dst", "greatest(all, draw)", "greatest(friend, if(k <= friends, draw, 1))"
        )
    )
    return (
        needed.union(offers)
        .groupBy("id")
        .agg(*(F.min(scope).alias(scope) for scope in _SCOPES))
    )


def _build_initial_state(edges: DataFrame, ratio: float, seed: int) -> MeasuredFrame:
    return checkpoint(
        select_initiators(source_vertices(edges), ratio, seed),
        received=count_if("received"),
    )


def _simulate_cascade(
    edges: DataFrame,
    starts: MeasuredFrame,
    max_rounds: int,
    probability: float,
    seed: int,
    by: Sequence[str] = (),
    sample: Callable[..., DataFrame] = sample_pairs,
) -> list[DataFrame]:
    """The state at the start and after each round, until the rounds or the senders run out.

    A state has a row ``(*by, id, hop, initiator, messages)`` for each start and each vertex sent a
    message so far, whether or not it is a source. ``messages`` counts what ``sample`` let through
    to it in the latest round.
    """
    validate_probability(probability)
    if max_rounds < 0:
        raise ValueError(f"The number of rounds cannot be negative: {max_rounds}")
    senders = starts.select(
        *by, "id", *map(expr, ("0 AS hop", "id AS initiator", "0L AS messages"))
    )
    states = [senders.rows]
    carried = [*by, "hop", "initiator"]
    with out_edges(edges.select("src", "dst")) as send:
        while senders.count and len(states) <= max_rounds:
            tried = send(senders.select("id", *carried))
            messages = (
                tried if probability == 1 else sample(tried, probability, seed, carried)
            )
            state = checkpoint(
                _deliver_messages(states[-1], messages, by), fresh=count_if("fresh")
            )
            senders = state.where("fresh")
            states.append(state.rows.drop("fresh"))
    return states


def _deliver_messages(
    state: DataFrame, messages: DataFrame, by: Sequence[str]
) -> DataFrame:
    """The next state, in which the vertices reached for the first time are ``fresh``."""
    return (
        state.selectExpr(*by, "id", "hop", "initiator", "false AS is_message")
        .union(messages.selectExpr(*by, "dst", "hop + 1", "initiator", "true"))
        .groupBy(*by, "id")
        .agg(
            expr("min(hop) AS hop"),
            expr(
                "coalesce(min(if(is_message, NULL, initiator)), min(initiator)) AS initiator"
            ),
            expr("count_if(is_message) AS messages"),
            expr("bool_and(is_message) AS fresh"),
        )
    )


def _union_with_index(states: Sequence[DataFrame], column: str) -> DataFrame:
    return reduce(
        DataFrame.union,
        (state.withColumn(column, lit(number)) for number, state in enumerate(states)),
    )
