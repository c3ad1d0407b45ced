"""Message propagation that persists vertex state in a store so that long runs can be resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from batchmine.functions.draws import DEFAULT_SEED
from batchmine.operators.graph.adjacency import STEPS_PER_CHECKPOINT
from batchmine.operators.graph.edges import is_self_loop
from batchmine.operators.graph.paths import search
from batchmine.operators.graph.propagation import receive_messages
from batchmine.operators.graph.sampling import (
    DEFAULT_FORWARDING_PROBABILITY,
    DEFAULT_INITIATOR_RATIO,
    live_edges,
    select_initiators,
)
from batchmine.plans.lineage import measure
from batchmine.sources.store import Transaction, Store, Table

# One row per source vertex. hop is the round in which it received the message: 0 for initiators, null if unreached.
VERTEX_STATE = Table(
    "vertex_state",
    "id bigint, hop int",
    lambda df: df.groupBy("id").agg(F.min("hop").alias("hop")),
)
LIVE_EDGES = Table("live_edges", "src bigint, dst bigint")


def get_current_state(store: Store) -> DataFrame:
    """Return ``(id, received, hop)`` for every source vertex."""
    return store.read(VERTEX_STATE).select(
        "id", col("hop").isNotNull().alias("received"), "hop"
    )


def store_initial_state(store: Store, state: DataFrame) -> bool:
    """Commit ``state (id, received)`` as round 0, unless the store is already initialized."""
    return store.apply(
        0, lambda txn: txn.replace(VERTEX_STATE, _to_initial_state(state))
    )


def apply_round(store: Store, round_no: int, messages: DataFrame) -> bool:
    """Upsert the vertices newly reached by ``messages``, unless the round is already committed."""
    reached = receive_messages(get_current_state(store), messages).select(
        "id", lit(round_no).alias("hop")
    )
    return store.apply(round_no, lambda txn: txn.add(VERTEX_STATE, reached))


def propagate_until_converged(
    store: Store,
    edges: DataFrame,
    ratio: float = DEFAULT_INITIATOR_RATIO,
    probability: float = DEFAULT_FORWARDING_PROBABILITY,
    seed: int = DEFAULT_SEED,
    rounds_per_commit: int = STEPS_PER_CHECKPOINT,
) -> DataFrame:
    """Propagate a message until a round reaches no new vertices, and return ``get_current_state(store)``.

    Each Spark job runs ``rounds_per_commit`` rounds, after which the newly reached vertices are
    committed. Calling this again with the same store resumes from the last commit.
    """
    settings = {"ratio": ratio, "probability": probability, "seed": seed}

    def initialize(txn: Transaction) -> None:
        txn.require_settings(**settings)
        sampled_edges = txn.replace(
            LIVE_EDGES, live_edges(edges, probability, seed)
        ).rows
        sources = sampled_edges.where(is_self_loop()).select(col("src").alias("id"))
        txn.replace(
            VERTEX_STATE, _to_initial_state(select_initiators(sources, ratio, seed))
        )
        txn.notes.update(rounds=0, is_quiet=False)

    def commit_rounds(reached: DataFrame, converged: bool) -> None:
        completed_rounds = store.notes["rounds"]

        def update(txn: Transaction) -> None:
            txn.add(VERTEX_STATE, reached.where(col("hop") > completed_rounds))
            txn.notes.update(
                rounds=completed_rounds + rounds_per_commit, is_quiet=converged
            )

        store.apply(completed_rounds + rounds_per_commit, update)

    if rounds_per_commit < 1:
        raise ValueError(f"A commit needs at least one round, not {rounds_per_commit}")
    store.check_settings(**settings)
    store.apply(0, initialize)
    if not store.notes["is_quiet"]:
        reached = (
            store.read(VERTEX_STATE)
            .dropna()
            .withColumn("fresh", col("hop") >= store.notes["rounds"])
        )
        search(
            measure(store.read(LIVE_EDGES)), reached, rounds_per_commit, commit_rounds
        )
    return get_current_state(store)


def _to_initial_state(state: DataFrame) -> DataFrame:
    return state.select("id", when(col("received"), 0).alias("hop"))
