"""Mixes sources to target weights by hash thresholds, with SQL functions alone and without sorting documents.

Each document draws a hash. A source is taken whole as often as fits into its target, and once more
for the documents whose draw lies below a threshold. The threshold is found in a histogram of words
by hash bucket, of which only the bucket on the boundary is looked at more closely. The draws are
the same for every budget, so the mix for a smaller budget is contained in that for a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from batchmine.llm.corpus import WORD, left_join_lookup, text_or_empty
from batchmine.plans.lineage import MeasuredFrame, checkpoint, snapshot
from batchmine.plans.lookups import lookup
from batchmine.plans.ranking import rank_with_running_share
from batchmine.plans.small import literal_table

Weights = Callable[[DataFrame], DataFrame]
"""Adds the column ``weight`` to a table with one row per ``source`` and its ``source_size``."""

_BUCKET_BITS = 10
_DRAW_BITS = 60


def cyclic_weights(*cycle: float) -> Weights:
    """Hand out weights in turn to the sources in code point order, the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = rank_with_running_share(
            sources, [asc_nulls_last("source")], "source_size"
        )
        turn = ((col("rank") - 1) % len(cycle)).cast("int")
        return ranked.select(
            *sources.columns,
            lit([float(weight) for weight in cycle])[turn].alias("weight"),
        )

    return weigh


def listed_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Weigh sources by name. ``None`` names the null source."""

    def weigh(sources: DataFrame) -> DataFrame:
        listed = literal_table(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sources.join(
            broadcast(listed), col("source").eqNullSafe(col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": float(others)})

    return weigh


@dataclass(frozen=True)
class MixPlan:
    """The sizes of all documents, and for each source and budget its full passes and its threshold."""

    sizes: DataFrame
    thresholds: MeasuredFrame
    budgets: Sequence[float]
    seed: int

    def report(self, budget: float = 1.0) -> DataFrame:
        """Per document: ``doc_id, size, source_size, target, taken`` (all in words), ``copies`` and ``source``."""
        joined = left_join_lookup(
            self.sizes, self._of_budget(budget), {"source_key": _source_key()}
        )
        copies = _num_copies(col("draw"), joined["epochs"], joined["threshold"])
        return joined.with_columns(
            source_size=coalesce(joined["source_size"], lit(0)),
            target=coalesce(joined["target"], lit(0.0)),
            taken=copies * col("size"),
            copies=copies,
        ).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """The rows of ``docs``, each as often as the mix takes it."""
        joined = left_join_lookup(
            docs, self._of_budget(budget), {"source_key": _source_key()}
        )
        return joined.repeated(
            _num_copies(
                _sampling_hash(self.seed), joined["epochs"], joined["threshold"]
            )
        ).with_columns()

    def _of_budget(self, budget: float) -> MeasuredFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {list(self.budgets)}, not for {budget}"
            )
        return replace(
            self.thresholds, rows=self.thresholds.rows.where(col("budget") == budget)
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan nested mixes of ``docs (doc_id, text, source)``. A budget is a multiple of the words of all documents.

    Sources share a budget by weight. A target stops at ``max_epochs`` times the source's size, and
    the excess goes to the other sources by weight. The words taken from a source miss its target
    by at most half a document, where repeated rows count as one because they draw alike.

    Null is a source like any other. A null or empty text has size 0, and a source without words
    gets nothing. The result depends on ids, texts and the seed, never on order or partitioning.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "A mix needs budgets that are not negative, and at least one epoch"
        )
    size = regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    sizes = snapshot(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_hash(seed).alias("draw")
        )
    ).rows
    totals = checkpoint(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        words=F.sum("source_size"),
    )
    sources = checkpoint(
        weights(totals.rows),
        invalid=count_if(~coalesce(col("weight") >= 0, lit(False))),
    )
    if sources.metrics["invalid"]:
        raise ValueError("Every source needs a weight that is not negative")
    words = totals.metrics["words"] or 0
    targets = [
        _allocate_targets(sources.rows, budget, budget * words, max_epochs)
        for budget in sorted(set(budgets))
    ]
    return MixPlan(
        sizes,
        _find_sampling_thresholds(sizes, reduce(DataFrame.union, targets)),
        tuple(budgets),
        seed,
    )


def _source_key() -> Column:
    return coalesce(concat(lit("+"), "source"), lit(""))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS)


def _num_copies(draw: Column, epochs: Column, threshold: Column) -> Column:
    return coalesce(epochs + (draw < threshold).cast("bigint"), lit(0))


def _allocate_targets(
    sources: DataFrame, budget: float, words: float, max_epochs: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources below their limit absorb what the others cannot."""
    limit = max_epochs * col("source_size")
    weight = col("weight")
    level, settled = 0.0, None
    while True:
        is_full = level * weight >= limit
        full, absorbed, open_weight = sources.agg(
            count_if(is_full),
            F.sum(when(is_full, limit).otherwise(0)),
            F.sum(when(~is_full, weight)),
        ).first()
        if full == settled or not open_weight:
            break
        level = max(level, (words - absorbed) / open_weight)
        settled = full
    return sources.where("source_size > 0").select(
        _source_key().alias("source_key"),
        lit(float(budget)).alias("budget"),
        "source_size",
        least(level * weight, limit.cast("double")).alias("target"),
    )


def _find_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> MeasuredFrame:
    """Narrow each boundary bucket until it holds one draw, which is taken if that comes closer to the target."""
    plan = ["source_key", "budget", "source_size", "target", "epochs"]
    wanted = "cast(round(target) AS bigint)"
    start = [
        f"{wanted} div source_size AS epochs",
        f"{wanted} % source_size AS missing",
        "0L AS prefix",
    ]
    boundaries = checkpoint(targets.selectExpr("*", *start))
    drawn = sizes.where("size > 0").select(
        _source_key().alias("source_key"), "draw", "size"
    )
    parent, levels = ["source_key", "prefix"], []
    for shift in range(_DRAW_BITS, 0, -_BUCKET_BITS):
        inside = drawn.withColumn("prefix", shiftright("draw", shift))
        if levels:
            inside = lookup(inside, boundaries.select(*parent), parent, "left_semi")
        histogram = (
            inside.groupBy(
                *parent, shiftright("draw", shift - _BUCKET_BITS).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn(
                "before",
                F.sum("words").over(Window.partitionBy(*parent).orderBy("bucket"))
                - col("words"),
            )
        )
        crossing = histogram.join(boundaries.rows, parent).where(
            "before <= missing AND missing < before + words"
        )
        narrowed = crossing.selectExpr(
            *plan,
            "missing - before AS missing",
            "bucket AS prefix",
            "low < high AS is_open",
            f"if({wanted} % source_size = 0, 0, low + if(2 * (missing - before) > words, 1, 0)) AS threshold",
        )
        level = checkpoint(narrowed, is_open=count_if("is_open"))
        levels.append(level.rows.where("NOT is_open").select(*plan, "threshold"))
        boundaries = level.where("is_open").select(*plan, "missing", "prefix")
        if not boundaries.count:
            break
    return checkpoint(reduce(DataFrame.union, levels))
