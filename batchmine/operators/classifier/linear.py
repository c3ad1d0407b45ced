"""Linear scoring shared by both classifiers: sum per-label weights over each document's terms.

Weights are stored in wide format, with one row per term and one column (a "lane") per label. Each
term occurrence joins to one row rather than one per label, and the sums stay in whole-stage codegen.
Large label sets are split into blocks, and a term has rows only for the blocks in which it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exp,
    explode,
    explode_outer,
    get,
    lit,
    sequence,
    struct,
    when,
)

from batchmine.plans.lookups import SkewedLookupTable
from batchmine.plans.small import nested_literal

# Scores equal to this many decimals are tied, so floating-point summation order cannot change a prediction.
TIE_DECIMALS = 6

_MAX_LANES = 32


@dataclass(frozen=True)
class LabelLayout:
    """Maps labels to weight columns (lanes). Labels that do not fit in one row overflow into more ``block`` rows."""

    labels: Sequence[str]

    @property
    def width(self) -> int:
        """The number of lanes in a row."""
        return min(max(len(self.labels), 1), _MAX_LANES)

    @cached_property
    def blocks(self) -> list[list[str | None]]:
        """The labels of each block in lane order, with the last block padded with None."""
        num_slots = max(math.ceil(len(self.labels) / self.width), 1) * self.width
        padded = [*self.labels, *[None] * (num_slots - len(self.labels))]
        return [
            padded[start : start + self.width]
            for start in range(0, num_slots, self.width)
        ]

    def each_block(self) -> Column:
        """Return an expression that explodes a row into one row per block index."""
        return explode(sequence(lit(0), lit(len(self.blocks) - 1)))

    def per_lane(self, template: str) -> list[str]:
        """Render a SQL template for each lane, where ``{i}`` is the lane index and ``{slot}`` is its label index."""
        return [
            template.format(i=lane, slot=f"(block * {self.width} + {lane})")
            for lane in range(self.width)
        ]

    def per_model(self, template: str, model_prefixes: Sequence[str]) -> list[str]:
        """Apply ``per_lane`` for each model sharing a row, replacing ``{m}`` with the model's column prefix."""
        return [
            expr
            for prefix in model_prefixes
            for expr in self.per_lane(template.replace("{m}", prefix))
        ]

    def greatest(self, template: str) -> str:
        """Build a SQL expression for the maximum value across lanes."""
        return f"greatest(NULL, {', '.join(self.per_lane(template))})"

    def unstack(self, **templates: str) -> str:
        """Build a SQL ``stack`` expression that unpivots each lane into a row with the given columns."""
        values = self.per_lane(", ".join(templates.values()))
        return f"stack({self.width}, {', '.join(values)}) AS ({', '.join(templates)})"

    def slot_of(self, label_col: str) -> Column:
        """Return a label's zero-based index in ``labels``."""
        return array_position(self._label_array, col(label_col)) - 1

    def label_at(self, slot_col: str) -> Column:
        """Return the label at an index, or null for the unused lanes of the last block."""
        return get(self._label_array, slot_col)

    @cached_property
    def _label_array(self) -> Column:
        return nested_literal(list(self.labels), "array<string>")

    def widen(
        self, df: DataFrame, keys: Sequence[str], value_col: str, frequency: Column
    ) -> DataFrame:
        """Pivot ``(*keys, label, value_col)`` rows into ``(*keys, block, frequency, w0, w1, ..., leads)``.

        Only non-empty blocks produce a row. ``frequency`` is the maximum across the key's blocks,
        and ``leads`` flags the first block of each key.
        """
        lane_exprs = self.per_lane(
            f"sum(if(slot = {{slot}}, {value_col}, 0)) AS w{{i}}"
        )
        block = F.expr(f"int(greatest(slot, 0) DIV {self.width})")
        indexed = df.withColumn("slot", self.slot_of("label")).withColumn(
            "block", block
        )
        pivoted = indexed.groupBy(*keys, "block").agg(
            frequency.alias("frequency"), *map(F.expr, lane_exprs)
        )
        if len(self.blocks) == 1:
            return pivoted.withColumn("leads", lit(True))
        key_window = Window.partitionBy(*keys)
        is_first_block = col("block") == F.min("block").over(key_window)
        return pivoted.withColumns(
            {"frequency": F.max("frequency").over(key_window), "leads": is_first_block}
        )


def sum_weights(
    documents: DataFrame,
    weights: SkewedLookupTable,
    join_keys: Sequence[str],
    layout: LabelLayout,
    model_prefixes: Sequence[str] = ("",),
) -> DataFrame:
    """Return the document ``length``, ``known`` term count and per-lane weight sums for each document and block.

    All columns except ``terms`` form the document key; those in ``join_keys`` must also match in
    ``weights``. Frequent terms use a broadcast join and are summed before any shuffle, and a term
    joins only to the blocks in which it has a weight. Several models can share a row and its
    lookup, with their weight columns distinguished by ``model_prefixes``.
    """
    key_cols = [column for column in documents.columns if column != "terms"]
    matches = weights.lookup(
        documents.select(*key_cols, explode_outer("terms").alias("term")),
        [*join_keys, "term"],
    )
    count_exprs = [
        "count_if(term IS NOT NULL AND leads IS NOT FALSE) AS length",
        "count_if(leads) AS known",
    ]
    agg_exprs = [
        F.expr(expr)
        for expr in [
            *count_exprs,
            *layout.per_model("coalesce(sum({m}w{i}), 0D) AS {m}w{i}", model_prefixes),
        ]
    ]
    if len(layout.blocks) == 1:
        # Group by the document key alone to avoid a second shuffle in downstream per-document operations.
        return matches.groupBy(*key_cols).agg(
            F.expr("coalesce(max(block), 0) AS block"), *agg_exprs
        )
    all_blocks = documents.select(*key_cols, layout.each_block().alias("block"))
    combined = matches.fillna(0, ["block"]).unionByName(
        all_blocks, allowMissingColumns=True
    )
    document_totals = {
        name: F.sum(name).over(Window.partitionBy(*key_cols))
        for name in ("length", "known")
    }
    return (
        combined.groupBy(*key_cols, "block")
        .agg(*agg_exprs)
        .withColumns(document_totals)
    )


def select_best_label(scores: DataFrame, confidence: bool = False) -> DataFrame:
    """Reduce each document's ``(..., candidate, score)`` rows to its ``predicted`` label and ``score``.

    Ties go to the label that sorts first. A document with only null candidates gets an empty label
    and a score of negative infinity. The optional ``confidence`` is the predicted label's softmax
    probability, with the maximum score subtracted to avoid underflow on long documents.
    """
    key_cols = [
        column for column in scores.columns if column not in ("candidate", "score")
    ]
    candidate = col("candidate")
    score = col("score")
    best = F.min(
        when(
            candidate.isNotNull(),
            struct(-F.round(score, TIE_DECIMALS), candidate, score),
        )
    )
    agg_exprs = [
        coalesce(best["candidate"], lit("")).alias("predicted"),
        coalesce(best["score"], lit(-math.inf)).alias("score"),
    ]
    if confidence:
        scores = scores.withColumn(
            "_peak", F.max(score).over(Window.partitionBy(*key_cols))
        )
        probability = exp(best["score"] - F.max(score)) / F.sum(
            exp(score - col("_peak"))
        )
        agg_exprs.append(probability.alias("confidence"))
    return scores.groupBy(*key_cols).agg(*agg_exprs)
