"""Softmax regression with one weight per label and term, trained by gradient descent.

Weights are stored in a DataFrame, so the vocabulary needs no feature hashing and does not have to fit
on one machine. A document's logit for a label is the sum of its term weights divided by the
square root of its length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    ln,
    pmod,
    xxhash64,
)

from batchmine.operators.classifier.linear import (
    TIE_DECIMALS,
    LabelLayout,
    select_best_label,
    sum_weights,
)
from batchmine.plans.iteration import create_iteration_session
from batchmine.plans.lineage import MeasuredFrame, checkpoint, snapshot
from batchmine.plans.lookups import SkewedLookupTable
from batchmine.plans.sessions import bind_to_session
from batchmine.plans.small import collect_bounded, local_table

# Added to a term's frequency when its gradient is averaged, so rare terms get smaller updates.
_RARE_TERM_DAMPING = 5
_VALIDATION_FOLDS = 5
_MIN_VALIDATION_DOCUMENTS = 30
_ROUNDING = 1e-9
_EXAMPLE_COLUMNS = ["doc_id", "target", "is_checked"]
# The main and trial models share rows, so each term is looked up and shuffled once for both.
_MODEL_PREFIXES = ["", "trial_"]


class SoftmaxModel(NamedTuple):
    """A trained model, stored as ``labels (label)`` and ``weights (term, frequency, label, weight)``."""

    labels: DataFrame
    weights: DataFrame

    def save(self, path: str, mode: str = "errorifexists") -> None:
        """Write both tables as Parquet."""
        self.weights.write.mode(mode).parquet(f"{path}/weights")
        self.labels.coalesce(1).write.mode(mode).parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SoftmaxModel:
        """Read a saved model."""
        labels = spark.read.schema("label string").parquet(f"{path}/labels")
        weights_schema = "term string, frequency bigint, label string, weight double"
        return cls(labels, spark.read.schema(weights_schema).parquet(f"{path}/weights"))


def train_softmax(
    documents: DataFrame, learning_rate: float = 4.0, tolerance: float = 0.01
) -> SoftmaxModel:
    """Minimize cross-entropy on ``documents (doc_id, label, terms)`` with full-batch gradient descent.

    A trial model is trained alongside the main model with a hash-based 20% validation split held out.
    Its validation loss controls step acceptance and early stopping. ``learning_rate`` is the initial
    rate: it doubles until a step is rejected, and a rejected step is retried at half the rate.
    Training stops once the loss improvement per document drops below ``tolerance``. If the validation
    split is too small, the training loss is used instead.
    """
    if not (learning_rate > 0 and tolerance > 0):
        raise ValueError("The learning rate and the tolerance must be positive")
    spark = documents.sparkSession
    is_validation = pmod(xxhash64("doc_id"), lit(_VALIDATION_FOLDS)) == 0
    labeled = documents.where(col("label").isNotNull())
    has_terms = array_size("terms") > 0
    count_exprs = (
        F.sum(array_size("terms")),
        count_if(has_terms),
        count_if(has_terms & is_validation),
    )
    label_stats = collect_bounded(labeled.groupBy("label").agg(*count_exprs), "labels")
    num_tokens, num_train, num_val = (
        sum(row[index] or 0 for row in label_stats) for index in (1, 2, 3)
    )
    layout = LabelLayout([row.label for row in label_stats])
    weight_fields = layout.per_model("{m}w{i} double", _MODEL_PREFIXES)
    fields = ["block int, term string, frequency bigint, leads boolean", *weight_fields]

    encoded = bind_to_session(
        create_iteration_session(spark, num_tokens), labeled
    ).select(
        "doc_id",
        layout.slot_of("label").alias("target"),
        is_validation.alias("is_checked"),
        "terms",
    )
    examples = checkpoint(
        encoded.repartition(*_EXAMPLE_COLUMNS).sortWithinPartitions(*_EXAMPLE_COLUMNS)
    ).rows
    current = _compute_loss_and_gradients(
        examples, MeasuredFrame(local_table(spark, [], ", ".join(fields)), 0, 0), layout
    )
    rate_multiplier, prev_improvement = 2, 0.0
    while current.count:
        candidate = _compute_loss_and_gradients(
            examples, _apply_gradient_step(current, learning_rate, layout), layout
        )
        train_improvement, val_improvement = (
            current.metrics[name] - candidate.metrics[name]
            for name in ("loss", "checked_loss")
        )
        improvement = (
            val_improvement / num_val
            if num_val >= _MIN_VALIDATION_DOCUMENTS
            else train_improvement / num_train
        )
        if train_improvement > 0 and improvement > 0:
            current, learning_rate = candidate, learning_rate * rate_multiplier
            if improvement < min(tolerance, prev_improvement):
                break
            prev_improvement = improvement
        elif -_ROUNDING < train_improvement / num_train < tolerance:
            break
        else:
            rate_multiplier = 1
            learning_rate = learning_rate / 2

    wide_weights = bind_to_session(spark, current.rows)
    slot_weights = wide_weights.selectExpr(
        "term", "frequency", layout.unstack(slot="{slot}", weight="w{i}")
    )
    weights = slot_weights.select(
        "term", "frequency", layout.label_at("slot").alias("label"), "weight"
    )
    return SoftmaxModel(
        local_table(spark, zip(layout.labels), "label string"),
        weights.where("label IS NOT NULL"),
    )


def predict_softmax(documents: DataFrame, model: SoftmaxModel) -> DataFrame:
    """Predict labels, replacing ``terms`` with ``predicted`` and ``confidence``. ``doc_id`` must be unique."""
    layout = LabelLayout([row.label for row in collect_bounded(model.labels, "labels")])
    weights = checkpoint(
        layout.widen(model.weights, ["term"], "weight", F.max("frequency"))
    )
    passthrough_cols = [column for column in documents.columns if column != "terms"]
    scores = (
        sum_weights(documents, SkewedLookupTable(weights, "frequency"), [], layout)
        .selectExpr(
            *passthrough_cols,
            layout.unstack(slot="{slot}", score="w{i} / sqrt(greatest(length, 1))"),
        )
        .select(*passthrough_cols, layout.label_at("slot").alias("candidate"), "score")
    )
    confidence = coalesce(F.round("confidence", TIE_DECIMALS), lit(0.0))
    return select_best_label(scores, confidence=True).select(
        *passthrough_cols, "predicted", confidence.alias("confidence")
    )


def _apply_gradient_step(
    state: MeasuredFrame, learning_rate: float, layout: LabelLayout
) -> MeasuredFrame:
    step_sql = (
        f"{learning_rate}D * {{m}}g{{i}} / ({{m}}frequency + {_RARE_TERM_DAMPING})"
    )
    update_exprs = layout.per_model(
        "{m}w{i} + " + step_sql + " AS {m}w{i}", _MODEL_PREFIXES
    )
    return state.select(
        "block", "term", "frequency", *map(expr, ["block = 0 AS leads", *update_exprs])
    )


def _compute_loss_and_gradients(
    examples: DataFrame, weights: MeasuredFrame, layout: LabelLayout
) -> MeasuredFrame:
    """Return weights ``w0, ...`` and negative gradients ``g0, ...``, plus their ``trial_``-prefixed equivalents.

    The ``loss`` metric is the main model's training loss; ``checked_loss`` is the trial model's validation loss.
    """
    agg_exprs = [
        "count(*) AS frequency",
        "count_if(NOT is_checked) AS trial_frequency",
        "sum(loss) AS loss",
        "sum(if(is_checked, trial_loss, 0)) AS checked_loss",
        *layout.per_model("sum({m}g{i}) AS {m}g{i}", _MODEL_PREFIXES),
    ]
    key_cols = ["block", "term"]
    gradients = (
        examples.join(
            _residuals(examples, weights, layout).hint("merge"), _EXAMPLE_COLUMNS
        )
        .withColumn("term", explode("terms"))
        .where(col("term").isNotNull())
        .groupBy(*key_cols)
        .agg(*map(expr, agg_exprs))
    )
    joined = gradients.join(
        weights.rows.drop("frequency").hint("merge"), key_cols, "left"
    )
    state = joined.selectExpr(
        *gradients.columns,
        *layout.per_model("coalesce({m}w{i}, 0D) AS {m}w{i}", _MODEL_PREFIXES),
    )
    return snapshot(state, loss=F.sum("loss"), checked_loss=F.sum("checked_loss"))


def _residuals(
    examples: DataFrame, weights: MeasuredFrame, layout: LabelLayout
) -> DataFrame:
    """Compute one term occurrence's contribution to the loss and negative gradient, per document and block."""
    doc_window = Window.partitionBy(*_EXAMPLE_COLUMNS)
    logit_sql = f"if({{slot}} < {len(layout.labels)}, {{m}}w{{i}} / sqrt(length), double('-inf')) AS {{m}}m{{i}}"
    residual_sql = (
        "(double({slot} = target) - exp({m}m{i} - {m}log_mass)) / sqrt(length)"
    )

    def sum_lanes(template: str, model_prefix: str) -> Column:
        return expr(" + ".join(layout.per_model(template, [model_prefix])))

    max_logits = {
        m: array_max(array(layout.per_model("{m}m{i}", [m]))) for m in _MODEL_PREFIXES
    }
    losses = {
        m: sum_lanes("if({slot} = target, {m}log_mass - {m}m{i}, 0)", m)
        for m in _MODEL_PREFIXES
    }
    return (
        sum_weights(
            examples,
            SkewedLookupTable(weights, "frequency"),
            [],
            layout,
            _MODEL_PREFIXES,
        )
        .where(col("length") > 0)
        .selectExpr(
            *_EXAMPLE_COLUMNS,
            "block",
            "length",
            *layout.per_model(logit_sql, _MODEL_PREFIXES),
        )
        .withColumns(
            {f"{m}peak": F.max(max_logits[m]).over(doc_window) for m in _MODEL_PREFIXES}
        )
        .withColumns(
            {
                f"{m}mass": F.sum(sum_lanes("exp({m}m{i} - {m}peak)", m)).over(
                    doc_window
                )
                for m in _MODEL_PREFIXES
            }
        )
        .withColumns(
            {f"{m}log_mass": col(f"{m}peak") + ln(f"{m}mass") for m in _MODEL_PREFIXES}
        )
        .withColumns({f"{m}loss": losses[m] / col("length") for m in _MODEL_PREFIXES})
        .selectExpr(
            *_EXAMPLE_COLUMNS,
            "block",
            "loss",
            "trial_loss",
            *layout.per_model(residual_sql + " AS g{i}", [""]),
            *layout.per_model(
                f"if(is_checked, 0, {residual_sql}) AS trial_g{{i}}", ["trial_"]
            ),
        )
    )
