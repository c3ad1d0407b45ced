"""Signed network analysis: friend/foe rankings, reciprocity and edge sign prediction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    rint,
    row_number,
    when,
)

from batchmine.operators.graph.edges import is_self_loop, signed_undirected_edges
from batchmine.plans.lineage import checkpoint, snapshot
from batchmine.plans.lookups import lookup

# Signed target in-degrees and source out-degrees (excluding the edge itself), plus the reverse edge's sign.
_FEATURES = {
    "target_friends": "log1p(friends_got - int(known <=> true))",
    "target_foes": "log1p(foes_got - int(known <=> false))",
    "source_friends": "log1p(friends_given - int(known <=> true))",
    "source_foes": "log1p(foes_given - int(known <=> false))",
    "answered_as_friend": "double(answer <=> true)",
    "answered_as_foe": "double(answer <=> false)",
}
_FEATURE_STEP = 0.25


def friend_foe_ranking(edges: DataFrame, limit: int = 100) -> DataFrame:
    """Rank the most ``liked`` and ``disliked`` accounts: ``(list_name, rank, id, fans, critics, net)``.

    ``fans`` and ``critics`` count distinct accounts, excluding self-loops. An account can count as both.
    """
    scores = (
        edges.where(~is_self_loop())
        .groupBy("src", "dst")
        .agg(
            bool_or("is_friend").alias("likes"),
            bool_or(~col("is_friend")).alias("dislikes"),
        )
        .groupBy(col("dst").alias("id"))
        .agg(count_if("likes").alias("fans"), count_if("dislikes").alias("critics"))
        .withColumn("net", col("fans") - col("critics"))
    )

    def select_top(list_name: str, order: Column) -> DataFrame:
        return (
            scores.orderBy(order, "id")
            .limit(limit)
            .withColumns({"list_name": lit(list_name), "order": order})
        )

    rank = row_number().over(Window.partitionBy("list_name").orderBy("order", "id"))
    top_accounts = select_top("liked", -col("net")).unionByName(
        select_top("disliked", col("net"))
    )
    return top_accounts.select("list_name", rank.alias("rank"), *scores.columns)


def signed_pairs(edges: DataFrame) -> DataFrame:
    """Deduplicate edges to one row per ordered pair, excluding self-loops: ``(src, dst, is_friend, answer)``.

    ``is_friend`` is true if all of the pair's edges are friend edges. ``answer`` is the sign of the
    reverse edge, or null if there is none.
    """
    symmetrize_expr = "stack(2, src, dst, forth, back, dst, src, back, forth) AS (src, dst, is_friend, answer)"
    return (
        signed_undirected_edges(edges)
        .selectExpr(symmetrize_expr)
        .where(col("is_friend").isNotNull())
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """Count friend and foe pairs by the sign of their reverse edge: ``(kind, reverse_kind, pairs, share)``."""

    def label_sign(sign_col: str) -> Column:
        return (
            when(col(sign_col), "friend").when(~col(sign_col), "foe").otherwise("none")
        )

    return (
        signed_pairs(edges)
        .groupBy(
            label_sign("is_friend").alias("kind"),
            label_sign("answer").alias("reverse_kind"),
        )
        .agg(count("*").alias("pairs"))
        .withColumn(
            "share", col("pairs") / F.sum("pairs").over(Window.partitionBy("kind"))
        )
    )


def predict_signs(
    edges: DataFrame, is_held_out: Callable[[Column, Column], Column]
) -> DataFrame:
    """Predict held-out edge signs from the remaining edges: ``(src, dst, is_friend, friend_probability)``.

    ``is_held_out`` is a predicate on an edge's source and target. The model is a logistic regression
    on the source's signed out-degrees, the target's signed in-degrees and the reverse edge's sign.
    To prevent label leakage, features exclude all held-out signs and each training edge's own sign.
    """
    src, dst = col("src"), col("dst")
    masked_pairs = signed_pairs(edges).withColumns(
        {
            "known": when(~is_held_out(src, dst), col("is_friend")),
            "answer": when(~is_held_out(dst, src), col("answer")),
        }
    )
    label = col("known")
    pairs = snapshot(masked_pairs, friends=count_if(label), foes=count_if(~label))
    friend_count = pairs.metrics["friends"]
    foe_count = pairs.metrics["foes"]
    examples = _with_features(pairs.rows)
    if friend_count and foe_count:
        probability = _fit_logistic_regression(examples.where(label.isNotNull()))
    else:
        probability = lit((friend_count + 1) / (friend_count + foe_count + 2))
    return examples.where(label.isNull()).select(
        "src", "dst", "is_friend", probability.alias("friend_probability")
    )


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Edges with the same label and rounded features are aggregated into one weighted example. Every
    edge contributes, but the optimizer iterates over feature bins instead of the full graph.
    """
    rounded = [
        (rint(col(name) / _FEATURE_STEP) * _FEATURE_STEP).alias(name)
        for name in _FEATURES
    ]
    bins = checkpoint(
        training_df.groupBy(
            col("known").cast("double").alias("label"), *rounded
        ).count()
    ).rows
    regression = LogisticRegression(
        weightCol="count", maxIter=30, tol=1e-4, regParam=1e-3
    )
    model = regression.fit(
        bins.withColumn("features", array_to_vector(array(*_FEATURES)))
    )
    terms = (
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add feature columns to ``pairs``, whose ``known`` column holds the sign, or null if held out."""
    signed_degrees = (
        pairs.selectExpr("known", "stack(2, src, true, dst, false) AS (id, gave)")
        .groupBy("id")
        .agg(
            expr("count_if(gave AND known)").alias("friends_given"),
            expr("count_if(gave AND NOT known)").alias("foes_given"),
            expr("count_if(NOT gave AND known)").alias("friends_got"),
            expr("count_if(NOT gave AND NOT known)").alias("foes_got"),
        )
    )
    checkpointed = checkpoint(signed_degrees)
    sources = checkpointed.select(col("id").alias("src"), "friends_given", "foes_given")
    targets = checkpointed.select(col("id").alias("dst"), "friends_got", "foes_got")
    features = {name: expr(feature) for name, feature in _FEATURES.items()}
    return lookup(
        lookup(pairs, sources, ["src"]), targets, ["dst"], keys_from=pairs
    ).withColumns(features)
