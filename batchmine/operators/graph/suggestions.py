"""Friend-of-friend recommendations, excluding an account's existing out-neighbours.

Two-hop paths far outnumber edges, so they are not shuffled as individual rows. Each account receives its
friends' adjacency lists as arrays, and its candidates are counted and ranked in the receiving task.

Expanding every list would produce the cross product of a hub's in-neighbours and out-neighbours. To avoid this,
an account's highest-degree friend (``busiest``) is handled separately if its list is much larger than the rest.
That hub adds one vote to each of its friends that is also reached through other friends. Candidates reached only
through the hub are all tied, so only the few with the smallest ids need to be considered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from batchmine.operators.graph.edges import is_self_loop
from batchmine.operators.joins import broadcast_join
from batchmine.plans.lineage import MeasuredFrame, checkpoint, snapshot
from batchmine.plans.lookups import lookup
from batchmine.plans.ranking import rank_with_running_share, top_per_group
from batchmine.plans.sessions import bind_to_session, create_isolated_session
from batchmine.plans.settings import (
    ADAPTIVE_ENABLED,
    SHUFFLE_PARTITIONS,
    rows_per_task,
    shuffle_partitions,
)

_IDS_PER_LIST = 256
# Approximate number of array elements that take the same space as one exploded candidate row.
_LISTED_IDS_PER_ROW = 8
_SPLITS_PER_TASK = 8


def suggest_friends(edges: DataFrame, limit: int = 10) -> DataFrame:
    """Return each account's top candidates by ``via_friends``, then id: ``(id, rank, suggested, via_friends)``.

    B is a friend of A if every edge from A to B is a friend edge. ``via_friends`` counts the account's
    friends that have the candidate as a friend. The account itself and its out-neighbours are excluded.
    """
    pairs = snapshot(
        edges.where(~is_self_loop())
        .groupBy("src", "dst")
        .agg(bool_and("is_friend").alias("likes"))
    ).rows
    ranked = rank_with_running_share(
        pairs.where("likes").withColumn("one", lit(1)), ["src", "dst"], "one"
    )
    likes = snapshot(
        ranked.selectExpr("src AS via", "dst AS suggested", "rank AS place")
    )
    friendships = likes.rows.selectExpr("via AS id", "suggested AS via")
    accounts = _plan_account_splits(friendships, likes.rows, pairs, limit)
    skewed = accounts.where("is_special").select("id", "busiest", "pieces")

    spark = edges.sparkSession
    num_tasks = max(
        shuffle_partitions(spark),
        math.ceil((accounts.metrics["paths"] or 0) / rows_per_task(spark)),
    )
    # The adjacency list join has a large fan-out, so AQE must not coalesce its partitions based on input size.
    join_partitions = max(shuffle_partitions(spark), num_tasks // _LISTED_IDS_PER_ROW)
    session = create_isolated_session(
        spark, {ADAPTIVE_ENABLED: "false", SHUFFLE_PARTITIONS: join_partitions}
    )
    non_hubs = snapshot(
        lookup(friendships, skewed, ["id"], "left").where(
            "via IS DISTINCT FROM busiest"
        )
    ).rows
    chunks = likes.rows.groupBy("via", expr(f"place DIV {_IDS_PER_LIST}"))
    lists = snapshot(
        chunks.agg(sort_array(collect_list("suggested")).alias("ids")).select(
            "via", "ids"
        )
    )
    votes = (
        broadcast_join(bind_to_session(session, non_hubs), lists, "via")
        .withColumn("votes", lit(1))
        .drop("via")
    )
    with_hub = accounts.rows.where("busiest IS NOT NULL")
    indices = with_hub.selectExpr(
        "id",
        "busiest",
        "pieces",
        "explode(sequence(first, last)) AS place",
        "0 AS votes",
    )
    from_hub = lookup(
        indices, likes.select("place", "suggested"), ["place"]
    ).withColumn("ids", array("suggested"))
    exclusions = lookup(
        pairs.selectExpr("src AS id", "array(dst) AS ids", "-1 AS votes"),
        skewed,
        ["id"],
        "left",
    )
    candidates = votes.unionByName(from_hub.drop("place", "suggested")).unionByName(
        exclusions
    )
    shortlist = snapshot(_select_top_candidates(candidates, num_tasks, limit)).rows

    hub_likes = likes.select(col("via").alias("busiest"), "suggested", "place")
    scored = (
        lookup(
            shortlist.where("busiest IS NOT NULL"),
            hub_likes,
            ["busiest", "suggested"],
            "left",
        )
        .unionByName(shortlist.where("busiest IS NULL"), allowMissingColumns=True)
        .selectExpr("id", "suggested", "votes + int(place IS NOT NULL) AS via_friends")
    )
    top_candidates = top_per_group(
        scored, "id", [desc("via_friends"), "suggested"], limit
    )
    return top_candidates.select("id", "rank", "suggested", "via_friends")


def _plan_account_splits(
    friendships: DataFrame, likes: DataFrame, pairs: DataFrame, limit: int
) -> MeasuredFrame:
    """Plan skew handling for each account: ``(id, busiest, first, last, pieces)``.

    ``busiest`` is the hub friend to handle separately, if any, and ``pieces`` is the number of splits
    for the remaining ``paths``. The positions ``first`` to ``last`` cover enough of the hub's adjacency
    list to leave ``limit`` candidates after exclusions.
    """
    list_stats = checkpoint(
        likes.groupBy("via").agg(
            count("*").alias("size"), F.min("place").alias("first")
        )
    )
    by_account = lookup(friendships, list_stats, ["via"]).groupBy("id")
    friend_stats = by_account.agg(
        F.max(struct("size", "via", "first")).alias("list"),
        F.sum("size").alias("total"),
    )
    out_degrees = pairs.groupBy(col("src").alias("id")).count()
    has_hub = (
        f"list.size > {_LISTED_IDS_PER_ROW} * (total - list.size + count + {limit})"
    )
    accounts = friend_stats.join(out_degrees, "id").selectExpr(
        "id",
        f"if({has_hub}, list.via, NULL) AS busiest",
        "list.first",
        f"list.first + least(list.size - 1, count + {limit}) AS last",
        f"total + count - if({has_hub}, list.size - {limit}, 0) AS paths",
    )
    splits = ceil(col("paths") * _SPLITS_PER_TASK / rows_per_task(pairs.sparkSession))
    flagged = accounts.withColumns(
        {"pieces": splits, "is_special": col("busiest").isNotNull() | (splits > 1)}
    )
    return snapshot(flagged, paths=F.sum("paths"), is_special=count_if("is_special"))


def _select_top_candidates(
    candidates: DataFrame, num_partitions: int, limit: int
) -> DataFrame:
    """Sum votes per candidate from ``(id, busiest, pieces, ids, votes)`` and keep those that may make the top ``limit``.

    A vote of -1 excludes the candidate. For accounts with multiple splits, the arrays are exploded and
    hash-partitioned by candidate, so each candidate is counted in exactly one split.
    """
    id_chunks = explode(
        expr("if(pieces > 1, transform(ids, one -> array(one)), array(ids))")
    )
    rank = row_number().over(
        Window.partitionBy("id", "piece").orderBy(desc("votes"), "suggested")
    )
    return (
        candidates.withColumn("ids", id_chunks)
        .selectExpr(
            "id",
            "if(pieces > 1, pmod(xxhash64(ids[0]), pieces), 0) AS piece",
            "busiest",
            "ids",
            "votes",
        )
        .repartition(num_partitions, "id", "piece")
        .withColumn("suggested", explode("ids"))
        .where("id != suggested")
        .groupBy("id", "piece", "busiest", "suggested")
        .agg(F.sum("votes").alias("votes"), F.min("votes").alias("lowest"))
        .where("lowest >= 0")
        .select("id", "busiest", "suggested", "votes", rank.alias("standing"))
        .where(f"standing <= {limit} OR busiest IS NOT NULL")
        .drop("standing")
    )
