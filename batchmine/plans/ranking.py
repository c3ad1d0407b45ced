"""Ranking helpers that avoid sorting an entire table or skewed group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
)

from batchmine.plans.lineage import checkpoint
from batchmine.plans.settings import shuffle_partitions
from batchmine.plans.small import collect_bounded, literal_table


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered in a new ``rank`` column.

    Spark applies the limit both before and after the shuffle, so each task emits at most ``limit``
    rows per group.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def top_shares_per_group(
    df: DataFrame, group_col: str, amount_col: str, tiebreaker_col: str, limit: int
) -> DataFrame:
    """Return each group's top rows by amount, with their ``rank`` and ``share`` of the group total."""
    totals_df = df.groupBy(group_col).agg(F.sum(amount_col).alias("_total"))
    top_df = top_per_group(df, group_col, [desc(amount_col), tiebreaker_col], limit)
    return (
        top_df.join(totals_df, group_col)
        .withColumn("share", col(amount_col) / col("_total"))
        .drop("_total")
    )


def rank_with_running_share(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a global ``rank`` and the cumulative ``running_share`` of the integer column ``amount_col``.

    Rows are range-partitioned and ranked within each partition. The results are then offset by the
    row count and total amount of preceding partitions, which requires collecting one row per partition.
    """
    spark = df.sparkSession
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    ).rows
    summary_df = partitioned_df.groupBy("_range").agg(
        count("*").alias("rows"), F.sum(amount_col).alias("amount")
    )

    offsets = []
    cumulative_rows = 0
    cumulative_amount = 0
    for summary in collect_bounded(
        summary_df, "ranges", max(shuffle_partitions(spark), 100_000)
    ):
        offsets.append((summary["_range"], cumulative_rows, cumulative_amount))
        cumulative_rows += summary["rows"]
        cumulative_amount += summary["amount"]
    offsets_df = literal_table(
        spark, offsets, "_range int, _rows_before bigint, _amount_before bigint"
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_amount = col("_amount_before") + F.sum(amount_col).over(running_window)
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        (col("_rows_before") + row_number().over(running_window)).alias("rank"),
        try_divide(running_amount, lit(cumulative_amount)).alias("running_share"),
    )
