"""Reads a directory of Parquet files as a stream and commits micro-batches to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchmine.sources.store import Transaction, Store


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def start_store_query(
    stream_df: DataFrame,
    store: Store,
    update_fn: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store in a single transaction.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs until stopped; otherwise it
    processes the available data and terminates. The checkpoint is kept under the store's path. On
    restart, Spark replays the unfinished micro-batch with the same ID, and the store skips it if it
    was already committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = Store(batch_df.sparkSession, store.path).apply(
            batch_id, lambda txn: update_fn(txn, batch_df)
        )
        if not is_new:
            # Force evaluation of the replayed batch, or Spark's aggregation state will not advance.
            batch_df.write.format("noop").mode("overwrite").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.path}/stream"
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()
