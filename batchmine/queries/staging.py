"""Stage table rows, unchanged, as input files for batch jobs and streaming queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from batchmine.plans.workspace import new_scratch_path
from batchmine.sources.filesystem import HadoopFileSystem
from batchmine.sources.lines import write_lines
from batchmine.sources.store import Store
from batchmine.streaming.runner import read_parquet_stream


def stage_lines(lines: DataFrame, work_dir: str, subdir: str = "input") -> str:
    """Write ``line_text`` as text files under ``work_dir`` and return the output directory.

    Rows that cannot be written as a single line are quarantined in a sibling directory.
    """
    path = f"{work_dir}/{subdir}"
    write_lines(lines, path, text_col="line_text", rejects=f"{path}-set-aside")
    return path


def stage_stream(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet partitioned by ``batch_no`` and stream it in as many micro-batches as partitions."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "inbox")
    df.withColumn("delivery", col("batch_no")).write.partitionBy("delivery").parquet(
        staging_dir
    )
    usage = HadoopFileSystem(spark).usage(staging_dir)
    # Exclude the _SUCCESS marker and the staging directory itself, as neither belongs to a batch.
    num_files = usage.files - 1
    num_batches = usage.folders - 1
    return read_parquet_stream(
        spark,
        staging_dir,
        df.schema.toDDL(),
        math.ceil(num_files / num_batches) if num_batches else None,
    )


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in a scratch directory."""
    return Store(spark, new_scratch_path(spark, purpose))
