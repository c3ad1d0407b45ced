"""Manages the shared directory for checkpoints and intermediate tables."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_PROCESS_FOLDER = f"batchmine-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure Spark can checkpoint.

    A session on one machine falls back to a temporary folder, which is removed when Python exits.
    A cluster has no fallback, because its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this process's subdirectory of the shared directory."""
    return (
        f"{ensure_checkpoint_dir(spark)}/{_PROCESS_FOLDER}/{prefix}-{uuid.uuid4().hex}"
    )


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. DataFrames that read from it become unusable."""
    if spark.sparkContext.getCheckpointDir():
        scratch_dir = spark._jvm.org.apache.hadoop.fs.Path(
            f"{ensure_checkpoint_dir(spark)}/{_PROCESS_FOLDER}"
        )
        scratch_dir.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="batchmine-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
