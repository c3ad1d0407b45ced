"""Computes monthly average temperatures from archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchmine.operators.temperatures import DEFAULT_MINIMUM_QUALITY, monthly_average
from batchmine.plans.lineage import checkpoint
from batchmine.sources.filesystem import resolve_save_mode
from batchmine.sources.temperature_files import read_temperatures
from batchmine.sources.tsv import read_tsv, write_tsv


def run_monthly_average(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    minimum_quality: float = DEFAULT_MINIMUM_QUALITY,
    rejects: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Average the readings that meet the quality threshold, and write year, month and mean temperature.

    The result is checkpointed before writing, so invalid input cannot destroy existing output.
    """
    mode = resolve_save_mode(spark, [input_path], [output_path, rejects], overwrite)
    readings = read_temperatures(spark, input_path, rejects, mode)
    write_tsv(
        checkpoint(monthly_average(readings, minimum_quality=minimum_quality)).rows,
        output_path,
        mode,
    )
    return read_tsv(spark, output_path, "year int, month int, average double")
