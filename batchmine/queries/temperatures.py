"""Monthly means and station reports over ``reading_lines`` and ``readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchmine.incremental.deliveries import iter_deliveries
from batchmine.incremental.monthly_means import MONTHLY_MEANS, upsert_readings
from batchmine.jobs.monthly_average import run_monthly_average
from batchmine.operators import summaries, temperatures
from batchmine.plans.lineage import snapshot
from batchmine.plans.workspace import new_scratch_path
from batchmine.queries.staging import create_scratch_store, stage_lines, stage_stream
from batchmine.sources.tables import as_readings, load_table
from batchmine.streaming.monthly_means import RUNNING_MEANS, start_monthly_means


def monthly_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly means from the temperature archive's text files and write them as TSV."""
    work_dir = new_scratch_path(spark, "monthly-average")
    archive_path = stage_lines(load_table(spark, folder, "reading_lines"), work_dir)
    return run_monthly_average(
        spark, archive_path, f"{work_dir}/output", rejects=f"{work_dir}/rejects"
    )


def filter_min_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings that meet the minimum quality threshold."""
    return temperatures.filter_min_quality(load_table(spark, folder, "readings"))


def monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly means of the valid readings that meet the quality threshold."""
    return temperatures.monthly_average(
        _load_readings(spark, folder).where(temperatures.is_valid_reading())
    )


def station_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the passing, below-threshold and invalid readings for each station."""
    return temperatures.station_quality_report(_load_readings(spark, folder))


def quality_floor_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the monthly means across several quality thresholds."""
    return temperatures.quality_threshold_sweep(_load_readings(spark, folder))


def station_temperature_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the readings that pass quality checks by station and year, with all subtotals."""
    return temperatures.station_rollup(_load_readings(spark, folder))


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's monthly anomalies relative to its long-term mean for that calendar month."""
    return temperatures.monthly_anomalies(_load_readings(spark, folder))


def station_gap_filling_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store a continuous monthly series per station, interpolating months where no reading passes quality checks."""
    return snapshot(
        temperatures.fill_gaps(_load_readings(spark, folder)),
        new_scratch_path(spark, "station-series"),
    ).rows


def rolling_annual_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's rolling average over a window of 12 calendar months."""
    return temperatures.rolling_average(_load_readings(spark, folder))


def station_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each station's temperature trend in degrees per decade."""
    return temperatures.station_trend(_load_readings(spark, folder))


def approx_monthly_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each month's median temperature and its 5th and 95th percentiles."""
    return summaries.approx_monthly_quantiles(_load_readings(spark, folder))


def monthly_average_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert batches of readings to maintain monthly means over the latest version of each reading."""
    store = create_scratch_store(spark, "current-readings")
    for batch_no, batch_df in iter_deliveries(_load_readings(spark, folder)):
        upsert_readings(store, batch_no, batch_df)
    return store.read(MONTHLY_MEANS)


def stream_monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update monthly means and late-arrival counts from a stream of readings."""
    store = create_scratch_store(spark, "monthly-means")
    start_monthly_means(
        as_readings(stage_stream(load_table(spark, folder, "readings"))), store
    ).awaitTermination()
    return store.read(RUNNING_MEANS)


def _load_readings(spark: SparkSession, folder: str) -> DataFrame:
    return as_readings(load_table(spark, folder, "readings"))
