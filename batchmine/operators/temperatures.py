"""Monthly means and station statistics.

Readings have the columns ``year``, ``month``, ``temperature`` and ``quality``; the station reports
also require ``station_id``. Every report pre-aggregates the readings, so its windows process one
row per month regardless of how many readings a station has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    isnan,
    lead,
    lit,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from batchmine.functions.numbers import is_finite
from batchmine.plans.lineage import checkpoint
from batchmine.plans.small import explode_literals

DEFAULT_MINIMUM_QUALITY = 0.25

_MONTHS_PER_CHUNK = 1 << 14


def filter_min_quality(
    df: DataFrame,
    quality_col: str = "quality",
    minimum: float = DEFAULT_MINIMUM_QUALITY,
) -> DataFrame:
    """Keep rows whose quality is at least ``minimum``. Rows with null or NaN quality are dropped."""
    return df.where((col(quality_col) >= minimum) & ~isnan(quality_col))


def monthly_average(
    df: DataFrame,
    value_col: str = "temperature",
    quality_col: str = "quality",
    minimum_quality: float = DEFAULT_MINIMUM_QUALITY,
) -> DataFrame:
    """Compute the unweighted monthly mean of values that meet the quality threshold: ``(year, month, average)``."""
    filtered = filter_min_quality(df, quality_col, minimum_quality)
    return filtered.groupBy("year", "month").agg(avg(value_col).alias("average"))


def is_valid_reading() -> Column:
    """Check that a reading has a valid year and month and a finite temperature and quality. Never null."""
    has_valid_month = (
        col("year").isNotNull() & col("month").isNotNull() & col("month").between(1, 12)
    )
    return has_valid_month & is_finite("temperature") & is_finite("quality")


def passes_quality_check(minimum_quality: float = DEFAULT_MINIMUM_QUALITY) -> Column:
    """Check that a reading is valid and meets the quality threshold. Never null."""
    return is_valid_reading() & (col("quality") >= minimum_quality)


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year.cast("long") * 12 + month


def station_quality_report(
    readings: DataFrame, minimum_quality: float = DEFAULT_MINIMUM_QUALITY
) -> DataFrame:
    """Count each station's readings that pass, fall below the quality threshold, or are invalid."""
    is_valid = is_valid_reading()
    passes_check = passes_quality_check(minimum_quality)
    counts = readings.groupBy("station_id").agg(
        count("*").alias("readings"),
        count_if(passes_check).alias("passed"),
        count_if(is_valid & ~passes_check).alias("below_floor"),
        count_if(~is_valid).alias("unusable"),
    )
    return counts.withColumn("pass_share", col("passed") / col("readings"))


def quality_threshold_sweep(
    readings: DataFrame, thresholds_pct: Sequence[int] = (0, 25, 50, 75)
) -> DataFrame:
    """Compute monthly means at each quality threshold: ``(floor_pct, year, month, readings, average)``.

    Each reading is aggregated once, at the highest threshold it meets; lower thresholds reuse those partial sums.
    """
    thresholds = sorted(set(thresholds_pct), reverse=True)
    highest_met = coalesce(
        *(
            when(col("quality") >= threshold / 100, threshold)
            for threshold in thresholds
        )
    )
    return (
        _aggregate_readings(
            readings.where(is_valid_reading()),
            "year",
            "month",
            highest_met.alias("highest_met"),
        )
        .withColumn("floor_pct", explode_literals(thresholds, "int"))
        .where(col("floor_pct") <= col("highest_met"))
        .groupBy("floor_pct", "year", "month")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("degrees") / F.sum("readings")).alias("average"),
        )
    )


def station_rollup(
    readings: DataFrame, minimum_quality: float = DEFAULT_MINIMUM_QUALITY
) -> DataFrame:
    """Compute count, mean, min and max of quality-filtered readings by station-year, station, year and overall."""
    yearly = (
        readings.where(passes_quality_check(minimum_quality))
        .groupBy("station_id", "year")
        .agg(
            count("*").alias("readings"),
            F.sum("temperature").alias("degrees"),
            F.min("temperature").alias("minimum"),
            F.max("temperature").alias("maximum"),
        )
    )
    level = get(
        lit(["station_year", "station", "year", "all"]), grouping_id().cast("int")
    )
    rollup = yearly.cube("station_id", "year").agg(
        level.alias("level"),
        F.sum("readings").alias("readings"),
        (F.sum("degrees") / F.sum("readings")).alias("average"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    )
    return rollup.select(
        "level", "station_id", "year", "readings", "average", "minimum", "maximum"
    )


def monthly_anomalies(
    readings: DataFrame, minimum_quality: float = DEFAULT_MINIMUM_QUALITY
) -> DataFrame:
    """Compare each station's monthly mean with its ``normal``, the mean for that calendar month over all years."""
    month_window = Window.partitionBy("station_id", "month")
    means = _aggregate_station_months(readings, minimum_quality).select(
        "station_id",
        "year",
        "month",
        (col("degrees") / col("readings")).alias("average"),
        (
            F.sum("degrees").over(month_window) / F.sum("readings").over(month_window)
        ).alias("normal"),
    )
    return means.withColumn("anomaly", col("average") - col("normal"))


def fill_gaps(
    readings: DataFrame, minimum_quality: float = DEFAULT_MINIMUM_QUALITY
) -> DataFrame:
    """Impute missing months in each station's observed range: ``(station_id, year, month, readings, temperature)``.

    A month with no readings that pass the quality check is filled with the station's normal for that
    calendar month plus the anomaly linearly interpolated between the surrounding observed months.
    The temperature is null if there is no such normal.
    """
    month_window = Window.partitionBy("station_id", "month")
    station_window = Window.partitionBy("station_id").orderBy("number")
    mean = col("degrees") / col("readings")
    normal = F.sum("degrees").over(month_window) / F.sum("readings").over(month_window)
    observed = checkpoint(
        _aggregate_station_months(readings, minimum_quality).withColumns(
            {
                "number": month_index(col("year"), col("month")),
                "mean": mean,
                "normal": normal,
            }
        )
    ).rows
    spans = observed.select(
        "station_id",
        "number",
        "readings",
        "mean",
        expr("mean - normal").alias("anomaly"),
        lead(expr("mean - normal")).over(station_window).alias("next_anomaly"),
        coalesce(lead("number").over(station_window) - col("number"), lit(1)).alias(
            "span"
        ),
    )
    months = (
        spans.selectExpr(
            "*", f"explode(sequence(0, span - 1, {_MONTHS_PER_CHUNK})) AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_MONTHS_PER_CHUNK}, span) - 1)) AS step",
        )
        .selectExpr("*", "int(pmod(number + step - 1, 12) + 1) AS month")
    )
    normals = observed.groupBy("station_id", "month").agg(
        F.max("normal").alias("normal")
    )
    return months.join(normals, ["station_id", "month"], "left").selectExpr(
        "station_id",
        "int((number + step - month) DIV 12) AS year",
        "month",
        "if(step = 0, readings, 0) AS readings",
        "if(step = 0, mean, normal + anomaly + (next_anomaly - anomaly) * step / span) AS temperature",
    )


def rolling_average(
    readings: DataFrame,
    months: int = 12,
    minimum_quality: float = DEFAULT_MINIMUM_QUALITY,
) -> DataFrame:
    """Compute each station's trailing mean over ``months`` calendar months, for every month with data."""
    rolling_window = (
        Window.partitionBy("station_id")
        .orderBy(month_index(col("year"), col("month")))
        .rangeBetween(1 - months, 0)
    )
    sums = _aggregate_station_months(readings, minimum_quality).select(
        "station_id",
        "year",
        "month",
        count("*").over(rolling_window).cast("int").alias("months_covered"),
        F.sum("readings").over(rolling_window).alias("readings"),
        F.sum("degrees").over(rolling_window).alias("degrees"),
    )
    return sums.withColumn("average", col("degrees") / col("readings")).drop("degrees")


def station_trend(
    readings: DataFrame, minimum_quality: float = DEFAULT_MINIMUM_QUALITY
) -> DataFrame:
    """Estimate each station's trend in degrees per decade, or null if no calendar month was observed twice.

    The least-squares fit of the monthly means has one intercept per calendar month, so seasonality
    and missing data do not bias the slope.
    """
    mean = col("degrees") / col("readings")
    year = col("year")
    return (
        _aggregate_station_months(readings, minimum_quality)
        .groupBy("station_id", "month")
        .agg(
            count("*").alias("months"),
            regr_sxy(mean, year).alias("xy"),
            regr_sxx(mean, year).alias("xx"),
        )
        .groupBy("station_id")
        .agg(
            F.sum("months").alias("months"),
            (10 * try_divide(F.sum("xy"), F.sum("xx"))).alias("degrees_per_decade"),
        )
    )


def _aggregate_station_months(readings: DataFrame, minimum_quality: float) -> DataFrame:
    return _aggregate_readings(
        readings.where(passes_quality_check(minimum_quality)),
        "station_id",
        "year",
        "month",
    )


def _aggregate_readings(readings: DataFrame, *keys: Column | str) -> DataFrame:
    return readings.groupBy(*keys).agg(
        count("*").alias("readings"), F.sum("temperature").alias("degrees")
    )
