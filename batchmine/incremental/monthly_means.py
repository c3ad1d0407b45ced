"""Maintains monthly mean temperatures, handling duplicate, corrected and late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from batchmine.operators.temperatures import (
    DEFAULT_MINIMUM_QUALITY,
    passes_quality_check,
)
from batchmine.sources.store import Transaction, Store, Table

# Deduplication order: for each reading_id, keep the row that sorts highest by these columns.
VERSION_ORDER = ("received_at", "batch_no", "quality", "temperature", "year", "month")


def latest_versions(readings: DataFrame) -> DataFrame:
    """Return the latest version of each ``reading_id``."""
    latest = readings.groupBy("reading_id").agg(
        F.max(struct(*VERSION_ORDER)).alias("version")
    )
    return latest.select("reading_id", "version.*")


CURRENT_READINGS = Table(
    "current_readings",
    "reading_id bigint, received_at timestamp_ntz, batch_no int, quality double, temperature double, "
    "year int, month int",
    latest_versions,
    lookup_key=["reading_id"],
)
MONTHLY_SUMS = Table(
    "monthly_sums",
    "year int, month int, unit double, readings bigint, units decimal(38, 0)",
)
MONTHLY_MEANS = Table(
    "monthly_means", "year int, month int, readings bigint, average double"
)


def upsert_readings(
    store: Store,
    batch_id: int | str,
    readings: DataFrame,
    minimum_quality: float = DEFAULT_MINIMUM_QUALITY,
) -> bool:
    """Upsert a batch of readings and update the monthly means; return whether the batch was new.

    The means are updated incrementally: each superseded reading is retracted from its month's sum,
    and the new version is added to its own month's sum. Months with no remaining readings are dropped.
    """

    def update(txn: Transaction) -> None:
        txn.require_settings(minimum_quality=minimum_quality)
        incoming = txn.add(CURRENT_READINGS, latest_versions(readings))
        stored = latest_versions(store.history(CURRENT_READINGS, incoming))
        deltas = _to_fixed_point(
            _signed_changes(stored, incoming.rows).where(
                passes_quality_check(minimum_quality)
            )
        )
        sums = (
            deltas.unionByName(store.read(MONTHLY_SUMS))
            .groupBy("year", "month", "unit")
            .agg(F.sum("readings").alias("readings"), F.sum("units").alias("units"))
            .where(col("readings") > 0)
        )
        average = F.sum(col("units").cast("double") * col("unit")) / F.sum("readings")
        by_month = txn.replace(MONTHLY_SUMS, sums).rows.groupBy("year", "month")
        txn.replace(
            MONTHLY_MEANS,
            by_month.agg(F.sum("readings").alias("readings"), average.alias("average")),
        )

    return store.apply(batch_id, update)


def _signed_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build a changelog with ``sign`` 1 for new or updated readings and -1 for the versions they supersede."""
    old = stored.select("reading_id", struct(*VERSION_ORDER).alias("old"))
    new = incoming.select("reading_id", struct(*VERSION_ORDER).alias("new"))
    upserts = new.join(old, "reading_id", "left").where("old IS NULL OR new > old")
    return upserts.selectExpr("stack(2, 1, new, -1, old) AS (sign, version)").select(
        "sign", "version.*"
    )


def _to_fixed_point(changes: DataFrame) -> DataFrame:
    """Encode each temperature as an integer number of ``units``, where ``unit`` is a power of two.

    A double has 53 significant bits, so the conversion is lossless, and integer sums are exact.
    Floating-point sums would accumulate rounding error from retractions, and a very large value
    would destroy the precision of the other readings in its month.
    """
    unit = expr("pow(2, greatest(floor(log2(abs(temperature))) - 54, -1074))")
    units = "cast(sign * bigint(temperature / unit) AS decimal(38, 0)) AS units"
    return changes.withColumn("unit", unit).selectExpr(
        "year", "month", "unit", "bigint(sign) AS readings", units
    )
