"""TSV readers and writers for the models and predictions passed between classifier stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from batchmine.operators.classifier.naive_bayes import Model
from batchmine.sources.tsv import read_tsv, write_tsv

# Subdirectories of a saved model.
TERM_COUNTS_FOLDER = "conditionals"
LABEL_TOTALS_FOLDER = "sums"


def model_folders(path: str) -> tuple[str, str]:
    """Return the term count and label total directories, in write order."""
    return f"{path}/{TERM_COUNTS_FOLDER}", f"{path}/{LABEL_TOTALS_FOLDER}"


def save_model(model: Model, path: str, mode: str = "overwrite") -> None:
    """Write ``label, term, count`` and ``label, total``, overwriting an existing model by default."""
    counts_path, totals_path = model_folders(path)
    write_tsv(model.term_counts.select("label", "term", "count"), counts_path, mode)
    write_tsv(model.label_totals.select("label", "total"), totals_path, mode)


def load_model(spark: SparkSession, path: str, verify: bool = True) -> Model:
    """Load a saved model.

    ``verify`` checks that each label's term counts sum to its total. This detects a partial write
    from a retraining run that was interrupted between the two directories.
    """
    counts_path, totals_path = model_folders(path)
    counts = read_tsv(
        spark, counts_path, "label string, term string, count bigint NOT NULL"
    )
    totals = read_tsv(spark, totals_path, "label string, total bigint NOT NULL")
    if verify:
        signed_counts = counts.select("label", "count").union(
            totals.select("label", -col("total"))
        )
        mismatch = (
            signed_counts.groupBy("label")
            .agg(F.sum("count").alias("balance"))
            .where("balance != 0")
            .first()
        )
        if mismatch:
            raise ValueError(
                f"In the model at {path}, the counts of {mismatch.label!r} do not match its total"
            )
    return Model(counts, totals)


def write_predictions(
    predictions: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write ``label, predicted, score`` as TSV."""
    write_tsv(predictions.select("label", "predicted", "score"), path, mode)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(label, predicted, score)``, failing on a malformed line."""
    return read_tsv(
        spark, path, "label string, predicted string, score double NOT NULL"
    )
