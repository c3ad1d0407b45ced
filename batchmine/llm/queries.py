"""Queries that run each corpus operator with production settings on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, size

from batchmine.llm import recipes
from batchmine.llm.corpus import create_text_session, text_or_empty
from batchmine.llm.exact_dedup import find_exact_duplicates
from batchmine.llm.language_model import score_texts, train_language_model
from batchmine.llm.license_model import train_license_model
from batchmine.llm.licenses import sample_prose, scan_licenses
from batchmine.llm.line_dedup import remove_repeated_lines
from batchmine.llm.repetition import evaluate_repetition
from batchmine.llm.simhash import find_near_duplicates
from batchmine.llm.style_tree import extract_main_text
from batchmine.llm.tables import load_table
from batchmine.llm.toxicity import THRESHOLD, score_toxicity


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and report the removed lines for each document."""
    cleaned = remove_repeated_lines(
        _load_documents(spark, data_dir).select("doc_id", "text"),
        removed_column="removed_lines",
    )
    return cleaned.withColumn("n_removed_lines", size("removed_lines").cast("bigint"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding site boilerplate."""
    return extract_main_text(load_table(create_text_session(spark), data_dir, "pages"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    evaluated = evaluate_repetition(_load_documents(spark, data_dir))
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*base_cols, "covered_fraction", "longest_repeat")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with cyclic source weights 5, 2, 1."""
    return recipes.plan_source_mix(_load_documents(spark, data_dir)).report()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Holdout labels are excluded from training."""
    docs = _load_documents(spark, data_dir)
    model = recipes.build_toxicity_model(
        docs, load_table(docs.sparkSession, data_dir, "labels")
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        recipes.is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    return recipes.pack_with_checksums(_load_documents(spark, data_dir)).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = _load_documents(spark, data_dir)
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    marked = find_exact_duplicates(docs).mark(docs.select("doc_id", "text", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov model trained on the non-holdout documents."""
    docs = _load_documents(spark, data_dir)
    is_holdout = recipes.is_language_model_holdout()
    model = train_language_model(docs.where(~is_holdout))
    return score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return find_near_duplicates(_load_documents(spark, data_dir)).report()


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document."""
    docs = _load_documents(spark, data_dir)
    return scan_licenses(docs, train_license_model(sample_prose(docs)))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(create_text_session(spark), data_dir, "documents")
