"""Word counts and vocabulary reports over ``text_lines`` and ``stop_words``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchmine.jobs.collocations import run_collocations
from batchmine.jobs.word_count import run_word_count
from batchmine.operators import words
from batchmine.plans.workspace import new_scratch_path
from batchmine.queries.staging import create_scratch_store, stage_lines, stage_stream
from batchmine.sources import lines
from batchmine.sources.tables import load_table
from batchmine.streaming.word_counts import WORD_COUNTS, start_word_counts


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the word count job, reading text files and writing TSV output."""
    work = new_scratch_path(spark, "word-count")
    return run_word_count(spark, _stage_texts(spark, folder, work), f"{work}/output")


def collocation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find bigrams that occur more often than expected by chance, reading text files and writing TSV output."""
    work = new_scratch_path(spark, "collocations")
    return run_collocations(spark, _stage_texts(spark, folder, work), f"{work}/output")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files as one row per line."""
    return lines.read_lines(
        spark,
        stage_lines(
            load_table(spark, folder, "text_lines"), new_scratch_path(spark, "lines")
        ),
    )


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Split lines into lowercase tokens with their positions."""
    return words.tokenize(
        _load_text_lines(spark, folder).select("line_id", "line_text"), "line_text"
    )


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out stop words, preserving the original token positions."""
    return words.remove_stop_words(tokenize(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each word, excluding stop words."""
    return words.word_count(_load_text_lines(spark, folder), "line_text")


def word_count_by_stop_list(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word counts separately for each manually maintained stop list."""
    return words.word_count_by_stop_list(
        _load_text_lines(spark, folder),
        "line_text",
        load_table(spark, folder, "stop_words"),
    )


def top_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent words in each file."""
    return words.top_words(_load_text_lines(spark, folder), "line_text", by="file_name")


def word_frequency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of distinct words at each frequency."""
    return words.frequency_distribution(word_count(spark, folder))


def word_rank_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank words by frequency and compute the cumulative text coverage at each rank."""
    return words.rank_coverage(word_count(spark, folder))


def stop_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return words that appear in at least half of the files as stop word candidates."""
    stop_lists = load_table(spark, folder, "stop_words")
    return words.stop_word_candidates(
        _load_text_lines(spark, folder), "line_text", "file_name", stop_lists
    )


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent words at a 0.1% support threshold, using bounded memory."""
    return words.approx_frequent_words(_load_text_lines(spark, folder), "line_text")


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Update word counts incrementally as micro-batches of text arrive."""
    store = create_scratch_store(spark, "word-counts")
    start_word_counts(
        stage_stream(load_table(spark, folder, "text_lines")), store
    ).awaitTermination()
    return store.read(WORD_COUNTS)


def _stage_texts(spark: SparkSession, folder: str, work: str) -> str:
    """Stage non-null text as input files and return their path. Multiline values are kept and span several lines."""
    _load_text_lines(spark, folder).select("line_text").dropna().write.text(
        f"{work}/input"
    )
    return f"{work}/input"


def _load_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "text_lines")
