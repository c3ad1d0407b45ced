"""Counts the words in a directory of text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from batchmine.operators.words import DEFAULT_STOP_WORDS, word_count
from batchmine.sources.filesystem import resolve_save_mode
from batchmine.sources.lines import read_lines
from batchmine.sources.tsv import read_tsv, write_tsv


def run_word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
    overwrite: bool = False,
) -> DataFrame:
    """Count the words in text files, excluding stop words, and write each word with its count."""
    mode = resolve_save_mode(spark, [input_path], [output_path], overwrite)
    write_tsv(
        word_count(read_lines(spark, input_path), "value", stop_words),
        output_path,
        mode,
    )
    return read_tsv(spark, output_path, "word string, count bigint")
