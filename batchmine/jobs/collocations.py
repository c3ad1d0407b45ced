"""Finds bigram collocations in text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchmine.operators.words import collocations
from batchmine.sources.filesystem import resolve_save_mode
from batchmine.sources.lines import read_lines
from batchmine.sources.tsv import read_tsv, write_tsv


def run_collocations(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    minimum_count: int = 5,
    overwrite: bool = False,
) -> DataFrame:
    """Write the within-line bigrams that occur more often than expected by chance, with count and lift."""
    mode = resolve_save_mode(spark, [input_path], [output_path], overwrite)
    write_tsv(
        collocations(read_lines(spark, input_path), minimum_count=minimum_count),
        output_path,
        mode,
    )
    return read_tsv(
        spark,
        output_path,
        "first_word string, second_word string, count bigint, lift double",
    )
