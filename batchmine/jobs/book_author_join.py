"""Joins book files to author files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchmine.operators.catalog import format_book_listing
from batchmine.operators.joins import broadcast_join, repartition_join
from batchmine.sources.filesystem import resolve_save_mode
from batchmine.sources.tsv import read_tsv, write_tsv

AUTHOR_FIELDS = "author_id bigint, author_name string"
BOOK_FIELDS = "author_id bigint, pub_year int, title string"
JOIN_STRATEGIES = {"broadcast": broadcast_join, "repartition": repartition_join}


def run_book_author_join(
    spark: SparkSession,
    authors_path: str,
    books_path: str,
    output_path: str,
    strategy: str = "broadcast",
    rejects: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Join books to their authors, and write name, title and year.

    Use ``broadcast`` when the authors table fits in each executor's memory; ``repartition`` works
    at any size. Both strategies produce the same rows.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(
            f"The strategy must be one of {sorted(JOIN_STRATEGIES)}, not {strategy!r}"
        )
    author_rejects, book_rejects = (
        rejects and f"{rejects}/{name}" for name in ("authors", "books")
    )
    mode = resolve_save_mode(
        spark,
        [authors_path, books_path],
        [output_path, author_rejects, book_rejects],
        overwrite,
    )
    authors = read_tsv(spark, authors_path, AUTHOR_FIELDS, author_rejects, mode)
    books = read_tsv(spark, books_path, BOOK_FIELDS, book_rejects, mode)
    write_tsv(
        format_book_listing(JOIN_STRATEGIES[strategy](books, authors, "author_id")),
        output_path,
        mode,
    )
    return read_tsv(spark, output_path, "name string, title string, year int")
