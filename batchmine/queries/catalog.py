"""Joins, exports and reports over ``authors`` and ``books``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchmine.jobs.book_author_join import (
    AUTHOR_FIELDS,
    BOOK_FIELDS,
    run_book_author_join,
)
from batchmine.operators import catalog, joins
from batchmine.plans.workspace import new_scratch_path
from batchmine.queries.staging import create_scratch_store, stage_stream
from batchmine.sources import tsv
from batchmine.sources.lines import read_lines
from batchmine.sources.tables import load_table
from batchmine.streaming.book_authors import MATCHED_BOOKS, start_book_author_join


def book_author_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join book files to an author table that is small enough to broadcast."""
    return _join_through_files(spark, folder, "broadcast")


def book_author_large_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join book files to author files of any size, salting skewed author IDs."""
    return _join_through_files(spark, folder, "repartition")


def broadcast_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join books to author names, broadcasting the authors to avoid shuffling the books."""
    authors, books = _load_catalog(spark, folder)
    return catalog.format_book_listing(
        joins.broadcast_join(books, authors, "author_id")
    )


def repartition_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join books to author names, shuffling both sides."""
    authors, books = _load_catalog(spark, folder)
    return catalog.format_book_listing(
        joins.repartition_join(books, authors, "author_id")
    )


def write_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the books as TSV files and return the raw output lines."""
    return read_lines(spark, _export(_load_catalog(spark, folder)[1], "books"))


def read_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the authors from TSV files with an explicit schema."""
    return tsv.read_tsv(
        spark, _export(load_table(spark, folder, "authors"), "authors"), AUTHOR_FIELDS
    )


def tsv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the books as TSV files and read them back."""
    return tsv.read_tsv(
        spark, _export(_load_catalog(spark, folder)[1], "books"), BOOK_FIELDS
    )


def author_bibliography(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize every author's books."""
    return catalog.bibliography(*_load_catalog(spark, folder))


def catalog_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the author IDs whose rows the join would drop or duplicate."""
    return catalog.audit_join_keys(*_load_catalog(spark, folder))


def top_authors_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Find each decade's five most published authors."""
    return catalog.top_authors_per_decade(*_load_catalog(spark, folder))


def author_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find each author's three most frequent title words."""
    return catalog.top_title_words(*_load_catalog(spark, folder))


def stream_book_author_join(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich a stream of books with author names, storing unmatched books separately."""
    store = create_scratch_store(spark, "named-books")
    books = stage_stream(load_table(spark, folder, "books"))
    start_book_author_join(
        books, store, load_table(spark, folder, "authors")
    ).awaitTermination()
    return store.read(MATCHED_BOOKS)


def _load_catalog(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "authors"), load_table(
        spark, folder, "books"
    ).drop("batch_no")


def _export(rows: DataFrame, name: str) -> str:
    path = new_scratch_path(rows.sparkSession, name)
    tsv.write_tsv(rows, path, rejects=f"{path}-set-aside")
    return path


def _join_through_files(spark: SparkSession, folder: str, strategy: str) -> DataFrame:
    authors, books = _load_catalog(spark, folder)
    output_path = new_scratch_path(spark, "named-books")
    return run_book_author_join(
        spark,
        _export(authors, "authors"),
        _export(books, "books"),
        output_path,
        strategy,
    )
