"""Reports over ``authors (author_id, author_name)`` and ``books (author_id, pub_year, title)``.

Both sides are pre-aggregated to a few rows per author before joining, which avoids data skew
from prolific authors and join fan-out from duplicate author rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    pmod,
    when,
)

from batchmine.operators.words import DEFAULT_STOP_WORDS, word_count
from batchmine.plans.ranking import top_per_group, top_shares_per_group


def format_book_listing(joined: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``(name, title, year, *extra_cols)`` from books joined to their authors."""
    return joined.select(
        col("author_name").alias("name"),
        "title",
        col("pub_year").alias("year"),
        *extra_cols,
    )


def deduplicate_authors(authors: DataFrame) -> DataFrame:
    """Return one ``(author_id, name)`` row per non-null author id, keeping the name that sorts first."""
    valid_authors = authors.where(col("author_id").isNotNull())
    return valid_authors.groupBy("author_id").agg(F.min("author_name").alias("name"))


def bibliography(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Return each author's book count, distinct title count, and first and last publication year."""
    book_stats = books.groupBy("author_id").agg(
        count("*").alias("books"),
        count_distinct("title").alias("titles"),
        F.min("pub_year").alias("first_year"),
        F.max("pub_year").alias("last_year"),
    )
    return (
        deduplicate_authors(authors)
        .join(book_stats, "author_id", "left")
        .fillna(0, ["books", "titles"])
    )


def audit_join_keys(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Return the author ids whose rows an inner join would drop or duplicate, with the reason in ``problem``."""
    author_id = col("author_id")
    author_rows = col("author_rows")
    book_rows = col("book_rows")
    problem = (
        when(author_id.isNull(), "null_key")
        .when(author_rows == 0, "unknown_author")
        .when(author_rows > 1, "repeated_author")
        .when(book_rows == 0, "no_books")
    )
    joined_rows = when(author_id.isNull(), 0).otherwise(author_rows * book_rows)
    return (
        authors.select(author_id, lit(False).alias("is_book"))
        .unionByName(books.select(author_id, lit(True).alias("is_book")))
        .groupBy(author_id)
        .agg(
            count_if(~col("is_book")).alias("author_rows"),
            count_if("is_book").alias("book_rows"),
        )
        .select(
            author_id,
            problem.alias("problem"),
            author_rows,
            book_rows,
            joined_rows.alias("joined_rows"),
        )
        .where(col("problem").isNotNull())
    )


def top_authors_per_decade(
    authors: DataFrame, books: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each decade's top known authors by book count, with their share of its books by known authors."""
    decade = col("pub_year") - pmod("pub_year", lit(10))
    book_counts = (
        books.where(col("pub_year").isNotNull())
        .groupBy("author_id", decade.alias("decade"))
        .agg(count("*").alias("books"))
        .join(authors.select("author_id").distinct(), "author_id")
    )
    top_authors = top_shares_per_group(
        book_counts, "decade", "books", "author_id", limit
    )
    with_names = top_authors.join(deduplicate_authors(authors), "author_id")
    return with_names.select("decade", "rank", "author_id", "name", "books", "share")


def top_title_words(
    authors: DataFrame,
    books: DataFrame,
    limit: int = 3,
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Return the most frequent title words for each known author."""
    counts = word_count(books, "title", stop_words, by=["author_id"])
    top_words = top_per_group(counts, "author_id", [desc("count"), "word"], limit)
    return top_words.join(deduplicate_authors(authors), "author_id").select(
        "author_id", "rank", "name", "word", "count"
    )
