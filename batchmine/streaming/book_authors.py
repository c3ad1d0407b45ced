"""Stream-static join that enriches incoming books with author names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from batchmine.operators.catalog import format_book_listing
from batchmine.operators.joins import broadcast_join
from batchmine.plans.lineage import checkpoint, measure
from batchmine.plans.lookups import lookup
from batchmine.sources.store import Transaction, Store, Table
from batchmine.streaming.runner import start_store_query

MATCHED_BOOKS = Table(
    "named_books", "name string, title string, year int, batch_no int"
)
UNMATCHED_BOOKS = Table(
    "unmatched_books", "author_id bigint, pub_year int, title string, batch_no int"
)


def start_book_author_join(
    books: DataFrame, store: Store, authors: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append books to ``MATCHED_BOOKS``, or to ``UNMATCHED_BOOKS`` if their ``author_id`` is not in the static ``authors``."""
    measured_authors = measure(authors)
    author_ids = checkpoint(authors.select("author_id").distinct())

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.add(
            MATCHED_BOOKS,
            format_book_listing(
                broadcast_join(batch_df, measured_authors, "author_id"), "batch_no"
            ),
        )
        txn.add(
            UNMATCHED_BOOKS, lookup(batch_df, author_ids, ["author_id"], "left_anti")
        )

    return start_store_query(books, store, process_batch, interval)
