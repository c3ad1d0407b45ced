"""Column expressions for text processing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into lowercase words, in order. By default, a word is a run of Unicode letters or numbers."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def is_single_line(text: Column) -> Column:
    """Return whether the text is non-null and contains no carriage return or line feed."""
    return text.isNotNull() & ~text.contains("\n") & ~text.contains("\r")
