"""Regex patterns for numeric fields in text files, and a check for finite values.

Spark's casts trim whitespace and accept formats such as ``1d``. Readers validate against these
patterns first, so malformed fields are detected rather than silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

INTEGER_PATTERN = r"[+-]?[0-9]+"
# Limit the digit count so that values cannot overflow 32-bit and 64-bit integers, respectively.
SAFE_INT_PATTERN = r"[+-]?[0-9]{1,9}"
SAFE_BIGINT_PATTERN = r"[+-]?[0-9]{1,18}"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
FLOAT_PATTERN = (
    r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN"
)


def is_finite(column: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(column) < float("inf"), lit(False))
