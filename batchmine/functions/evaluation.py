"""Helpers for avoiding repeated evaluation of an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated once per row.

    Spark inlines a projected expression into every downstream filter that references it, but does
    not inline generator output.
    """
    return explode(array(expr))
