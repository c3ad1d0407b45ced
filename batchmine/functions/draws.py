"""Deterministic, hash-based sampling.

Each random value is a hash of a sampling key. Unlike ``rand()``, it does not depend on row order,
partitioning or task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

# 0xDEADBEEF as a signed 32-bit integer.
DEFAULT_SEED = -559038737


def vertex_sampling_key(seed: int) -> Column:
    """Build the sampling key for the vertex in column ``id``."""
    return concat_ws(":", lit(f"{seed}:v"), "id")


def edge_sampling_key(seed: int, k: Column | str = "k") -> Column:
    """Build the sampling key for the ``k``-th parallel edge from ``src`` to ``dst``."""
    return concat_ws(":", lit(f"{seed}:e"), "src", "dst", k)


def draw(key: Column) -> Column:
    """Hash a key to a uniform value in [0, 1): the first 32 bits of its MD5, divided by 2^32."""
    return conv(substring(md5(key), 1, 8), 16, 10).cast("long") / float(2**32)


def is_sampled(key: Column, probability: float) -> Column:
    """Return whether ``draw(key) < probability``, comparing hex strings to avoid a numeric conversion."""
    validate_probability(probability)
    threshold = math.ceil(probability * 2**32)
    return (
        md5(key) < f"{threshold:08x}" if 0 < threshold < 2**32 else lit(threshold > 0)
    )


def validate_probability(value: float) -> None:
    """Raise ``ValueError`` unless ``value`` is in [0, 1]."""
    if not 0 <= value <= 1:
        raise ValueError(
            f"A probability or ratio must lie between 0 and 1, not {value}"
        )
