"""Drops non-matching texts before a shuffle, using a Bloom filter built from SQL functions.

Operators often look up the texts for a small subset of the corpus's keys. Once there are too many keys to
broadcast, that join would shuffle every text. A Bloom filter takes a byte or two per key instead of
dozens, so it can still be broadcast, and only true matches and a few false positives reach the exact join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from batchmine.llm.corpus import left_join_lookup
from batchmine.plans.lineage import MeasuredFrame, snapshot
from batchmine.plans.lookups import fits_broadcast
from batchmine.plans.settings import broadcast_bytes

_WORDS_PER_BLOCK = 16
# A block's 64-bit words, plus its index and Spark's array and row overhead.
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 48
# With two bits per key, the false positive rate is about 2% at the target load and 40% at the maximum.
_TARGET_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def apply_bloom_filter(
    df: DataFrame, table: MeasuredFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep all rows that match ``table``, plus a few false positives. Join key types must be the same on both sides.

    The filter never exceeds the broadcast limit. ``df`` is returned unchanged if the table itself
    can be broadcast, or if a filter within the limit would let most rows through.
    """
    target_blocks = math.ceil(table.count / (_TARGET_KEYS_PER_WORD * _WORDS_PER_BLOCK))
    n_blocks = min(
        target_blocks, broadcast_bytes(table.rows.sparkSession) // _BLOCK_BYTES
    )
    if (
        fits_broadcast(table)
        or table.count > n_blocks * _WORDS_PER_BLOCK * _MAX_KEYS_PER_WORD
    ):
        return df
    block, word, mask = _bloom_address(xxhash64(*join_keys), n_blocks)
    addresses = table.rows.select(
        block.alias("block"), word.alias("word"), mask.alias("bits")
    )
    words = array(
        *(
            expr(f"bit_or(if(word = {index}, bits, 0L))")
            for index in range(_WORDS_PER_BLOCK)
        )
    )
    joined = left_join_lookup(
        df,
        snapshot(addresses.groupBy("block").agg(words.alias("words"))),
        {"block": block},
    )
    return joined.where(joined["words"][word].bitwiseAND(mask) == mask).with_columns()


def _bloom_address(key_hash: Column, n_blocks: int) -> tuple[Column, Column, Column]:
    """Derive a key's block index, word index and two-bit mask from separate bit ranges of its hash."""

    def extract(shift: int, size: int) -> Column:
        return (shiftrightunsigned(key_hash, shift) % size).cast("int")

    bit1, bit2 = (
        call_function("shiftleft", lit(1).cast("bigint"), extract(shift, 64))
        for shift in (0, 6)
    )
    return extract(16, n_blocks), extract(12, _WORDS_PER_BLOCK), bit1.bitwiseOR(bit2)
