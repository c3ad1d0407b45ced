"""Detects and salts hot keys that would overload a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from batchmine.plans.settings import hot_key_rows, shuffle_partitions

# Salt buckets are much smaller than a partition, so a few can safely hash to the same partition.
_SALT_BUCKETS_PER_LIMIT = 4
_SAMPLE_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The hot keys on one side of a join, with the number of salt buckets for each in ``pieces``.

    Apply ``split`` to the skewed side and ``replicate`` to the other, then join on ``keys`` plus
    ``salt_columns``. Without hot keys both return their input unchanged, giving an ordinary join.
    Keys are identified by a 64-bit hash, so they may have any type; a hash collision only salts
    a key unnecessarily.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int]
    salt: str = "_salt"

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], salt: str = "_salt") -> HotKeys:
        """Find keys with more rows than half an average partition. With P partitions, there are fewer than 2P.

        Row counts per key are estimated from a sample. The estimate only affects partitioning; every
        row takes part in the join regardless of sampling error.
        """
        spark = df.sparkSession
        max_hot_keys = 2 * shuffle_partitions(spark)
        min_threshold = min(hot_key_rows(spark), _SAMPLE_ROWS_PER_HOT_KEY)
        observation = Observation()
        top_keys = (
            df.select(expr(_key_hash_sql(df, keys)).alias("key"))
            .sample(min_threshold / hot_key_rows(spark), seed=0)
            .groupBy("key")
            .count()
            .observe(observation, F.sum("count").alias("rows"))
            .where(col("count") > min_threshold)
            .orderBy(desc("count"), "key")
            .limit(max_hot_keys)
            .collect()
        )
        threshold = (
            max(min_threshold, observation.get["rows"] / max_hot_keys)
            if top_keys
            else min_threshold
        )
        bucket_counts = {
            key: math.ceil(_SALT_BUCKETS_PER_LIMIT * count / threshold)
            for key, count in top_keys
            if count > threshold
        }
        return cls(keys, bucket_counts, salt)

    @property
    def salt_columns(self) -> list[str]:
        """The columns that ``split`` and ``replicate`` add."""
        return [self.salt] if self.pieces else []

    def is_hot(self, df: DataFrame) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return self._piece_count(df) > 1 if self.pieces else lit(False)

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The input partition ID is hashed along with the row, which spreads out even duplicate rows.
        Unlike a random number or a row position, both are stable across task retries.
        """
        if not self.pieces:
            return df
        hashable_cols = [
            f"`{name}`" for name, data_type in df.dtypes if "map<" not in data_type
        ]
        row_hash = xxhash64(spark_partition_id(), *hashable_cols)
        return df.withColumn(
            self.salt, pmod(row_hash, self._piece_count(df)).cast("int")
        )

    def split_by(self, df: DataFrame, column: str) -> DataFrame:
        """Assign salt buckets by hashing ``column``, so that rows with the same key and value share a bucket."""
        if not self.pieces:
            return df
        return df.withColumn(
            self.salt, pmod(xxhash64(column), self._piece_count(df)).cast("int")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        if not self.pieces:
            return df
        return df.withColumn(
            self.salt, explode(sequence(lit(0), self._piece_count(df) - 1))
        )

    def _piece_count(self, df: DataFrame) -> Column:
        hash_sql = _key_hash_sql(df, self.keys)
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces)
        map_entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.pieces.items()
        )
        return expr(
            f"if({hash_sql} IN ({hot_hashes}), map({map_entries})[{hash_sql}], 1)"
        )


def key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the types that keys are cast to before hashing. They must match on both sides of a salted join."""
    types = (df.schema[key].dataType for key in keys)
    return [
        "bigint" if isinstance(data_type, IntegralType) else data_type.simpleString()
        for data_type in types
    ]


def _key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    casts = (
        f"cast(`{key}` AS {data_type})"
        for key, data_type in zip(keys, key_types(df, keys))
    )
    return f"xxhash64({', '.join(casts)})"
