"""Shuffles wide, similar rows as compressed Arrow batches.

Spark's default codec only finds repeated data within a few dozen such rows, and it cannot be changed
per session. This module sorts similar rows next to each other and compresses them with Zstandard.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline, monotonically_increasing_id

_SORTED_BYTES = 32 << 20
_PACK_BYTES = 2 << 20


def repartition_packed(
    df: DataFrame, num_partitions: int, partition_col: str, payload_col: str
) -> DataFrame:
    """Repartition like ``repartitionById``, compressing together rows whose binary ``payload_col`` shares a suffix."""

    def flush_buffer(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(partition_col)
        batches.clear()
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        offset = 0
        for target in table[partition_col].value_counts().to_pylist():
            partition_rows = table.slice(offset, target["counts"]).drop_columns(
                partition_col
            )
            offset = offset + target["counts"]
            partition_rows = partition_rows.take(
                pc.sort_indices(pc.binary_reverse(partition_rows[payload_col]))
            )
            for batch in partition_rows.to_batches(
                len(partition_rows) * _PACK_BYTES // partition_rows.nbytes + 1
            ):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                partition_id = pa.array([target["values"]], pa.int32())
                yield pa.record_batch(
                    {
                        partition_col: partition_id,
                        "pack": [sink.getvalue().to_pybytes()],
                    }
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffered_bytes = batch.nbytes + (buffered_bytes if buffer else 0)
            buffer.append(batch)
            if buffered_bytes >= _SORTED_BYTES:
                yield from flush_buffer(buffer)
        if buffer:
            yield from flush_buffer(buffer)

    def unpack(packed_batch: pa.Array) -> pa.Scalar:
        records = (
            pa.ipc.open_stream(packed_batch[0].as_py())
            .read_next_batch()
            .to_struct_array()
        )
        return pa.ListArray.from_arrays([0, len(records)], records)[0]

    shuffled_df = df.mapInArrow(
        pack, f"{partition_col} int, pack binary"
    ).repartitionById(num_partitions, partition_col)
    # Use an aggregate UDF with one packed batch per group, because Spark loses the partitioning after other Python UDF types.
    unpack_udf = arrow_udf(
        unpack, f"array<{df.drop(partition_col).schema.simpleString()}>"
    )
    grouped = shuffled_df.withColumn("number", monotonically_increasing_id()).groupBy(
        partition_col, "number"
    )
    return grouped.agg(unpack_udf("pack").alias("content")).select(
        partition_col, inline("content")
    )
