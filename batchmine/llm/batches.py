"""Runs vectorized Arrow and NumPy code on each partition, in slices of a few megabytes of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

Columns = Mapping[str, object]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    bulk: str = "text",
) -> DataFrame:
    """Call ``func`` once per partition with an iterator of slices, and build a DataFrame from the columns it yields.

    Each slice holds at most ``SLICE_BYTES`` of the ``bulk`` column plus one row, so task memory
    depends on the largest row rather than on the partition size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_slices(batches, bulk)):
            yield pa.RecordBatch.from_pydict(
                {name: columns[name] for name in arrow_schema.names}, arrow_schema
            )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    bulk: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice. Columns in ``schema`` that it does not return are passed through."""
    return map_partitions(
        df,
        lambda batches: ({**columns_to_dict(b), **func(b)} for b in batches),
        schema,
        bulk,
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by a predicate on ``text``, treating nulls as empty. Keeps all columns and does not shuffle."""
    # Rename columns by position, because Arrow functions do not support every valid column name.
    renamed_df = df.toDF(*(f"column_{position}" for position in range(len(df.columns))))
    text_col = renamed_df.columns[[name.lower() for name in df.columns].index("text")]

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_slices(batches, text_col):
            yield batch.filter(predicate(batch[text_col].fill_null("")))
        _release_memory()

    return renamed_df.mapInArrow(filter_partition, renamed_df.schema).toDF(*df.columns)


def columns_to_dict(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return the columns of a record batch, keyed by name."""
    return dict(zip(batch.schema.names, batch.columns))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace; return each word's text index and dictionary code, and the vocabulary."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    mask = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(mask).dictionary_encode()
    return (
        pc.list_parent_indices(token_lists).filter(mask).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit its values."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of ``data`` at the given element offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_into_lists(
    values: np.ndarray | pa.Array, list_ids: np.ndarray, count: int
) -> pa.Array:
    """Group values into ``count`` lists. The values must already be sorted by ``list_ids``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(list_ids, minlength=count)).astype(np.int32),
        values,
    )


def distinct_pairs(
    parent_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two parallel arrays of non-negative 32-bit integers."""
    pairs = np.sort(parent_indices.astype(np.int64) << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _release_memory() -> None:
    """Release unused Arrow and system allocator memory so that reused workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_slices(
    batches: Iterator[pa.RecordBatch], bulk: str
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        column = batch[bulk]
        sizes = (
            pc.list_value_length(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
        start_offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
        split_indices = np.flatnonzero(np.diff(start_offsets // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *split_indices.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
