"""Helpers for ragged arrays within a task, represented as a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.workers import prepare_workers

SLICE_BYTES = 2**19


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each row."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values of each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each row and their offsets. Sorts each row of ``values`` in place."""
    for row_values in np.split(values, offsets[1:-1]):
        row_values.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], counts_to_offsets(is_first)[offsets]


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    boundaries = run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, boundaries, boundaries[1:])


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs with vectorized union-find. Each label is the smallest index in the element's component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list column. Null lists are treated as empty."""
    return pc.list_flatten(lists), counts_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unpack_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary column, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a string array from the ``[start, end)`` byte ranges of a UTF-8 buffer."""
    offsets = counts_to_offsets(ends - starts).astype(np.int32)
    flat_bytes = data[ranges(starts, ends - starts)]
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(flat_bytes)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``column`` to bound memory usage."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = 8 * np.diff(unpack_list_array(values)[1])
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        for row_slice in split_by_size(sizes + 64, SLICE_BYTES):
            yield batch[row_slice]
    # Python workers are reused, so release unused Arrow pool memory to keep it from carrying over to the next task.
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to small slices of each partition. ``func`` must return a dict of the columns in ``schema``.

    Python lists are typed using ``schema``, because the type cannot be inferred from only nulls or empty lists.
    """
    prepare_workers(df.sparkSession)
    output_schema = DataType.fromDDL(schema)
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in output_schema}

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = func(batch)
        typed_columns = {
            name: pa.array(values, arrow_types[name])
            for name, values in columns.items()
            if isinstance(values, list)
        }
        return pa.record_batch(columns | typed_columns)

    return df.mapInArrow(
        lambda batches: map(process_batch, slice_batches(batches, column)),
        output_schema,
    )
