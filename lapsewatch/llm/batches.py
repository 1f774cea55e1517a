"""Utilities for splitting Arrow batches by size and converting columns to and from ragged NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.arrays import (
    lengths_to_offsets,
    slice_by_weight,
    run_offsets,
    segment_sums,
)

SLICE_SIZE = 2 << 20


def row_sizes(column: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each list. Nulls have size 0."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .fill_null(0)
        .to_numpy()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that ``column`` holds about ``target_size`` bytes or elements per batch."""
    for batch in batches:
        for row_slice in slice_by_weight(row_sizes(batch[column]) + 64, target_size):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Like ``split_batches``, but keep each key's rows in one batch. Input must be sorted by the integer ``key``."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        key_offsets = run_offsets(pending[key].to_numpy())
        splits = [
            key_offsets[key_slice.start]
            for key_slice in slice_by_weight(
                segment_sums(row_sizes(pending[column]), key_offsets), target_size
            )
        ]
        yield from (pending[start:stop] for start, stop in zip(splits, splits[1:]))
        pending = pending[splits[-1] :] if splits else None
    if pending is not None:
        yield pending


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets. Nulls are treated as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        row_sizes(lists)
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per sequence. ``offsets`` are in elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value."""
    return binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(column: pa.Array, dtype) -> np.ndarray:
    """Decode a binary column produced by ``matrix_to_binary``."""
    return flatten_bytes(column)[0].view(dtype).reshape(len(column), -1)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def python_values(column: pa.Array) -> list:
    """Convert a string or binary column to a Python list."""
    return column.to_numpy(zero_copy_only=False).tolist()
