"""NumPy and Arrow helpers for ragged arrays, stored as flat values and offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and the distinct count per row."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return values[is_run_start[:-1]], np.diff(lengths_to_offsets(is_run_start)[offsets])


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into flat values and offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack flat values into a binary column, with one row per pair of consecutive offsets."""
    buffers = [offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)]
    binary_array = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return binary_array.cast(pa.binary())


def listed(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split rows into consecutive slices of at most ``max_weight``, excluding each last row."""
    starts = find_run_starts(lengths_to_offsets(weights)[:-1] // max_weight).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def slice_by_bytes(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Split string or binary batches by byte size to keep intermediate arrays small."""
    for batch in batches:
        lengths = pc.binary_length(batch).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in iter_weighted_slices(lengths, max_bytes)
        )
