"""Helpers for ragged arrays, stored as flat values plus the size of each part so that tasks can stay vectorized in NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each part, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def part_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the part that each value belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_by_part(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each part of an integer or boolean array."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def slices_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `budget`. An oversized part gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per part."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per part, avoiding Spark's per-element conversion of lists."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], data]
    )


def from_binary_array(
    blobs: pa.Array, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and part sizes of an Arrow binary or string array. Nulls become empty parts."""
    blobs = blobs.cast(pa.large_binary())
    if blobs.null_count:
        blobs = blobs.fill_null(b"")
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
