"""Helpers for ragged arrays: variable-length lists stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, stop)`` into flat arrays ``(range_indices, values)``."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


def list_indices_to_offsets(list_indices: np.ndarray, num_lists: int) -> np.ndarray:
    """Convert sorted list indices, one per value, to the offsets of ``num_lists`` lists."""
    return np.searchsorted(list_indices, np.arange(num_lists + 1))


def offsets_to_list_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the list index of each value. This is the inverse of ``list_indices_to_offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(
    list_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Build an Arrow array of ``num_lists`` lists from values sorted by list index."""
    return pa.ListArray.from_arrays(
        pa.array(list_indices_to_offsets(list_indices, num_lists), pa.int32()), values
    )


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs as ``(left, right, counts)``. Values must be integers from 0 to 2**31."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop
