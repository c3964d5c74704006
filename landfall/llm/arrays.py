"""NumPy utilities for use inside tasks: ragged arrays, size-bounded slices and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, given the list sizes."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - sizes_to_offsets(sizes)[list_indices],
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``keys`` found in ascending ``sorted_values``, and their positions."""
    positions = np.searchsorted(sorted_values, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched_indices = in_bounds[sorted_values[positions[in_bounds]] == keys[in_bounds]]
    return matched_indices, positions[matched_indices]


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data``, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset through the end, padding with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of uint64 values to a uint64."""
    hashes = left * GOLDEN_RATIO_64
    hashes += right
    hashes *= HASH_MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in about log2(width) passes.

    ``combine`` merges the results of two adjacent or overlapping windows.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
