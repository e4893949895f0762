"""NumPy and Arrow array helpers for executor-side code."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map uint64 values to pseudorandom ones with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = run_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of 64-bit integers. An empty run sums to 0."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[run_offsets(sizes)])


def run_value_counts(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the distinct values in each run. Returns (run index, value, count) arrays, sorted by run and value."""
    values = values.copy()
    run_ids = run_indices(sizes)
    offsets = run_offsets(sizes).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    starts = run_starts(run_ids, values)
    return run_ids[starts], values[starts], np.diff(starts, append=len(values))


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(run_offsets(sizes), pa.int32()), values)


def binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary array with one element per consecutive run of ``values``, holding that run's raw bytes."""
    offsets = pa.array(run_offsets(sizes) * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, offsets, pa.py_buffer(np.ascontiguousarray(values))],
    )
