"""Executor-side NumPy helpers for runs, ranges and hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group `i` into `counts[i]` entries, returning each entry's group and 0-based index in it."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    range_ids, chunk_ids = expand_counts(chunk_counts)
    offsets = starts[range_ids] + 8 * chunk_ids
    excess_bits = 8 * np.maximum(offsets + 8 - ends[range_ids], 0)
    values = (
        sliding_uint64(data)[offsets] << excess_bits.view(np.uint64)
    ) + chunk_ids.view(np.uint64) * _MIX_MULTIPLIER_1
    return np.add.reduceat(
        mix64(values), lengths_to_offsets(chunk_counts)[:-1]
    ) + lengths.astype(np.uint64)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values. Intended for small windows."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = values[:num_windows].astype(np.uint64)
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += values[shift : shift + num_windows]
    return mix64(hashes)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing."""
    if len(sorted_keys) == 0:
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into an Arrow list column with the given list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
