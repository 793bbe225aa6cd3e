"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row from one or more integer columns. Column order matters."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix_hash64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes by repeatedly combining pairs of smaller windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix_hash64(hashes[:-step] * _GOLDEN + hashes[step:])
        current_size += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def flatten(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array. The array must not contain nulls."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. This is the inverse of ``flatten``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
