"""NumPy utilities for hashing and for ragged arrays, stored as flat values plus segment sizes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = segment_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(sizes), dtype)
    non_empty = np.flatnonzero(sizes)
    sums[non_empty] = np.add.reduceat(
        values, segment_offsets(sizes)[non_empty], dtype=dtype
    )
    return sums


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class Windows(NamedTuple):
    """Fixed-width sliding windows of symbols that do not cross segment boundaries."""

    hashes: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def over(cls, symbols: np.ndarray, sizes: np.ndarray, width: int) -> "Windows":
        """Compute the hash and start index of each window over well-mixed 64-bit symbols."""
        counts = np.maximum(sizes - width + 1, 0)
        starts = concat_ranges(segment_offsets(sizes)[:-1], counts)
        rolling_hashes = symbols[: max(len(symbols) - width + 1, 0)].copy()
        for step in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += symbols[step : step + len(rolling_hashes)]
        return cls(mix64(rolling_hashes[starts]), starts, counts)


def build_index(keys: np.ndarray) -> np.ndarray:
    """Build a linear-probing hash table over distinct, well-mixed keys, for :func:`look_up`."""
    slots = np.full(4 << len(keys).bit_length(), -1, np.int32)
    pending = np.arange(len(keys))
    probes = keys.view(np.int64)
    while len(pending):
        probes = probes & (len(slots) - 1)
        is_free = slots[probes] < 0
        slots[probes[is_free]] = pending[is_free]
        collided = slots[probes] != pending
        pending = pending[collided]
        probes = probes[collided] + 1
    return slots


def look_up(keys: np.ndarray, slots: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index in ``keys`` of each query key, or -1 if it is missing."""
    probes = queries.view(np.int64) & (len(slots) - 1)
    indices = slots[probes]
    pending = np.flatnonzero(indices >= 0)
    while len(pending := pending[keys[indices[pending]] != queries[pending]]):
        probes[pending] = (probes[pending] + 1) & (len(slots) - 1)
        indices[pending] = slots[probes[pending]]
        pending = pending[indices[pending] >= 0]
    return indices


def hash_isin(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Like ``np.isin``, but much faster for well-mixed keys."""
    keys = np.sort(keys)
    keys = keys[runs(keys)[0]]
    return look_up(keys, build_index(keys), queries) >= 0


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each segment as binary, which Spark transfers much faster than numeric arrays."""
    offsets = (segment_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def from_binary(
    column: pa.Array, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls into flat values and segment sizes."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(segment_offsets(sizes).astype(np.int32), values)


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and segment sizes, treating null lists as empty."""
    return column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
