"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
from numpy.typing import DTypeLike

_ALIGNMENT_BYTES = 128
_CACHE_LINE_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-row counts into parallel arrays of row indices and zero-based positions within each row."""
    offsets = lengths_to_offsets(counts)
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(offsets[-1]) - offsets[row_indices]


def find_matching_indices(
    probes: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``probes`` and ``sorted_keys`` of every pair of equal values."""
    match_starts = np.searchsorted(sorted_keys, probes, "left")
    probe_indices, match_offsets = expand_counts(
        np.searchsorted(sorted_keys, probes, "right") - match_starts
    )
    return probe_indices, match_starts[probe_indices] + match_offsets


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def aligned_empty(shape: tuple[int, ...], dtype: DTypeLike) -> np.ndarray:
    """Allocate an uninitialised, cache-aligned array to minimise the cache lines fetched per row."""
    n_bytes = int(np.prod(shape)) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + _ALIGNMENT_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _ALIGNMENT_BYTES)


def accumulate_rows(
    totals: np.ndarray, table: np.ndarray, row_indices: np.ndarray, buffer: np.ndarray
) -> None:
    """Add ``table[indices]`` to ``totals`` in place for each ``indices`` in ``row_indices``.

    Designed for tables far larger than the CPU cache. Row copies stall on each cache miss, while misses on
    single values overlap, so one value per cache line is read to prefetch the rows before copying to ``buffer``.
    """
    flat_table, width = table.ravel(), table.shape[1]
    for indices, starts in zip(row_indices, row_indices * width):
        for column in range(0, width, _CACHE_LINE_BYTES // table.itemsize):
            flat_table[column:].take(starts)
        # The prefetch has already checked the bounds. With ``mode="raise"``, ``take`` would use an extra buffer.
        totals += table.take(indices, axis=0, out=buffer, mode="clip")


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on all input bits."""
    # The multipliers come from the SplitMix64 generator.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
