"""NumPy helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment ids of the elements at the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def window_counts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Count the sliding windows of ``window_size`` elements in each segment."""
    return np.maximum(np.diff(offsets) - window_size + 1, 0)


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start index of every sliding window that fits within a single segment."""
    return concat_ranges(offsets[:-1], window_counts(offsets, window_size))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of which of ``size`` positions fall in a half-open interval. Bounds may be unsorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size`` each. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(int(segment_ids_at(offsets, offsets[start] + max_size)), start + 1)
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> 31
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2**64, of every full window of ``window_size`` values.

    The hashed span doubles at each step, so the cost is logarithmic in the window size.
    """
    element_hashes = values.astype(np.uint64)
    element_hashes *= GOLDEN_RATIO_64
    hashes, span = element_hashes, 1
    for bit in f"{window_size:b}"[1:]:
        doubled = hashes[:-span] * pow(GOLDEN_RATIO_64, span, 2**64)
        doubled += hashes[span:]
        hashes, span = doubled, 2 * span
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + element_hashes[span:]
            span = span + 1
    return hashes


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of every full window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning a zero-based code per element and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def is_in(values: np.ndarray, value_set: np.ndarray | pa.Array) -> np.ndarray:
    """Return a mask of the values found in ``value_set``. Unlike ``np.isin``, this hashes instead of sorting."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
