"""NumPy helpers for tasks. A ragged array is a flat array with the ``offsets`` at which its rows start and end."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row, 0 for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def to_list_array(
    values: pa.Array | np.ndarray, rows: np.ndarray, count: int
) -> pa.ListArray:
    """``count`` lists of the values, which are sorted by the ``rows`` they belong to."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(count + 1)).astype(np.int32), values
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """True wherever one of the keys differs from its predecessor."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals, as sorted intervals that do not touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit words, one to one."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one little-endian word. Zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``."""
    lengths = ends - starts
    counts = (lengths >> 3) + 1
    offsets = lengths_to_offsets(counts)
    places = ranges(0, counts) << 3
    words = read_uint64_windows(data)[np.repeat(starts, counts) + places]
    words[offsets[1:] - 1] &= ((1 << 8 * (lengths & 7)) - 1).view(np.uint64)
    words += (places + 1).view(np.uint64) * GOLDEN
    return mix64(np.add.reduceat(mix64(words), offsets[:-1]) + lengths.view(np.uint64))


def find_component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` vertices, the smallest one that the edges connect it with."""
    labels = np.arange(count)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((above := labels[labels]) != labels).any():
            labels = above
        left, right = labels[left], labels[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return labels
