"""Split texts into pieces so that identical windows, at any position, fall in pieces with the same anchor.

The anchor of a window is its minimizer (Schleimer, Wilkerson and Aiken, 2003): of all its substrings of about a
third of its length, the one with the lowest hash. A piece is a run of consecutive windows with the same minimizer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from modelyard.llm.arrays import (
    GOLDEN,
    hash_ranges,
    ranges,
    run_start_mask,
    read_uint64_windows,
)

MIN_WINDOW = 8
# Process windows in chunks that fit in the CPU cache. A piece may end early at a chunk boundary.
_STRIDE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)


def split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, window: int, hot_anchors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield matrices, in text order, whose rows hold the pieces' starts, window counts, anchors and content hashes.

    A window whose anchor is in the sorted array ``hot_anchors`` becomes its own piece, anchored by its content hash.
    """
    for base in range(0, len(data) - window + 1, _STRIDE):
        chunk = data[base : base + _STRIDE + window - 1]
        hashes, min_positions = _minimizers(chunk, window)
        text_ends = (
            np.unique(
                offsets[slice(*np.searchsorted(offsets, [base + 1, base + len(chunk)]))]
            )
            - base
        )
        boundary_windows = (text_ends[:, None] - np.arange(1, window)).ravel()
        min_positions[
            boundary_windows[
                (boundary_windows >= 0) & (boundary_windows < len(min_positions))
            ]
        ] = -1

        starts = np.flatnonzero(run_start_mask(min_positions))
        is_valid = min_positions[starts] >= 0
        starts, counts = (
            starts[is_valid],
            np.diff(starts, append=len(min_positions))[is_valid],
        )
        anchors = hashes[min_positions[starts]]
        is_hot = np.searchsorted(hot_anchors, anchors, "right") > np.searchsorted(
            hot_anchors, anchors
        )
        num_splits = np.where(is_hot, counts, 1)
        starts = ranges(starts, num_splits)
        counts = np.repeat(counts // num_splits, num_splits)
        content_hashes = hash_ranges(chunk, starts, starts + counts + window - 1).view(
            np.int64
        )
        anchors = np.where(
            np.repeat(is_hot, num_splits),
            content_hashes,
            np.repeat(anchors, num_splits),
        )
        yield np.stack([base + starts, counts, anchors, content_hashes])


def _minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position, and the position of the leftmost minimum hash in each window."""
    hashes = read_uint64_windows(data)[: len(data) - 7] * GOLDEN
    length = 8
    while 2 * length <= window // 3:
        head = hashes[:-length]
        hashes = (head ^ head >> 29) * GOLDEN + hashes[length:]
        length = 2 * length

    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window - length + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return hashes.view(np.int64), (minima & _POSITION_MASK).view(np.int64)
