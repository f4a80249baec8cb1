"""Suffix array construction for one shard, used by both Burrows-Wheeler index types."""

from __future__ import annotations

import numpy as np

from modelyard.llm.arrays import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of non-negative integers.

    Uses prefix doubling: each pass compares twice as many symbols, and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    index_bits = size.bit_length()
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max(1, (63 - index_bits) // symbol_bits)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    rows = starts = np.arange(size)
    while len(rows):
        keys, starts = _sort_pairs(keys, starts, index_bits)
        is_run_start = run_start_mask(keys)
        group_rank = np.maximum.accumulate(rows * is_run_start) + 1
        order[rows], rank[starts] = starts, group_rank
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        rows, starts = rows[tied], starts[tied]
        keys = group_rank[tied] << index_bits | rank.take(
            starts + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return order


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort key-value pairs by key. Pairs are packed into one int64 when they fit, which is several times faster."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
