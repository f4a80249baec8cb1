"""A run-length Burrows-Wheeler index (Gagie, Navarro and Prezza, 2018) over the short texts of one shard.

The BWT of repetitive text has long runs of the same byte. For each run, the index stores its first row, its LF
mapping, and one suffix array sample. That is enough to stream matching statistics without the full suffix array.
"""

from __future__ import annotations

import numpy as np

from modelyard.llm.arrays import lengths_to_offsets, run_start_mask, read_uint64_windows
from modelyard.llm.fm_index import RankedBits
from modelyard.llm.suffixes import suffix_array


class RunLengthIndex:
    """Run-length BWT index over texts, each followed by a separator. Text i starts at byte offset ``origins[i]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        self.origins = offsets + np.arange(len(offsets))
        self.room = np.repeat(self.origins[1:] - 1, np.diff(self.origins)) - np.arange(
            len(symbols)
        )
        self.words = read_uint64_windows(symbols.astype(np.uint8))

        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self.run_marks = RankedBits(is_run_start := run_start_mask(bwt))
        self.first_rows = np.flatnonzero(is_run_start)
        run_lengths = np.diff(self.first_rows, append=len(symbols))
        run_order = np.argsort(bwt[self.first_rows], kind="stable")
        self.targets, self.samples = np.empty((2, len(run_lengths)), np.int64)
        self.targets[run_order] = lengths_to_offsets(run_lengths[run_order])[:-1]
        self.samples[run_order] = np.roll(
            suffixes[self.first_rows + run_lengths - 1][run_order], 1
        )
        self.text_ends = suffixes[: len(offsets) - 1].copy()
        # The first run of the smallest byte has no predecessor. It maps to the row after the last separator.
        self.samples[self.targets == len(self.text_ends)] = self.text_ends[-1] + 1

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and start of each position's longest match among lexicographically smaller suffixes.

        All texts are scanned backwards at once. Within a run, the match is extended by the byte just read. At the
        first row of a run, it jumps to the sampled end of that byte's previous run; only then is its length recomputed.
        """
        lengths, sources = np.zeros((2, len(self.room)), np.int32)
        pos = self.text_ends
        rows = np.arange(len(self.text_ends))
        source = np.roll(pos, 1)
        length = np.zeros(len(pos), np.int64)
        while len(active := np.flatnonzero(self.room[pos - 1])):
            rows = rows[active]
            pos = pos[active] - 1
            source = source[active] - 1
            length = length[active] + 1
            run = self.run_marks.rank(rows + 1) - 1
            run_offset = rows - self.first_rows[run]
            rows = self.targets[run] + run_offset
            run_heads = np.flatnonzero(run_offset == 0)
            source[run_heads] = self.samples[run[run_heads]] - 1
            length[run_heads] = self._common_lengths(pos[run_heads], source[run_heads])
            lengths[pos], sources[pos] = length, source
        return lengths, sources

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limit = np.minimum(self.room[left], self.room[right])
        lcp = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limit)
        while len(active):
            diff_bits = (
                self.words[left[active] + lcp[active]]
                ^ self.words[right[active] + lcp[active]]
            )
            lcp[active] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            active = active[(diff_bits == 0) & (lcp[active] < limit[active])]
        return np.minimum(lcp, limit)
