"""An FM-index (Ferragina and Manzini, 2000) over the symbols of one shard, with batched phrase search."""

from __future__ import annotations

import numpy as np

from modelyard.llm.arrays import lengths_to_offsets
from modelyard.llm.suffixes import suffix_array

SEPARATOR, PADDING = 0, -1


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, least significant bit first.

    The leaves are in symbol order, so descending from position p along symbol c yields the number of smaller
    symbols plus the rank of c before p. This is the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels: list[tuple[RankedBits, int]] = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            is_set = (symbols & (1 << level)) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self.levels.append((RankedBits(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to the leaf level along the given symbol, defaulting to the symbol at that position."""
        for level, (bits, num_zeros) in enumerate(self.levels):
            go_right = bits.at(positions) if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(go_right, num_zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An index over texts of positive symbols, each terminated by ``SEPARATOR``.

    The original texts are not stored, and the suffix array is only sampled.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16) -> None:
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        # Also sample the start of each text so that locate() never crosses a separator.
        is_sampled = (suffixes % sample_every == 0) | (bwt == SEPARATOR)
        self.size = len(symbols)
        self.largest = symbols.max(initial=0)
        self.tree = WaveletTree(bwt)
        self.sampled = RankedBits(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the match count for each row of ``phrases``, using backward search.

        ``PADDING`` is skipped. A phrase that contains ``SEPARATOR`` never matches.
        """
        is_valid = ((phrases != SEPARATOR) & (phrases <= self.largest)).all(axis=1)
        low = np.zeros(len(phrases), np.int64)
        high = np.where(is_valid, self.size, 0)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols != PADDING))
            low[active] = self.tree.descend(low[active], symbols[active])
            high[active] = self.tree.descend(high[active], symbols[active])
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each suffix in ``rows`` by counting LF steps back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = self.tree.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
