"""MinHash signatures, LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples that two sets share cancel in the XOR of their sketches,
so the Hamming distance measures only their difference, and the estimate gets more precise as similarity increases.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from modelyard.llm.arrays import GOLDEN, mix64


@dataclass(frozen=True)
class Sketcher:
    """Builds MinHash signatures, LSH band keys and odd sketches.

    ``miss_rate`` is the false negative rate for a pair exactly at the threshold. It applies separately to the
    banding and to the sketch filter.
    """

    samples: int = 192
    bits: int = 512
    miss_rate: float = 1e-6

    def minhash(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set of 64-bit hashes. Each sample is a hash of its index and its minimum."""
        salts = mix64(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        values = elements.astype(np.uint32) | 1
        minima = np.zeros((self.samples, len(non_empty)), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(minima, salts.astype(np.uint32) | 1, strict=True):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(minima.T + salts)

    def bands(self, signatures: np.ndarray, threshold: float) -> np.ndarray:
        """Return one key per LSH band, using as many samples per band as ``miss_rate`` allows."""
        miss_rates = (
            (rows, (1 - threshold**rows) ** (self.samples // rows))
            for rows in range(1, self.samples + 1)
        )
        band_size = max(
            (rows for rows, rate in miss_rates if rate <= self.miss_rate), default=1
        )
        return (
            signatures[:, : self.samples // band_size * band_size]
            .reshape(len(signatures), -1, band_size)
            .sum(axis=2)
        )

    def fold(self, signatures: np.ndarray) -> np.ndarray:
        """Return the odd sketch of each signature, packed into 64-bit words."""
        bit_indices = (signatures % self.bits).astype(np.int64) + np.arange(
            len(signatures)
        )[:, None] * self.bits
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(signatures) * self.bits) & 1
        )
        return np.packbits(parities).view(np.uint64).reshape(len(signatures), -1)

    def largest_distance(self, threshold: float) -> int:
        """Return the Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``."""
        distances = np.arange(self.bits + 1)
        pmf = (distances == 0).astype(float)
        marginal_pmf = 0
        for mismatches in range(self.samples + 1):
            matches = self.samples - mismatches
            marginal_pmf += (
                math.comb(self.samples, mismatches)
                * (1 - threshold) ** mismatches
                * threshold**matches
                * pmf
            )
            # A mismatched sample flips a random bit in each of the two sketches.
            for _ in range(2):
                pmf = np.roll(pmf * distances / self.bits, -1) + np.roll(
                    pmf * (1 - distances / self.bits), 1
                )
        return int(np.searchsorted(np.cumsum(marginal_pmf), 1 - self.miss_rate))


def hamming_distances(
    sketches: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance matrix between the sketches indexed by ``rows`` and by ``columns``."""
    distances = np.empty((len(rows), len(columns)), np.uint16)
    column_sketches = np.ascontiguousarray(sketches[columns].T)
    for start in range(0, len(rows), 16):
        diff_bits = sketches[rows[start : start + 16], :, None] ^ column_sketches
        np.bitwise_count(diff_bits).sum(
            axis=1, dtype=np.uint16, out=distances[start : start + 16]
        )
    return distances
