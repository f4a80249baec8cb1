"""Classification trees grown level by level from sparse histograms, storing only the nodes that exist."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from modelyard.models.binned_trees import NO_SPLIT, gather

# The sparse histogram of one level: flat indices into (node, slot, class), and their non-zero counts.
# A slot is one bin of one feature. ``first_slots`` holds each feature's slot offset, followed by the total slot count.
Counts = tuple[np.ndarray, np.ndarray]


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node.

    A row goes to node ``left``, or to ``left + 1`` if its bin for ``feature`` exceeds ``cut``. A leaf points to
    itself. Nodes from index ``frontier`` onwards were added last and may still be split.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    frontier: int

    @classmethod
    def root(cls) -> Tree:
        return cls(
            np.zeros(1, np.uint16),
            np.full(1, NO_SPLIT, np.uint8),
            np.zeros(1, np.int32),
            0,
        )

    @property
    def open_nodes(self) -> int:
        return len(self.left) - self.frontier

    def descend(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        levels: int,
        start: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the node each selected row of ``bins`` reaches within ``levels`` steps of the root or ``start``."""
        node = np.zeros(len(rows), np.intp) if start is None else start
        if not levels:
            return node
        flat_bins = bins.ravel()
        row_offsets = rows * bins.shape[1]
        feature = self.feature.astype(np.intp)
        left = self.left.astype(np.intp)
        for _ in range(levels):
            goes_right = gather(
                flat_bins, row_offsets + gather(feature, node)
            ) > gather(self.cut, node)
            node = gather(left, node)
            node += goes_right
        return node

    def grown(self, splits: Splits) -> Tree:
        """Return a copy with two new leaves under each node in ``splits``. These leaves become the frontier."""
        n_nodes = len(self.left)
        n_added = 2 * len(splits.node)
        parents = self.frontier + splits.node
        feature = np.pad(self.feature, (0, n_added))
        cut = np.pad(self.cut, (0, n_added), constant_values=NO_SPLIT)
        left = np.append(
            self.left, np.arange(n_nodes, n_nodes + n_added, dtype=np.int32)
        )
        feature[parents], cut[parents], left[parents] = (
            splits.feature,
            splits.cut,
            left[n_nodes::2],
        )
        return Tree(feature, cut, left, n_nodes)


class Splits(NamedTuple):
    """Selected splits and their children's class probabilities. Node indices are relative to the frontier."""

    node: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child_shares: np.ndarray


def sum_by_position(
    partials: Iterable[Counts], n_entries: int, dense_size: int
) -> Counts:
    """Sum and sort sparse counts by position, using O(``n_entries``) memory. Positions must be below ``dense_size``."""
    if dense_size < 8 * n_entries:
        sums = np.zeros(dense_size, np.int64)
        for positions, values in partials:
            np.add.at(sums, positions, values)
        nonzero = np.flatnonzero(sums > 0)
        return downcast_integers(nonzero), downcast_integers(gather(sums, nonzero))
    positions, values = map(np.concatenate, zip(*partials, strict=True))
    index_bits = len(positions).bit_length()
    packed = np.sort(
        positions.astype(np.int64) << index_bits | np.arange(len(positions))
    )
    starts, _ = _find_runs(packed >> index_bits)
    sums = np.add.reduceat(
        values[packed & (1 << index_bits) - 1], starts, dtype=np.int64
    )
    return downcast_integers(packed[starts] >> index_bits), downcast_integers(sums)


def best_splits(level: Counts, first_slots: np.ndarray, classes: int) -> Splits:
    """Find the split that most reduces each node's Gini impurity, if any. Counts must be sorted by position."""
    # Each non-empty slot of a node is a candidate split that sends that bin and all lower bins left.
    node_slots, labels = np.divmod(level[0].astype(np.intp), classes)
    starts, split_idx = _find_runs(node_slots)
    counts = np.zeros((classes, len(starts)), np.int64)
    counts[labels, split_idx] = level[1]
    node, slot = np.divmod(node_slots[starts], first_slots[-1])
    feature = np.arange(len(first_slots) - 1).repeat(np.diff(first_slots))[slot]
    left, right = _left_right_counts(counts, node * len(first_slots) + feature)

    purity = _purity(left) + _purity(right)
    starts, run_ids = _find_runs(node)
    maxima = np.flatnonzero(purity == np.maximum.reduceat(purity, starts)[run_ids])
    best = maxima[_find_runs(node[maxima])[0]]
    best = best[purity[best] > _purity(left[:, best] + right[:, best]) * (1 + 1e-12)]
    child_counts = np.stack([left[:, best].T, right[:, best].T], axis=1).reshape(
        -1, classes
    )
    probs = (child_counts / child_counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return Splits(
        node[best],
        downcast_integers(feature[best]),
        downcast_integers(slot[best] - first_slots[feature[best]]),
        probs,
    )


def downcast_integers(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest signed dtype that fits, to reduce cache and shuffle size."""
    return counts.astype(np.min_scalar_type(-1 - int(counts.max(initial=0))))


def _left_right_counts(
    counts: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class counts up to and including each entry, and after it, within each run of equal ``groups``."""
    starts, _ = _find_runs(groups)
    lengths = np.diff(starts, append=len(groups))
    cumulative = counts.cumsum(axis=1)
    start_totals = cumulative[:, starts] - counts[:, starts]
    end_totals = cumulative[:, starts + lengths - 1]
    return (
        cumulative - start_totals.repeat(lengths, axis=1),
        end_totals.repeat(lengths, axis=1) - cumulative,
    )


def _purity(counts: np.ndarray) -> np.ndarray:
    """Return row count * (1 - Gini impurity). The best split maximises the sum of this over both children."""
    counts = counts.astype(float)
    return (counts * counts).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values, and the run ID of each value."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start), is_run_start.cumsum() - 1
