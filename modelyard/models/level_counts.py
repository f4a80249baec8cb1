"""Per-task histograms for one level of many trees: weighted class counts by frontier node, feature and bin."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from modelyard.models.binned_trees import NO_SPLIT, gather
from modelyard.models.growing_trees import (
    Counts,
    Tree,
    sum_by_position,
    downcast_integers,
)

# Up to this depth, a tree has few enough nodes that one bitset per node is cheaper than one lookup per cell.
_MAX_BITSET_LEVELS = 7
_FEWEST_JOINT_BINS, _MOST_JOINT_BINS = 32, 1024


class BinnedRows:
    """A block of binned rows, indexed for fast traversal of many trees."""

    def __init__(self, bins: np.ndarray, first_slots: np.ndarray):
        self.bins = bins
        self.first_slots = first_slots
        self.rows = np.arange(len(bins))
        self.columns = bins.T.copy()
        thresholds = (
            np.arange(n_bins, dtype=np.uint8)[:, None]
            for n_bins in np.diff(first_slots)
        )
        # One bitset per slot, marking the rows in a higher bin. The bitset of the last slot is empty.
        self.exceeding = np.concatenate(
            [np.packbits(column > next(thresholds), axis=1) for column in self.columns]
        )

    def descend(self, tree: Tree, levels: int) -> np.ndarray:
        """Return the node that each row reaches within ``levels`` steps."""
        node = np.zeros(1, np.intp)
        row_masks = ~self.exceeding[-1:]
        path_bits = np.zeros(len(self.rows), np.uint8)
        bitset_levels = min(levels, _MAX_BITSET_LEVELS)
        for level in range(bitset_levels):
            is_split = tree.cut[node] != NO_SPLIT
            right = self.exceeding[
                np.where(
                    is_split, self.first_slots[tree.feature[node]] + tree.cut[node], -1
                )
            ]
            right &= row_masks
            path_bits |= np.unpackbits(
                np.bitwise_or.reduce(right), count=len(path_bits)
            ) * np.uint8(1 << level)
            node = np.concatenate(
                [tree.left[node], tree.left[node] + is_split], dtype=np.intp
            )
            if level + 1 < bitset_levels:
                row_masks = np.concatenate([row_masks ^ right, right])
        return tree.descend(
            self.bins, self.rows, levels - bitset_levels, gather(node, path_bits)
        )


class LabelledBinnedRows(BinnedRows):
    """Binned rows with their labels."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, first_slots: np.ndarray):
        super().__init__(bins, first_slots)
        self.labels = labels


class LevelCounter:
    """Builds histograms over one task's blocks for trees with at most ``max_nodes`` frontier nodes."""

    def __init__(
        self,
        blocks: Sequence[LabelledBinnedRows],
        first_slots: np.ndarray,
        classes: int,
        max_nodes: int,
    ):
        self.blocks = blocks
        self.first_slots = first_slots
        self.sizes = np.diff(first_slots)
        self.classes = classes
        self.cells = sum(len(block.rows) for block in blocks)
        self.room = max_nodes + 1
        max_joint_bins = np.clip(
            self.cells // (2 * classes * self.room),
            _FEWEST_JOINT_BINS,
            _MOST_JOINT_BINS,
        )
        self.groups: list[list[int]] = []
        for feature in np.argsort(self.sizes, kind="stable"):
            if (
                not self.groups
                or math.prod(self.sizes[[*self.groups[-1], feature]]) > max_joint_bins
            ):
                self.groups.append([])
            self.groups[-1].append(feature)

    def count(
        self,
        tree: Tree,
        level: int,
        weights: Sequence[np.ndarray],
        node_features: np.ndarray,
    ) -> Counts:
        """Build the frontier histogram from per-block ``weights``. ``node_features`` has each node's feature subset."""
        nodes = [block.descend(tree, level) - tree.frontier for block in self.blocks]
        n_entries = len(node_features) * self.cells
        dense_size = tree.open_nodes * self.first_slots[-1] * self.classes
        if 2 * len(node_features) >= len(self.groups) and dense_size < 4 * n_entries:
            return self._jointly(nodes, weights, node_features)
        return sum_by_position(
            self._one_by_one(nodes, weights, node_features), n_entries, dense_size
        )

    def _one_by_one(
        self,
        nodes: Sequence[np.ndarray],
        weights: Sequence[np.ndarray],
        node_features: np.ndarray,
    ) -> Iterator[Counts]:
        """Yield unaggregated histogram entries, one for each row and each feature in its node's subset."""
        for offsets, node, weight in zip(self._places, nodes, weights, strict=True):
            rows = np.flatnonzero((node >= 0) & (weight > 0))
            row_nodes = gather(node, rows)
            row_weights = gather(weight, rows)
            node_starts = row_nodes * (self.first_slots[-1] * self.classes)
            for features in node_features:
                yield node_starts + gather(
                    offsets.ravel(), gather(features * len(node), row_nodes) + rows
                ), row_weights

    def _jointly(
        self,
        nodes: Sequence[np.ndarray],
        weights: Sequence[np.ndarray],
        node_features: np.ndarray,
    ) -> Counts:
        """Build a joint histogram for each feature group, then marginalise it to get per-feature counts."""
        n_nodes = node_features.shape[1]
        n_slots = self.first_slots[-1]
        is_selected = np.zeros((len(self.sizes), self.room), bool)
        is_selected[node_features, np.arange(n_nodes)] = True
        # Rows in finished leaves have negative node indices. Viewed as unsigned, they clamp to the overflow bucket.
        nodes = [
            np.minimum(node.view(np.uintp), self.room - 1).view(np.intp)
            for node in nodes
        ]
        positions, values = [], []
        for group, group_offsets in zip(self.groups, self._joint_places, strict=True):
            histogram = np.zeros(
                math.prod(self.sizes[group]) * self.classes * self.room, np.int64
            )
            for offsets, node, weight in zip(
                group_offsets, nodes, weights, strict=True
            ):
                np.add.at(histogram, offsets + node, weight)
            for feature in group:
                marginal = histogram = histogram.reshape(
                    self.sizes[feature], -1, self.classes, self.room
                )
                if feature != group[-1]:
                    marginal = histogram.sum(axis=1)
                    histogram = histogram.sum(axis=0)
                nonzero = np.flatnonzero((marginal > 0) & is_selected[feature])
                bin_class_idx = nonzero // self.room
                slots = (
                    nonzero - bin_class_idx * self.room
                ) * n_slots + self.first_slots[feature]
                positions.append(slots * self.classes + bin_class_idx)
                values.append(gather(marginal.ravel(), nonzero))
        return downcast_integers(np.concatenate(positions)), downcast_integers(
            np.concatenate(values)
        )

    @cached_property
    def _places(self) -> list[np.ndarray]:
        """Offsets into a node's histogram, indexed by block, feature and row."""
        bin_offsets = self.first_slots[:-1, None]
        return [
            downcast_integers(
                (block.columns + bin_offsets) * self.classes + block.labels
            )
            for block in self.blocks
        ]

    @cached_property
    def _joint_places(self) -> list[list[np.ndarray]]:
        """Offsets of each row's bins and class in the joint histogram, indexed by feature group, block and row."""

        def compute_offsets(group: list[int], block: LabelledBinnedRows) -> np.ndarray:
            shape = (*self.sizes[group], self.classes)
            return (
                np.ravel_multi_index((*block.columns[group], block.labels), shape)
                * self.room
            )

        return [
            [compute_offsets(group, block) for block in self.blocks]
            for group in self.groups
        ]
