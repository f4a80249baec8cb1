"""Tests that compare fitted forest scoring with a row-by-row traversal of each tree."""

from __future__ import annotations

import numpy as np
import pytest

from modelyard.models.growing_trees import Splits, Tree
from modelyard.models.grown_forest import GrownForest

BIN_COUNTS = np.array([32, 3, 32, 6])


def make_random_tree(rng, depth):
    tree = Tree.root()
    for _ in range(depth):
        nodes = np.flatnonzero(np.arange(tree.open_nodes) % 5 != 3)
        features = rng.integers(len(BIN_COUNTS), size=len(nodes))
        tree = tree.grown(
            Splits(nodes, features, rng.integers(BIN_COUNTS[features] - 1), None)
        )
    return tree


def find_leaf_index(tree, row):
    node = 0
    while tree.left[node] != node:
        node = tree.left[node] + (row[tree.feature[node]] > tree.cut[node])
    return np.count_nonzero(tree.left[:node] == np.arange(node))


@pytest.mark.parametrize(("depth", "rows"), [(3, 1), (13, 0), (13, 501)])
def test_only_deep_levels_use_row_wise_traversal(monkeypatch, depth, rows):
    def descend_spy(tree, bins, rows, levels, start=None):
        traversed_levels.append(levels)
        return original_descend(tree, bins, rows, levels, start)

    rng = np.random.default_rng(5)
    original_descend = Tree.descend
    traversed_levels = []
    monkeypatch.setattr(Tree, "descend", descend_spy)
    trees = [make_random_tree(rng, depth) for _ in range(4)]
    bins = rng.integers(BIN_COUNTS, size=(rows, len(BIN_COUNTS))).astype(np.uint8)
    forest = GrownForest(
        [np.arange(num_bins - 1) for num_bins in BIN_COUNTS], depth, trees, shares=[]
    )
    assert forest.leaves(bins).tolist() == [
        [find_leaf_index(tree, row) for tree in trees] for row in bins
    ]
    assert max(traversed_levels) <= depth // 2
