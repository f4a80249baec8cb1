"""Tests that compare the histogram counts for a tree level with a row-by-row reference."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest

from modelyard.models import forest_sweep
from modelyard.models.growing_trees import Tree, best_splits
from modelyard.models.learners import RandomForest
from modelyard.models.level_counts import LabelledBinnedRows, LevelCounter

BIN_COUNTS = [32, 2, 2, 32, 2, 5, 2]
BIN_OFFSETS = np.cumsum([0, *BIN_COUNTS])


@pytest.mark.parametrize("inputs_per_split", [1, 4, 7])
def test_level_counts_match_row_wise_reference(inputs_per_split):
    rng, tree = np.random.default_rng(4), Tree.root()
    bins = rng.integers(BIN_COUNTS, size=(20_000, len(BIN_COUNTS))).astype(np.uint8)
    labels = rng.integers(3, size=len(bins)) * (bins[:, 0] > 3)
    weights = rng.poisson(1, len(bins))
    block_indices = np.array_split(np.arange(len(bins)), [7_001])
    blocks = [
        LabelledBinnedRows(bins[indices], labels[indices], BIN_OFFSETS)
        for indices in block_indices
    ]
    for level in range(11):
        candidate_features = rng.random((len(BIN_COUNTS), tree.open_nodes)).argsort(
            axis=0
        )[:inputs_per_split]
        nodes = tree.descend(bins, np.arange(len(bins)), level) - tree.frontier
        expected = np.zeros((tree.open_nodes, BIN_OFFSETS[-1], 3), int)
        active_rows = np.flatnonzero(nodes >= 0)
        for feature in candidate_features[:, nodes[active_rows]]:
            np.add.at(
                expected,
                (
                    nodes[active_rows],
                    BIN_OFFSETS[feature] + bins[active_rows, feature],
                    labels[active_rows],
                ),
                weights[active_rows],
            )

        counter = LevelCounter(blocks, BIN_OFFSETS, 3, tree.open_nodes + level % 2)
        actual = forest_sweep._merge_counts(
            [
                counter.count(
                    tree,
                    level,
                    [weights[indices] for indices in block_indices],
                    candidate_features,
                )
            ]
        )
        assert actual[0].tolist() == np.flatnonzero(expected).tolist()
        assert actual[1].tolist() == expected[expected > 0].tolist()
        tree = tree.grown(best_splits(actual, BIN_OFFSETS, 3))


def test_partial_counts_are_merged_to_bound_buffer_size():
    partial_counts = []
    for task in range(100):
        partial_counts = forest_sweep._accumulate_counts(
            partial_counts,
            [(np.array([task % 2, 127], np.int8), np.array([1, 100], np.int8))],
        )
        assert len(partial_counts) <= 16
    assert [array.tolist() for array in forest_sweep._merge_counts(partial_counts)] == [
        [0, 1, 127],
        [50, 50, 10_000],
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_held_out_counts_use_bitsets_for_top_tree_levels(monkeypatch, copies):
    def descend_stub(tree, bins, rows, levels, start=None):
        assert levels == 0
        return start

    monkeypatch.setattr(Tree, "descend", descend_stub)
    resample = forest_sweep._Resample(
        0, [RandomForest(trees=1, depth=1)], np.array([0, 2]), classes=2
    )
    block = {
        "bins": np.array([[0], [1], [1]], np.uint8),
        "label": np.array([0, 0, 1], np.int8),
    }
    block |= {
        "held_out": np.full((1, 3), copies),
        "fitted": np.array([[90, 0, 90]]) * copies,
    }
    ((key, counts),) = resample.count_level(
        [block], SimpleNamespace(value={(0, 0): Tree.root()}), level=0
    )
    splits = best_splits(
        forest_sweep._merge_counts([counts]), resample.first_slots, classes=2
    )
    stump = {
        key: (Tree.root().grown(splits), np.vstack([[0.5, 0.5], splits.child_shares]))
    }
    assert resample.held_out_counts(block, SimpleNamespace(value=stump)).tolist() == [
        [[copies, copies], [0, copies]]
    ]
