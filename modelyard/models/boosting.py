"""Second-order boosted trees with L1 and L2 leaf penalties (Chen and Guestrin, 2016).

MLlib's boosting supports neither. Features are binned once, to one byte each. Each tree level takes one
pass in which the executors sum gradients per node, feature and bin, so network traffic depends on the
hyperparameters rather than the row count. Models for multiple candidates and resamples share these passes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.matrices import map_matrix, sigmoid, to_matrix
from modelyard.models.binned_trees import (
    NO_SPLIT,
    descend,
    level_slice,
    quantile_edges,
    to_bins,
)
from modelyard.models.examples import Block, Blocks, Examples, cached

# Split features, split thresholds and leaf weights, indexed by (tree, node), or (model, tree, node) during training.
Trees = tuple[np.ndarray, np.ndarray, np.ndarray]

_ROW_MODELS_PER_TASK = 50_000
# Margins are cached with the rows, so a pass evaluates only the trees added since the last refresh.
_TREES_PER_REFRESH = 5
# Quantising gradients to this step makes their sums exact, so task completion order cannot change a split.
_GRADIENT_GRID = 2.0**-20
_SMALLEST_GAIN = 1e-6


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble. The sum of a row's leaf weights is the log-odds of the positive (second) class."""

    width: int
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def first(self, count: int) -> BoostedTrees:
        """Return the ensemble truncated to its first ``count`` trees."""
        return BoostedTrees(
            self.width, self.features[:count], self.cuts[:count], self.leaves[:count]
        )

    def add_probabilities(self, df: DataFrame, features: Column) -> DataFrame:
        """Add ``probabilities`` for both classes. Tree traversal is vectorised over each Arrow batch."""
        trees = (self.features, self.cuts, self.leaves)

        def predict_batch(values: np.ndarray) -> np.ndarray:
            positive_prob = sigmoid(
                sum(_iter_tree_outputs(values, trees), np.zeros(len(values)))
            )
            return np.column_stack([1 - positive_prob, positive_prob])

        return df.withColumn(
            "probabilities", map_matrix(features, self.width, predict_batch)
        )

    def errors_by_round(self, examples: Examples, group_col: str) -> DataFrame:
        """Return ``row_count`` and the ensemble's ``error`` rate after each ``round_no``, by string column ``group_col``."""
        trees = (self.features, self.cuts, self.leaves)
        width = self.width
        rounds = len(self.leaves)

        def count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                margins = accumulate(
                    _iter_tree_outputs(to_matrix(batch["features"], width), trees)
                )
                misclassified = (np.array(list(margins)) > 0) != batch[
                    "label"
                ].to_numpy()
                groups = batch[group_col].dictionary_encode()
                for code, name in enumerate(groups.dictionary):
                    in_group = groups.indices.to_numpy() == code
                    columns = [
                        pa.repeat(name, rounds),
                        np.arange(1, rounds + 1, dtype=np.int32),
                    ]
                    counts = [
                        np.full(rounds, in_group.sum()),
                        misclassified[:, in_group].sum(axis=1),
                    ]
                    yield pa.record_batch(
                        columns + counts, names=["member", "round_no", "size", "wrong"]
                    )

        partial_counts_df = examples.rows.mapInArrow(
            count_errors, "member string, round_no int, size bigint, wrong bigint"
        )
        return partial_counts_df.groupBy(
            F.col("member").alias(group_col), "round_no"
        ).agg(
            F.sum("size").alias("row_count"),
            (F.sum("wrong") / F.sum("size")).alias("error"),
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Return the trees as a dict. They are small enough to store in the model metadata, so no file is written."""
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: dict) -> BoostedTrees:
        return cls(
            saved["width"],
            *(np.array(saved[name]) for name in ("features", "cuts", "leaves")),
        )


@dataclass(frozen=True)
class RegularizedBoosting:
    """Deterministic gradient boosting with logistic loss for binary classification.

    With gradient sum G and Hessian sum H, the leaf weight is ``-sign(G) * max(|G| - l1, 0) / (H + l2)``, scaled
    by the learning rate ``step``. Each child of a split must have a Hessian sum of at least ``min_child_weight``.
    """

    rounds: int = 100
    depth: int = 3
    step: float = 0.1
    l1: float = 0.0
    l2: float = 1.0
    min_child_weight: float = 1.0
    bins: int = 64

    def fit(self, examples: Examples) -> BoostedTrees:
        rows = examples.rows.withColumn("uses", F.array(F.lit(1)))
        with _cache_binned_blocks(rows, examples, [self], resamples=1) as (
            blocks,
            edges,
        ):
            features, cuts, leaves = (
                array[0] for array in _boost(blocks, [self], resamples=1)
            )
        thresholds = np.full((examples.width, NO_SPLIT + 1), sys.float_info.max)
        for feature_idx, upper_edges in enumerate(edges):
            thresholds[feature_idx, : len(upper_edges)] = upper_edges
        return BoostedTrees(
            examples.width, features, thresholds[features, cuts], leaves
        )

    def weight(self, sums: np.ndarray) -> np.ndarray:
        """Return the optimal leaf weight for gradient and Hessian ``sums``, before applying the learning rate."""
        gradient, hessian = sums
        soft_thresholded = np.sign(gradient) * np.maximum(np.abs(gradient) - self.l1, 0)
        return -soft_thresholded / np.maximum(hessian + self.l2, _GRADIENT_GRID)

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the reduction in regularised loss for a leaf with the optimal weight."""
        return self.weight(sums) ** 2 * (sums[1] + self.l2)


def can_sweep(candidates: Sequence[object]) -> bool:
    """Return whether :func:`sweep` can train these learners together."""
    boosters = [
        learner for learner in candidates if isinstance(learner, RegularizedBoosting)
    ]
    return (
        len(boosters) == len(candidates)
        and len({(b.rounds, b.depth, b.bins) for b in boosters}) == 1
    )


def sweep(
    examples: Examples, candidates: Sequence[RegularizedBoosting], resamples: int
) -> np.ndarray:
    """Compute holdout confusion matrices per candidate and resample, in the same number of passes as one model."""
    with _cache_binned_blocks(examples.rows, examples, candidates, resamples) as (
        blocks,
        _,
    ):
        trees = _boost(blocks, candidates, resamples)
        return blocks.total(partial(_holdout_confusion_counts, trees=trees)).reshape(
            len(candidates), resamples, 2, 2
        )


@contextmanager
def _cache_binned_blocks(
    rows: DataFrame,
    examples: Examples,
    candidates: Sequence[RegularizedBoosting],
    resamples: int,
) -> Iterator[tuple[Blocks, list[np.ndarray]]]:
    """Yield cached blocks of bin indices, labels, per-resample row weights and per-model margins, plus the bin edges."""
    if examples.classes != 2:
        raise ValueError("boosting with logistic loss takes exactly two classes")
    width = examples.width
    num_models = len(candidates) * resamples
    with cached(rows, max(1, _ROW_MODELS_PER_TASK // num_models)) as cached_df:
        edges = quantile_edges(cached_df, width, candidates[0].bins)

        def build_block(table: pa.Table) -> Block:
            return {
                "bins": to_bins(to_matrix(table["features"], width), edges),
                "label": table["label"].to_numpy().astype(np.uint8),
                "uses": to_matrix(table["uses"], resamples).T.astype(
                    np.int8, order="C"
                ),
                "margins": np.zeros((num_models, table.num_rows)),
            }

        with Blocks.of(cached_df, build_block).checkpoint() as blocks:
            yield blocks, edges


def _boost(
    blocks: Blocks, candidates: Sequence[RegularizedBoosting], resamples: int
) -> Trees:
    """Train one model per candidate and resample, growing their trees level by level in shared passes."""
    models = [settings for settings, _ in product(candidates, range(resamples))]
    rounds = models[0].rounds
    depth = models[0].depth
    bins = models[0].bins
    features = np.zeros((len(models), rounds, 2**depth - 1), np.int32)
    cuts = np.full(features.shape, NO_SPLIT, np.uint8)
    leaves = np.zeros((len(models), rounds, 2**depth))

    def copy_trees(start: int, stop: int) -> Trees:
        return (
            features[:, start:stop].copy(),
            cuts[:, start:stop].copy(),
            leaves[:, start:stop].copy(),
        )

    last_refresh = 0
    for tree in range(rounds):
        if tree - last_refresh == _TREES_PER_REFRESH:
            blocks.update(
                partial(_update_margins, trees=copy_trees(last_refresh, tree))
            )
            last_refresh = tree
        histograms, counted = None, np.ones((len(models), 1), bool)
        for level in range(depth):
            counted_hists = blocks.total(
                partial(
                    _build_histograms,
                    trees=copy_trees(last_refresh, tree + 1),
                    counted=counted,
                    bins=bins,
                )
            )
            histograms = (
                counted_hists
                if level == 0
                else _derive_sibling_histograms(counted_hists, histograms, counted)
            )
            splits = [
                _find_best_splits(histogram, settings)
                for histogram, settings in zip(histograms, models, strict=True)
            ]
            (
                features[:, tree, level_slice(level)],
                cuts[:, tree, level_slice(level)],
                sums,
            ) = zip(*splits, strict=True)
            counted = _select_smaller_children(np.array(sums))
        leaves[:, tree] = [
            settings.step * settings.weight(leaf_sums)
            for settings, leaf_sums in zip(models, sums, strict=True)
        ]
    return features, cuts, leaves


def _find_best_splits(
    histogram: np.ndarray, settings: RegularizedBoosting
) -> tuple[np.ndarray, ...]:
    """Return each node's best split and child sums from a (gradient or Hessian, node, feature, bin) histogram."""
    _, num_nodes, _, bins = histogram.shape
    left = histogram.cumsum(axis=3).reshape(2, num_nodes, -1)
    parent = left[:, :, -1:]
    right = parent - left
    meets_min_weight = np.minimum(left[1], right[1]) >= max(
        settings.min_child_weight, _GRADIENT_GRID
    )
    gain = np.where(
        meets_min_weight,
        settings.merit(left) + settings.merit(right) - settings.merit(parent),
        0,
    )
    best_idx = gain.argmax(axis=1)
    should_split = gain.max(axis=1) > _SMALLEST_GAIN
    left_sums = np.where(
        should_split, left[:, np.arange(num_nodes), best_idx], parent[:, :, 0]
    )
    child_sums = np.stack([left_sums, parent[:, :, 0] - left_sums], axis=2).reshape(
        2, 2 * num_nodes
    )
    return (
        best_idx // bins,
        np.where(should_split, best_idx % bins, NO_SPLIT),
        child_sums,
    )


def _select_smaller_children(sums: np.ndarray) -> np.ndarray:
    """Flag each node's child with the smaller Hessian sum for aggregation; its sibling uses histogram subtraction."""
    left_is_smaller = sums[:, 1, 0::2] <= sums[:, 1, 1::2]
    return np.stack([left_is_smaller, ~left_is_smaller], axis=2).reshape(len(sums), -1)


def _derive_sibling_histograms(
    counted_hists: np.ndarray, parent_hists: np.ndarray, counted: np.ndarray
) -> np.ndarray:
    """Return all histograms for a level, deriving each sibling by subtracting the ``counted`` child from its parent."""
    return np.where(
        counted[:, None, :, None, None],
        counted_hists.repeat(2, axis=2),
        (parent_hists - counted_hists).repeat(2, axis=2),
    )


def _iter_tree_outputs(values: np.ndarray, trees: Trees) -> Iterator[np.ndarray]:
    """Yield the leaf weight of every row, one tree at a time."""
    for feature, cut, leaves in zip(*trees, strict=True):
        yield leaves[descend(values, feature, cut, len(leaves).bit_length() - 1)]


def _update_margins(block: Block, trees: Trees) -> Block:
    """Return a new block with the outputs of ``trees`` added to each model's margins."""
    by_model = zip(block["margins"], *trees, strict=True)
    return block | {
        "margins": np.array(
            [
                sum(_iter_tree_outputs(block["bins"], model_trees), margin)
                for margin, *model_trees in by_model
            ]
        )
    }


def _build_histograms(
    block: Block, trees: Trees, counted: np.ndarray, bins: int
) -> np.ndarray:
    """Build histograms for the last of ``trees``, indexed by (model, gradient or Hessian, counted node, feature, bin)."""
    (num_models, num_nodes), width = counted.shape, block["bins"].shape[1]
    features, cuts, leaves = trees
    margins = _update_margins(block, (features[:, :-1], cuts[:, :-1], leaves[:, :-1]))[
        "margins"
    ]
    sums = np.zeros((num_models, 2, (num_nodes + 1) // 2 * width * bins))
    for model in range(num_models):
        sample_weights = block["uses"][model % len(block["uses"])]
        node = descend(
            block["bins"],
            features[model, -1],
            cuts[model, -1],
            num_nodes.bit_length() - 1,
        )
        row_indices = np.flatnonzero(counted[model, node] & (sample_weights > 0))
        prob = sigmoid(margins[model, row_indices])
        hist_indices = block["bins"][row_indices] + np.arange(width) * bins
        hist_indices += (node[row_indices] // 2 * width * bins)[:, None]
        for stat_idx, stat in enumerate(
            [prob - block["label"][row_indices], prob * (1 - prob)]
        ):
            weighted_stat = (
                np.rint(stat / _GRADIENT_GRID)
                * _GRADIENT_GRID
                * sample_weights[row_indices]
            )
            sums[model, stat_idx] = np.bincount(
                hist_indices.ravel(), weighted_stat.repeat(width), sums.shape[2]
            )
    return sums.reshape(num_models, 2, -1, width, bins)


def _holdout_confusion_counts(block: Block, trees: Trees) -> np.ndarray:
    """Return each model's flattened 2x2 confusion matrix on the holdout rows of its resample."""
    counts = []
    for model, model_trees in enumerate(zip(*trees, strict=True)):
        is_holdout = block["uses"][model % len(block["uses"])] == 0
        predicted = sum(_iter_tree_outputs(block["bins"][is_holdout], model_trees)) > 0
        counts.append(
            np.bincount(2 * block["label"][is_holdout] + predicted, minlength=4)
        )
    return np.array(counts)
