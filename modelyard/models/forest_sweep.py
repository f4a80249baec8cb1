"""Fit deep random forests and evaluate their hyperparameters on many resamples of one table.

Three candidates on thirty folds require ninety forests. The table is aggregated once into cells (distinct rows of
binned values) with a count per resample; the larger the table, the more rows share a cell. The trees of all candidates
for a resample are then trained together: at each level, the trees are broadcast, tasks count classes by node and bin,
and a shuffle merges each tree's counts to select its splits.

The algorithm follows MLlib: Poisson bagging, quantile bins, a random subset of features per node, Gini impurity,
and averaged leaf probabilities.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import to_matrix
from modelyard.models.binned_trees import (
    decode_cells,
    aggregate_by_cell,
    exact_edges,
    feature_bin_offsets,
)
from modelyard.models.examples import (
    Block,
    Blocks,
    Examples,
    pack_blocks_by_key,
    unpack_blocks,
)
from modelyard.models.growing_trees import (
    Counts,
    Tree,
    sum_by_position,
    best_splits,
    downcast_integers,
)
from modelyard.models.grown_forest import GrownForest
from modelyard.models.learners import RandomForest
from modelyard.models.level_counts import LabelledBinnedRows, LevelCounter
from modelyard.operators.ranking import with_row_number
from modelyard.session import temporary_settings
from modelyard.storage import materialize

# (candidate index, tree index)
TreeKey = tuple[int, int]

_CELLS_PER_TASK = 200_000
_CELLS_PER_BLOCK = 60_000
# With many features or resamples, a single generated method for binning and counting is too large for HotSpot's JIT.
_CELL_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_RESAMPLES_AT_A_TIME = 10
_UNMERGED_COUNTS = 16
# Most cells have few rows. Looking up a weight in precomputed Poisson(n) quantiles is much faster than sampling it.
_POISSON_QUANTILES = np.array(
    [
        np.cumprod([math.exp(-mean), *(mean / np.arange(1, 128))])
        .cumsum()
        .searchsorted(np.arange(0.5, 2**12) / 2**12)
        for mean in range(48)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class BinnedForest(RandomForest):
    """A random forest over numeric features, trained on pre-aggregated cells to support deep trees.

    MLlib scans all rows for every few thousand nodes. This implementation scans the cells once per level.
    """

    def fit(self, examples: Examples) -> GrownForest:
        if any(examples.arities):
            raise ValueError(
                "a binned forest takes numeric features; code categories as indicators"
            )
        train_df = examples.rows.withColumn("uses", F.array(F.lit(1)))
        with _cache_cell_blocks(train_df, self.bins, resamples=1) as (blocks, edges):
            trees = _grow_trees(
                blocks, _Resample.of(0, [self], edges, examples.classes)
            ).values()
        return GrownForest(
            edges,
            self.depth,
            [Tree(*fields) for fields, _ in trees],
            [probs for _, probs in trees],
        )


def can_sweep(candidates: Sequence[object], examples: Examples) -> bool:
    """Check that all features are numeric and all candidates are forests with the same bin count, at any depth."""
    if any(examples.arities) or not all(
        isinstance(learner, RandomForest) for learner in candidates
    ):
        return False
    return len({learner.bins for learner in candidates}) == 1


def sweep(
    examples: Examples, candidates: Sequence[RandomForest], resamples: int
) -> np.ndarray:
    """Return the held-out confusion matrix for each candidate and resample."""
    with _cache_cell_blocks(examples.rows, candidates[0].bins, resamples) as (
        blocks,
        edges,
    ):

        def evaluate(resample: int) -> np.ndarray:
            return _evaluate_resample(
                blocks, _Resample.of(resample, candidates, edges, examples.classes)
            )

        with ThreadPoolExecutor(_RESAMPLES_AT_A_TIME) as pool:
            return np.stack(list(pool.map(evaluate, range(resamples))), axis=1)


@contextmanager
def _cache_cell_blocks(
    rows: DataFrame, bins: int, resamples: int
) -> Iterator[tuple[Blocks, list[np.ndarray]]]:
    """Cache the cells in blocks and yield the blocks with the bin edges.

    Block contents seed the bootstrap, so they must depend only on the input rows. Each task gets a contiguous range
    of the sorted cells. Adjacent cells are similar, so a task produces counts for only some of the deep nodes.
    """
    edges = exact_edges(rows, bins)
    with temporary_settings(rows.sparkSession, _CELL_SETTINGS):
        cells_df = materialize(_aggregate_cells(rows, edges, resamples))
    n_cells = cells_df.count()
    sort_cols = [F.col("cell"), F.col("label")]
    n_ranges = math.ceil(n_cells / _CELLS_PER_TASK)
    range_start = f"(((place - 1) * {n_ranges} DIV {n_cells}) * {n_cells} + {n_ranges - 1}) DIV {n_ranges}"
    block_start = F.expr(
        f"place - 1 - (place - 1 - {range_start}) % {_CELLS_PER_BLOCK}"
    )
    numbered_df = with_row_number(cells_df, [], sort_cols, "place").withColumn(
        "start", block_start
    )
    packed_df = pack_blocks_by_key(
        numbered_df, "start", partial(_cells_to_block, resamples=resamples)
    )
    n_tasks = _align_tasks_to_cores(
        n_ranges, rows.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_df = packed_df.repartitionById(
        n_tasks, F.expr(f"int(start * {n_tasks} DIV {n_cells})")
    )
    with Blocks(unpack_blocks(materialize(partitioned_df))) as blocks:
        yield blocks, edges


def _align_tasks_to_cores(n_tasks: int, n_cores: int) -> int:
    """Round the task count down to a multiple of the core count, unless there are fewer tasks than cores.

    Each level waits for its last task, so slightly more tasks than cores would double its runtime.
    """
    return n_tasks if n_tasks < n_cores else n_tasks - n_tasks % n_cores


class _Settings(NamedTuple):
    """The hyperparameters that tasks need. Serializing the learner itself would make each worker import MLlib."""

    trees: int
    depth: int
    seed: int
    inputs_per_split: int | None


@dataclass(frozen=True)
class _Resample:
    """Executor-side training and evaluation logic for the forests of one resample."""

    number: int
    candidates: Sequence[_Settings]
    first_slots: np.ndarray
    classes: int

    @classmethod
    def of(
        cls,
        index: int,
        learners: Sequence[RandomForest],
        edges: Sequence[np.ndarray],
        classes: int,
    ) -> _Resample:
        candidates = [
            _Settings(rf.trees, rf.depth, rf.seed, rf.inputs_per_split)
            for rf in learners
        ]
        return cls(index, candidates, feature_bin_offsets(edges), classes)

    def class_counts(self, block: Block) -> np.ndarray:
        return np.bincount(block["label"], block["fitted"][self.number], self.classes)

    def count_level(
        self, blocks: Iterable[Block], trees: Broadcast, level: int
    ) -> Iterator[tuple[TreeKey, Counts]]:
        """Yield one partition's partial class counts for the frontier of each tree."""
        cells, bag_inputs, last_seed = [], [], None
        for block in blocks:
            train_idx = np.flatnonzero(block["fitted"][self.number])
            cells.append(
                LabelledBinnedRows(
                    block["bins"][train_idx],
                    block["label"][train_idx],
                    self.first_slots,
                )
            )
            bag_inputs.append(
                (block["fitted"][self.number, train_idx], zlib.crc32(block["bins"]))
            )
        if not cells:
            return
        active = {key: Tree(*fields) for key, fields in trees.value.items()}
        n_features = len(self.first_slots) - 1
        counter = LevelCounter(
            cells,
            self.first_slots,
            self.classes,
            max(tree.open_nodes for tree in active.values()),
        )
        for (candidate, tree_idx), tree in active.items():
            params = self.candidates[candidate]
            if last_seed != (seed := [params.seed % 2**32, self.number, tree_idx]):
                weights = [
                    _bag(counts, [*seed, block_seed])
                    for counts, block_seed in bag_inputs
                ]
                last_seed = seed
            subset_size = min(
                n_features, params.inputs_per_split or math.ceil(math.sqrt(n_features))
            )
            if subset_size < n_features:
                # Use the same seed in every task so that all blocks agree on each node's feature subset.
                features = (
                    np.random.default_rng([*seed, level])
                    .random((n_features, tree.open_nodes))
                    .argsort(axis=0)
                )
            else:
                features = np.arange(n_features)[:, None].repeat(
                    tree.open_nodes, axis=1
                )
            yield (candidate, tree_idx), counter.count(
                tree, level, weights, features[:subset_size]
            )

    def held_out_counts(self, block: Block, trees: Broadcast) -> np.ndarray:
        """Return each candidate's partial confusion matrix for the held-out cells in this block."""
        test_idx = np.flatnonzero(block["held_out"][self.number])
        votes = np.zeros(
            (len(self.candidates), len(test_idx), self.classes), np.float32
        )
        cells = LabelledBinnedRows(
            block["bins"][test_idx], block["label"][test_idx], self.first_slots
        )
        for (candidate, _), (fields, probs) in trees.value.items():
            leaves = cells.descend(Tree(*fields), self.candidates[candidate].depth)
            votes[candidate] += probs.take(leaves, axis=0)
        confusion = np.zeros((len(votes), self.classes, self.classes), np.int64)
        for counts, predicted in zip(confusion, votes.argmax(axis=2), strict=True):
            np.add.at(
                counts,
                (cells.labels, predicted),
                block["held_out"][self.number, test_idx],
            )
        return confusion


def _evaluate_resample(blocks: Blocks, resample: _Resample) -> np.ndarray:
    """Train the forests of one resample and return their held-out confusion matrices."""
    with _broadcast(blocks.rdd.context, _grow_trees(blocks, resample)) as trees_bc:
        return blocks.total(partial(resample.held_out_counts, trees=trees_bc))


def _grow_trees(
    blocks: Blocks, resample: _Resample
) -> dict[TreeKey, tuple[tuple, np.ndarray]]:
    """Train the trees of one resample and return each tree's fields and per-node class probabilities."""
    context = blocks.rdd.context
    candidates = resample.candidates
    keys = [
        (candidate, tree_idx)
        for candidate, params in enumerate(candidates)
        for tree_idx in range(params.trees)
    ]
    # Keep trees with the same index adjacent so that they can reuse their bootstrap weights.
    trees = dict.fromkeys(sorted(keys, key=lambda key: key[1]), Tree.root())
    class_totals = blocks.total(resample.class_counts)
    probs = {key: [class_totals[None] / max(class_totals.sum(), 1)] for key in trees}
    find_splits = partial(
        best_splits, first_slots=resample.first_slots, classes=resample.classes
    )

    for level in range(max(params.depth for params in candidates)):
        active_keys = (
            key
            for key, tree in trees.items()
            if tree.open_nodes and level < candidates[key[0]].depth
        )
        if not (active_trees := {key: tuple(trees[key]) for key in active_keys}):
            break
        with _broadcast(context, active_trees) as trees_bc:
            counts = blocks.rdd.mapPartitions(
                partial(resample.count_level, trees=trees_bc, level=level)
            )
            n_tasks = min(len(active_trees), blocks.rdd.getNumPartitions())
            merged = (
                counts.mapValues(lambda x: [x])
                .reduceByKey(_accumulate_counts, n_tasks)
                .mapValues(_merge_counts)
            )
            for key, splits in merged.mapValues(find_splits).collect():
                trees[key] = trees[key].grown(splits)
                probs[key].append(splits.child_shares)
    return {
        key: (tuple(tree), np.concatenate(probs[key], dtype=np.float32))
        for key, tree in trees.items()
    }


@contextmanager
def _broadcast(context: SparkContext, trees: dict) -> Iterator[Broadcast]:
    """Broadcast trees for one pass. The broadcast size is bounded by tree count and depth, not by table size."""
    trees_bc = context.broadcast(trees)
    try:
        yield trees_bc
    finally:
        trees_bc.destroy()


def _bag(row_counts: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Sample one tree's bootstrap weights. The sum of n Poisson(1) row weights is one Poisson(n) cell weight."""
    rng, (n_means, n_quantiles) = np.random.default_rng(seed), _POISSON_QUANTILES.shape
    draws = rng.integers(n_quantiles, size=len(row_counts), dtype=np.uint16)
    weights = _POISSON_QUANTILES.take(
        row_counts.astype(np.intp) * n_quantiles + draws, mode="clip"
    ).astype(np.int64)
    large_cells = np.flatnonzero(row_counts >= n_means)
    weights[large_cells] = rng.poisson(row_counts[large_cells])
    return weights


def _accumulate_counts(first: list[Counts], second: list[Counts]) -> list[Counts]:
    """Buffer partial counts and merge them in batches, which is cheaper than merging pairwise."""
    buffered = first + second
    return buffered if len(buffered) <= _UNMERGED_COUNTS else [_merge_counts(buffered)]


def _merge_counts(counts: Sequence[Counts]) -> Counts:
    dense_size = 1 + max(int(positions.max(initial=0)) for positions, _ in counts)
    partials = (
        (positions.astype(np.intp), values.astype(np.int64))
        for positions, values in counts
    )
    return sum_by_position(
        partials, sum(len(positions) for positions, _ in counts), dense_size
    )


def _aggregate_cells(
    rows: DataFrame, edges: Sequence[np.ndarray], resamples: int
) -> DataFrame:
    """Group by binned features and label, with ``fitted`` and ``held_out`` counts for each resample."""
    fitted_sql = ", ".join(f"sum(uses[{resample}])" for resample in range(resamples))
    held_out_sql = ", ".join(
        f"count_if(uses[{resample}] = 0)" for resample in range(resamples)
    )
    agg_exprs = F.expr(f"array({fitted_sql}) AS fitted"), F.expr(
        f"array({held_out_sql}) AS held_out"
    )
    return aggregate_by_cell(rows, edges, ["label"], agg_exprs)


def _cells_to_block(cells: pa.Table, resamples: int) -> Block:
    cells = cells.sort_by("place")
    counts = {
        name: downcast_integers(to_matrix(cells[name], resamples)).T.copy()
        for name in ("fitted", "held_out")
    }
    return {
        "bins": decode_cells(cells["cell"]),
        "label": downcast_integers(cells["label"].to_numpy()),
        **counts,
    }
