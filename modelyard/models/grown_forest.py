"""Scoring and persistence for a fitted forest over binned features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from modelyard.functions.matrices import map_matrix
from modelyard.models.binned_trees import feature_bin_offsets, to_bins
from modelyard.models.growing_trees import Tree
from modelyard.models.level_counts import BinnedRows

_SAVED_SCHEMA = "tree bigint, feature array<int>, cut array<int>, left array<int>, shares array<float>"


@dataclass(frozen=True)
class GrownForest:
    """A fitted forest that splits on feature bin ``edges``. ``shares`` holds class probabilities by tree and node."""

    edges: Sequence[np.ndarray]
    depth: int
    trees: Sequence[Tree]
    shares: Sequence[np.ndarray]

    def add_probabilities(self, df: DataFrame, features: Column) -> DataFrame:
        """Add ``probabilities``: each row's leaf class probabilities, averaged over the trees."""

        def predict_proba(values: np.ndarray) -> np.ndarray:
            votes = np.zeros((len(values), self.shares[0].shape[1]))
            for tree_probs, nodes in zip(
                self.shares, self._nodes(to_bins(values, self.edges)), strict=True
            ):
                votes += tree_probs.take(nodes, axis=0)
            return votes / votes.sum(axis=1, keepdims=True)

        return df.withColumn(
            "probabilities", map_matrix(features, len(self.edges), predict_proba)
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``bins`` and each tree. Indices are below ``2**depth``."""
        leaf_ids = (
            (tree.left == np.arange(len(tree.left))).cumsum() - 1 for tree in self.trees
        )
        return np.array(
            [ids[nodes] for ids, nodes in zip(leaf_ids, self._nodes(bins), strict=True)]
        ).T

    def save(self, spark: SparkSession, path: str) -> dict:
        """Write one Parquet row per tree and return the metadata required by :meth:`load`."""
        columns = {"tree": np.arange(len(self.trees))}
        for name in ("feature", "cut", "left"):
            columns[name] = [
                getattr(tree, name).astype(np.int32) for tree in self.trees
            ]
        columns["shares"] = [tree_probs.ravel() for tree_probs in self.shares]
        spark.createDataFrame(pa.table(columns), _SAVED_SCHEMA).write.parquet(
            f"{path}/predictor"
        )
        return {
            "edges": [feature_edges.tolist() for feature_edges in self.edges],
            "depth": self.depth,
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> GrownForest:
        table = (
            spark.read.schema(_SAVED_SCHEMA)
            .parquet(f"{path}/predictor")
            .toArrow()
            .sort_by("tree")
        )
        trees, probs = [], []
        for row in zip(*table.columns[1:], strict=True):
            feature, cut, left, tree_probs = (field.values.to_numpy() for field in row)
            trees.append(
                Tree(feature.astype(np.uint16), cut.astype(np.uint8), left, len(left))
            )
            probs.append(tree_probs.reshape(len(left), -1))
        return cls(
            list(map(np.array, metadata["edges"])), metadata["depth"], trees, probs
        )

    def _nodes(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        rows = BinnedRows(bins, feature_bin_offsets(self.edges))
        return (rows.descend(tree, self.depth) for tree in self.trees)
