"""Tests for proximity search in a forest trained on binned features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from modelyard.features.preparation import fit_indexed
from modelyard.models import proximity
from modelyard.models.binned_trees import to_bins
from modelyard.models.classifier import train
from modelyard.models.forest_sweep import BinnedForest
from tests.test_trees import FEATURE_NAMES, SIGNAL, FEATURE_VALUES, make_training_df


def test_binned_forest_neighbours_match_brute_force_search(spark):
    train_df = make_training_df(spark, SIGNAL > 1)
    model = train(
        train_df,
        "y",
        ["0", "1"],
        fit_indexed(train_df, FEATURE_NAMES),
        BinnedForest(trees=5, depth=3),
    )
    bins = to_bins(FEATURE_VALUES, model.predictor.edges)
    leaves = np.column_stack(
        [tree.descend(bins, np.arange(600), 3) for tree in model.predictor.trees]
    )
    duplicates_df = train_df.filter("id = 0").withColumn(
        "id", F.expr("explode(sequence(1000L, 1020L))")
    )
    reference_leaves = {key: leaves[key] for key in range(200)} | dict.fromkeys(
        range(1000, 1021), leaves[0]
    )

    expected = []
    for query_id, query_leaves in enumerate(leaves):
        ranked = sorted(
            (-int((query_leaves == candidate_leaves).sum()), key)
            for key, candidate_leaves in reference_leaves.items()
        )[:4]
        expected += [
            (query_id, rank, -neg_proximity, key)
            for rank, (neg_proximity, key) in enumerate(ranked, start=1)
            if neg_proximity
        ]
    neighbours_df = proximity.find_nearest_by_proximity(
        model,
        train_df,
        "id",
        train_df.filter("id < 200").union(duplicates_df),
        ["id"],
        count=4,
    )
    assert (
        sorted(
            map(
                tuple,
                neighbours_df.select(
                    "id", "place", "shared_trees", "neighbour.id"
                ).collect(),
            )
        )
        == expected
    )


def test_prefilter_drops_bands_absent_from_queries(spark):
    reference_df = spark.range(50_000).selectExpr(
        "struct(int(id % 5) AS band, id AS leaves) AS shared"
    )
    query_df = spark.range(0, 50_000, 100).selectExpr(
        "struct(int(id % 5) AS band, id AS leaves) AS shared"
    )
    candidate_leaves = {
        row.shared.leaves
        for row in proximity._prefilter_by_band(reference_df, query_df).collect()
    }
    assert (
        candidate_leaves >= set(range(0, 50_000, 100)) and len(candidate_leaves) < 520
    )
