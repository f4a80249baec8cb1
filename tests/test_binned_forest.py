"""Tests for the binned random forest: tree construction, persistence and Spark job execution."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext, cloudpickle
from pyspark.sql import functions as F

from modelyard.features.preparation import InsufficientRowsError, fit_indexed
from modelyard.models import forest_sweep
from modelyard.models.binned_trees import exact_edges, to_bins
from modelyard.models.classifier import train
from modelyard.models.forest_sweep import BinnedForest
from modelyard.models.grown_forest import GrownForest
from modelyard.models.store import ModelStore
from modelyard.operators.bounded import create_local_dataframe
from modelyard.plans.brakes import forests as brakes
from modelyard.session import temporary_settings
from tests.test_trees import (
    FEATURE_NAMES,
    SIGNAL,
    FEATURE_VALUES,
    make_examples,
    make_training_df,
)

LABELS = np.digitize(SIGNAL, [-1, 3])


def assert_full_size_brake_forest(model):
    assert isinstance(model.predictor, GrownForest)
    assert (len(model.predictor.trees), model.predictor.depth) == (50, brakes.DEPTH)


@pytest.mark.parametrize("deepest", [3, 14])
def test_binned_forest_probabilities_match_recursive_reference(
    spark, monkeypatch, deepest
):
    def weighted_purity(mask):
        return (np.bincount(LABELS[mask]) ** 2).sum() / max(1, mask.sum())

    def compute_leaf_probabilities(node_mask, depth):
        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in FEATURE_VALUES.T
            for threshold in range(9)
        ]
        best_split = max(splits, key=lambda split: sum(map(weighted_purity, split)))
        if (
            depth == 0
            or sum(map(weighted_purity, best_split))
            <= weighted_purity(node_mask) + 1e-9
        ):
            return np.outer(
                node_mask, np.bincount(LABELS[node_mask], minlength=3) / node_mask.sum()
            )
        return sum(
            compute_leaf_probabilities(child_mask, depth - 1)
            for child_mask in best_split
        )

    monkeypatch.setattr(forest_sweep, "_bag", lambda copies, seed: copies)
    monkeypatch.setattr(forest_sweep, "_CELLS_PER_TASK", 250)
    examples = make_examples(make_training_df(spark, LABELS), "012", ["id"])
    forest = BinnedForest(trees=2, depth=deepest, inputs_per_split=4).fit(examples)
    scored_rows = (
        forest.add_probabilities(examples.rows, F.col("features"))
        .orderBy("id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.probabilities for row in scored_rows],
        compute_leaf_probabilities(np.ones(600, bool), deepest),
        atol=1e-6,
    )


def test_binned_forest_is_unchanged_by_partitioning_and_reloading(
    spark, monkeypatch, tmp_path
):
    def fit(df):
        return train(
            df,
            "y",
            list("012"),
            fit_indexed(df, FEATURE_NAMES),
            BinnedForest(trees=5, depth=3, seed=3),
        )

    monkeypatch.setattr(forest_sweep, "_CELLS_PER_TASK", 250)
    training_df = make_training_df(spark, LABELS)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        reloaded = (
            ModelStore(spark, str(tmp_path))
            .save("forest", fit(training_df.repartition(7)))
            .load()
        )
    assert sorted(reloaded.score(training_df).collect()) == sorted(
        fit(training_df.coalesce(1)).score(training_df).collect()
    )


def test_exact_edges_returns_minimum_and_quantiles(spark):
    df = spark.range(1, 101).selectExpr("array(double(id), double(id > 1)) AS features")
    assert [upper_edges.tolist() for upper_edges in exact_edges(df, 5)] == [
        [1, 25, 50, 75],
        [0, 1],
    ]
    with pytest.raises(InsufficientRowsError):
        exact_edges(df.limit(0), 5)


def test_save_driver_forest_saves_binned_forest(spark, awkward_data):
    assert_full_size_brake_forest(
        brakes.save_driver_forest(spark, awkward_data, ModelStore(spark)).load()
    )


def test_vehicle_driving_style_uses_binned_forest(spark, awkward_data, tmp_path):
    assert (
        not brakes.vehicle_driving_style(spark, awkward_data, str(tmp_path))
        .filter("scored_events > 0")
        .isEmpty()
    )
    assert_full_size_brake_forest(
        ModelStore(spark, str(tmp_path)).load(brakes.MODEL_NAME)
    )


def test_new_brake_event_classification_uses_binned_forest(
    spark, awkward_data, tmp_path
):
    events = brakes.new_brake_event_classification(
        spark, awkward_data, str(tmp_path)
    ).collect()
    assert {(event.is_valid, event.predicted is not None) for event in events} == {
        (True, True),
        (False, False),
    }
    assert_full_size_brake_forest(
        ModelStore(spark, str(tmp_path)).load(brakes.MODEL_NAME)
    )


def test_rows_are_aggregated_into_cells_within_jvm(spark):
    edges = [
        np.linspace(-1, 1, size) for size in (254, 1, 2, 3, 4, 31, 32, 128, 129, 7)
    ]
    rng = np.random.default_rng(1)
    candidates_by_feature = (
        [*upper_edges, *np.nextafter(upper_edges, 2), -0.0, -np.inf, np.inf, np.nan]
        for upper_edges in edges
    )
    values = np.column_stack(
        [rng.choice(candidates, 400) for candidates in candidates_by_feature]
    )[rng.integers(400, size=900)]
    schema = "features array<double>, label int, uses array<int>"
    cells_df = forest_sweep._aggregate_cells(
        create_local_dataframe(
            spark, [(row, 1, [2, 0]) for row in values.tolist()], schema
        ),
        edges,
        2,
    )
    expected = Counter(map(bytes, to_bins(values, edges)))
    assert sorted(cells_df.collect()) == [
        (cell, 1, [2 * n, 0], [0, n]) for cell, n in sorted(expected.items())
    ]
    assert "Arrow" not in cells_df._jdf.queryExecution().executedPlan().toString()


def test_partitioning_fills_task_waves_without_changing_blocks(spark, monkeypatch):
    def collect_partitions(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with forest_sweep._cache_cell_blocks(df, bins=200, resamples=1) as (blocks, _):
            return (
                blocks.rdd.map(lambda block: block["bins"].ravel().tolist())
                .glom()
                .collect()
            )

    monkeypatch.setattr(forest_sweep, "_CELLS_PER_TASK", 20)
    df = spark.range(100).selectExpr(
        "array(double(id)) AS features", "0 AS label", "array(1) AS uses"
    )
    for cores, expected_count in ((4, 4), (8, 5)):
        partitions = collect_partitions(cores)
        assert len(partitions) == expected_count
        assert (
            sorted(block for partition in partitions for block in partition)
            == np.arange(100).reshape(5, 20).tolist()
        )


def test_tree_training_tasks_do_not_import_mllib():
    resample = forest_sweep._Resample.of(0, [BinnedForest()], [np.zeros(1)], classes=2)
    assert b"pyspark.ml" not in cloudpickle.dumps(resample)
