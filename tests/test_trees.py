"""Tests for the distributed tree learners and proximity search against single-machine reference implementations."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from modelyard.features.preparation import fit_indexed
from modelyard.models import boosting, forest_sweep
from modelyard.models.boosting import RegularizedBoosting
from modelyard.models.classifier import train
from modelyard.models.examples import Blocks, Examples, cached
from modelyard.models.growing_trees import sum_by_position
from modelyard.models.learners import RandomForest
from modelyard.models.proximity import find_nearest_by_proximity
from modelyard.models.tuning import (
    Bootstrap,
    CrossValidation,
    Score,
    fit_one_by_one,
    build_param_grid,
    tune,
)
from modelyard.session import temporary_settings
from modelyard.sources.tables import write_table

FEATURE_NAMES = ["a", "b", "c", "d"]
RNG = np.random.default_rng(11)
# Keep cardinality low so that each value gets its own bin and binning is lossless.
FEATURE_VALUES = RNG.integers(0, 9, (600, 4)).astype(float)
SIGNAL = (
    FEATURE_VALUES[:, 0]
    - FEATURE_VALUES[:, 1]
    + 3 * (FEATURE_VALUES[:, 2] > 5)
    + RNG.normal(0, 1.5, 600)
)


def make_training_df(spark, labels):
    columns = {
        "id": np.arange(600),
        "y": labels.astype(int).astype(str),
        **dict(zip(FEATURE_NAMES, FEATURE_VALUES.T, strict=True)),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_examples(df, classes="01", keep=()):
    return Examples.of(df, "y", list(classes), fit_indexed(df, FEATURE_NAMES), keep)


def brute_force_boosting(labels, params):
    """Run exact greedy boosting and return the margins after each tree."""

    def leaf_weight(mask):
        gradient_sum = gradient[mask].sum()
        return (
            -np.sign(gradient_sum)
            * max(abs(gradient_sum) - params.l1, 0)
            / (hessian[mask].sum() + params.l2)
        )

    def node_score(mask):
        return leaf_weight(mask) ** 2 * (hessian[mask].sum() + params.l2)

    def grow_tree(mask, depth):
        splits = [
            (mask & (col <= threshold), mask & (col > threshold))
            for col in FEATURE_VALUES.T
            for threshold in range(9)
        ]
        splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split) >= params.min_child_weight
        ]
        best_split = max(
            splits, key=lambda split: sum(map(node_score, split)), default=None
        )
        if (
            depth == 0
            or best_split is None
            or sum(map(node_score, best_split)) - node_score(mask) <= 1e-6
        ):
            return mask * params.step * leaf_weight(mask)
        return sum(grow_tree(child, depth - 1) for child in best_split)

    margins = [np.zeros(len(labels))]
    for _ in range(params.rounds):
        probs = 1 / (1 + np.exp(-margins[-1]))
        gradient, hessian = probs - labels, probs * (1 - probs)
        margins.append(
            margins[-1] + grow_tree(np.ones(len(labels), bool), params.depth)
        )
    return np.array(margins[1:])


@pytest.mark.parametrize("penalties", [{}, {"l1": 1.0, "l2": 0.0, "step": 0.5}])
def test_boosting_matches_exact_greedy_search(spark, monkeypatch, penalties):
    monkeypatch.setattr(boosting, "_ROW_MODELS_PER_TASK", 200)
    labels = SIGNAL > 1
    learner = RegularizedBoosting(rounds=7, **penalties)
    margins = brute_force_boosting(labels, learner)
    examples = make_examples(
        make_training_df(spark, labels).withColumn("all", F.lit("rows")),
        keep=["id", "all"],
    )
    ensemble = learner.fit(examples)

    for num_trees in (3, 7):
        scored = (
            ensemble.first(num_trees)
            .add_probabilities(examples.rows, F.col("features"))
            .orderBy("id")
            .collect()
        )
        expected = 1 / (1 + np.exp(-margins[num_trees - 1]))
        assert [row.probabilities[1] for row in scored] == pytest.approx(
            expected, abs=1e-5
        )
    errors = [
        row.error
        for row in ensemble.errors_by_round(examples, "all")
        .orderBy("round_no")
        .collect()
    ]
    assert errors == pytest.approx(((margins > 0) != labels).mean(axis=1))


def test_boosting_sweep_matches_fitting_models_individually(spark):
    candidates = build_param_grid(RegularizedBoosting(rounds=2, depth=2), l1=(0, 30))
    examples = make_examples(
        Bootstrap(2).assign(make_training_df(spark, SIGNAL > 1), "id", "y"),
        keep=["uses"],
    )
    assert (
        boosting.sweep(examples, candidates, 2).tolist()
        == fit_one_by_one(examples, candidates, 2).tolist()
    )


def test_forest_is_independent_of_input_partitioning(spark, tmp_path):
    def train_and_score(table_name, df):
        train_df = write_table(df, f"{tmp_path}/{table_name}")
        model = train(
            train_df,
            "y",
            ["0", "1"],
            fit_indexed(train_df, FEATURE_NAMES),
            RandomForest(seed=3),
        )
        return [
            row.probabilities for row in model.score(train_df).orderBy("id").collect()
        ]

    # Generate enough rows for several tasks; a third of them have identical features.
    feature_exprs = (
        f"if(id % 3 = 0, 0D, pmod(hash(id, '{name}'), 1000)) AS {name}"
        for name in FEATURE_NAMES
    )
    df = (
        spark.range(36_000)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", "string(int(a + b > c + d)) AS y")
    )
    assert train_and_score("one", df.coalesce(1)) == train_and_score(
        "many", df.repartition(7)
    )


def test_duplicate_training_rows_are_preserved_and_spread_across_partitions(spark):
    with cached(
        spark.range(250_000).selectExpr("least(id, 2) AS x"), rows_per_task=1000
    ) as df:
        assert sorted(df.groupBy("x").count().collect()) == [
            (0, 1),
            (1, 1),
            (2, 249_998),
        ]
        assert (
            max(
                size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 60_000
        )


def test_cached_blocks_are_recomputed_after_unpersist(spark):
    with Blocks.of(
        spark.range(0, 100, numPartitions=3),
        lambda table: {"x": table["id"].to_numpy()},
    ) as blocks:
        for num_updates in range(1, 13):
            blocks.update(lambda block: {"x": block["x"] + 1})
            assert (
                blocks.total(lambda block: block["x"].sum()) == 4950 + 100 * num_updates
            )
            blocks.rdd.unpersist(blocking=True)


def test_tree_aggregation_sums_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr("modelyard.models.examples._FAN_IN", 3)
    with Blocks.of(
        spark.range(0, 6, numPartitions=9), lambda table: {"x": table["id"].to_numpy()}
    ) as blocks:
        assert blocks.total(
            lambda block: np.array([block["x"].sum(), len(block["x"])])
        ).tolist() == [15, 6]


def test_partial_sums_are_merged_on_executors(spark, monkeypatch):
    def spy_collect(rdd):
        collected.extend(results := original_collect(rdd))
        return results

    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", spy_collect)
    with Blocks.of(
        spark.range(0, 24, numPartitions=12),
        lambda table: {"x": table["id"].to_numpy()},
    ) as blocks:
        assert blocks.total(lambda block: block["x"].sum()) == 276
    assert collected == [276]


@pytest.mark.parametrize("deepest", [4, 25])
def test_forest_sweep_matches_recursive_split_search(spark, monkeypatch, deepest):
    def purity(mask):
        return (np.bincount(labels[mask]) ** 2).sum() / max(1, mask.sum())

    def predict(mask, depth):
        splits = [
            (mask & (col <= threshold), mask & (col > threshold))
            for col in FEATURE_VALUES.T
            for threshold in range(9)
        ]
        best_split = max(
            splits, key=lambda split: sum(purity(child & is_train) for child in split)
        )
        if (
            depth == 0
            or sum(purity(child & is_train) for child in best_split)
            <= purity(mask & is_train) + 1e-9
        ):
            return mask * np.bincount(labels[mask & is_train]).argmax()
        return sum(predict(child, depth - 1) for child in best_split)

    monkeypatch.setattr(forest_sweep, "_bag", lambda copies, seed: copies)
    labels = np.digitize(SIGNAL, [-1, 3])
    is_train = np.arange(600) % 3 > 0
    examples = make_examples(
        make_training_df(spark, labels).selectExpr(
            "*", "array(int(id % 3 > 0)) AS uses"
        ),
        "012",
        ["uses"],
    )
    expected = np.zeros((3, 3), int)
    np.add.at(
        expected,
        (labels[~is_train], predict(np.ones(600, bool), deepest)[~is_train]),
        1,
    )
    assert (
        predict(np.ones(600, bool), deepest) != predict(np.ones(600, bool), 10)
    ).any()

    # Small Arrow batches produce multiple blocks whose counts must be merged.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ):
        actual = forest_sweep.sweep(
            examples, [RandomForest(trees=2, depth=deepest, inputs_per_split=4)], 1
        )
    assert actual[0, 0].tolist() == expected.tolist()


@pytest.mark.parametrize("copies", [0, 1, 3, 300])
def test_bagging_weights_are_poisson_with_row_count_as_mean(copies):
    weights = forest_sweep._bag(np.full(200_000, copies), [5])
    assert (weights.mean(), weights.var()) == pytest.approx((copies, copies), rel=0.02)
    assert (weights == 0).mean() == pytest.approx(np.exp(-copies), abs=0.004)


@pytest.mark.parametrize("end", [10, 10**9])
def test_sparse_and_dense_aggregation_give_same_sums(end):
    partial_counts = [
        (np.array([9, 2, 9]), np.array([1, 2**40, 3])),
        (np.array([2, 0]), np.array([5, 1])),
    ]
    positions, sums = sum_by_position(iter(partial_counts), 5, end)
    assert (positions.tolist(), sums.tolist()) == ([0, 2, 9], [1, 2**40 + 5, 4])


def test_forest_sweep_accuracy_matches_mllib(spark):
    candidates = build_param_grid(
        RandomForest(trees=40, depth=4), inputs_per_split=(1, 4)
    )
    folds_df = CrossValidation(folds=2).assign(
        make_training_df(spark, np.digitize(SIGNAL, [-1, 3])), "id", "y"
    )
    examples = make_examples(folds_df, "012", ["uses"])
    actual, expected = (
        fit_fn(examples, candidates, 2).sum(axis=1)
        for fit_fn in (forest_sweep.sweep, fit_one_by_one)
    )
    assert actual.sum(axis=2).tolist() == expected.sum(axis=2).tolist()
    assert actual.trace(axis1=1, axis2=2) / 600 == pytest.approx(
        expected.trace(axis1=1, axis2=2) / 600, abs=0.04
    )


def test_tuning_breaks_ties_by_candidate_order(spark):
    df = make_training_df(spark, SIGNAL > 1)
    stump = RegularizedBoosting(rounds=1, depth=1)
    candidates = [replace(stump, l1=1e9), stump, replace(stump, step=0.2)]
    tuning = tune(
        df,
        "id",
        "y",
        ["0", "1"],
        fit_indexed(df, FEATURE_NAMES),
        candidates,
        CrossValidation(3, repeats=2),
    )
    assert [trial["chosen"] for trial in tuning.summary()] == [False, True, False]
    assert sum(score.held_out for score in tuning.best.scores) == 2 * 600
    assert Score.of(np.array([[5, 0], [0, 0]])) == (5, 1, None)


@pytest.mark.parametrize("trees", [7, 70])
def test_proximity_search_matches_brute_force(spark, trees):
    df = make_training_df(spark, SIGNAL > 1)
    model = train(
        df,
        "y",
        ["0", "1"],
        fit_indexed(df, FEATURE_NAMES),
        RandomForest(trees=trees, depth=6),
    )
    # A small reference set forces a fallback to single-tree matches, and duplicating one row creates a hot key.
    duplicates_df = df.filter("id = 0").withColumn(
        "id", F.expr("explode(sequence(1000L, 1200L))")
    )
    reference_df = df.filter("id < 25").unionByName(duplicates_df)
    query_df = df.filter("id < 120").withColumn(
        "a", F.expr("if(id = 119, double('NaN'), a)")
    )

    def get_leaf_indices(input_df):
        vectors_df = input_df.select(
            "id", array_to_vector(F.array(*FEATURE_NAMES)).alias("_vector")
        )
        leaves_df = (
            model.predictor.model.copy().setLeafCol("leaves").transform(vectors_df)
        )
        return {row.id: row.leaves.toArray() for row in leaves_df.collect()}

    expected = []
    reference_leaves = get_leaf_indices(reference_df)
    for query_id, query_leaves in get_leaf_indices(query_df.filter("id < 119")).items():
        ranked = sorted(
            (-int((query_leaves == leaves).sum()), key)
            for key, leaves in reference_leaves.items()
        )[:4]
        expected += [
            (query_id, rank, -neg_count, key)
            for rank, (neg_count, key) in enumerate(ranked, start=1)
            if neg_count
        ]
    actual = find_nearest_by_proximity(
        model, query_df, "id", reference_df, ["id"], count=4
    )
    assert sorted(
        map(
            tuple,
            actual.select("id", "place", "shared_trees", "neighbour.id").collect(),
        )
    ) == sorted(expected)
