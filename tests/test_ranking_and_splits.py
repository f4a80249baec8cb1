"""Tests for ranks, running totals, splits, folds and resamples against plain Python references."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators import splits
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.ranking import head, with_row_number, running_totals, tail
from modelyard.operators.splits import sample_exact, split_by_weights, split_exact
from modelyard.plans.batting import batting_career_order
from modelyard.plans.brakes.sampling import (
    brake_bootstrap_resamples,
    mark_sampled_events,
)
from modelyard.plans.patients.inputs import patient_three_way_split
from tests.support import assert_same_rows, require_data_dir, get_physical_plan


@pytest.mark.parametrize("bucket", [None, "place DIV 40"])
def test_running_totals_match_sequential_sum(spark, bucket):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "b", None]),
            position,
            rng.choice([None, -2, 5]),
        )
        for position in range(400)
    ]
    group_totals, expected = defaultdict(int), []
    for group, position, amount in rows:
        group_totals[group] += amount or 0
        expected.append((group, position, amount, group_totals[group]))

    df = create_local_dataframe(
        spark, rows, "team string, place int, amount int"
    ).repartition(5)
    totals_df = running_totals(
        df,
        ["team"],
        [F.col("place")],
        {"sum": F.col("amount")},
        bucket and F.expr(bucket),
    )
    assert_same_rows(totals_df, [(*row, group_totals[row[0]]) for row in expected])


def test_duplicate_rows_get_consecutive_row_numbers(spark):
    duplicates_df = spark.range(0, 5000, numPartitions=6).selectExpr(
        "'same' AS key", "1 AS value"
    )
    numbered_df = with_row_number(duplicates_df, ["key"], [F.col("value")], "n")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 5001))


def test_batting_careers_are_sorted_by_player_and_row_number(spark, awkward_data):
    keys = [
        (row.player_id, row.row_no)
        for row in batting_career_order(spark, awkward_data).collect()
    ]
    assert keys == sorted(keys)


def test_head_and_tail_overlap_on_small_table(spark):
    df = create_local_dataframe(spark, [(2,), (None,), (1,)], "x int")
    assert head(df, 6, ["x"]).collect() == [(None, 1), (1, 2), (2, 3)]
    assert tail(df, 2, ["x"]).collect() == [(1, 1), (2, 2)]


@pytest.mark.parametrize(
    ("fraction", "rounding", "taken"),
    [(0.07, "up", 7), (0.001, "up", 1), (0.005, "nearest", 1)],
)
def test_exact_split_sizes_follow_rounding_mode(spark, fraction, rounding, taken):
    split_df = split_exact(spark.range(100), "id", fraction, seed=1, rounding=rounding)
    assert Counter(row.split for row in split_df.collect()) == {
        "train": taken,
        "test": 100 - taken,
    }


def test_exact_sample_can_return_no_rows_or_all_rows(spark):
    assert [
        sample_exact(spark.range(10), "id", fraction, seed=1).count()
        for fraction in (0.04, 1)
    ] == [0, 10]


def test_exact_split_is_independent_of_partitioning_and_avoids_shuffle(spark):
    single_partition_df = spark.range(0, 999, numPartitions=1)
    multi_partition_df = spark.range(998, -1, -1, numPartitions=7)
    first_df, second_df = (
        split_exact(df, "id", 0.35, seed=5)
        for df in (single_partition_df, multi_partition_df)
    )
    assert "Exchange" not in get_physical_plan(
        second_df
    ) and "Join" not in get_physical_plan(second_df)
    assert_same_rows(first_df, second_df)


def test_exact_sample_breaks_ties_by_key(spark, monkeypatch):
    monkeypatch.setattr(splits, "draw", lambda seed, key: F.length(key) * 0.0)
    df = create_local_dataframe(spark, [("d",), ("a",), ("c",), ("b",)], "name string")
    assert_same_rows(sample_exact(df, "name", 0.5, seed=1), [("a",), ("b",)])


def test_weighted_split_is_stable_when_rows_are_added(spark):
    subset_splits, full_splits = (
        dict(split_by_weights(spark.range(n), ["id"], {"a": 3, "b": 1}, 9).collect())
        for n in (500, 4000)
    )
    assert subset_splits.items() <= full_splits.items()
    assert Counter(full_splits.values())["a"] == pytest.approx(3000, abs=150)


def test_two_weights_produce_train_test_split(spark, small_data):
    assert {
        row.split
        for row in patient_three_way_split(spark, small_data, (1, 1)).collect()
    } == {"train", "test"}


def test_rejects_invalid_weights_and_fractions(spark):
    with pytest.raises(ValueError, match="weights"):
        split_by_weights(spark.range(1), ["id"], {"a": 1, "b": -1}, seed=1)
    with pytest.raises(ValueError, match="fraction"):
        split_exact(spark.range(1), "id", 1.5, seed=1)


def test_bootstrap_counts_are_consistent_with_independent_resamples(spark):
    rows = brake_bootstrap_resamples(spark, require_data_dir("sf0.01")).collect()
    counts = np.array([row.times_drawn for row in rows])
    sqrt_n = math.sqrt(len(rows))
    assert counts.shape[1] == 25 and counts.min() == 0
    assert [row.left_out for row in rows] == (counts == 0).sum(axis=1).tolist()
    assert np.abs(counts.sum(axis=0) - len(rows)).max() < 5 * sqrt_n
    assert np.abs((counts == 0).mean(axis=0) - 1 / math.e).max() < 2.5 / sqrt_n
    assert np.abs(np.corrcoef(counts.T) - np.eye(25)).max() < 5 / sqrt_n


def test_null_and_duplicate_sample_keys_are_ignored(spark):
    history_df = spark.range(4).selectExpr(
        "id AS event_id", "'v' AS vin", "string(NULL) AS driver_type"
    )
    sample_keys_df = create_local_dataframe(
        spark, [(1,), (1,), (None,), (3,), (99,)], "event_id bigint"
    )
    split_df = mark_sampled_events(history_df, sample_keys_df).select(
        "event_id", "side"
    )
    assert_same_rows(split_df, [(0, "rest"), (1, "sample"), (2, "rest"), (3, "sample")])
