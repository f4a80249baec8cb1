"""Tests for linear regression, logistic regression and models loaded from pretrained weights."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from modelyard.features.signature import Signature
from modelyard.functions.numbers import all_finite
from modelyard.models.given import load_pretrained, score_pretrained
from modelyard.models.importance import substitution_importance
from modelyard.models.linear import fit_linear
from modelyard.models.logistic import fit_logistic
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.splits import part
from modelyard.plans.cars import car_mileage_regression, fit_mileage_model
from modelyard.plans.tumors.samples import DIAGNOSES, SIGNATURE, load_valid_tumors
from modelyard.plans.tumors.training import tumor_logit_fit
from modelyard.sources.tables import SCHEMAS
from tests.support import assert_same_rows


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_coefficient_table_matches_mllib(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train_df = part(fit_mileage_model(spark, data_dir)[1], "train").filter(
        all_finite(["mpg", "wt", "cyl"])
    )
    features_df = VectorAssembler(
        inputCols=["wt", "cyl"], outputCol="features"
    ).transform(train_df)
    model = LinearRegression(labelCol="mpg", solver="normal").fit(features_df)
    summary = model.summary
    statistics = [
        summary.coefficientStandardErrors,
        summary.tValues,
        [round(p, 6) for p in summary.pValues],
    ]
    estimates = [*model.coefficients.tolist(), model.intercept]
    expected = zip(
        ["wt", "cyl", "intercept"],
        estimates,
        *statistics,
        [summary.numInstances] * 3,
        strict=True,
    )
    assert_same_rows(car_mileage_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("count", "second"),
    [(0, "id * id"), (3, "id * id"), (50, "0.1D * id + 7"), (50, "0.1D")],
    ids=str,
)
def test_statistics_are_null_for_too_few_rows_or_collinear_features(
    spark, count, second
):
    df = spark.range(count).selectExpr("sin(id) AS y", "id AS a", f"{second} AS b")
    assert {
        row[1:]
        for row in fit_linear(df, "y", ["a", "b"]).coefficient_table(spark).collect()
    } == {(None,) * 4}


def test_perfect_fit_has_null_t_values(spark):
    df = spark.range(20).selectExpr("0.3D * id + 2 AS y", "id AS a")
    expected = [("intercept", 2.0, 0.0, None, None), ("a", 0.3, 0.0, None, None)]
    assert_same_rows(fit_linear(df, "y", ["a"]).coefficient_table(spark), expected)


def test_logistic_regression_matches_mllib_with_collinear_and_constant_features(spark):
    df = spark.range(500).selectExpr(
        "id", "sin(id) AS a", "1000 * cos(3 * id) AS b", "a * 2 AS twice", "5 AS flat"
    )
    df = df.selectExpr("*", "int(2 * a - b / 1000 + 2 * sin(id * id) > 0.5) AS y")
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df
    )
    model = LogisticRegression(labelCol="y", tol=1e-12).fit(features_df)
    weights = fit_logistic(df, "y", "0", "1", ["a", "b", "twice", "flat"]).weights
    actual = [
        weights["bias"],
        weights["a"] + 2 * weights["twice"],
        weights["b"],
        weights["flat"],
    ]
    assert actual == pytest.approx([model.intercept, *model.coefficients, 0], rel=1e-3)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_saved_coefficients_reproduce_reported_log_loss(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    coefficient_rows = tumor_logit_fit(spark, data_dir, f"{tmp_path}/weights").collect()
    models = load_pretrained(
        spark.read.parquet(f"{tmp_path}/weights"), "tumor_logit", SIGNATURE, DIAGNOSES
    )
    scored_rows = score_pretrained(load_valid_tumors(spark, data_dir), models).collect()
    log_loss = -np.mean(
        [
            math.log(row.probabilities[DIAGNOSES.index(row.diagnosis)])
            for row in scored_rows
        ]
    )
    assert len(coefficient_rows) == 31 and coefficient_rows[0].row_count == len(
        scored_rows
    )
    assert coefficient_rows[0].log_loss == pytest.approx(log_loss, abs=1e-8)

    # At the optimum, the residuals are uncorrelated with every feature.
    design_matrix = np.array(
        [[1, *(row[name] for name in SIGNATURE.inputs)] for row in scored_rows]
    )
    residuals = np.array(
        [row.probabilities[1] - (row.diagnosis == "M") for row in scored_rows]
    )
    assert (
        np.abs(residuals @ design_matrix / np.abs(design_matrix).sum(axis=0)).max()
        < 1e-5
    )


def test_logistic_fit_is_empty_without_both_classes(spark, empty_data):
    assert tumor_logit_fit(spark, empty_data).isEmpty()


@pytest.fixture
def small_model(spark):
    terms = {"bias": -1.0, "x": 2.0, "kind=a b": 1.0, "id": 100.0}
    weights_df = create_local_dataframe(
        spark,
        [("m", 1, "output", "yes", *term) for term in terms.items()],
        SCHEMAS["model_weights"],
    )
    return load_pretrained(
        weights_df,
        "m",
        Signature({"x": "double", "unused": "double", "kind": "string"}),
        ["yes", "no"],
    )[0]


def test_pretrained_scoring_handles_ties_extreme_values_and_unknown_terms(
    spark, small_model
):
    rows = [
        (1, 0.0, None, "a b"),
        (2, 5000.0, None, None),
        (3, -5000.0, None, "a"),
        (4, math.inf, 1.0, "a"),
    ]
    scored_df = score_pretrained(
        create_local_dataframe(
            spark, rows, "id int, x double, unused double, kind string"
        ),
        [small_model],
    )
    expected = [
        (1, [0.5, 0.5], "no"),
        (2, [0.0, 1.0], "yes"),
        (3, [1.0, 0.0], "no"),
        (4, None, None),
    ]
    assert_same_rows(scored_df.select("id", "probabilities", "predicted"), expected)


def test_unused_feature_has_zero_importance(spark, small_model):
    rows = [("yes", 2.0, 1.0, "c"), ("no", -1.0, 9.0, "c")]
    df = create_local_dataframe(
        spark, rows, "y string, x double, unused double, kind string"
    )
    loss_increase = math.log(2) - math.log1p(math.exp(-3))
    assert_same_rows(
        substitution_importance(df, "y", small_model),
        [("x", loss_increase, 1.0), ("unused", 0.0, 0.0)],
    )
