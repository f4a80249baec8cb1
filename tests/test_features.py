"""Tests for fitted feature preprocessing, including its application to unseen data."""

from __future__ import annotations

import json
from math import nan

import numpy as np
import pytest

from modelyard.features.learning_table import TablePreprocessor
from modelyard.features.levels import LevelIndex
from modelyard.features.preparation import (
    Preparation,
    fit_automatic,
    fit_imputed,
    fit_indexed,
)
from modelyard.features.roles import discover_roles
from modelyard.features.signature import SignatureError
from modelyard.operators.bounded import create_local_dataframe
from modelyard.plans.brakes.inputs import brake_auto_preparation, brake_design_matrix
from modelyard.plans.patients.inputs import patient_category_indicators
from modelyard.plans.tumors.inputs import tumor_principal_components
from modelyard.sources.tables import TUMOR_FEATURES, read_table
from tests.support import assert_same_rows, run_sql, write_tables


def test_levels_are_indexed_by_frequency_then_value(spark):
    index = LevelIndex.fit(
        create_local_dataframe(spark, list("zbmm"), "x string"), ["x"]
    )
    test_df = create_local_dataframe(
        spark, [("m",), ("b",), ("z",), ("new",), (None,)], "x string"
    )
    assert dict(index.encode(test_df, {"x": "i"}).collect()) == {
        "m": 0,
        "b": 1,
        "z": 2,
        "new": None,
        None: None,
    }
    indicators = dict(index.indicators(test_df, {"x": "flags"}).collect())
    assert (indicators["z"], indicators["new"]) == ([0, 0, 1], [0, 0, 0])


def test_unseen_level_is_encoded_as_most_frequent(spark):
    preparation = fit_indexed(
        create_local_dataframe(spark, list("zbmm"), "x string"), ["x"]
    )
    test_df = create_local_dataframe(spark, [("z",), ("new",)], "x string")
    assert dict(preparation.transform(test_df).collect()) == {"z": [2.0], "new": [0.0]}


def test_mean_imputation_does_not_round_integer_columns(spark):
    df = create_local_dataframe(
        spark, [(1, "a"), (2, ""), (None, None)], "n int, t string"
    )
    assert fit_imputed(df, ["n", "t"]).fill(df).collect() == [
        (1, "a"),
        (2, ""),
        (1.5, "$NNUULL"),
    ]


def test_column_roles_change_exactly_at_cardinality_limit(spark):
    df = spark.range(1000).selectExpr(
        "id",
        "id % 2 AS y",
        "string(id % 100) AS a",
        "string(id % 101) AS b",
        "string(id) AS c",
        "id % 3 AS d",
        "id % 4 AS e",
        "current_date() AS f",
        "string(NULL) AS g",
    )
    assert [
        field[1:] for field in discover_roles(df, "y", ["id"], categorical=["d"])
    ] == [
        ("key", None),
        ("label", 2),
        ("categorical", 100),
        ("dropped", None),
        ("dropped", None),
        ("categorical", 3),
        ("numeric", None),
        ("dropped", None),
        ("categorical", 0),
    ]


def test_automatic_preparation_imputes_encodes_and_scales(spark):
    rows = [(1, "p", 1.0, 5, "a"), (2, "q", 3.0, 5, "a"), (3, "p", nan, 5, None)]
    df = create_local_dataframe(
        spark, rows, "id int, y string, `the x` double, flat int, kind string"
    )
    preparation = Preparation.from_dict(
        json.loads(json.dumps(fit_automatic(df, "y", ["id"]).to_dict()))
    )
    assert preparation.names == ["the x", "flat", "kind=a", "kind=$NNUULL"]
    expected = [
        (1, [1.0, 0.0, 3**0.5, 0.0]),
        (2, [3.0, 0.0, 3**0.5, 0.0]),
        (3, [2.0, 0.0, 0.0, 3**0.5]),
    ]
    assert_same_rows(preparation.transform(df).select("id", "features"), expected)
    with pytest.raises(
        SignatureError, match="the x is missing; flat is string, not int"
    ):
        preparation.transform(df.selectExpr("kind", "string(flat) AS flat"))


def test_numeric_category_matches_across_numeric_types(spark):
    int_df = create_local_dataframe(
        spark, [("p", 4), ("q", 4), ("p", 6)], "y string, cylinders int"
    )
    preparation = fit_automatic(int_df, "y", [], categorical=["cylinders"])
    double_df = int_df.selectExpr("double(cylinders) AS cylinders")
    assert_same_rows(
        *(preparation.transform(df).select("features") for df in (double_df, int_df))
    )


def test_saved_preprocessor_transforms_unlabelled_rows(spark, small_data, tmp_path):
    expected = dict(
        brake_auto_preparation(spark, small_data, f"{tmp_path}/p")
        .select("event_id", "features")
        .collect()
    )
    unlabelled_df = read_table(spark, small_data, "brake_history").drop("driver_type")
    preprocessor = TablePreprocessor.load(spark, f"{tmp_path}/p")
    actual = dict(
        preprocessor.transform(unlabelled_df).select("event_id", "features").collect()
    )
    assert len(actual) == unlabelled_df.count() > len(expected)
    assert all(actual[event_id] == features for event_id, features in expected.items())


def test_design_matrix_metadata_contains_predictor_names(spark, small_data):
    matrix_df = brake_design_matrix(spark, small_data)
    names = matrix_df.schema["predictors"].metadata["names"]
    assert len(names) == len(matrix_df.first().predictors)
    assert (
        names[:2] == ["brake_time_sec", "brake_distance_ft"]
        and "road_type=residential" in names
    )


def test_numeric_column_can_be_declared_categorical(spark, tmp_path):
    patients = [
        {"patient_id": patient_id, "bmi": bmi}
        for patient_id, bmi in enumerate([20, 30, 30])
    ]
    data_dir = write_tables(tmp_path, patients=patients)
    indicators_df = patient_category_indicators(spark, data_dir, also=("bmi",)).select(
        "patient_id", "bmi_flags"
    )
    assert_same_rows(indicators_df, [(0, [0, 1]), (1, [1, 0]), (2, [1, 0])])


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_pca_matches_numpy_svd(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    tumors = (
        run_sql(data_dir, "FROM tumors ORDER BY id")
        .to_pandas()
        .set_index("id")[list(TUMOR_FEATURES)]
    )
    complete_cases = tumors[np.isfinite(tumors).all(axis=1)]
    centred = (complete_cases - complete_cases.mean()).to_numpy()
    components = np.array(
        [
            row * np.sign(row[np.abs(row).argmax()])
            for row in np.linalg.svd(centred).Vh[:10]
        ]
    )

    projected = (
        tumor_principal_components(spark, data_dir, output=f"{tmp_path}/pca.json")
        .toPandas()
        .set_index("id")
    )
    assert projected.sort_index().to_numpy() == pytest.approx(
        centred @ components.T, abs=1e-6
    )
    saved = Preparation.from_dict(json.loads((tmp_path / "pca.json").read_text()))
    assert np.array(saved.components) == pytest.approx(components, abs=1e-6)


def test_pca_is_empty_for_single_complete_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tumors=[{"id": 1, **dict.fromkeys(TUMOR_FEATURES, 1.0)}, {"id": 2}]
    )
    assert tumor_principal_components(spark, data_dir).isEmpty()
