"""Tests for quantiles, densities, trends, histograms and moments, using NumPy as the reference."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from modelyard.operators.binning import histogram
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.moments import column_moments, compute_comoments
from modelyard.operators.quantiles import exact_quantiles
from modelyard.operators.smoothing import density, local_linear_regression
from modelyard.plans.brakes.reports import brake_quartiles_approx, brake_time_density
from tests.support import require_data_dir, run_sql

RNG = np.random.default_rng(5)
SAMPLES_BY_DISTRIBUTION = {
    "smooth": RNG.lognormal(size=30_000),
    "tied": RNG.integers(0, 4, 9_000).astype(float),
    "spike": np.r_[np.full(8_000, 2.5), RNG.normal(size=1_000)],
    "halves": np.repeat([0.0, 1.0], 1_500),
    "few": np.array([1.0, 2.0, 3.0, 10.0]),
    "one": np.array([7.0]),
    None: RNG.normal(size=2_001),
}


def make_samples_df(spark, samples):
    groups = [name for name, values in samples.items() for _ in values]
    return spark.createDataFrame(
        pa.table({"shape": groups, "x": np.concatenate(list(samples.values()))})
    )


def assert_densities_are_close(
    density_rows, group_col, values_by_group, position_col="position"
):
    low, high = (
        agg_fn(np.concatenate(list(values_by_group.values())))
        for agg_fn in (np.min, np.max)
    )
    non_constant_groups = {
        name: values for name, values in values_by_group.items() if np.ptp(values) > 0
    }
    assert len(density_rows) == 512 * len(non_constant_groups)
    for name, values in non_constant_groups.items():
        group_rows = sorted(
            (row for row in density_rows if row[group_col] == name),
            key=lambda row: row.point_no,
        )
        stddev = values.std(ddof=1)
        iqr = np.ptp(np.quantile(values, [0.25, 0.75]))
        bandwidth = 0.9 * min(stddev, iqr / 1.34 or inf) * len(values) ** -0.2
        grid = np.linspace(low, high, 512)
        expected = [
            np.exp(-0.5 * ((point - values) / bandwidth) ** 2).mean() for point in grid
        ]
        assert group_rows[0].bandwidth == pytest.approx(bandwidth)
        assert [row[position_col] for row in group_rows] == pytest.approx(grid)
        scaled_densities = [
            row.density * bandwidth * np.sqrt(2 * np.pi) for row in group_rows
        ]
        assert scaled_densities == pytest.approx(expected, rel=0.003, abs=1e-300)


def test_exact_quantiles_match_numpy(spark):
    df = make_samples_df(
        spark, SAMPLES_BY_DISTRIBUTION | {"void": np.array([nan, inf])}
    ).repartition(5)
    probabilities = {
        "low": 0,
        "q1": 0.25,
        "near": 0.251,
        "q2": 0.5,
        "q3": 0.75,
        "high": 1,
    }
    actual = {
        row.shape: row
        for row in exact_quantiles(df, ["shape"], "x", probabilities).collect()
    }
    assert tuple(actual.pop("void"))[1:] == (0, *[None] * 8)
    for name, values in SAMPLES_BY_DISTRIBUTION.items():
        assert actual[name].value_count == len(values)
        assert [actual[name][q] for q in probabilities] == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-12
        )


def test_exact_quantiles_without_grouping(spark):
    actual = exact_quantiles(
        create_local_dataframe(spark, [(1,), (2,), (3,), (10,)], "x int"), [], "x"
    ).first()
    assert (actual.q1, actual.q2, actual.q3) == (1.75, 2.5, 4.75)


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    data_dir = require_data_dir("sf0.01")
    history = (
        run_sql(data_dir, "FROM brake_history")
        .to_pandas()
        .fillna({"driver_type": "<null>"})
    )
    rows = brake_quartiles_approx(spark, data_dir).collect()
    assert len(rows) == 4 * history.driver_type.nunique()
    for row in rows:
        values = history[history.driver_type == (row.driver_type or "<null>")][
            row.column_name
        ].to_numpy()
        values = values[np.isfinite(values)]
        assert row.value_count == len(values)
        for probability, quartile in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert quartile in values
            assert (values < quartile).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * len(values) - 1


def test_densities_are_accurate_when_outlier_widens_grid(spark):
    samples = SAMPLES_BY_DISTRIBUTION | {"far": np.array([0.0, 900.0])}
    assert_densities_are_close(
        density(make_samples_df(spark, samples), "x", "shape").collect(),
        "shape",
        samples,
    )


def test_brake_time_densities(spark, awkward_data, empty_data):
    query = """SELECT driver_type, list(brake_time_sec) AS times FROM brake_history
        WHERE isfinite(brake_time_sec) AND driver_type IN ('aggressive', 'distracted', 'quality') GROUP BY ALL"""
    times = {
        row["driver_type"]: np.array(row["times"])
        for row in run_sql(awkward_data, query).to_pylist()
    }
    assert_densities_are_close(
        brake_time_density(spark, awkward_data).collect(),
        "driver_type",
        times,
        "brake_time",
    )
    assert brake_time_density(spark, empty_data).isEmpty()


def test_local_linear_regression_fits_line_and_returns_null_in_gaps(spark):
    points_df = create_local_dataframe(
        spark,
        [(x, 2 * x + 1) for x in (0.0, 1.0, 2.0, 100.0, 100.0)],
        "x double, y double",
    )
    curve = {
        row.position: row.trend
        for row in local_linear_regression(points_df, "x", "y", points=5).collect()
    }
    assert curve == {
        0: pytest.approx(1),
        25: pytest.approx(51),
        50: None,
        75: None,
        100: None,
    }
    assert local_linear_regression(points_df.where("x = 100"), "x", "y").isEmpty()


def test_histogram_of_constant_column_has_one_bin(spark):
    df = create_local_dataframe(spark, [(4.0,), (4.0,), (nan,)], "x double")
    assert histogram(df, "x", [], bins=20).collect() == [(0, 4.0, 4.0, 2)]


def test_constant_column_has_exactly_zero_stddev(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "0.1D AS flat", "double(NULL) AS void"
    )
    moments = column_moments(df, ["flat", "void"])
    assert (
        moments["flat"].deviation,
        moments["void"].deviation,
        moments["void"].mean,
    ) == (0, 0, 0)


def test_covariance_is_numerically_stable_with_large_mean(spark):
    values = RNG.normal(size=(5000, 2)) + [1e9, 0]
    df = spark.createDataFrame(
        pa.table({"a": [*values[:, 0], nan], "b": [*values[:, 1], 1.0]})
    ).repartition(3)
    comoments = compute_comoments(df, ["a", "b"])
    assert comoments.rows == 5000
    assert comoments.products / 4999 == pytest.approx(np.cov(values.T), rel=1e-6)
