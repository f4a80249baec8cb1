"""Ordinary least squares with an intercept. The fit and its coefficient table are computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numbers import all_finite
from modelyard.functions.sql_text import column, quoted
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.moments import compute_comoments
from modelyard.operators.quantiles import exact_quantiles

# A variance ratio below this is rounding noise: inputs are collinear, or the fit is perfect.
_NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearFit:
    """OLS coefficients (``estimates``) and their standard errors (``errors``), intercept first.

    Both are ``None`` if there is no unique solution. ``errors`` is also ``None`` with no residual degrees of freedom.
    """

    response: str
    inputs: Sequence[str]
    rows: int
    estimates: Sequence[float] | None = None
    errors: Sequence[float] | None = None

    def predicted(self) -> Column:
        """Return the fitted value, or null if there is no unique solution."""
        if self.estimates is None:
            return F.lit(None).cast("double")
        intercept, *slopes = self.estimates
        return sum(
            (
                column(name) * slope
                for name, slope in zip(self.inputs, slopes, strict=True)
            ),
            F.lit(intercept),
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``estimate``, ``std_error``, ``t_value`` and two-sided ``p_value`` of each ``term``."""
        terms = ["intercept", *self.inputs]
        stats = [(None, None, None, None)] * len(terms)
        if self.errors is not None:
            # The distribution that MLlib's regression summary uses; it ships with Spark.
            t_dist = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
                float(self.rows - len(terms))
            )
            stats = [
                (
                    (
                        estimate,
                        std_error,
                        estimate / std_error,
                        2 * t_dist.cumulativeProbability(-abs(estimate / std_error)),
                    )
                    if std_error
                    else (estimate, std_error, None, None)
                )
                for estimate, std_error in zip(self.estimates, self.errors, strict=True)
            ]
        rows = [
            (term, *term_stats) for term, term_stats in zip(terms, stats, strict=True)
        ]
        schema = "term string, estimate double, std_error double, t_value double, p_value double"
        return create_local_dataframe(spark, rows, schema)

    def diagnostics(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return ``row_count``, ``rmse``, ``r_squared``, and the residual min, quartiles and max for each group."""
        response = quoted(self.response)
        complete_df = df.filter(all_finite([self.response, *self.inputs]))
        residuals_df = complete_df.withColumn(
            "_residual", column(self.response) - self.predicted()
        )
        extra_aggs = [
            F.expr("avg(_residual * _residual) AS mean_square"),
            F.expr(
                f"if(min({response}) < max({response}), var_pop({response}), NULL) AS variance"
            ),
        ]
        return exact_quantiles(
            residuals_df.filter("_residual IS NOT NULL"),
            group_cols,
            "_residual",
            also=extra_aggs,
        ).selectExpr(
            *map(quoted, group_cols),
            "value_count AS row_count",
            "sqrt(mean_square) AS rmse",
            "1 - try_divide(mean_square, variance) AS r_squared",
            "min_value AS residual_min",
            *(f"{quartile} AS residual_{quartile}" for quartile in ("q1", "q2", "q3")),
            "max_value AS residual_max",
        )


def fit_linear(df: DataFrame, response: str, inputs: Sequence[str]) -> LinearFit:
    """Regress ``response`` on ``inputs``, skipping rows in which any of them is missing."""
    moments = compute_comoments(df, [*inputs, response])
    sxx = moments.products[:-1, :-1]
    sxy = moments.products[:-1, -1]
    total_ss = moments.products[-1, -1]
    scale = np.sqrt(np.outer(sxx.diagonal(), sxx.diagonal()))
    if not (scale > 0).all() or np.linalg.eigvalsh(sxx / scale)[0] < _NOISE_TOLERANCE:
        return LinearFit(response, inputs, moments.rows)

    sxx_inv = np.linalg.inv(sxx / scale) / scale
    means = moments.means[:-1]
    slopes = sxx_inv @ sxy
    estimates = [float(moments.means[-1] - means @ slopes), *slopes.tolist()]
    residual_dof = moments.rows - len(estimates)
    if residual_dof < 1:
        return LinearFit(response, inputs, moments.rows, estimates)

    residual_ss = total_ss - slopes @ sxy
    variance = (
        residual_ss / residual_dof if residual_ss > _NOISE_TOLERANCE * total_ss else 0.0
    )
    std_errors = np.sqrt(
        variance
        * np.array([1 / moments.rows + means @ sxx_inv @ means, *sxx_inv.diagonal()])
    )
    return LinearFit(response, inputs, moments.rows, estimates, std_errors.tolist())
