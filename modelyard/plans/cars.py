"""Road test analysis: regression of mileage on weight and cylinder count for high-horsepower cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numbers import all_finite, finite_or_null
from modelyard.models.linear import LinearFit, fit_linear
from modelyard.operators.splits import part, split_by_weights
from modelyard.plans.sql_parts import keyed_uniform_sql, present
from modelyard.sources.tables import read_table


def powerful_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return road test records for cars with at least 100 horsepower."""
    return read_table(spark, data_dir, "cars").filter(
        all_finite(["hp"]) & (F.col("hp") >= 100)
    )


def powerful_cars_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-horsepower cars with flags for eight cylinders (also as a 0/1 target) and five or more gears."""
    has_eight_cylinders = finite_or_null("cyl") == 8
    flags = {
        "cyl8": has_eight_cylinders,
        "cyl8_target": has_eight_cylinders.cast("double"),
        "high_gear": finite_or_null("gear") >= 5,
    }
    return powerful_cars(spark, data_dir).drop("car_name").withColumns(flags)


POWERFUL_CARS_FLAGGED_SQL = f"""
SELECT car_id, mpg, cyl, hp, wt, gear, {present("cyl")} = 8 AS cyl8, cyl8::DOUBLE AS cyl8_target,
       {present("gear")} >= 5 AS high_gear
FROM cars WHERE isfinite(hp) AND hp >= 100
"""


def fit_mileage_model(
    spark: SparkSession, data_dir: str
) -> tuple[LinearFit, DataFrame]:
    """Regress mileage on weight and cylinders on a 50% split of high-horsepower cars; return the fit and both splits."""
    split_df = split_by_weights(
        powerful_cars(spark, data_dir),
        ["car_id"],
        {"train": 0.5, "test": 0.5},
        seed=1099,
    )
    return fit_linear(part(split_df, "train"), "mpg", ["wt", "cyl"]), split_df


def car_mileage_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient table of the mileage regression."""
    model, _ = fit_mileage_model(spark, data_dir)
    extra_cols = {
        "p_value": F.round("p_value", 6),
        "train_rows": F.lit(model.rows).cast("bigint"),
    }
    return model.coefficient_table(spark).withColumns(extra_cols)


def car_regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goodness-of-fit metrics for the mileage regression on the training and test sets."""
    model, split_df = fit_mileage_model(spark, data_dir)
    return model.diagnostics(split_df, ["split"])


CAR_REGRESSION_DIAGNOSTICS_SQL = f"""
WITH used AS (SELECT *, if({keyed_uniform_sql(1099, "car_id")} < 0.5, 'train', 'test') AS split FROM cars
              WHERE isfinite(hp) AND isfinite(mpg) AND isfinite(wt) AND isfinite(cyl) AND hp >= 100),
     m AS (SELECT var_pop(wt) AS ww, var_pop(cyl) AS cc, covar_pop(wt, cyl) AS wc, covar_pop(wt, mpg) AS wy,
                  covar_pop(cyl, mpg) AS cy, avg(wt) AS w, avg(cyl) AS c, avg(mpg) AS y
           FROM used WHERE split = 'train'),
     fit AS (SELECT ww * cc - wc * wc AS det, (cc * wy - wc * cy) / det AS bw, (ww * cy - wc * wy) / det AS bc,
                    y - bw * w - bc * c AS b0 FROM m),
     residuals AS (SELECT split, mpg, mpg - b0 - bw * wt - bc * cyl AS r FROM used JOIN fit ON det > 0)
SELECT split, count(*) AS row_count, sqrt(avg(r * r)) AS rmse, 1 - avg(r * r) / nullif(var_pop(mpg), 0) AS r_squared,
       min(r) AS residual_min, quantile_cont(r, 0.25) AS residual_q1, quantile_cont(r, 0.5) AS residual_q2,
       quantile_cont(r, 0.75) AS residual_q3, max(r) AS residual_max
FROM residuals GROUP BY split
"""
