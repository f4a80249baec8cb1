"""Kernel smoothing on a fixed grid. Each value contributes only to grid points within its kernel's support."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import all_finite
from modelyard.functions.sql_text import double_sql, quoted
from modelyard.operators.binning import ValueRange, spans
from modelyard.operators.bounded import pin
from modelyard.operators.joins import group_key, lookup_join
from modelyard.operators.quantiles import exact_quantiles
from modelyard.storage import materialize

# Beyond this many bandwidths the normal density underflows to zero in double precision.
_GAUSSIAN_CUTOFF = 39
# Replacing values with their bin mean at this resolution changes densities by at most 0.3%, even in the far tails.
_CELLS_PER_BANDWIDTH = 256


def density(
    df: DataFrame, value_col: str, group_col: str, points: int = 512
) -> DataFrame:
    """Estimate Gaussian kernel density per group: ``point_no``, ``position``, ``bandwidth`` and ``density``.

    The grid spans the values of all groups. Bandwidths follow Silverman's rule of thumb; a group with
    fewer than two distinct values has no bandwidth and is excluded. Values are finely binned before
    evaluation on the grid, so the cost of that step does not grow with the row count.
    """
    values_df = df.filter(all_finite([value_col])).select(
        group_key([group_col]).alias("series"),
        F.expr(f"double({quoted(value_col)}) AS x"),
    )
    stats_df = exact_quantiles(
        values_df,
        ["series"],
        "x",
        {"q1": 0.25, "q3": 0.75},
        [F.stddev("x").alias("sd")],
    )
    stats_df = pin(stats_df)
    min_range, max_range = spans(stats_df, "min_value", "max_value")
    grid_range = ValueRange(min_range.low, max_range.high)
    bandwidths_df = stats_df.filter("min_value < max_value").selectExpr(
        "series",
        "value_count",
        "0.9D * if(q3 > q1, least(sd, (q3 - q1) / 1.34D), sd) * pow(value_count, -0.2D) AS bandwidth",
    )

    position = grid_range.at(F.col("point_no"), points - 1)
    distance = (position - F.col("x")) / F.col("bandwidth")
    kernel_sums_df = (
        lookup_join(values_df, bandwidths_df, "series", "inner")
        .groupBy(
            "series",
            "bandwidth",
            F.expr(f"rint(x / bandwidth * {_CELLS_PER_BANDWIDTH})"),
        )
        .agg(F.count("*").alias("copies"), F.avg("x").alias("x"))
        .withColumn(
            "point_no",
            _explode_nearby_grid_points(
                f"{_GAUSSIAN_CUTOFF} * bandwidth", grid_range, points
            ),
        )
        .groupBy("series", "point_no")
        .agg(F.sum(F.col("copies") * F.exp(-0.5 * distance * distance)).alias("mass"))
    )
    grid_df = bandwidths_df.withColumn(
        "point_no", F.expr(f"explode(sequence(0, {points - 1}))")
    )
    normalizer_sql = f"value_count * bandwidth * {double_sql(math.sqrt(2 * math.pi))}"
    return grid_df.join(kernel_sums_df, ["series", "point_no"], "left").select(
        "series.*",
        "point_no",
        position.alias("position"),
        "bandwidth",
        F.expr(f"coalesce(mass, 0) / ({normalizer_sql}) AS density"),
    )


def local_linear_regression(
    df: DataFrame, x: str, y: str, points: int = 80, window: float = 0.25
) -> DataFrame:
    """Fit a local linear regression of ``y`` on ``x``, returning ``point_no``, ``position`` and ``trend``.

    Uses a tricube kernel with a radius of ``window`` times the range of ``x``. The trend is null where fewer
    than two distinct ``x`` values have positive weight. With fewer than two overall, the result is empty.
    """
    values_df = materialize(
        df.filter(all_finite([x, y])).selectExpr(
            f"double({quoted(x)}) AS x", f"double({quoted(y)}) AS y"
        )
    )
    (x_range,) = spans(values_df, "x")
    radius_sql = double_sql(x_range.width * window)
    position = x_range.at(F.col("point_no"), points - 1)
    weighted_means = (
        F.expr(f"sum(w * {term}) / sum(w) AS {name}")
        for name, term in _TREND_TERMS.items()
    )
    trend_df = (
        values_df.withColumn(
            "point_no", _explode_nearby_grid_points(radius_sql, x_range, points)
        )
        .withColumn("d", F.col("x") - position)
        .withColumn(
            "w", F.expr(f"pow(1 - pow(try_divide(abs(d), {radius_sql}), 3), 3)")
        )
        .filter("w > 0")
        .groupBy("point_no")
        .agg(F.expr("min(x) < max(x) AS has_line"), *weighted_means)
        .selectExpr(
            "point_no",
            "if(has_line, my - md * try_divide(mdy - md * my, mdd - md * md), NULL) AS trend",
        )
    )
    grid_df = df.sparkSession.range(
        points if x_range.width else 0, numPartitions=1
    ).selectExpr("int(id) AS point_no")
    return grid_df.join(trend_df, "point_no", "left").select(
        "point_no", position.alias("position"), "trend"
    )


# Terms whose weighted means determine the least-squares fit; d is the signed distance from the grid point.
_TREND_TERMS = {"md": "d", "my": "y", "mdd": "d * d", "mdy": "d * y"}


def _explode_nearby_grid_points(
    radius_sql: str, grid_range: ValueRange, points: int
) -> Column:
    """Generate one row per grid index from just before ``x - radius`` to just after ``x + radius``."""
    low = double_sql(grid_range.low)
    step = double_sql(grid_range.width / (points - 1) or 1)
    first_index = f"int(greatest(0, floor((x - {radius_sql} - {low}) / {step})))"
    last_index = f"int(least({points - 1}, ceil((x + {radius_sql} - {low}) / {step})))"
    return F.expr(f"explode(sequence({first_index}, {last_index}))")
