"""Exact quantiles without sorting a table or holding a group's values in memory.

Spark's ``percentile`` keeps every distinct value of a group in one task. Here, the first pass uses
approximate percentiles to find a narrow interval (bracket) around each quantile. The second pass only
counts the values between the brackets, and ranks the few inside them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import finite_or_null
from modelyard.functions.sql_text import double_sql, quoted
from modelyard.operators.bounded import pin
from modelyard.operators.joins import group_key, lookup_join
from modelyard.operators.ranking import running_totals
from modelyard.session import parallelism

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# The sketch's relative rank error is at most 1 / _ACCURACY; the bracket margin is three times that.
_ACCURACY = 1_000
_BRACKET_MARGIN = 3 / _ACCURACY
# In smaller groups the margin may not cover two adjacent rows, so all values are ranked.
_MIN_ROWS_TO_BRACKET = 2 * _ACCURACY


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``value_count``, ``min_value``, ``max_value``, the named quantiles and ``also`` per group.

    Missing values are ignored. The quantile at p is the value at rank 1+(n-1)p, interpolated
    linearly. ``also`` holds additional aliased aggregates, which are computed in the first pass.
    """
    probs = sorted(set(quantiles.values()))
    keyed_df = df.withColumns(
        {
            "_group": group_key(group_cols),
            "_value": finite_or_null(value_col).cast("double"),
        }
    )
    edges = ", ".join(
        double_sql(min(1, max(0, p + delta)))
        for p in probs
        for delta in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    )
    summary_df = keyed_df.groupBy("_group").agg(
        F.count("_value").alias("value_count"),
        F.min("_value").alias("min_value"),
        F.max("_value").alias("max_value"),
        F.expr(f"percentile_approx(_value, array({edges}), {_ACCURACY})").alias(
            "_edges"
        ),
        *also,
    )
    summary_df = pin(summary_df)

    brackets_df = summary_df.selectExpr(
        "_group",
        "value_count",
        f"if(value_count < {_MIN_ROWS_TO_BRACKET},"
        f" flatten(array_repeat(array(min_value, max_value), {len(probs)})), _edges) AS edges",
    )
    non_null_df = keyed_df.select("_group", "_value").filter("_value IS NOT NULL")
    ranked_df = _rank_in_brackets(
        lookup_join(non_null_df, brackets_df, "_group", "inner"), len(probs)
    )
    quantiles_df = ranked_df.groupBy("_group").agg(
        *(_interpolate(p).alias(name) for name, p in quantiles.items())
    )
    stat_cols = [
        name for name in summary_df.columns if name not in ("_group", "_edges")
    ]
    return summary_df.join(quantiles_df, "_group", "left").selectExpr(
        *(f"_group.{quoted(name)}" for name in group_cols),
        *map(quoted, [*stat_cols, *quantiles]),
    )


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each group's ``value_count`` and observed values within ``rank_error`` of each quantile, in one pass."""
    value = finite_or_null(value_col).cast("double")
    sketch = F.percentile_approx(value, list(quantiles.values()), round(4 / rank_error))
    summary_df = df.groupBy(*map(quoted, group_cols)).agg(
        F.count(value).alias("value_count"), sketch.alias("_found")
    )
    quantile_cols = {
        name: F.col("_found")[index] for index, name in enumerate(quantiles)
    }
    return summary_df.withColumns(quantile_cols).drop("_found")


def _rank_in_brackets(df: DataFrame, num_brackets: int) -> DataFrame:
    """Rank the distinct values in each bracket, collapsing the gap below it into one row with a null value."""
    num_slices = parallelism(df.sparkSession)
    cases = []
    for bracket in range(num_brackets):
        low = f"edges[{2 * bracket}]"
        high = f"edges[{2 * bracket + 1}]"
        first_slice = bracket * (num_slices + 2)
        slice_sql = f"{first_slice} + coalesce(width_bucket(_value, {low}, {high}, {num_slices}), 1)"
        cases.append(
            f"WHEN _value < {low} THEN {first_slice} WHEN _value <= {high} THEN {slice_sql}"
        )
    counts_df = (
        df.withColumn(
            "slice",
            F.expr(
                f"CASE {' '.join(cases)} ELSE {num_brackets * (num_slices + 2)} END"
            ),
        )
        .withColumn("_value", F.expr(f"if(slice % {num_slices + 2} = 0, NULL, _value)"))
        .groupBy("_group", "value_count", "slice", "_value")
        .agg(F.count("*").alias("copies"))
    )
    return running_totals(
        counts_df,
        ["_group"],
        [F.col("_value")],
        {"through": F.col("copies")},
        F.col("slice"),
    )


def _interpolate(probability: float) -> Column:
    """Build an aggregate that linearly interpolates a quantile between the two nearest ranks."""
    rank = f"1 + (value_count - 1) * {double_sql(probability)}"
    lower, upper = (
        f"max(if({round_func}({rank}) BETWEEN through - copies + 1 AND through, _value, NULL))"
        for round_func in ("floor", "ceil")
    )
    return F.expr(
        f"coalesce({lower} + ({upper} - {lower}) * max({rank} - floor({rank})),"
        " raise_error('a quantile fell outside its sketched bracket'))"
    )
