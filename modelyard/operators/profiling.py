"""Column profiling and summary statistics, with one output row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from modelyard.functions.numbers import finite_or_null, finite_or_null_sql
from modelyard.functions.sql_text import quoted, text_sql
from modelyard.operators.bounded import create_local_dataframe
from modelyard.operators.quantiles import exact_quantiles


def profile(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and null count, plus the table's dimensions, in one scan."""
    fields = df.schema.fields
    struct_exprs = (
        f"struct({position} AS column_no, {text_sql(field.name)} AS column_name,"
        f" {text_sql(field.dataType.simpleString())} AS data_type, count(*) AS row_count,"
        f" {len(fields)} AS column_count, count(*) - count({quoted(field.name)}) AS null_count)"
        for position, field in enumerate(fields, start=1)
    )
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def describe(df: DataFrame) -> DataFrame:
    """Compute each column's count, min and max, plus mean and sample standard deviation if numeric, in one scan.

    The min and max of non-numeric columns are returned as strings. Unlike ``DataFrame.describe``, numeric
    statistics stay numeric and NaN values are ignored.
    """
    return df.selectExpr(
        f"inline(array({', '.join(map(_column_stats_sql, df.schema))}))"
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``column_name`` and ``value`` as a double."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted_df = df.selectExpr(
        *map(quoted, keep), f"posexplode(array({values_sql})) AS (_place, value)"
    )
    return unpivoted_df.selectExpr(
        *map(quoted, keep),
        f"array({', '.join(map(text_sql, columns))})[_place] AS column_name",
        "value",
    )


def quartile_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return missing count, min, exact quartiles, mean and max per given numeric column, even for empty input."""
    value = finite_or_null("value")
    extra_aggs = [
        F.count_if(value.isNull()).alias("missing_count"),
        F.avg(value).alias("mean_value"),
    ]
    summary_df = exact_quantiles(
        unpivot_numeric_columns(df, columns), ["column_name"], "value", also=extra_aggs
    )
    columns_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    summary_df = columns_df.join(summary_df, "column_name", "left").fillna(
        {"missing_count": 0}
    )
    return summary_df.select(
        "column_name",
        "missing_count",
        "min_value",
        "q1",
        "q2",
        "mean_value",
        "q3",
        "max_value",
    )


def _column_stats_sql(field: StructField) -> str:
    """Build the SQL struct of aggregates for one row of :func:`describe`."""
    name = quoted(field.name)
    if isinstance(field.dataType, NumericType):
        value_sql = f"double({finite_or_null_sql(name)})"
        agg_exprs = [
            f"{func}({value_sql})" for func in ("avg", "stddev_samp", "min", "max")
        ] + ["string(NULL)"] * 2
    else:
        value_sql = name
        agg_exprs = ["double(NULL)"] * 4 + [
            f"string(min({name}))",
            f"string(max({name}))",
        ]
    aliases = (
        "mean_value",
        "stddev_value",
        "min_value",
        "max_value",
        "min_text",
        "max_text",
    )
    stats_sql = ", ".join(
        f"{expr} AS {alias}" for expr, alias in zip(agg_exprs, aliases, strict=True)
    )
    return f"struct({text_sql(field.name)} AS column_name, count({value_sql}) AS value_count, {stats_sql})"
