"""Binned counts for histograms and scatter plots, so that charts never need the raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import all_finite
from modelyard.functions.sql_text import column, double_sql, quoted


@dataclass(frozen=True)
class ValueRange:
    """The minimum and maximum of a column."""

    low: float
    high: float

    @property
    def width(self) -> float:
        return self.high - self.low

    def bin_of(self, col_name: str, bins: int) -> Column:
        """Return the 0-based equal-width bin index of ``col_name``. The maximum falls in the last bin."""
        if self.width == 0:
            return F.lit(0)
        offset = f"double({quoted(col_name)}) - {double_sql(self.low)}"
        return F.expr(
            f"int(least({bins - 1}, floor({bins} * ({offset}) / {double_sql(self.width)})))"
        )

    def at(self, edge_index: Column, bins: int) -> Column:
        """Return the bin edge at ``edge_index`` when the range is split into ``bins`` equal-width bins."""
        return self.low + edge_index * self.width / bins


def spans(df: DataFrame, *col_names: str) -> list[ValueRange]:
    """Compute the range of each column in a single scan. For empty input, every range is 0 to 0."""
    bounds = df.selectExpr(
        *(
            f"coalesce(double({agg}({quoted(name)})), 0D)"
            for name in col_names
            for agg in ("min", "max")
        )
    ).first()
    return [
        ValueRange(low, high)
        for low, high in zip(bounds[::2], bounds[1::2], strict=True)
    ]


def histogram(
    df: DataFrame, value_col: str, group_cols: Sequence[str], bins: int
) -> DataFrame:
    """Return ``row_count`` per group and non-empty bin. All groups share the same equal-width bins."""
    finite_df = df.filter(all_finite([value_col]))
    (value_range,) = spans(finite_df, value_col)
    counts = finite_df.groupBy(
        *map(column, group_cols), value_range.bin_of(value_col, bins).alias("bin_no")
    ).count()
    return counts.select(
        *map(column, group_cols),
        "bin_no",
        value_range.at(F.col("bin_no"), bins).alias("bin_start"),
        value_range.at(F.col("bin_no") + 1, bins).alias("bin_end"),
        F.col("count").alias("row_count"),
    )


def histogram_2d(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str], bins: int
) -> DataFrame:
    """Return ``row_count`` per group and non-empty 2D bin (``x_bin``, ``y_bin``) of two numeric columns."""
    finite_df = df.filter(all_finite([x, y]))
    x_range, y_range = spans(finite_df, x, y)
    bin_cols = [
        x_range.bin_of(x, bins).alias("x_bin"),
        y_range.bin_of(y, bins).alias("y_bin"),
    ]
    return finite_df.groupBy(*map(column, group_cols), *bin_cols).agg(
        F.count("*").alias("row_count")
    )
