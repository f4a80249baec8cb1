"""Grouped summaries. All use partial aggregation before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.sql_text import column
from modelyard.operators.ranking import (
    first_rows,
    with_summary_running_total,
    with_rank,
)


def count_by(df: DataFrame, key: str, count_col: str, *agg_exprs: Column) -> DataFrame:
    """Compute the row count and ``agg_exprs`` per ``key``, ranked in ``place`` by descending count, then key."""
    return with_rank(
        _aggregate_by_key(df, key, count_col, *agg_exprs),
        _order_by_count_desc(key, count_col),
    )


def top_groups(df: DataFrame, key: str, count_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows of :func:`count_by` without ranking the remaining groups."""
    return first_rows(
        _aggregate_by_key(df, key, count_col),
        n,
        _order_by_count_desc(key, count_col),
        "place",
    )


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], *agg_exprs: Column
) -> DataFrame:
    """Aggregate over several grouping sets in one scan. ``summary`` names each row's grouping set."""
    keys = list(dict.fromkeys(key for cols in grouping_sets.values() for key in cols))
    label_exprs = [
        F.when(
            F.grouping_id()
            == sum(2**bit for bit, key in enumerate(reversed(keys)) if key not in cols),
            name,
        )
        for name, cols in grouping_sets.items()
    ]
    grouped = df.groupingSets(
        [list(map(column, cols)) for cols in grouping_sets.values()], *map(column, keys)
    )
    summary_df = grouped.agg(*agg_exprs, F.coalesce(*label_exprs).alias("summary"))
    return summary_df.select("summary", *map(column, summary_df.columns[:-1]))


def yearly_totals(
    df: DataFrame, date: Column, amount: Column, after_year: int
) -> DataFrame:
    """Return ``row_count`` and ``total`` for each ``year`` later than ``after_year``, in ascending order."""
    totals_df = df.groupBy(F.year(date).alias("year")).agg(
        F.count("*").alias("row_count"), F.sum(amount).alias("total")
    )
    return totals_df.filter(F.col("year") > after_year).orderBy("year")


def stacked_totals(
    df: DataFrame, bar: str, segment: str, value: str, sum_col: str
) -> DataFrame:
    """Sum ``value`` per bar and segment as ``sum_col``, with ``segment_start`` and ``segment_end`` for stacking."""
    totals_df = df.groupBy(column(bar), column(segment)).agg(
        F.coalesce(F.sum(column(value)), F.lit(0)).alias(sum_col)
    )
    stacked_df = with_summary_running_total(
        totals_df,
        [bar],
        [column(segment).asc_nulls_last()],
        "segment_end",
        column(sum_col),
    )
    segment_start = (F.col("segment_end") - column(sum_col)).alias("segment_start")
    return stacked_df.select(
        column(bar), column(segment), column(sum_col), segment_start, "segment_end"
    )


def _aggregate_by_key(
    df: DataFrame, key: str, count_col: str, *agg_exprs: Column
) -> DataFrame:
    return df.groupBy(column(key)).agg(F.count("*").alias(count_col), *agg_exprs)


def _order_by_count_desc(key: str, count_col: str) -> list[Column]:
    return [column(count_col).desc(), column(key).asc_nulls_last()]
