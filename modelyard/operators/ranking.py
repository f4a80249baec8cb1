"""Ranks and running totals that avoid processing an entire group in one task.

A standard window sorts each group in a single task. Here, each group is split into order-preserving
buckets. Each bucket is sorted independently and offset by the total of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.sql_text import column
from modelyard.operators.bounded import collect_bounded, materialize_if_small
from modelyard.operators.joins import group_key
from modelyard.session import freeze_partitioning
from modelyard.storage import materialize

_MAX_RANGE_PARTITIONS = 2**21


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
    bucket: Column | None = None,
) -> DataFrame:
    """Add each measure's cumulative sum through the current row (``name``) and group total (``name_total``).

    ``bucket`` must be non-null, non-decreasing along ``order_by`` within a group, and of bounded
    cardinality. If omitted, balanced buckets are derived by range partitioning, which costs a shuffle.
    """
    if bucket is None:
        bucketed_df = _with_range_buckets(df, group_cols, order_by)
    else:
        # For a nullable join key, Spark would push a null check and the whole key expression down into the scan.
        bucketed_df = df.withColumn("_bucket", F.coalesce(bucket, F.lit(0)))
    bucketed_df = bucketed_df.withColumn("_peers", group_key(group_cols))
    bucket_keys = ["_bucket", "_peers"]

    sums_df = bucketed_df.groupBy(*bucket_keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets_df = sums_df.selectExpr(
        *bucket_keys,
        *(
            f"sum({name}) OVER (PARTITION BY _peers ORDER BY _bucket"
            f" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _before_{name}"
            for name in measures
        ),
        *(
            f"coalesce(sum({name}) OVER (PARTITION BY _peers), 0) AS {name}_total"
            for name in measures
        ),
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumns(
            {
                name: F.sum(measure).over(bucket_window)
                for name, measure in measures.items()
            }
        )
        .join(offsets_df, bucket_keys)
        .withColumns(
            {
                name: F.expr(f"coalesce(_before_{name}, 0) + coalesce({name}, 0)")
                for name in measures
            }
        )
        .drop(*bucket_keys, *(f"_before_{name}" for name in measures))
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number per group in the given order; see :func:`running_totals` for ``bucket``."""
    return running_totals(
        df, group_cols, order_by, {output_col: F.lit(1)}, bucket
    ).drop(f"{output_col}_total")


def sort_and_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Sort by group and then by ``order_by``, and add a 1-based row number per group, with a single shuffle.

    Range partitions are numbered independently. Only a group continuing from the previous partition needs an offset.
    """
    sort_keys = [*map(column, group_cols), *order_by]
    ranged_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "_source")
        .drop("_source")
    )
    id_cols = {
        "_range": F.spark_partition_id(),
        "_group": F.xxhash64(F.to_json(group_key(group_cols))),
    }
    sorted_df = freeze_partitioning(
        ranged_df.sortWithinPartitions(*sort_keys).withColumns(id_cols)
    )

    numbered_df = _number_rows_with_offsets(
        sorted_df.select(*id_cols), output_col, {}
    ).withColumn("_serial", F.monotonically_increasing_id())
    last_rows_df = numbered_df.groupBy("_range").agg(
        F.max_by("_group", "_serial"), F.max_by(output_col, "_serial")
    )
    offsets, (group, offset) = {}, (None, 0)
    for partition_id, last_group, row_count in sorted(
        collect_bounded(last_rows_df, "ranges", _MAX_RANGE_PARTITIONS)
    ):
        offsets[partition_id] = group, offset
        group, offset = last_group, row_count + offset * (last_group == group)
    return _number_rows_with_offsets(sorted_df, output_col, offsets).drop(*id_cols)


def with_summary_running_total(
    summary_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    measure: Column,
) -> DataFrame:
    """Add a running total to an aggregated table, using a standard window if the table is small."""
    small_df = materialize_if_small(summary_df)
    if small_df is None:
        return running_totals(
            summary_df, group_cols, order_by, {output_col: measure}
        ).drop(f"{output_col}_total")
    window = Window.partitionBy(*map(column, group_cols)).orderBy(*order_by)
    return small_df.coalesce(1).withColumn(
        output_col,
        F.sum(measure).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def with_rank(summary_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort an aggregated table and add a 1-based row number as ``place``."""
    ranked_df = with_summary_running_total(summary_df, [], order_by, "place", F.lit(1))
    return ranked_df.withColumn("place", F.col("place").cast("int")).orderBy("place")


def first_rows(
    df: DataFrame, n: int, order_by: Sequence[Column], output_col: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def head(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by ascending ``keys``, nulls first, with their ``row_no``."""
    return first_rows(df, n, [column(key) for key in keys])


def tail(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Return the last ``n`` rows by ascending ``keys``, in that order, with their ``row_no``."""
    return head(
        df.orderBy(*(column(key).desc_nulls_last() for key in keys)).limit(n), n, keys
    )


def _with_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add an order-preserving ``_bucket``. Range boundaries are sampled, so the result is materialized.

    The source partition is the last sort key, so even duplicate rows can be split across buckets.
    """
    ranged_df = df.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        *map(column, group_cols), *order_by, "_source"
    )
    return materialize(
        ranged_df.withColumn("_bucket", F.spark_partition_id()).drop("_source")
    )


def _number_rows_with_offsets(
    df: DataFrame, output_col: str, offsets: Mapping[int, tuple[int | None, int]]
) -> DataFrame:
    """Number consecutive rows with equal ``_group``, resuming from each partition's (group, count) in ``offsets``."""

    def add_row_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row = None
        for batch in batches:
            prev_group, offset = last_row or offsets.get(
                batch["_range"][0].as_py(), (None, 0)
            )
            groups = batch["_group"].to_numpy()
            indices = np.arange(len(batch))
            is_group_start = np.concatenate(
                [[groups[0] != prev_group], groups[1:] != groups[:-1]]
            )
            row_numbers = (
                indices
                + 1
                - np.maximum.accumulate(np.where(is_group_start, indices, -offset))
            )
            last_row = groups[-1], row_numbers[-1]
            yield batch.append_column(output_col, pa.array(row_numbers))

    return df.mapInArrow(
        add_row_numbers, StructType(list(df.schema)).add(output_col, "long")
    )
