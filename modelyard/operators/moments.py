"""Means, standard deviations and covariances of numeric columns, each computed in a single scan."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import to_matrix
from modelyard.functions.numbers import all_finite, finite_or_null_sql
from modelyard.functions.sql_text import quoted


@dataclass(frozen=True)
class Moments:
    """Moments of one column. ``squares`` is the sum of squared deviations; ``mean`` is 0 if there are no values."""

    rows: int
    present: int
    mean: float
    squares: float

    @property
    def deviation(self) -> float:
        """The sample standard deviation of the non-missing values; 0 if there are fewer than two."""
        return math.sqrt(self.squares / max(1, self.present - 1))

    @property
    def filled_deviation(self) -> float:
        """The sample standard deviation after mean imputation of missing values."""
        return math.sqrt(self.squares / max(1, self.rows - 1))


@dataclass(frozen=True)
class Comoments:
    """Row count, means and sums of centered cross products for a set of columns."""

    rows: int
    means: np.ndarray
    products: np.ndarray


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each given column, ignoring missing values per column."""
    if not columns:
        return {}
    # Unpivoting 30 columns needs five aggregates instead of 150, whose code takes longer to compile than to run.
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(f'double({quoted(name)})' for name in columns)}))"
    )
    stats_df = (
        unpivoted_df.selectExpr("pos", f"{finite_or_null_sql('col')} AS x")
        .groupBy("pos")
        .agg(
            F.count("*"),
            F.count("x"),
            F.expr("coalesce(avg(x), 0)"),
            # Rounding error can give a constant column a tiny variance, which scaling would amplify.
            F.expr("if(min(x) < max(x), var_pop(x) * count(x), 0)"),
        )
    )
    moments_by_index = {index: Moments(*stats) for index, *stats in stats_df.collect()}
    return {
        name: moments_by_index.get(index, Moments(0, 0, 0.0, 0.0))
        for index, name in enumerate(columns)
    }


def compute_comoments(df: DataFrame, columns: Sequence[str]) -> Comoments:
    """Compute joint moments over the rows where all given columns are non-null and finite.

    Values are shifted by the first row before multiplying. This keeps the products numerically stable when
    a mean is much larger than the standard deviation, and exactly zero for a constant column.
    """
    num_cols = len(columns)
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    vectors_df = df.filter(all_finite(columns)).selectExpr(f"array({values_sql})")
    first_row = vectors_df.first()
    if first_row is None:
        return Comoments(0, np.zeros(num_cols), np.zeros((num_cols, num_cols)))
    origin = np.array(first_row[0])

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        shifted = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch.column(0), num_cols) - origin]
        )
        return shifted.T @ shifted

    gram_matrix = sum_over_batches(
        vectors_df, compute_gram_matrix, (num_cols + 1, num_cols + 1)
    )
    num_rows = gram_matrix[0, 0]
    sums = gram_matrix[0, 1:]
    return Comoments(
        int(num_rows),
        origin + sums / num_rows,
        gram_matrix[1:, 1:] - np.outer(sums, sums) / num_rows,
    )


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-size arrays that ``func`` returns for each batch. Spark combines the per-partition sums."""
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(func, batches), np.zeros(shape))
        yield pa.record_batch({"slot": np.arange(size), "share": partial_sum.ravel()})

    partial_sums_df = df.mapInArrow(sum_partition, "slot bigint, share double")
    totals = dict(partial_sums_df.groupBy("slot").agg(F.sum("share")).collect())
    return np.array([totals.get(index, 0.0) for index in range(size)]).reshape(shape)
