"""Classification agreement metrics: confusion matrix, accuracy and Cohen's kappa."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.sql_text import quoted
from modelyard.operators.bounded import create_local_dataframe


def confusion_matrix(
    df: DataFrame,
    label: str,
    classes: Sequence[str],
    group_values: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Return ``row_count`` for every pair of ``actual`` and ``predicted`` class, including zero counts.

    ``group_values`` maps grouping columns to their values; each combination gets a full matrix.
    """
    axes = {**(group_values or {}), "actual": classes, "predicted": classes}
    pairs = df.selectExpr(
        *map(quoted, group_values or {}),
        f"string({quoted(label)}) AS actual",
        "predicted",
    )
    counts = pairs.groupBy(*map(quoted, axes)).agg(F.count("*").alias("row_count"))
    cells = create_local_dataframe(
        df.sparkSession, product(*axes.values()), pairs.schema
    )
    return cells.join(counts, list(axes), "left").fillna({"row_count": 0})


def compute_agreement_metrics(
    df: DataFrame, label: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``accuracy``, ``error`` and Cohen's ``kappa`` of the ``predicted`` column per group.

    Rows with a null label or prediction are skipped. Kappa is null when the expected chance agreement is 1.
    """
    keys = list(map(quoted, group_by))
    cells = df.groupBy(*keys, F.expr(f"{quoted(label)} AS actual"), "predicted").agg(
        F.count("*").alias("n")
    )
    # Each cell adds to the row marginal of its actual class and the column marginal of its predicted class.
    marginals = (
        cells.filter("if(isnull(actual) OR isnull(predicted), 0, n) > 0")
        .selectExpr(
            *keys,
            "stack(2, actual, n, 0L, if(actual = predicted, n, 0), predicted, 0L, n, 0L)"
            " AS (class, are, called, hits)",
        )
        .groupBy(*keys, "class")
        .agg(*(F.sum(name).alias(name) for name in ("are", "called", "hits")))
    )
    totals = marginals.groupBy(*keys).agg(
        F.expr("coalesce(sum(are), 0) AS row_count"),
        F.expr("sum(hits) / sum(are) AS accuracy"),
        F.expr(
            "sum(double(are) * called) / (double(sum(are)) * sum(are)) AS by_chance"
        ),
    )
    return totals.selectExpr(
        *keys,
        "row_count",
        "accuracy",
        "1 - accuracy AS error",
        "try_divide(accuracy - by_chance, 1 - by_chance) AS kappa",
    )


def summarize_folds(
    df: DataFrame, label: str, fold_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's fold count, and the mean and sample standard deviation of per-fold accuracy and kappa."""
    agg_exprs = [
        F.expr(f"{function}({metric}) AS {prefix}_{metric}")
        for metric in ("accuracy", "kappa")
        for prefix, function in (("mean", "avg"), ("sd", "stddev_samp"))
    ]
    fold_metrics = compute_agreement_metrics(df, label, [*group_by, fold_col])
    return fold_metrics.groupBy(*map(quoted, group_by)).agg(
        F.expr("int(count(*)) AS fold_count"), *agg_exprs
    )
