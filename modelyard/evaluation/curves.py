"""ROC curves, precision-recall curves and derived metrics, computed from one table of per-threshold counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.numbers import round_probability
from modelyard.functions.sql_text import quoted
from modelyard.operators.bounded import pin
from modelyard.operators.joins import group_key
from modelyard.operators.ranking import running_totals
from modelyard.storage import materialize

# Precision at recall 0: either 1, or the precision at the highest score (MLlib's convention).
Anchor = Literal["one", "first_point"]

_PRECISION = "true_positives / (true_positives + false_positives)"
_ANCHORS = {"one": "1D", "first_point": _PRECISION}
_HAS_BOTH_CLASSES = "true_positives_total > 0 AND false_positives_total > 0"


def descending_probability_bucket(probability_col: str) -> Column:
    """Bucket probabilities for descending ranking. At six decimals, a bucket has at most 4,000 distinct values."""
    return F.expr(f"int(-256 * {quoted(probability_col)})")


@dataclass(frozen=True)
class ScoreCurve:
    """Class counts and running totals per group and distinct score, in descending score order.

    A row is predicted positive at every threshold up to its score. Counts are pre-aggregated before any
    shuffle, so even a heavily skewed score reduces to one row.
    """

    counts: DataFrame
    groups: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        is_positive: Column,
        score: Column,
        groups: Sequence[str] = (),
        decimals: int | None = None,
    ) -> ScoreCurve:
        """Build a curve from the rows that have both a label and a score.

        By default, scores may be any numbers and are not rounded. With ``decimals`` they must be probabilities
        and are rounded, for reports that publish thresholds at that precision.
        """
        score = F.nanvl(score, F.lit(None))
        threshold = score if decimals is None else round_probability(score, decimals)
        counts = (
            df.select(
                *map(quoted, groups),
                threshold.alias("threshold"),
                is_positive.alias("_positive"),
            )
            .groupBy(*map(quoted, groups), "threshold")
            .agg(
                F.expr("count_if(_positive) AS positives"),
                F.expr("count_if(NOT _positive) AS negatives"),
            )
            .filter("if(isnull(threshold), 0, positives + negatives) > 0")
        )
        sum_cols = {
            "point_no": F.lit(1),
            "true_positives": F.col("positives"),
            "false_positives": F.col("negatives"),
        }
        bucket = (
            None if decimals is None else descending_probability_bucket("threshold")
        )
        return cls(
            running_totals(
                counts, groups, [F.col("threshold").desc()], sum_cols, bucket
            ),
            groups,
        )

    def computed(self) -> ScoreCurve:
        """Return a copy with the counts materialized, so several results can reuse them."""
        return replace(self, counts=materialize(self.counts))

    def by_threshold(self) -> DataFrame:
        """Return counts, precision, recall and F1 at every distinct score."""
        return self.counts.selectExpr(
            *map(quoted, self.groups),
            "int(point_no) AS point_no",
            "threshold",
            "true_positives",
            "false_positives",
            f"{_PRECISION} AS precision_value",
            "try_divide(true_positives, true_positives_total) AS recall_value",
            "2 * true_positives / (true_positives + false_positives + true_positives_total) AS f1_value",
        )

    def points(self, anchor: Anchor = "one") -> DataFrame:
        """Return ``curve`` ('roc' or 'pr'), ``point_no``, ``x`` and ``y`` for groups that have both classes.

        Each curve starts at point 0, and the ROC curve ends with an extra point at (1, 1).
        """
        recall = "true_positives / true_positives_total"
        fpr = "false_positives / false_positives_total"

        def point_sql(curve: str, point_no: str, x: str, y: str) -> str:
            return f"struct('{curve}' AS curve, int({point_no}) AS point_no, {x} AS x, {y} AS y)"

        body = f"array({point_sql('roc', 'point_no', fpr, recall)}, {point_sql('pr', 'point_no', recall, _PRECISION)})"
        start = f"array({point_sql('roc', '0', '0D', '0D')}, {point_sql('pr', '0', '0D', _ANCHORS[anchor])})"
        end = f"array({point_sql('roc', 'point_no + 1', '1D', '1D')})"
        points = f"concat(if(point_no = 1, {start}, array()), {body}, if(point_no = point_no_total, {end}, array()))"
        return self.counts.filter(_HAS_BOTH_CLASSES).selectExpr(
            *map(quoted, self.groups), f"inline({points})"
        )

    def summary(self, cutoff: float = 0.5, anchor: Anchor = "one") -> DataFrame:
        """Return ``row_count``, ``accuracy``, and trapezoidal ROC AUC and PR AUC per group.

        Accuracy treats scores above ``cutoff`` as positive. The AUCs are null unless both classes are present.
        ROC AUC is a ratio of integer pair counts, so models with the same ranking get exactly the same value.
        """
        prev_count = "true_positives + false_positives - positives - negatives"
        prev_precision = f"coalesce(try_divide(true_positives - positives, {prev_count}), {_ANCHORS[anchor]})"
        sums = self.counts.groupBy(*map(quoted, self.groups)).agg(
            F.expr("coalesce(sum(positives), 0) AS p"),
            F.expr("coalesce(sum(negatives), 0) AS n"),
            F.sum(
                F.when(F.col("threshold") > cutoff, F.col("positives")).otherwise(
                    F.col("negatives")
                )
            ).alias("hits"),
            F.expr("sum(negatives * (2D * true_positives - positives)) AS half_pairs"),
            F.expr(f"sum(positives * ({_PRECISION} + {prev_precision})) AS precisions"),
        )
        return sums.selectExpr(
            *map(quoted, self.groups),
            "p + n AS row_count",
            "try_divide(hits, p + n) AS accuracy",
            "try_divide(half_pairs, 2D * p * n) AS area_under_roc",
            "if(n > 0, try_divide(precisions, 2 * p), NULL) AS area_under_pr",
        )


def approximate_roc_auc(
    df: DataFrame,
    is_positive: Column,
    probability: Column,
    group_by: Sequence[str],
    tolerance: float = 0.002,
) -> DataFrame:
    """Return exact ``positives`` and ``negatives`` per group, and ``area_under_roc`` to within ``tolerance``.

    Probabilities are binned by log-odds to preserve resolution near 0 and 1. Only pairs within a bin of
    unequal values can be misranked, each by half a pair, which bounds the error. Falls back to the exact
    AUC if that bound exceeds the tolerance.
    """
    keys = list(map(quoted, group_by))
    scored = df.select(
        *keys, is_positive.alias("_positive"), probability.alias("_chance")
    )
    log_odds = "ln(greatest(_chance, 1e-320D)) - ln(greatest(1 - _chance, 1e-17D))"
    bins = (
        scored.groupBy(
            *keys, F.expr(f"if(isnull(_chance), NULL, floor(64 * ({log_odds}))) AS bin")
        )
        .agg(
            F.expr("count_if(_positive) AS p"),
            F.expr("count_if(NOT _positive) AS n"),
            F.expr("min(_chance) < max(_chance) AS is_mixed"),
        )
        .filter("is_mixed IS NOT NULL")
        .withColumn(
            "through", F.sum("p").over(Window.partitionBy(*keys).orderBy(F.desc("bin")))
        )
    )
    denominator = "2D * sum(p) * sum(n)"
    approx_auc = pin(
        bins.groupBy(*keys).agg(
            F.expr("sum(p) AS positives"),
            F.expr("sum(n) AS negatives"),
            F.expr(
                f"try_divide(sum(n * (2D * through - p)), {denominator}) AS area_under_roc"
            ),
            F.expr(
                f"try_divide(sum(if(is_mixed, double(p) * n, 0)), {denominator}) AS error_bound"
            ),
        )
    )
    if approx_auc.filter(F.col("error_bound") > tolerance).isEmpty():
        return approx_auc.drop("error_bound")
    exact_auc = ScoreCurve.of(
        scored, F.col("_positive"), F.col("_chance"), group_by
    ).summary()
    exact_auc = exact_auc.select(group_key(group_by).alias("_group"), "area_under_roc")
    class_counts = approx_auc.select(
        *keys, "positives", "negatives", group_key(group_by).alias("_group")
    )
    return class_counts.join(exact_auc, "_group").drop("_group")
