"""Grade model performance by comparing a metric against thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each supported metric's name in evaluation records to its column name.
METRICS = {
    "accuracyScore": "accuracy",
    "areaUnderPR": "area_under_pr",
    "areaUnderROC": "area_under_roc",
}


@dataclass(frozen=True)
class Thresholds:
    """Grading thresholds: 'good' at or above ``mid``, 'poor' at or below ``low``, and 'fair' in between."""

    metric: str = "areaUnderROC"
    low: float = 0.3
    mid: float = 0.7

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"the graded metric must be one of {', '.join(METRICS)}")
        if not self.low <= self.mid:
            raise ValueError("the lower threshold must not exceed the middle one")


DEFAULT_THRESHOLDS = Thresholds()


def grade_performance(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the threshold columns and a ``performance`` grade, which is null when the metric is null."""
    value = F.col(METRICS[thresholds.metric])
    grade = F.when(value >= thresholds.mid, "good").when(
        value <= thresholds.low, "poor"
    )
    return metrics.withColumns(
        {
            "threshold_metric": F.lit(thresholds.metric),
            "threshold_min": F.lit(float(thresholds.low)),
            "threshold_mid": F.lit(float(thresholds.mid)),
            "performance": grade.when(value.isNotNull(), "fair"),
        }
    )
