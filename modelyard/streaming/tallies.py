"""Streaming aggregations over scored events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.sql_text import column


def class_counts(
    scored_df: DataFrame,
    entity_col: str,
    classes: Sequence[str],
    recency: Sequence[str],
) -> DataFrame:
    """Aggregate ``<class>_events`` counts and ``last_class`` (latest by the ``recency`` columns) per ``entity_col``.

    Events are partially aggregated within each task before reaching the state store, so a hot key does not
    cause skew. Neither aggregate depends on arrival order.
    """
    counts = [
        F.count_if(F.col("predicted") == name).alias(f"{name}_events")
        for name in classes
    ]
    last_class = F.max_by("predicted", F.struct(*map(column, recency))).alias(
        "last_class"
    )
    return scored_df.groupBy(column(entity_col)).agg(*counts, last_class)
