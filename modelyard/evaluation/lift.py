"""Lift tables: how well a score concentrates a class in its top-ranked rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.evaluation.curves import descending_probability_bucket
from modelyard.functions.sql_text import column, quoted
from modelyard.operators.joins import group_key, lookup_join
from modelyard.operators.ranking import with_row_number, running_totals
from modelyard.storage import materialize


def lift_table(
    df: DataFrame,
    is_hit: Column,
    score: Column,
    key: str,
    group_by: Sequence[str] = (),
    buckets: int = 20,
) -> DataFrame:
    """Compute lift per group over equal-frequency buckets, ordered by descending score with ties broken by ``key``.

    Scores are probabilities. Rows with the same score are aggregated and ranked together. Individual rows are
    shuffled and ranked only for the few scores that span a bucket boundary. Round the scores to bound their
    cardinality.
    """
    keys = list(map(quoted, group_by))
    scored = df.select(
        *keys,
        score.alias("score"),
        is_hit.cast("bigint").alias("hits"),
        column(key).alias("_key"),
    )
    counts = scored.groupBy(*keys, "score").agg(
        F.count("score").alias("size"), F.sum("hits").alias("hits")
    )
    order = [F.col("score").desc()]
    sum_cols = {"through": F.col("size")}
    totals = materialize(
        running_totals(
            counts.filter("size > 0"),
            group_by,
            order,
            sum_cols,
            descending_probability_bucket("score"),
        )
    )

    def bucket_sql(rank: str) -> str:
        return f"int(({buckets:d} * ({rank}) + through_total - 1) DIV through_total)"

    spans_buckets = F.expr(
        f"{bucket_sql('through - size + 1')} < {bucket_sql('through')}"
    )
    bucketed_scores = totals.filter(~spans_buckets).selectExpr(
        *keys, f"{bucket_sql('through')} AS bucket_no", "score", "size", "hits"
    )

    join_key = group_key([*group_by, "score"]).alias("_run")
    boundary_scores = totals.filter(spans_buckets).select(
        join_key, F.expr("through - size AS before"), "through_total"
    )
    boundary_rows = lookup_join(
        scored.select(join_key, "hits", "_key"), boundary_scores, "_run", "inner"
    )
    bucketed_rows = with_row_number(
        boundary_rows, ["_run"], [F.col("_key")], "place"
    ).selectExpr(
        "_run.*", f"{bucket_sql('before + place')} AS bucket_no", "1L AS size", "hits"
    )

    group_window = Window.partitionBy(*keys)
    cum_window = group_window.orderBy("bucket_no")
    base_rate = F.sum("hits").over(group_window) / F.sum("size").over(group_window)
    return (
        bucketed_scores.unionByName(bucketed_rows)
        .groupBy(*keys, "bucket_no")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("sum(hits) AS hits"),
            F.expr("min(score) AS boundary_score"),
            F.expr("sum(score * size) / sum(size) AS mean_score"),
        )
        .select(
            *keys,
            "bucket_no",
            "hits",
            F.sum("size").over(cum_window).alias("cumulative_rows"),
            F.sum("hits").over(cum_window).alias("cumulative_hits"),
            "boundary_score",
            "mean_score",
            F.try_divide(
                F.sum("hits").over(cum_window) / F.sum("size").over(cum_window),
                base_rate,
            ).alias("lift"),
        )
    )
