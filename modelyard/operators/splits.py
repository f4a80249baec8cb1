"""Reproducible splits, samples and folds, determined by a seed and a unique row key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.draws import draw
from modelyard.functions.sql_text import column, quoted
from modelyard.operators.joins import group_key, lookup_join
from modelyard.operators.ranking import with_row_number
from modelyard.session import parallelism

Rounding = Literal["up", "nearest"]

_BUCKETS_PER_TASK = 16


def split_by_weights(
    df: DataFrame, keys: Sequence[str], weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Assign each row a ``split`` name with probability proportional to that split's weight.

    Split sizes are approximate, but no shuffle is needed and each assignment is independent of other rows.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights.values()]
    if len(exact_weights) < 2 or min(exact_weights) < 0 or sum(exact_weights) == 0:
        raise ValueError(
            "a split needs two or more weights, none negative and not all zero"
        )
    *names, last_split = weights
    bounds = [
        float(total / sum(exact_weights)) for total in accumulate(exact_weights[:-1])
    ]
    cases = [
        F.when(F.col("_draw") < bound, name)
        for name, bound in zip(names, bounds, strict=True)
    ]
    random_df = df.withColumn("_draw", draw(seed, *keys))
    return random_df.withColumn("split", F.coalesce(*cases, F.lit(last_split))).drop(
        "_draw"
    )


def split_exact(
    df: DataFrame,
    key: str,
    fraction: float,
    seed: int,
    names: tuple[str, str] = ("train", "test"),
    strata: Sequence[str] = (),
    rounding: Rounding = "up",
) -> DataFrame:
    """Add ``split``: ``names[0]`` for exactly ``fraction`` of each stratum, ``names[1]`` for the rest.

    Selects the rows with the lowest random values, breaking ties by key. The table is neither sorted nor
    shuffled: a histogram of the random values locates the cutoff bucket, and only that bucket is ranked.
    """
    random_df = df.withColumns(
        {"_stratum": group_key(strata), "_draw": draw(seed, key)}
    )
    keys_df = random_df.select(
        "_stratum",
        _random_value_bucket(df).alias("bucket"),
        "_draw",
        column(key).alias("key"),
    )

    cutoff_buckets_df = (
        keys_df.groupBy("_stratum", "bucket")
        .agg(F.count("*").alias("size"))
        .selectExpr(
            "_stratum",
            "bucket AS cut_bucket",
            "size",
            f"{_sample_size_sql('sum(size) OVER (PARTITION BY _stratum)', fraction, rounding)}"
            " - sum(size) OVER (PARTITION BY _stratum ORDER BY bucket) + size AS wanted",
        )
        .filter("wanted BETWEEN 1 AND size")
    )
    cutoffs_df = (
        lookup_join(keys_df, cutoff_buckets_df, "_stratum", "inner")
        .filter("bucket = cut_bucket")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("_stratum").orderBy("_draw", "key")),
        )
        .filter("place = wanted")
        .selectExpr("_stratum", "_draw AS _last_draw", "key AS _last_key")
    )
    is_sampled = F.expr(f"(_draw, {quoted(key)}) <= (_last_draw, _last_key)")
    split_df = lookup_join(random_df, cutoffs_df, "_stratum").withColumn(
        "split", F.when(is_sampled, names[0]).otherwise(names[1])
    )
    return split_df.drop("_stratum", "_draw", "_last_draw", "_last_key")


def sample_exact(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounded half up, without replacement."""
    split_df = split_exact(
        df, key, fraction, seed, names=("in", "out"), rounding="nearest"
    )
    return part(split_df, "in").drop("split")


def assign_repeated_folds(
    df: DataFrame, key: str, strata: Sequence[str], folds: int, repeats: int, seed: int
) -> DataFrame:
    """Return one row per input row and ``repeat_no``, with its ``fold_no``; both are 1-based.

    For each repeat, every stratum is randomly reordered and assigned to folds round-robin, so its fold
    sizes differ by at most one row.
    """
    repeated_df = df.withColumn(
        "repeat_no", F.expr(f"explode(sequence(1, {repeats:d}))")
    )
    random_df = repeated_df.withColumn("_draw", draw(seed, "repeat_no", key))
    numbered_df = with_row_number(
        random_df,
        ["repeat_no", *strata],
        [F.col("_draw"), column(key)],
        "fold_no",
        _random_value_bucket(df),
    )
    return numbered_df.withColumn(
        "fold_no", F.expr(f"int((fold_no - 1) % {folds:d} + 1)")
    ).drop("_draw")


def part(df: DataFrame, name: str) -> DataFrame:
    """Return the rows whose ``split`` is ``name``."""
    return df.filter(F.col("split") == name)


def _random_value_bucket(df: DataFrame) -> Column:
    """Map ``_draw`` to equal-width buckets. It is uniform, so buckets are balanced regardless of data skew."""
    return F.expr(f"int(_draw * {_BUCKETS_PER_TASK * parallelism(df.sparkSession)})")


def _sample_size_sql(count: str, fraction: float, rounding: Rounding) -> str:
    """Build SQL for ``fraction`` of ``count`` in exact arithmetic; with doubles, 0.07 * 100 would round up to 8."""
    ratio = Fraction(fraction).limit_denominator(10**9)
    if not 0 <= ratio <= 1:
        raise ValueError("the fraction must lie between 0 and 1")
    rounding_offset = {"up": ratio.denominator - 1, "nearest": ratio.denominator // 2}[
        rounding
    ]
    return f"(CAST({count} AS decimal(19)) * {ratio.numerator} + {rounding_offset}) DIV {ratio.denominator}"
