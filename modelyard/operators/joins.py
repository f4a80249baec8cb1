"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import parse_integer
from modelyard.functions.sql_text import column, quoted
from modelyard.operators.bounded import collect_bounded, materialize_if_small
from modelyard.session import parallelism
from modelyard.storage import materialize

# The minimum support that Spark's freqItems accepts.
_FINEST_SUPPORT = 1e-4
_ROWS_PER_TASK = 500_000
_WHOLE_TABLE = "_whole_table"


def group_key(names: Sequence[str]) -> Column:
    """Combine zero or more columns into a struct join key. Null fields compare equal, as in ``groupBy``."""
    return F.expr(f"struct({', '.join(map(quoted, names)) or f'0 AS {_WHOLE_TABLE}'})")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a typically small lookup table by broadcast, falling back to a salted join if it is too large."""
    if rows.schema[key].dataType.simpleString() == f"struct<{_WHOLE_TABLE}:int>":
        return _attach_literals(rows, lookup_df.drop(key), how)
    small_df = materialize_if_small(lookup_df)
    if small_df is None:
        return salted_join(rows, materialize(lookup_df), key, how)
    return rows.join(F.broadcast(small_df), key, how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join two large tables, where ``lookup_df`` has few rows per key and ``rows`` may be heavily skewed.

    One pass with a fixed-size sketch finds every hot key that would fill half a task. Rows with hot keys
    are salted across all tasks, and only the lookup rows for those keys are replicated for each salt.
    """
    if how not in ("inner", "left"):
        raise ValueError("a salted join is 'inner' or 'left'")
    num_tasks = parallelism(rows.sparkSession)
    key_hash = f"xxhash64({quoted(key)})"
    sketch_df = rows.selectExpr(f"{key_hash} AS key").freqItems(
        ["key"], max(_FINEST_SUPPORT, 0.5 / num_tasks)
    )
    hot_hashes = ", ".join(f"{value}L" for value in sketch_df.first()[0])
    is_hot = F.expr(f"{key_hash} IN ({hot_hashes})" if hot_hashes else "false")
    # Salting by source partition also distributes exact duplicate rows.
    row_salt = F.spark_partition_id() % num_tasks
    lookup_salts = F.sequence(F.lit(0), F.when(is_hot, num_tasks - 1).otherwise(0))
    return (
        rows.withColumn("_salt", F.when(is_hot, row_salt).otherwise(0))
        .join(
            lookup_df.withColumn("_salt", F.explode(lookup_salts)), [key, "_salt"], how
        )
        .drop("_salt")
    )


def join_text_key(
    left: DataFrame, text_key: str, right: DataFrame, integer_key: str
) -> DataFrame:
    """Inner join a string key to an integer key. Strings that do not parse as integers never match."""
    parsed_df = left.withColumn("_parsed_key", parse_integer(text_key))
    return parsed_df.join(
        right, column("_parsed_key") == right[quoted(integer_key)]
    ).drop("_parsed_key")


def split_by_sample_keys(
    df: DataFrame, sample: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose ``key`` appears in ``sample`` and the remaining rows.

    The sample may be any size and may contain nulls and duplicates. It is never broadcast, and the partition count
    is based on row counts: IDs compress so well that their size on disk is a poor estimate of memory usage.
    """
    keys_df = sample.select(column(key)).filter(column(key).isNotNull())
    num_tasks = max(
        parallelism(df.sparkSession),
        math.ceil((df.count() + keys_df.count()) / _ROWS_PER_TASK),
    )
    left = df.repartition(num_tasks, column(key))
    right = keys_df.repartition(num_tasks, column(key)).distinct().hint("merge")
    return left.join(right, key, "left_semi"), left.join(right, key, "left_anti")


def _attach_literals(rows: DataFrame, aggregates_df: DataFrame, how: str) -> DataFrame:
    """Add global aggregates as literal columns to avoid a nested loop join on a constant key."""
    collected_rows = collect_bounded(
        aggregates_df, "rows of figures for a whole table", limit=1
    )
    values = collected_rows[0].asDict() if collected_rows else {}
    literals = {
        field.name: F.lit(values.get(field.name)).cast(field.dataType)
        for field in aggregates_df.schema
    }
    return rows.withColumns(literals).filter(
        F.lit(bool(collected_rows) or how == "left")
    )
