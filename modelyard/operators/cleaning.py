"""Reshaping and renaming steps. Each takes a DataFrame first, so they can be chained with ``transform``."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.sql_text import quoted


def require_columns(df: DataFrame, col_names: Iterable[str]) -> None:
    """Raise if ``df`` is missing any of the columns. Spark's renames and drops silently ignore unknown names."""
    missing = sorted(set(col_names) - set(df.columns))
    if missing:
        raise ValueError(f"no such columns: {', '.join(missing)}")


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order. Raise on unknown columns or case-insensitive name collisions."""
    require_columns(df, renames)
    new_names = [renames.get(name, name) for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"column names would collide: {', '.join(duplicates)}")
    return df.toDF(*new_names)


def normalize_names(df: DataFrame, separator: str = "_") -> DataFrame:
    """Replace every space in the column names with ``separator``."""
    return rename_columns(
        df, {name: name.replace(" ", separator) for name in df.columns}
    )


def stringify_all(df: DataFrame) -> DataFrame:
    """Cast every column to string."""
    return df.selectExpr(
        *(f"string({name}) AS {name}" for name in map(quoted, df.columns))
    )


def expand_array_to_columns(
    df: DataFrame, array_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace ``array_col`` with one named column per element. Out-of-bounds indices yield null."""
    other_cols = (quoted(name) for name in df.columns if name != array_col)
    element_exprs = (
        f"get({quoted(array_col)}, {index}) AS {quoted(name)}"
        for index, name in enumerate(output_cols)
    )
    return df.selectExpr(*other_cols, *element_exprs)


def column_range(df: DataFrame, first: str | int, last: str | int) -> list[str]:
    """Return the column names from ``first`` to ``last`` inclusive. Each bound is a name or a 0-based index."""
    col_names = df.columns
    require_columns(df, [bound for bound in (first, last) if isinstance(bound, str)])
    start, stop = (
        col_names.index(bound) if isinstance(bound, str) else bound
        for bound in (first, last)
    )
    if not 0 <= start <= stop < len(col_names):
        raise ValueError(f"{first!r} through {last!r} is not a run of columns")
    return col_names[start : stop + 1]


def drop_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop the given columns, which must exist."""
    require_columns(df, col_names)
    return df.drop(*col_names)


def split_labels_and_features(
    df: DataFrame, key: str, label: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into label and feature DataFrames that share the join key ``key``."""
    return df.select(quoted(key), quoted(label)), drop_columns(df, label)


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "origin"
) -> DataFrame:
    """Union tables by column name, recording each table's name in ``source_col``. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
