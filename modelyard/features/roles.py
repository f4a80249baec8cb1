"""Infer the modelling role of each column in a raw table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from modelyard.features.levels import count_levels
from modelyard.features.signature import is_numeric
from modelyard.functions.sql_text import quoted
from modelyard.operators.bounded import collect_bounded
from modelyard.operators.cleaning import require_columns

MAX_LEVELS = 100


class FieldRole(NamedTuple):
    """A column and its ``role``: 'key', 'label', 'numeric', 'categorical' or 'dropped'."""

    name: str
    role: str
    level_count: int | None = None


def discover_roles(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    max_levels: int = MAX_LEVELS,
    categorical: Sequence[str] = (),
) -> list[FieldRole]:
    """Return the role of every column, in schema order. Keys are never used as inputs, even if predictive."""
    require_columns(df, [label, *keys])
    roles = {
        role.name: role
        for role in infer_input_roles(df.drop(label, *keys), max_levels, categorical)
    }
    roles[label] = FieldRole(label, "label", _count_levels(df, [label])[label])
    return [roles.get(name, FieldRole(name, "key")) for name in df.columns]


def infer_input_roles(
    df: DataFrame, max_levels: int = MAX_LEVELS, categorical: Sequence[str] = ()
) -> list[FieldRole]:
    """Infer the role of each column in a DataFrame of candidate inputs.

    Strings, booleans and the numeric columns listed in ``categorical`` are categorical if they have at most
    ``max_levels`` distinct values. Unlisted numeric columns are numeric, and everything else is dropped.
    """
    candidates = [
        name
        for name, dtype in df.dtypes
        if dtype in ("string", "boolean") or name in categorical
    ]
    cardinalities = _count_levels(
        df, _exclude_high_cardinality(df, candidates, max_levels)
    )
    roles = []
    for name, dtype in df.dtypes:
        if cardinalities.get(name, max_levels + 1) <= max_levels:
            roles.append(FieldRole(name, "categorical", cardinalities[name]))
        else:
            roles.append(
                FieldRole(
                    name,
                    (
                        "numeric"
                        if is_numeric(dtype) and name not in candidates
                        else "dropped"
                    ),
                )
            )
    return roles


def _exclude_high_cardinality(
    df: DataFrame, columns: Sequence[str], max_levels: int
) -> list[str]:
    """Exclude columns whose approximate distinct count is far above the limit, to avoid shuffling their values."""
    if not columns:
        return []
    estimates = df.selectExpr(
        *(f"approx_count_distinct({quoted(name)})" for name in columns)
    ).first()
    return [
        name
        for name, estimate in zip(columns, estimates, strict=True)
        if estimate <= 2 * max_levels
    ]


def _count_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    rows = (
        collect_bounded(
            count_levels(df, columns).groupBy("column_name").count(), "columns"
        )
        if columns
        else []
    )
    return dict.fromkeys(columns, 0) | dict(rows)
