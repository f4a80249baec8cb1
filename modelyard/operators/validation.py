"""Validation rules for model scoring inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.sql_text import double_sql, quoted, text_sql


@dataclass(frozen=True)
class Between:
    """Require a number between ``low`` and ``high``, inclusive."""

    low: float
    high: float

    def test_sql(self, value: str) -> str:
        return (
            f"{value} >= {double_sql(self.low)} AND {value} <= {double_sql(self.high)}"
        )


@dataclass(frozen=True)
class OneOf:
    """Require an exact match with one of the allowed strings or numbers."""

    levels: tuple[str | float, ...]

    def test_sql(self, value: str) -> str:
        literals = (
            text_sql(level) if isinstance(level, str) else double_sql(level)
            for level in self.levels
        )
        return f"{value} IN ({', '.join(literals)})"


Rules = Mapping[str, Between | OneOf]


def is_valid(rules: Rules) -> Column:
    """Return whether every column passes its rule. Null and NaN always fail; the result is never null."""
    return F.expr(" AND ".join(_build_rule_predicates(rules).values()))


def validate(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``is_valid`` and ``failed_inputs``, which lists the failing columns in the order of ``rules``."""
    failures = ", ".join(
        f"if({predicate}, NULL, {text_sql(name)})"
        for name, predicate in _build_rule_predicates(rules).items()
    )
    return df.withColumns(
        {
            "is_valid": is_valid(rules),
            "failed_inputs": F.expr(f"array_compact(array({failures}))"),
        }
    )


def _build_rule_predicates(rules: Rules) -> dict[str, str]:
    return {
        name: f"{quoted(name)} IS NOT NULL AND {rule.test_sql(quoted(name))}"
        for name, rule in rules.items()
    }
