"""Numeric parsing and missing-value handling. Null, NaN and infinite values are all treated as missing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.sql_text import double_sql, quoted

# Stricter than a cast, which would also accept '1d', '0x1p3', 'NaN' and control characters.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def is_finite_sql(expr: str) -> str:
    """Return a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs(double({expr})) < double('inf')"


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces non-finite values with null, preserving the data type."""
    return f"if({is_finite_sql(expr)}, {expr}, NULL)"


def parse_integer_sql(expr: str, data_type: str = "bigint") -> str:
    """Return SQL that parses optionally signed ASCII digits as ``data_type``; null on invalid input or overflow."""
    return (
        f"if({expr} RLIKE r'{_INTEGER_PATTERN}', try_cast({expr} AS {data_type}), NULL)"
    )


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that parses a finite decimal with an optional exponent as a double; null on invalid input."""
    parsed = f"try_cast(if({expr} RLIKE r'{_DECIMAL_PATTERN}', {expr}, NULL) AS double)"
    return finite_or_null_sql(parsed)


def piecewise_linear_sql(expr: str, knots: Mapping[float, float]) -> str:
    """Return SQL that interpolates linearly between two or more knots and extrapolates outside their range."""
    *segments, (_, last_line) = [
        (
            x1,
            f"({double_sql(y0)} + ({expr} - {double_sql(x0)}) * {double_sql(y1 - y0)} / {double_sql(x1 - x0)})",
        )
        for (x0, y0), (x1, y1) in pairwise(sorted(knots.items()))
    ]
    when_clauses = " ".join(
        f"WHEN {expr} <= {double_sql(end)} THEN {line}" for end, line in segments
    )
    return f"CASE {when_clauses} ELSE {last_line} END" if segments else last_line


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values in a column with null so that aggregates skip them."""
    return F.expr(finite_or_null_sql(quoted(col_name)))


def all_finite(col_names: Iterable[str]) -> Column:
    """Return a predicate matching rows where all the given columns are finite."""
    return F.expr(
        " AND ".join(is_finite_sql(quoted(col_name)) for col_name in col_names)
        or "true"
    )


def parse_integer(col_name: str, data_type: str = "bigint") -> Column:
    """Parse a string column as an integer; see :func:`parse_integer_sql`."""
    return F.expr(parse_integer_sql(quoted(col_name), data_type))


def parse_decimal(col_name: str) -> Column:
    """Parse a string column as a double; see :func:`parse_decimal_sql`."""
    return F.expr(parse_decimal_sql(quoted(col_name)))


def round_probability(probability: Column, decimals: int = 6) -> Column:
    """Round half up with plain arithmetic; ``round`` would allocate a ``BigDecimal`` for every value."""
    scale = float(10**decimals)
    return F.floor(probability * scale + 0.5) / scale
