"""Safely build Spark SQL identifiers and literals.

Every ``Column`` call is a round trip to the JVM. Expressions with hundreds of terms, such as a model
with thirty features, are therefore built as SQL strings and parsed once. Throughout the library,
functions whose names end in ``_sql`` return SQL strings.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ ]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, treating special characters literally."""
    return F.expr(quoted(name))


def text_sql(value: str) -> str:
    """Return a SQL string literal that is unaffected by escape rules and variable substitution."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_sql(value: float) -> str:
    """Return a SQL double literal that preserves the full precision of ``value``."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"
