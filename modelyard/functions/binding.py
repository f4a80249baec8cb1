"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not reuse subexpressions across branches."""
    # Aggregating an empty array passes the initial value straight to the finish function.
    # Unlike ``transform``, this copies neither the value nor the result.
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: func(acc))


def select_non_null(value: Column) -> Column:
    """Select ``value`` and drop the rows where it is null.

    A separate filter would be pushed below the projection and compute the value a second time.
    """
    return F.explode(F.array_compact(F.array(value)))
