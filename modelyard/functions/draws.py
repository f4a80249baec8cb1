"""Deterministic random draws derived from a seed and a row key.

``rand`` and ``randomSplit`` depend on partitioning. Hashing the key does not, so each row's draw is
stable across reruns, task retries, file layout changes and the addition of other rows.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.sql_text import quoted

_DRAW_RANGE = 2**32
# The probability of a Poisson(1) count above this is less than 2^-32.
_MAX_POISSON_COUNT = 12


def draw(seed: int, *key_cols: str) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of ``seed:key[:key...]``."""
    keys_sql = ", ".join(f"string({quoted(key_col)})" for key_col in key_cols)
    digest_sql = f"md5(concat_ws(':', '{seed:d}', {keys_sql}))"
    return F.expr(f"bigint(conv(substr({digest_sql}, 1, 8), 16, 10)) / {_DRAW_RANGE}D")


def bootstrap_counts(seed: int, key_col: str, resamples: int) -> Column:
    """Return the number of times the row occurs in each of ``resamples`` bootstrap samples.

    The counts are independent Poisson(1) draws, the limit of sampling n out of n rows with replacement.
    This requires neither a row count nor a shuffle.
    """
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    when_clauses = " ".join(
        f"WHEN bits < {round(probability * _DRAW_RANGE)}L THEN {count}"
        for count, probability in enumerate(cdf)
    )
    bits = f"shiftrightunsigned(xxhash64({seed:d}L, resample, {quoted(key_col)}), 32)"
    return F.expr(
        f"transform(transform(sequence(1, {resamples:d}), resample -> {bits}),"
        f" bits -> CASE {when_clauses} ELSE {_MAX_POISSON_COUNT} END)"
    )
