"""Convert fixed-length array columns to NumPy matrices for dense arithmetic on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per array. The arrays must not be null; null elements become NaN."""
    return (
        pc.list_flatten(arrays)
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), width)
    )


def map_matrix(
    arrays: Column,
    width: int,
    func: Callable[[np.ndarray], np.ndarray],
    element_type: str = "double",
) -> Column:
    """Apply a matrix function to an array column. ``func`` must return one output row per input row."""

    def apply(batch: pa.Array) -> pa.Array:
        result = func(to_matrix(batch, width))
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return F.arrow_udf(apply, f"array<{element_type}>")(arrays)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-x))`` without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
