"""Shared utilities for histogram-based tree learners: quantile binning and array-backed trees.

A tree of depth d is complete. Its 2^d - 1 internal nodes are stored in level order; each has a
``feature`` and a ``cut`` (split threshold), and sends a row right if the row's value exceeds the
threshold. A node that does not split has a threshold that no value exceeds.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.features.preparation import InsufficientRowsError
from modelyard.functions.matrices import to_matrix
from modelyard.functions.sql_text import double_sql
from modelyard.operators.bounded import collect_bounded, pin
from modelyard.operators.ranking import with_summary_running_total

# Bin indices are uint8, so none exceeds this threshold.
NO_SPLIT = 255


def quantile_edges(df: DataFrame, width: int, bins: int) -> list[np.ndarray]:
    """Compute the upper edges of approximately equal-frequency bins for each element of ``features``.

    The minimum is always an edge, so that a binary feature can be split even if it is rarely 0.
    """
    if not 2 <= bins <= NO_SPLIT:
        raise ValueError(f"bins must lie between 2 and {NO_SPLIT}")
    quantiles_sql = ", ".join(double_sql(step / (bins - 1)) for step in range(bins - 1))
    percentile_exprs = (
        f"percentile_approx(features[{i}], array({quantiles_sql}), {16 * bins})"
        for i in range(width)
    )
    return [np.unique(edges) for edges in df.selectExpr(*percentile_exprs).first()]


def exact_edges(df: DataFrame, bins: int) -> list[np.ndarray]:
    """Compute edges like :func:`quantile_edges`, but from exact value counts so they are independent of partitioning."""
    if not 2 <= bins <= NO_SPLIT:
        raise ValueError(f"bins must lie between 2 and {NO_SPLIT}")
    counts_df = pin(
        df.selectExpr("posexplode(features) AS (place, value)")
        .groupBy("place", "value")
        .count()
    )
    row_count = counts_df.filter("place = 0").agg(F.sum("count")).first()[0]
    if not row_count:
        raise InsufficientRowsError("there are no rows to train on")
    ranked_df = with_summary_running_total(
        counts_df, ["place"], [F.col("value")], "through", F.col("count")
    )
    start_bin, end_bin = (
        f"least({rank} * {bins - 1} DIV {row_count}, {bins - 2})"
        for rank in ("(through - count)", "through")
    )
    edges_df = (
        ranked_df.filter(f"through = count OR {start_bin} < {end_bin}")
        .groupBy("place")
        .agg(F.collect_list("value"))
    )
    return [
        np.sort(upper_edges)
        for _, upper_edges in sorted(collect_bounded(edges_df, "features"))
    ]


def to_bins(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map each value to a uint8 bin index. A value exceeds edge k if and only if its bin index exceeds k."""
    bins = np.empty(features.shape, np.uint8)
    for feature_idx, upper_edges in enumerate(edges):
        bins[:, feature_idx] = np.searchsorted(upper_edges, features[:, feature_idx])
    return bins


def encode_cell(features: Column, edges: Sequence[np.ndarray]) -> Column:
    """Encode a row's bin indices as a compact binary cell key. Rows in the same cell always reach the same leaf."""

    def encode_batch(batch: pa.Array) -> pa.Array:
        bins = to_bins(to_matrix(batch, len(edges)), edges)
        return pa.Array.from_buffers(
            pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins)]
        ).cast(pa.binary())

    return F.arrow_udf(encode_batch, "binary")(features)


def decode_cells(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode one or more :func:`encode_cell` keys into a (row, feature) matrix of bin indices."""
    return np.frombuffer(b"".join(cells.to_pylist()), np.uint8).reshape(len(cells), -1)


def aggregate_by_cell(
    df: DataFrame,
    edges: Sequence[np.ndarray],
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute ``agg_exprs`` grouped by ``keys`` and ``cell``, the :func:`encode_cell` key of ``features``.

    Runs entirely in the JVM: bins are found by binary search and packed eight per 64-bit word for grouping.
    """
    value_exprs = (
        f"coalesce(features[{i}], double('nan')) AS _value{i}"
        for i in range(len(edges))
    )
    bin_cols = [f"_bin{i}" for i in range(len(edges))]
    df = df.selectExpr("*", *value_exprs, *(f"0 AS {name}" for name in bin_cols))
    for level in reversed(range(max(map(len, edges)).bit_length())):
        active_features = (
            (i, upper_edges)
            for i, upper_edges in enumerate(edges)
            if len(upper_edges) >> level
        )
        df = df.withColumns(
            {
                bin_cols[i]: _bisect_step(i, upper_edges, level)
                for i, upper_edges in active_features
            }
        )

    cols_by_word = {
        f"_word{i}": cols[::-1] for i, cols in enumerate(batched(bin_cols, 8))
    }
    packed_cols = {
        word: F.expr(
            " | ".join(
                f"shiftleft(bigint({name}), {8 * byte_idx})"
                for byte_idx, name in enumerate(cols)
            )
        )
        for word, cols in cols_by_word.items()
    }
    hex_words = (
        F.lpad(F.hex(word), 2 * len(cols), "0") for word, cols in cols_by_word.items()
    )
    grouped_df = (
        df.withColumns(packed_cols).groupBy(*cols_by_word, *keys).agg(*agg_exprs)
    )
    return grouped_df.select(F.unhex(F.concat(*hex_words)).alias("cell"), "*").drop(
        *cols_by_word
    )


def _bisect_step(feature_idx: int, upper_edges: np.ndarray, level: int) -> Column:
    """Append bit ``level`` to the higher bits of a feature's bin index. NaN is an end sentinel, as no value exceeds it."""
    pivots_sql = ", ".join(
        [
            *map(double_sql, upper_edges[2**level - 1 :: 2 ** (level + 1)].tolist()),
            "double('nan')",
        ]
    )
    return F.expr(
        f"shiftleft(_bin{feature_idx}, 1) | int(_value{feature_idx} > get(array({pivots_sql}), _bin{feature_idx}))"
    )


def feature_bin_offsets(edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return each feature's start offset in a flat array of all bins, followed by the total bin count."""
    return np.cumsum([0, *(len(upper_edges) + 1 for upper_edges in edges)])


def level_slice(level: int) -> slice:
    """Return the slice of a tree's arrays that holds the nodes at ``level``."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` for indices known to be valid; skipping the bounds check halves the runtime."""
    return values.take(indices, axis=-1, mode="wrap")


def descend(
    values: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int
) -> np.ndarray:
    """Traverse the tree to ``depth`` and return each row's zero-based node index within that level."""
    flat_values = values.ravel()
    row_offsets = np.arange(0, values.size, values.shape[1])
    node = np.zeros(len(values), np.intp)
    for level in range(depth):
        level_nodes = level_slice(level)
        goes_right = gather(
            flat_values,
            row_offsets + gather(feature[level_nodes].astype(np.intp), node),
        ) > gather(cut[level_nodes], node)
        node += node
        node += goes_right
    return node
