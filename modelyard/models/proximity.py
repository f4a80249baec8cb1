"""Nearest neighbours by forest proximity: the number of trees in which two rows reach the same leaf.

Joining rows on (tree, leaf) would produce every pair within a leaf, which is quadratic. This search is exact
and avoids that in two ways.

* Rows are grouped by *route*, the vector of their leaf indices in all trees. Only the first ``count`` rows of a
  route are kept, since later rows always lose the tie-break.
* The trees are partitioned into bands. Two routes that differ in fewer than r trees match on at least one of any r
  bands, so a join on a query's r most selective band keys finds all such routes. The search starts with one band,
  then iteratively narrows the bands and increases r, only for the queries that still lack neighbours.

The join is salted to distribute skewed band keys, such as one large leaf, across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.matrices import map_matrix
from modelyard.functions.sql_text import column
from modelyard.models.binned_trees import decode_cells, encode_cell
from modelyard.models.classifier import Classifier
from modelyard.models.grown_forest import GrownForest
from modelyard.operators.joins import salted_join
from modelyard.session import spread, temporary_settings
from modelyard.storage import materialize

_TREES_PER_WORD = 63
_FILTER_WORDS = 2**17
# The join's cost depends on the pairs it produces, so partitions must not be coalesced based on their small input size.
_NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@dataclass(frozen=True)
class _LeafIndexLayout:
    """Bit-sliced encoding of a route as 64-bit words. Each word holds one bit of the leaf indices of many trees.

    Comparing two routes then takes a few XORs and one bit count.
    """

    trees: int
    leaf_bits: int

    @property
    def tree_groups(self) -> list[tuple[int, ...]]:
        """The tree indices, in groups that fit in one word."""
        return list(batched(range(self.trees), _TREES_PER_WORD))

    def encode(self, leaves: np.ndarray) -> np.ndarray:
        """Pack a (row, tree) matrix of leaf indices into an array of words per row."""
        leaf_indices = leaves.astype(np.int64)
        words = [
            (leaf_indices[:, group] >> bit & 1) @ (1 << np.arange(len(group)))
            for group in self.tree_groups
            for bit in range(self.leaf_bits)
        ]
        return np.column_stack(words)

    def words_sql(self, route_col: str) -> list[list[str]]:
        """Return SQL expressions for the words of ``route_col``, one list per tree group."""
        bits = self.leaf_bits
        return [
            [f"{route_col}[{group * bits + bit}]" for bit in range(bits)]
            for group in range(len(self.tree_groups))
        ]

    def band_masks(self, bands: int) -> list[list[int]]:
        """Return the bitmasks that select each band's trees, one per tree group."""
        return [
            [
                sum(1 << bit for bit, tree in enumerate(group) if tree % bands == band)
                for group in self.tree_groups
            ]
            for band in range(bands)
        ]

    def steps(self) -> Iterator[tuple[int, int]]:
        """Yield each step's band count and search radius. Only the last needs a query's least selective bands."""
        band_width = self.trees
        while band_width > 1:
            bands = math.ceil(self.trees / band_width)
            yield bands, math.ceil(2 * bands / 3)
            band_width = math.ceil(band_width / 5)
        for sixths in (3, 4, 5, 6):
            yield self.trees, math.ceil(sixths * self.trees / 6)


def find_nearest_by_proximity(
    model: Classifier,
    query_df: DataFrame,
    query_key: str,
    reference_df: DataFrame,
    neighbour_cols: Sequence[str],
    count: int,
) -> DataFrame:
    """For each query row, return the ``count`` reference rows that share its leaf in the most trees of a forest.

    The result has ``query_key``, ``place`` (1-based rank), ``shared_trees``, ``proximity`` as a fraction of all trees,
    and ``neighbour``, a struct of ``neighbour_cols``, which also break ties and should start with a key. Rows
    that share no leaf are not neighbours, and rows with a missing input are excluded.
    """
    layout = _LeafIndexLayout(
        model.algorithm["trees"], max(1, model.algorithm["depth"])
    )
    query_routes = materialize(
        _with_leaf_indices(model, query_df, layout).select(
            column(query_key), F.col("route").alias("asked")
        )
    )
    members = _members(
        model,
        reference_df,
        F.struct(*map(column, neighbour_cols)).alias("neighbour"),
        layout,
        count,
    )
    candidates = _first(members, "route", ["neighbour"], count)
    reference_routes = materialize(
        candidates.groupBy("route").agg(F.collect_list("neighbour").alias("members"))
    )

    pending = query_routes.select("asked").distinct()
    results = []
    for bands, reach in layout.steps():
        matches = _first(
            _find_matches_within_distance(
                pending, reference_routes, layout, bands, reach
            ),
            "asked",
            ["distance", "neighbour"],
            count,
        )
        if reach < layout.trees:
            matches = matches.withColumn(
                "total", F.max("place").over(Window.partitionBy("asked"))
            )
            matches = matches.filter(F.col("total") == count).drop("total")
        with temporary_settings(
            reference_df.sparkSession, _NO_COALESCE_OR_BROADCAST_CONF
        ):
            results.append(materialize(matches))
        pending = materialize(
            pending.join(results[-1].filter("place = 1"), "asked", "left_anti")
        )
        if pending.isEmpty():
            break

    shared_trees = layout.trees - F.col("distance")
    return salted_join(
        query_routes, reduce(DataFrame.unionByName, results), "asked", "inner"
    ).select(
        column(query_key),
        "place",
        shared_trees.alias("shared_trees"),
        (shared_trees / layout.trees).alias("proximity"),
        "neighbour",
    )


def _prepare_features(model: Classifier, df: DataFrame) -> DataFrame:
    """Drop rows with missing inputs and add the ``_features`` column."""
    return model.preparation.transform(
        spread(df).filter(model.preparation.is_complete()), "_features"
    )


def _members(
    model: Classifier,
    reference_df: DataFrame,
    neighbour: Column,
    layout: _LeafIndexLayout,
    count: int,
) -> DataFrame:
    """Return the ``route`` and ``neighbour`` of reference rows.

    For a ``GrownForest``, the route is computed once per cell (combination of feature bins). Only a cell's first
    ``count`` rows are kept, since later rows always lose the tie-break.
    """
    if not isinstance(forest := model.predictor, GrownForest):
        return _with_leaf_indices(model, reference_df, layout).select(
            "route", neighbour
        )
    binned_df = _prepare_features(model, reference_df).select(
        encode_cell(F.col("_features"), forest.edges).alias("cell"), neighbour
    )
    cells = (
        _first(binned_df, "cell", ["neighbour"], count)
        .groupBy("cell")
        .agg(F.collect_list("neighbour").alias("members"))
    )
    cell_routes = cells.withColumn(
        "route", _encode_leaf_indices(F.col("cell"), forest, layout)
    )
    return cell_routes.select("route", F.explode("members").alias("neighbour"))


def _encode_leaf_indices(
    cell: Column, forest: GrownForest, layout: _LeafIndexLayout
) -> Column:
    def encode_batch(cells: pa.Array) -> pa.Array:
        words = layout.encode(forest.leaves(decode_cells(cells)))
        return pa.ListArray.from_arrays(
            np.arange(len(words) + 1, dtype=np.int32) * words.shape[1], words.ravel()
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(encode_batch, "array<bigint>").asNondeterministic()(cell)


def _with_leaf_indices(
    model: Classifier, df: DataFrame, layout: _LeafIndexLayout
) -> DataFrame:
    """Drop rows with missing inputs and add the encoded leaf indices as ``route``."""
    features_df = _prepare_features(model, df)
    if isinstance(grown_forest := model.predictor, GrownForest):
        return features_df.withColumn(
            "route",
            _encode_leaf_indices(
                encode_cell(F.col("_features"), grown_forest.edges),
                grown_forest,
                layout,
            ),
        )
    forest = model.predictor.model.copy().setProbabilityCol("").setLeafCol("_leaves")
    leaves_df = forest.transform(
        features_df.withColumn(forest.getFeaturesCol(), array_to_vector("_features"))
    )
    return leaves_df.withColumn(
        "route",
        map_matrix(vector_to_array("_leaves"), layout.trees, layout.encode, "bigint"),
    )


def _find_matches_within_distance(
    query_routes: DataFrame,
    reference_routes: DataFrame,
    layout: _LeafIndexLayout,
    bands: int,
    reach: int,
) -> DataFrame:
    """For each query route, return all reference rows that differ in fewer than ``reach`` trees, without duplicates."""
    masks = layout.band_masks(bands)

    def explode_band_keys(df: DataFrame, route_col: str) -> DataFrame:
        masked_words = (
            f"{word} & array({', '.join(f'{mask[group]}L' for mask in masks)})[band]"
            for group, words in enumerate(layout.words_sql(route_col))
            for word in words
        )
        banded_df = df.withColumn("band", F.expr(f"explode(sequence(0, {bands - 1}))"))
        return banded_df.select(
            *df.columns,
            F.expr(
                f"struct(band, xxhash64({', '.join(masked_words)}) AS leaves) AS shared"
            ),
        )

    reference_bands = explode_band_keys(reference_routes, "route")
    query_bands = explode_band_keys(query_routes, "asked")
    band_counts = query_bands.join(
        _prefilter_by_band(reference_bands, query_bands).groupBy("shared").count(),
        "shared",
        "left",
    )
    rarest_keys = F.expr(
        f"slice(sort_array(collect_list(struct(count, shared))), 1, {reach}).shared AS rarest"
    )
    used_flags_sql = f"transform(sequence(0, {bands - 1}), band -> array_contains(rarest.band, band)) AS used"
    selected_bands = materialize(
        band_counts.groupBy("asked")
        .agg(rarest_keys)
        .selectExpr("asked", "rarest", used_flags_sql)
    )
    selected_bands = selected_bands.selectExpr(
        "asked", "used", "explode(rarest) AS shared"
    )

    diff_cols = {
        f"differing{group}": F.expr(
            " | ".join(f"({a} ^ {b})" for a, b in zip(*words, strict=True))
        )
        for group, words in enumerate(
            zip(layout.words_sql("asked"), layout.words_sql("route"), strict=True)
        )
    }
    # A pair may match on several bands; deduplicate by keeping only its first matching band.
    match_conditions = (
        " AND ".join(
            f"({name} & {bits}L) = 0"
            for name, bits in zip(diff_cols, mask, strict=True)
        )
        for mask in masks
    )
    first_match_sql = " ".join(
        f"WHEN {condition} AND used[{band}] THEN {band}"
        for band, condition in enumerate(match_conditions)
    )
    return (
        salted_join(
            _prefilter_by_band(reference_bands, selected_bands),
            selected_bands,
            "shared",
            "inner",
        )
        .withColumns({"band": F.col("shared.band"), **diff_cols})
        .withColumn(
            "distance", F.expr(" + ".join(f"bit_count({name})" for name in diff_cols))
        )
        .filter(F.col("distance") < reach)
        .selectExpr(
            "asked",
            "distance",
            f"explode(if(band = CASE {first_match_sql} END, members, NULL)) AS neighbour",
        )
    )


def _prefilter_by_band(reference_bands: DataFrame, query_bands: DataFrame) -> DataFrame:
    """Keep the reference rows whose band key (``shared``) is in ``query_bands``, plus a few false positives.

    A fixed-size, single-hash Bloom filter drops the other rows before the shuffle.
    """
    word_index = F.expr(f"shiftright(xxhash64(shared), 6) & {_FILTER_WORDS - 1}")
    bit = F.expr("shiftleft(1L, int(xxhash64(shared) & 63))")
    bloom_filter = query_bands.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )
    return reference_bands.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )


def _first(
    df: DataFrame, group_col: str, order_cols: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, ranked in ``place``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(F.col("place") <= count)
