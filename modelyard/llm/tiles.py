"""Link matching members of arbitrarily large groups in bounded memory, without materializing a table of pairs.

Each group is hash-partitioned into blocks, and each block is first searched together with the group's smallest node,
its hub. This resolves single-block groups, and links most of a large group of near duplicates in linear time.
Members not connected to the hub are then compared with every block, in tiles of two blocks, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import find_component_roots
from modelyard.llm.frames import skew_join_aggregate, materialize, map_groups

# Takes a tile's items and a boolean matrix of candidate pairs, and returns the matching pairs as two index arrays.
type Matcher = Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]]


def link_within_groups(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as the matching pairs within each group.

    ``members`` has the columns ``group``, ``node``, ``item``, and ``load``: the fraction of a block the item occupies.
    """

    def find_roots(tile: pa.RecordBatch) -> np.ndarray:
        nodes = tile["node"].to_numpy()
        blocks = tile["block"].to_numpy()
        pair_key = nodes if tile["low"][0] == tile["high"][0] else blocks
        order = np.argsort(nodes)
        rank = np.argsort(order)
        left, right = matcher(tile["item"], pair_key[:, None] < pair_key)
        return nodes[order][find_component_roots(len(nodes), rank[left], rank[right])][
            rank
        ]

    def search_tiles(tiles: DataFrame) -> DataFrame:
        return map_groups(tiles, ["group", "low", "high"], find_roots, "root")

    node = F.col("node")
    hub = F.col("hub")
    block = F.col("block")
    is_split = F.col("blocks") > 1
    group_stats = members.groupBy("group").agg(
        F.min(node).alias("hub"), _count_blocks(F.lit(True)).alias("blocks")
    )
    assigned_blocks = F.when(node == hub, _index_range(F.col("blocks"))).otherwise(
        F.array(_assign_block("blocks"))
    )
    block_members = skew_join_aggregate(members, group_stats, "group").withColumn(
        "block", F.explode(assigned_blocks)
    )
    first_pass = search_tiles(
        block_members.withColumns({"low": block, "high": block})
    ).filter((node != hub) | (block == 0))
    item = F.when(is_split, F.col("item")).alias("item")
    is_resolved = (F.col("root") == hub).alias("settled")
    first_pass = first_pass.filter(is_split | (node != F.col("root"))).select(
        "group", "node", "root", "load", item, is_resolved
    )
    first_pass = materialize(first_pass, "blocks")

    # Blocks of unresolved members get the lowest ids. Blocks of resolved members are never compared with each other.
    split_members = first_pass.filter("item IS NOT NULL").drop("root")
    is_resolved = F.col("settled")
    group_stats = split_members.groupBy("group").agg(
        _count_blocks(~is_resolved).alias("open"),
        _count_blocks(is_resolved).alias("closed"),
    )
    block_id = F.when(is_resolved, F.col("open") + _assign_block("closed")).otherwise(
        _assign_block("open")
    )
    partner_blocks = _index_range(
        F.col("open") + F.when(is_resolved, 0).otherwise(F.col("closed"))
    )
    tiles = (
        skew_join_aggregate(split_members, group_stats.filter("open > 0"), "group")
        .select(
            "group",
            "node",
            "item",
            block_id.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
    )
    return (
        first_pass.select("node", "root")
        .union(search_tiles(tiles).select("node", "root"))
        .filter("node != root")
        .distinct()
    )


def _count_blocks(condition: Column) -> Column:
    return F.ceil(
        F.sum(
            F.when(condition, F.least("load", F.lit(1.0)))
            .otherwise(0)
            .cast("decimal(8, 7)")
        )
    ).cast("int")


def _assign_block(count_col: str) -> Column:
    return F.pmod(F.hash("node"), F.col(count_col))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
