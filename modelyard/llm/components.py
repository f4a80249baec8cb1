"""Distributed connected components, computed by running union-find on shards of the edge list."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import find_component_roots
from modelyard.llm.frames import skew_join_aggregate, materialize


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node of a ``(node, root)`` edge list to its ``root``, the smallest node in its component.

    Roots do not get a row of their own. Each iteration contracts every shard into star graphs centered on their
    smallest nodes, then redirects each edge to its root's root (pointer jumping). Edges are then resharded by
    node. A node has at most one edge per shard of the previous iteration, which bounds skew.
    """
    links = materialize(links.select("node", "root").filter("node != root"), "links")
    shard_keys = ["node", "root"]
    while num_shards := math.ceil(links.count() / links_per_task):
        sharded = links.groupBy(F.pmod(F.xxhash64(*shard_keys), F.lit(num_shards)))
        links = materialize(
            sharded.applyInArrow(_contract_to_stars, "node long, root long"), "stars"
        )
        shard_keys = ["node"]
        parents = links.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("top"), F.count("*").alias("ways")
        )
        joined = links.join(parents, "root", "left")
        if num_shards == 1 or (
            parents.filter("ways > 1").isEmpty()
            and joined.filter("top IS NOT NULL").isEmpty()
        ):
            break
        links = materialize(
            joined.select("node", F.coalesce("top", "root").alias("root")).distinct(),
            "links",
        )
    return links


def with_roots(components: DataFrame) -> DataFrame:
    """Add a self-referencing row for each root to the output of :func:`connected_components`."""
    return components.union(
        components.select(F.col("root").alias("node"), "root").distinct()
    )


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component`` to ``(node, first_id)`` rows: the minimum ``first_id`` in the node's connected component."""
    members = with_roots(connected_components(links))
    component_ids = (
        members.join(nodes, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("component"))
    )
    labelled = nodes.join(
        skew_join_aggregate(members, component_ids, "root").drop("root"), "node", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "first_id"))


def _contract_to_stars(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[find_component_roots(len(nodes), *endpoints)]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)
