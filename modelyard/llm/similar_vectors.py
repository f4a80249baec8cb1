"""Find near-duplicate embeddings with a robust-pruned proximity graph that is built and searched per shard.

1. Identical vectors are deduplicated into one node. Each node is assigned to enough of its nearest clusters for pairs
   at the threshold to share one, which takes more clusters in a larger table. Large clusters are hash-partitioned.
2. A graph is built on each partition, and the adjacency lists of each node are merged.
3. Each node searches that graph from the medoids of every partition of its clusters. Candidates are verified in double
   precision and counted in the first cluster that both nodes share. Tasks emit only counts and spanning edges.
4. Recall is audited per vector against brute force. If it is too low, the search is retried with wider settings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import map_matrix, to_matrix
from modelyard.llm.arrays import find_component_roots
from modelyard.llm.clustering import fit_spherical_kmeans, normalize_rows
from modelyard.llm.components import label_components
from modelyard.llm.frames import (
    NULL_ID,
    skew_join_aggregate,
    materialize,
    nulls_last_id,
    unique_column_name,
)
from modelyard.llm.proximity_graph import (
    NO_VERTEX,
    build_adjacency,
    build_graph,
    find_medoids,
    paired_cosines,
    range_search,
)
from modelyard.session import parallelism

_LINK_SCHEMA = "node long, root long, linked long"
_MAX_SEARCH_EXPANSIONS = 3
_MAX_CENTROIDS = 1024
_MIN_OVERLAP = 3
_TRIAL_ROWS = 2000
_TRIAL_PAIRS = 20_000
_LOW_DEGREE_THRESHOLD = 3

type _Assignment = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphSearch:
    """Graph search configuration. Clusters are fitted on ``sample_rows`` vectors.

    Each vector is assigned to ``overlap`` clusters. By default, this is tuned so that at most the fraction
    ``separated`` of trial pairs at the threshold share no cluster. The recall audit samples the fraction
    ``audit_share`` of the vectors, or about ``audit_rows`` if that is larger.
    """

    overlap: int | None = None
    part_rows: int = 1500
    degree: int = 20
    beam: int = 20
    alpha: float = 1.2
    sample_rows: int = 20_000
    audit_rows: int = 2000
    least_recall: float = 0.98
    audit_share: float = 0.01
    separated: float = 0.001


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, search: GraphSearch = GraphSearch()
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows with cosine similarity of at least ``threshold``, without false positives.

    Added columns: ``n_links``, the number of other vectors linked directly; ``component_id``, the smallest id in the
    connected component; ``kept``, whether the row has that id; and the audited ``recall``, 1 if there were no links
    to find. Recall is the minimum of the micro average over audited links, the macro average over vectors, and the
    macro average over low-degree vectors, so that one large group cannot mask missed pairs.
    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors
    of different lengths. Rows with the same id and vector count once, and null ids sort last.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    hashes = F.xxhash64("embedding").alias("high"), F.xxhash64(
        F.size("embedding"), "embedding"
    ).alias("low")
    fingerprint = F.when(is_valid, F.struct(*hashes))
    valid_rows = vectors.filter(is_valid).select(
        F.struct(*hashes).alias("key"), nulls_last_id("vec_id").alias("id"), "embedding"
    )
    copy_counts = valid_rows.groupBy("key").agg(
        F.min("id").alias("first_id"), F.count_distinct("id").alias("copies")
    )
    deduplicated = (
        valid_rows.select("key", "embedding")
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    links, recall = _search_with_recall_check(nodes, threshold, search)

    link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    labelled = label_components(nodes, links).join(link_counts, "node", "left")
    join_key = unique_column_name(vectors, "key")
    stats_col = unique_column_name(vectors, "facts")
    n_links = (F.zeroifnull("linked") + F.col("copies") - 1).alias("n_links")
    stats_df = labelled.select("key", F.struct("component", n_links)).toDF(
        join_key, stats_col
    )
    stats = F.col(stats_col)
    component = F.nullif(
        F.coalesce(stats["component"], nulls_last_id("vec_id")), F.lit(NULL_ID)
    )
    output_cols = {
        "n_links": F.zeroifnull(stats["n_links"]),
        "component_id": component,
        "kept": F.col("vec_id").eqNullSafe(component),
        "recall": F.lit(recall),
    }
    return (
        vectors.withColumn(join_key, fingerprint)
        .join(stats_df, join_key, "left")
        .withColumns(output_cols)
        .drop(join_key, stats_col)
    )


def _search_with_recall_check(
    nodes: DataFrame, threshold: float, search: GraphSearch
) -> tuple[DataFrame, float]:
    num_nodes, width = nodes.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    length = F.size("embedding")
    padded = F.concat(
        "embedding", F.array_repeat(F.lit(0).cast("float"), width - length)
    ).alias("vector")
    nodes = nodes.select(
        "node",
        "copies",
        padded,
        length.alias("length"),
        F.xxhash64("embedding").alias("draw"),
    )

    def sample_by_hash(hash_col: Column, num_rows: int) -> DataFrame:
        # Pre-filter so that the many tasks of a large table do not each send a full local top-k.
        return (
            nodes.filter((hash_col / 2.0**64 + 0.5) * num_nodes < 2 * num_rows)
            .orderBy(hash_col)
            .limit(num_rows)
        )

    sample = _unit_vectors(
        sample_by_hash(F.col("draw"), search.sample_rows).select("vector").toArrow(),
        width,
    )
    # Trial and audit vectors have the highest hashes, so in a large table they are held out from cluster fitting.
    holdout = _unit_vectors(
        sample_by_hash(F.bitwise_not("draw"), _TRIAL_ROWS).select("vector").toArrow(),
        width,
    )
    ground_truth = _sample_ground_truth(nodes, num_nodes, width, threshold, search)

    def fit_assignment(overlap: int) -> _Assignment:
        # Size the average cluster at two thirds of a partition, so that few clusters need splitting.
        return _fit_cluster_assignment(
            sample,
            math.ceil(1.5 * num_nodes * overlap / search.part_rows),
            threshold,
            overlap,
        )

    assign = fit_assignment(overlap := search.overlap or _MIN_OVERLAP)
    while (
        num_nodes
        and not search.overlap
        and _estimate_cluster_miss_rate(assign, holdout, threshold) > search.separated
    ):
        assign = fit_assignment(overlap := math.ceil(1.5 * overlap))

    for attempt in range(_MAX_SEARCH_EXPANSIONS + 1):
        if attempt:
            assign, search = fit_assignment(overlap * 2**attempt), replace(
                search, beam=2 * search.beam
            )
        clustered = materialize(
            nodes.withColumn(
                "clusters", map_matrix(F.col("vector"), width, assign, "long")
            ),
            "clusters",
        )
        links = materialize(_search(clustered, width, threshold, search), "found")
        if (recall := _estimate_recall(ground_truth, links)) >= search.least_recall:
            return links, recall
    raise RuntimeError(f"the widest search reached a recall of only {recall:.3f}")


def _estimate_recall(ground_truth: DataFrame, links: DataFrame) -> float:
    """Return the minimum of micro-averaged recall, macro-averaged recall, and macro recall over low-degree probes."""
    audited = ground_truth.join(
        links.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
    ).fillna(0)
    node_recall = F.col("linked") / F.col("expected")
    is_low_degree = F.col("neighbours") <= _LOW_DEGREE_THRESHOLD
    metrics = (
        F.sum("linked") / F.sum("expected"),
        F.avg(node_recall),
        F.avg(F.when(is_low_degree, node_recall)),
    )
    return audited.agg(F.coalesce(F.least(*metrics), F.lit(1.0))).first()[0]


def _estimate_cluster_miss_rate(
    assign: _Assignment, points: np.ndarray, threshold: float
) -> float:
    """Estimate how often a point shares no cluster with a copy randomly rotated by the threshold angle."""
    # Drop near duplicates so that one large group does not dominate the estimate.
    points = points[~np.tril(points @ points.T >= threshold, -1).any(axis=1)]
    points = np.resize(points.astype(np.float32), (_TRIAL_PAIRS, points.shape[1]))
    rng, num_misses = np.random.default_rng(0), 0
    for batch in np.array_split(points, _TRIAL_PAIRS // 500):
        noise = rng.normal(size=batch.shape)
        orthogonal = normalize_rows(
            noise - np.einsum("ij,ij->i", noise, batch)[:, None] * batch
        )
        rotated = threshold * batch + math.sqrt(1 - threshold**2) * orthogonal
        num_misses += (
            np.diff(np.sort(np.hstack([assign(batch), assign(rotated)])))
            .all(axis=1)
            .sum()
        )
    return num_misses / _TRIAL_PAIRS


def _unit_vectors(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return _normalize(to_matrix(rows["vector"], width))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize in double precision. Scaling by the largest magnitude first avoids overflow and underflow."""
    return normalize_rows(
        vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    )


def _fit_cluster_assignment(
    sample: np.ndarray, num_clusters: int, threshold: float, overlap: int
) -> _Assignment:
    """Fit a mapping from vectors to nearest cluster ids. With several codebooks, an id encodes one centroid of each."""
    num_codebooks = math.ceil(math.log(max(num_clusters, 2), _MAX_CENTROIDS))
    # Keep centroids twice the threshold angle apart so that they cannot fragment a group of near duplicates.
    codebook_size = math.ceil(num_clusters ** (1 / num_codebooks))
    max_cosine = 2 * threshold**2 - 1
    points = sample.astype(np.float32)
    codebooks = [
        fit_spherical_kmeans(points, codebook_size, seed, max_cosine)
        for seed in range(num_codebooks)
        if len(points)
    ]

    def find_nearest_clusters(vectors: np.ndarray) -> np.ndarray:
        normalized = _normalize(vectors).astype(np.float32)
        cluster_ids = np.zeros((len(normalized), 1), np.int64)
        scores = np.zeros((len(normalized), 1), np.float32)
        for centroids in codebooks:
            candidate_scores = (
                scores[:, :, None] + (normalized @ centroids.T)[:, None]
            ).reshape(len(normalized), -1)
            top_k = np.argsort(-candidate_scores, axis=1)[:, :overlap]
            cluster_ids = np.take_along_axis(
                cluster_ids, top_k // len(centroids), 1
            ) * len(centroids) + top_k % len(centroids)
            scores = np.take_along_axis(candidate_scores, top_k, 1)
        return cluster_ids

    def assign_in_batches(vectors: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                find_nearest_clusters(batch)
                for batch in np.array_split(vectors, len(vectors) // 512 + 1)
            ]
        )

    return assign_in_batches


def _search(
    nodes: DataFrame, width: int, threshold: float, search: GraphSearch
) -> DataFrame:
    """Return ``(node, root, linked)`` rows: each tile's spanning edges, with the node's link count in that tile."""
    num_partitions = parallelism(nodes.sparkSession)
    members = nodes.withColumn("cluster", F.explode("clusters"))
    part_counts = members.groupBy("cluster").agg(
        F.ceil(F.count("*") / search.part_rows).alias("parts")
    )
    members = skew_join_aggregate(members, part_counts, "cluster").withColumn(
        "part", F.pmod("draw", "parts")
    )

    def build_subgraph(part: pa.Table) -> pa.Table:
        part = part.sort_by("draw")
        graph = build_graph(
            _unit_vectors(part, width).astype(np.float32),
            search.degree,
            search.beam,
            search.alpha,
        )
        offsets = np.concatenate(
            [[0], np.cumsum((graph != NO_VERTEX).sum(axis=1))]
        ).astype(np.int32)
        neighbours = pa.ListArray.from_arrays(
            offsets, part["node"].to_numpy()[graph[graph != NO_VERTEX]]
        )
        return pa.table({"node": part["node"], "neighbours": neighbours})

    parts = members.select("cluster", "part", "node", "draw", "vector").repartition(
        num_partitions, "cluster", "part"
    )
    adjacency = parts.groupBy("cluster", "part").applyInArrow(
        build_subgraph, "node long, neighbours array<long>"
    )
    graph = adjacency.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )

    paired = members.join(graph, "node").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tiles = paired.withColumns(
        {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
    )
    tiles = tiles.repartition(num_partitions, "cluster", "low", "high").groupBy(
        "cluster", "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: _search_tile(tile, width, threshold, search.beam), _LINK_SCHEMA
    )


def _search_tile(
    tile: pa.Table, width: int, threshold: float, beam_width: int
) -> pa.Table:
    """Find similar pairs within one partition of a cluster, or across two partitions in both directions."""
    tile = tile.sort_by("draw").combine_chunks()
    points_f64 = _unit_vectors(tile, width)
    points = points_f64.astype(np.float32)
    nodes = tile["node"].to_numpy()
    part = tile["part"].to_numpy()
    sources = pc.list_parent_indices(tile["neighbours"]).to_numpy()
    targets = (
        pc.index_in(pc.list_flatten(tile["neighbours"]), tile["node"])
        .fill_null(NO_VERTEX)
        .to_numpy()
    )
    sources = sources[targets != NO_VERTEX]
    targets = targets[targets != NO_VERTEX]
    partner = tile["partner"].to_numpy()
    same_part = part[sources] == part[targets]
    graph = build_adjacency(points, sources[same_part], targets[same_part])

    # Relax the threshold so that the search can reach matches through vectors that fall just below it.
    candidates = np.zeros((len(tile), len(tile)), bool)
    min_cosine = 2 * threshold - 1 - 1e-4
    for part_id in np.unique(part):
        members = np.flatnonzero(part == part_id)
        queries = np.flatnonzero(partner == part_id)
        if len(queries):
            candidates[queries] = range_search(
                points,
                graph,
                members[find_medoids(points[members])],
                queries,
                beam_width,
                min_cosine,
            )
    # Edges of the merged graph are candidates too, even if they cross partitions or were never visited.
    candidates[sources, targets] |= partner[sources] == part[targets]

    left, right = np.nonzero(np.triu(candidates | candidates.T, 1))
    clusters = to_matrix(tile["clusters"], len(tile["clusters"][0]))
    lengths = tile["length"].to_numpy()
    mask = (paired_cosines(points_f64, left, right) >= threshold) & (
        lengths[left] == lengths[right]
    )
    left = left[mask]
    right = right[mask]
    copies = tile["copies"].to_numpy()
    for left_cluster in np.sort(clusters).T:
        pairs = np.flatnonzero(left_cluster[left] < tile["cluster"][0].as_py())
        mask = np.ones(len(left), bool)
        for right_cluster in clusters.T:
            mask[pairs] &= left_cluster[left[pairs]] != right_cluster[right[pairs]]
        left, right = left[mask], right[mask]
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = nodes[find_component_roots(len(tile), left, right)]
    return pa.table(
        {"node": nodes, "root": roots, "linked": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _sample_ground_truth(
    nodes: DataFrame, num_nodes: int, width: int, threshold: float, search: GraphSearch
) -> DataFrame:
    """Compute exact link counts for the nodes with the highest hashes, in batches of about ``search.sample_rows``."""
    fraction = min(1.0, max(search.audit_share, search.audit_rows / max(num_nodes, 1)))
    probes = nodes.filter(0.5 - F.col("draw") / 2.0**64 <= fraction)
    num_batches = int(fraction * num_nodes / search.sample_rows) + 1
    batches = (
        probes.filter(F.pmod("draw", F.lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    )
    return reduce(
        DataFrame.union,
        (_brute_force_links(nodes, batch, width, threshold) for batch in batches),
    )


def _brute_force_links(
    nodes: DataFrame, probes: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Count each probe's ``expected`` links and distinct ``neighbours`` exactly. The probes must fit in a broadcast."""
    broadcast_probes = nodes.sparkSession.sparkContext.broadcast(probes.toArrow())

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_table = broadcast_probes.value
        queries, (totals, neighbours) = _unit_vectors(probe_table, width), np.zeros(
            (2, len(probe_table))
        )
        probe_ids = probe_table["node"].to_numpy()
        step = 2**21 // (len(probe_table) + 1) + 1
        for rows in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            query_idx, row_idx = np.nonzero(
                queries @ _unit_vectors(rows, width).T >= threshold
            )
            same_length = (
                probe_table["length"].to_numpy()[query_idx]
                == rows["length"].to_numpy()[row_idx]
            )
            is_link = same_length & (
                probe_ids[query_idx] != rows["node"].to_numpy()[row_idx]
            )
            totals += np.bincount(
                query_idx,
                rows["copies"].to_numpy()[row_idx] * is_link,
                len(probe_table),
            )
            neighbours += np.bincount(query_idx, is_link, len(probe_table))
        yield pa.record_batch(
            {"node": probe_ids, "expected": totals, "neighbours": neighbours}
        ).filter(totals > 0)

    partial_counts = nodes.mapInArrow(
        count_links, "node long, expected double, neighbours double"
    ).groupBy("node")
    ground_truth = materialize(
        partial_counts.agg(
            *(F.sum(name).alias(name) for name in ("expected", "neighbours"))
        ),
        "audit",
    )
    broadcast_probes.destroy()
    return ground_truth
