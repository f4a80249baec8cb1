from __future__ import annotations

import math

import numpy as np
import pytest

from modelyard.llm.clustering import normalize_rows
from modelyard.llm.proximity_graph import NO_VERTEX, robust_prune
from modelyard.llm.similar_vectors import GraphSearch, find_similar_vectors
from modelyard.operators.bounded import create_local_dataframe
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import (
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    with_conflicting_columns,
)


def embeddings(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)


def make_vectors():
    """Generate isolated vectors, pairs above and below the similarity threshold, a dense cluster and exact duplicates.

    The dense cluster makes up a third of all rows.
    """
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(500, 24))
    cluster = base_vectors[0] + 0.17 * rng.normal(size=(400, 24))
    points = np.vstack(
        [
            base_vectors,
            base_vectors[:250] + 0.3 * rng.normal(size=(250, 24)),
            cluster,
            cluster[:20],
            base_vectors[300:330],
        ]
    )
    return rng.permutation(points).astype(np.float32)


def brute_force_clusters(points):
    unit_vectors = normalize_rows(points.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(points), dtype=bool
    )
    return adjacency.sum(axis=1), find_connected_components(
        len(points), np.argwhere(np.triu(adjacency))
    )


def test_link_counts_and_components_match_brute_force(spark):
    vectors_df = embeddings(spark, enumerate(make_vectors()))
    rows = collect_sorted_by_id(
        find_similar_vectors(vectors_df, search=GraphSearch(part_rows=300)), "vec_id"
    )
    link_counts, components = brute_force_clusters(make_vectors())
    assert [(row.n_links, row.component_id) for row in rows] == list(
        zip(link_counts, components, strict=True)
    )
    assert all(
        row.kept == (row.vec_id == row.component_id) and row.recall == 1 for row in rows
    )


def test_audit_measures_recall_and_widens_search_when_below_minimum(spark):
    def measure_recall(min_recall):
        search = GraphSearch(
            overlap=1, part_rows=200, degree=4, beam=2, least_recall=min_recall
        )
        rows = collect_sorted_by_id(
            find_similar_vectors(embeddings(spark, enumerate(pairs)), search=search),
            "vec_id",
        )
        assert all(
            row.n_links <= exact_count
            for row, exact_count in zip(rows, link_counts, strict=True)
        )
        assert rows[0].recall == pytest.approx(
            sum(row.n_links for row in rows) / link_counts.sum()
        )
        return rows[0].recall

    base_vectors, noise = (
        np.random.default_rng(0).normal(size=(2, 400, 24)).astype(np.float32)
    )
    pairs = np.vstack([base_vectors, base_vectors + 0.3 * noise])
    link_counts, _ = brute_force_clusters(pairs)
    assert measure_recall(0) < 0.9 and measure_recall(0.98) >= 0.98


def make_pairs_and_cluster(num_pairs, cluster_size):
    """Generate isolated pairs with cosine similarity 0.952, followed by one cluster of near-duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(num_pairs, 64)))
    noise = rng.normal(size=(num_pairs, 64))
    orthogonal = normalize_rows(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cluster = rng.normal(size=64) + 0.05 * rng.normal(size=(cluster_size, 64))
    return np.vstack(
        [
            base_vectors,
            0.952 * base_vectors + math.sqrt(1 - 0.952**2) * orthogonal,
            cluster,
        ]
    ).astype(np.float32)


def test_finds_isolated_pairs_among_many_clusters_without_widening_search(spark):
    vectors_df = embeddings(spark, enumerate(make_pairs_and_cluster(2000, 100)))
    search = GraphSearch(part_rows=150, sample_rows=1000, least_recall=0)
    rows = collect_sorted_by_id(
        find_similar_vectors(vectors_df, search=search), "vec_id"
    )
    assert (
        sum(
            (row.n_links, row.component_id) == (1, row.vec_id - 2000)
            for row in rows[2000:4000]
        )
        >= 1995
    )


def test_large_cluster_does_not_inflate_reported_recall(spark):
    def measure_recalls(**search_options):
        search = GraphSearch(
            overlap=1, part_rows=200, sample_rows=500, **search_options
        )
        rows = collect_sorted_by_id(
            find_similar_vectors(vectors_df, search=search), "vec_id"
        )
        return rows[0].recall, np.mean([row.n_links for row in rows[:800]])

    vectors_df = embeddings(spark, enumerate(make_pairs_and_cluster(400, 400)))
    reported_recall, true_recall = measure_recalls()
    assert reported_recall == pytest.approx(true_recall) and true_recall >= 0.98
    reported_recall, true_recall = measure_recalls(
        least_recall=0, audit_rows=1, audit_share=1
    )
    assert reported_recall == pytest.approx(true_recall) and true_recall < 0.9


def test_pruning_keeps_one_neighbour_per_direction():
    angles = np.radians([0, 10, 12, -30, 100])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[4, 2, 0, NO_VERTEX, 3, 1, 1]])
    assert robust_prune(
        points, np.array([0]), candidates, degree=4, alpha=1.2
    ).tolist() == [[1, 3, 4, NO_VERTEX]]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e30, 0.0]),
        (20, [1e30, 0.0]),
        (21, [1e-30, -0.0]),
        (22, [1.0, 0.0, 0.0]),
        (None, [1e-30, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, [*enumerate(invalid_vectors), *valid_rows]), "kept", "copies"
    )
    rows = collect_sorted_by_id(find_similar_vectors(vectors_df), "vec_id")
    expected_valid = [
        (2, 20, True),
        (2, 20, True),
        (2, 20, False),
        (0, 22, True),
        (2, 20, False),
    ]
    expected_invalid = [(0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert [
        (row.n_links, row.component_id, row.kept) for row in rows
    ] == expected_invalid + expected_valid
    assert_passthrough_columns_unchanged(rows)


def test_handles_empty_input(spark):
    assert not find_similar_vectors(embeddings(spark, [])).collect()
