"""Spherical k-means on a bounded set of unit vectors."""

from __future__ import annotations

import numpy as np


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def fit_spherical_kmeans(
    points: np.ndarray, max_clusters: int, seed: int = 0, max_similarity: float = 0.9999
) -> np.ndarray:
    """Fit up to ``max_clusters`` unit centroids whose pairwise cosine similarity is at most ``max_similarity``."""
    rng = np.random.default_rng(seed)
    init_indices = []
    best_similarity = np.full(len(points), -1.0)
    while (
        len(init_indices) < max_clusters
        and (
            weights := np.where(
                best_similarity < max_similarity, 1 - best_similarity, 0
            )
        ).any()
    ):
        init_indices.append(rng.choice(len(points), p=weights / weights.sum()))
        best_similarity = np.maximum(best_similarity, points @ points[init_indices[-1]])

    centroids, batches = points[init_indices], np.array_split(
        points, len(points) // 4096 + 1
    )
    for _ in range(8):
        labels = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        centroids = normalize_rows(
            np.stack(
                [points[labels == label].sum(axis=0) for label in np.unique(labels)]
            )
        )
    return centroids[~np.tril(centroids @ centroids.T > max_similarity, -1).any(axis=1)]
