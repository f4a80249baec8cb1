"""A flat, robust-pruned neighbour graph (Vamana; Subramanya et al., 2019) over the unit vectors of one shard.

A graph is a matrix with one row of out-neighbours per vertex, padded with ``NO_VERTEX``. Every step is vectorised
over a batch of queries.
"""

from __future__ import annotations

import numpy as np

from modelyard.llm.arrays import ranges, run_start_mask
from modelyard.llm.clustering import fit_spherical_kmeans

NO_VERTEX = -1
_NUM_MEDOIDS = 12
_INSERTION_ROUNDS = 3
_QUERY_BATCH_SIZE = 128


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph from random edges: search for each vertex, prune its candidates, then add reverse edges and re-prune."""
    rng = np.random.default_rng(0)
    entry_points = find_medoids(points)
    graph = rng.integers(len(points), size=(len(points), degree))
    for batch in np.array_split(
        rng.permutation(len(points)), min(_INSERTION_ROUNDS, len(points))
    ):
        for vertices in _split_into_batches(batch):
            candidates, _ = _greedy_search(
                points, graph, entry_points, points[vertices], beam_width
            )
            graph[vertices] = robust_prune(
                points,
                vertices,
                np.hstack([candidates, graph[vertices]]),
                degree,
                alpha,
            )
        sources, slots = np.nonzero(graph[batch] != NO_VERTEX)
        reverse_edges = build_adjacency(
            points, graph[batch[sources], slots], batch[sources]
        )[:, :degree]
        for vertices in _split_into_batches(
            np.flatnonzero(reverse_edges[:, 0] != NO_VERTEX)
        ):
            graph[vertices] = robust_prune(
                points,
                vertices,
                np.hstack([graph[vertices], reverse_edges[vertices]]),
                degree,
                alpha,
            )
    return graph


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoids of a few clusters. A single entry point could trap all searches in one dense cluster."""
    return np.unique(
        (points @ fit_spherical_kmeans(points, _NUM_MEDOIDS).T).argmax(axis=0)
    )


def build_adjacency(
    points: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build a graph from an edge list, with each vertex's neighbours sorted nearest first."""
    order = np.lexsort([-paired_cosines(points, sources, targets), sources])
    degrees = np.bincount(sources, minlength=len(points))
    graph = np.full((len(points), degrees.max(initial=1)), NO_VERTEX)
    graph[sources[order], ranges(0, degrees)] = targets[order]
    return graph


def robust_prune(
    points: np.ndarray,
    vertices: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Repeatedly select the nearest candidate and prune those ``alpha`` times closer to it than to the source vertex."""
    cosines = (points[candidates] @ points[vertices, :, None])[..., 0]
    order = np.argsort(-cosines, axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    distances = 1 - np.take_along_axis(cosines, order, 1)
    vectors = points[candidates]
    # For unit vectors, the squared Euclidean distance is twice the cosine distance.
    keep_mask = (alpha**2 * (1 - vectors @ vectors.mT) > distances[:, None]) & (
        candidates[:, :, None] != candidates[:, None]
    )
    eligible = (candidates != NO_VERTEX) & (candidates != vertices[:, None])
    rows = np.arange(len(vertices))
    neighbours = np.empty((len(vertices), degree), np.int64)
    for slot in range(degree):
        nearest = eligible.argmax(axis=1)
        neighbours[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], NO_VERTEX
        )
        eligible &= keep_mask[rows, nearest]
    return neighbours


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    min_cosine: float,
) -> np.ndarray:
    """Return, for each vertex in ``queries``, a mask of the vertices found with similarity at least ``min_cosine``.

    Greedy search finds the initial matches. Every match is then expanded along its edges in both directions
    until no new match is found, so the beam width does not limit the number of results.
    """
    adjacency = np.zeros((len(points), len(points) + 1), bool)
    adjacency[np.arange(len(points))[:, None], graph] = True
    adjacency = (adjacency[:, :-1] | adjacency[:, :-1].T).astype(np.float32)
    results = []
    for batch in _split_into_batches(queries):
        candidates, cosines = _greedy_search(
            points, graph, entry_points, points[batch], beam_width
        )
        in_range = np.zeros((len(batch), len(points)), bool)
        query, slot = np.nonzero(cosines >= min_cosine)
        in_range[query, candidates[query, slot]] = True
        frontier = in_range.copy()
        visited = in_range.copy()
        while len(expanded := np.flatnonzero(frontier.any(axis=0))):
            frontier = (
                frontier[:, expanded].astype(np.float32) @ adjacency[expanded] > 0
            ) & ~visited
            visited |= frontier
            query, vertex = np.nonzero(frontier)
            frontier[query, vertex] = (
                paired_cosines(points, batch[query], vertex) >= min_cosine
            )
            in_range |= frontier
        results.append(in_range)
    return np.vstack(results)


def paired_cosines(
    points: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's cosine similarity. Uses a matrix product when a few vertices have many pairs, as it is faster."""
    cosines = np.empty(len(left), points.dtype)
    step = max(1, 2**20 // points.shape[1])
    for start in range(0, len(left), step):
        left_ids = left[start : start + step]
        right_ids = right[start : start + step]
        is_run_start = run_start_mask(left_ids)
        if is_run_start.sum() * len(points) < 16 * len(left_ids):
            cosines[start : start + step] = (points[left_ids[is_run_start]] @ points.T)[
                np.cumsum(is_run_start) - 1, right_ids
            ]
        else:
            cosines[start : start + step] = np.einsum(
                "ij,ij->i", points[left_ids], points[right_ids]
            )
    return cosines


def _greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's best ``beam_width`` vertices and their cosine similarities, once all have been expanded."""
    beam = np.full((len(queries), beam_width), NO_VERTEX)
    cosines = np.full((len(queries), beam_width), -np.inf, np.float32)
    visited, expanded = np.zeros((2, len(queries), len(points) + 1), bool)
    visited[:, NO_VERTEX] = expanded[:, NO_VERTEX] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        query = active[:, None]
        row = np.arange(len(active))[:, None]
        candidates = np.where(visited[query, candidates], NO_VERTEX, candidates)
        visited[query, candidates] = True
        scores = np.where(
            candidates == NO_VERTEX,
            -np.inf,
            (points.take(candidates, axis=0) @ queries[active, :, None])[..., 0],
        )
        pool = np.hstack([beam[active], candidates])
        pool_cosines = np.hstack([cosines[active], scores])
        order = np.argsort(-pool_cosines, axis=1)[:, :beam_width]
        beam[active], cosines[active] = pool[row, order], pool_cosines[row, order]

        unexpanded = ~expanded[query, beam[active]]
        unfinished = unexpanded.any(axis=1)
        active = active[unfinished]
        vertex = beam[active, unexpanded.argmax(axis=1)[unfinished]]
        expanded[active, vertex], candidates = True, graph[vertex]
    return beam, cosines


def _split_into_batches(vertices: np.ndarray) -> list[np.ndarray]:
    return [
        vertices[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, len(vertices), _QUERY_BATCH_SIZE)
    ]
