"""Initialize k-means centers from a small grid summary of the points."""

import numpy as np


def initialize_centers(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int, max_iterations: int
) -> np.ndarray:
    """Return up to ``k`` initial centers for the weighted ``cells`` (one row per grid cell).

    Centers are sampled with greedy k-means++ (Arthur and Vassilvitskii, 2007), then refined to a
    local optimum of the summary with Lloyd's algorithm, so the full data needs fewer passes.
    """
    centers = _sample_kmeans_plus_plus(cells, weights, k, np.random.default_rng(seed))
    previous_labels = None
    for _ in range(max_iterations):
        labels = _squared_distances(centers, cells).argmin(axis=0)
        if np.array_equal(labels, previous_labels):
            break
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centers = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
        previous_labels = labels
    return centers


def _sample_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    center_indices = [rng.choice(len(cells), p=weights / weights.sum())]
    min_sq_distances = _squared_distances(cells[center_indices], cells)[0]
    while len(center_indices) < k and min_sq_distances.any():
        costs = weights * min_sq_distances
        candidates = rng.choice(len(cells), 2 + int(np.log(k)), p=costs / costs.sum())
        candidate_sq_distances = np.minimum(
            min_sq_distances, _squared_distances(cells[candidates], cells)
        )
        best_index = (candidate_sq_distances @ weights).argmin()
        center_indices.append(candidates[best_index])
        min_sq_distances = candidate_sq_distances[best_index]
    return cells[center_indices]


def _squared_distances(centers: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (centers[:, :1] - cells[:, 0]) ** 2 + (centers[:, 1:] - cells[:, 1]) ** 2
