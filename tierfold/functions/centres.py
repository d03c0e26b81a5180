"""K-means centre initialisation from a sample or another bounded set of representative points."""

from __future__ import annotations

import math

import numpy as np

from tierfold.functions.arrays import sum_by_index
from tierfold.functions.scoring import nearest_centre, squared_distances
from tierfold.model import PointBatch

# Iteration limit for refining initial centres on the sample; the main fit continues from there.
MAX_LLOYD_STEPS = 100

# Squared distances are capped at this value when used as point weights.
MAX_SQUARED_DISTANCE = 1e280


def choose_centres(sample: PointBatch, k: int, seed: int, tries: int) -> np.ndarray:
    """Return the lowest-cost centres from ``tries`` refined k-means++ initialisations.

    The result has ``k`` centres, or one per distinct vector if there are fewer than ``k``.
    """
    if not len(sample):
        return sample.vectors
    rng = np.random.default_rng(seed)
    candidates = [
        _refine_centres(sample, _init_kmeans_plus_plus(sample, k, rng))
        for _ in range(tries)
    ]
    if tries == 1:
        return candidates[0]
    return min(
        candidates,
        key=lambda centres: (
            min_squared_distances(sample, centres) * sample.weights
        ).sum(),
    )


def farthest_first(sample: PointBatch, k: int) -> np.ndarray:
    """Select up to ``k`` centres by weighted farthest-first traversal.

    Start with the highest-weight point, then repeatedly add the point that maximises weight times
    squared distance to its nearest selected centre.
    """
    sq_distances = np.full(len(sample), MAX_SQUARED_DISTANCE)
    selected = []
    while len(selected) < k and sq_distances.any():
        selected.append((sq_distances * sample.weights).argmax())
        sq_distances = np.minimum(
            sq_distances, min_squared_distances(sample, sample.vectors[selected[-1:]])
        )
    return sample.vectors[selected]


def first_distinct(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` distinct rows, preserving input order."""
    _, first_indices = np.unique(vectors + 0.0, axis=0, return_index=True)
    return vectors[np.sort(first_indices)[:k]]


def min_squared_distances(points: PointBatch, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to the nearest centre, capped at ``MAX_SQUARED_DISTANCE``."""
    if not len(centres):
        return np.full(len(points), MAX_SQUARED_DISTANCE)
    with np.errstate(over="ignore"):
        offsets = points.vectors - centres[nearest_centre(points.vectors, centres)]
        return np.minimum(np.square(offsets).sum(axis=1), MAX_SQUARED_DISTANCE)


def _refine_centres(sample: PointBatch, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm, relocating an empty cluster's centre to the farthest point."""
    weighted_vectors = sample.as_clusters().sums
    labels = nearest_centre(sample.vectors, centres)
    for _ in range(MAX_LLOYD_STEPS):
        cluster_weights = np.bincount(labels, sample.weights, len(centres))
        if cluster_weights.all():
            centres = (
                sum_by_index(labels, weighted_vectors, len(centres))
                / cluster_weights[:, None]
            )
        else:
            centres[cluster_weights.argmin()] = sample.vectors[
                min_squared_distances(sample, centres).argmax()
            ]
        previous_labels = labels
        labels = nearest_centre(sample.vectors, centres)
        if np.array_equal(labels, previous_labels):
            break
    return centres


def _init_kmeans_plus_plus(
    sample: PointBatch, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    sq_distances = np.full(len(sample), MAX_SQUARED_DISTANCE)
    selected = []
    for draws in rng.random((k, 2 + int(math.log(k)))):
        cumulative_weights = (sq_distances * sample.weights).cumsum()
        if cumulative_weights[-1] == 0:
            break
        candidates = cumulative_weights.searchsorted(
            draws * cumulative_weights[-1], side="right"
        )
        candidate_sq_distances = np.minimum(
            sq_distances,
            squared_distances(sample.vectors, sample.vectors[candidates]).T,
        )
        best = (candidate_sq_distances * sample.weights).sum(axis=1).argmin()
        sq_distances = candidate_sq_distances[best]
        selected.append(candidates[best])
    return sample.vectors[selected]
