"""Rules that match one Arrow batch of vectors against a bounded set of clusters."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tierfold.functions.arrays import iter_tiles
from tierfold.model import Clusters

# Up to this many coordinate differences, direct computation is cheaper than a matrix product.
_DIRECT_DISTANCE_THRESHOLD = 1 << 12


class Match(NamedTuple):
    """Per-vector results: best cluster index, acceptance flag and rule-specific metrics."""

    index: np.ndarray
    accepted: np.ndarray
    measures: dict[str, np.ndarray]


def z_scores(vectors: np.ndarray, clusters: Clusters) -> np.ndarray:
    """Compute ``|value - centroid| / sigma``, indexed by vector, dimension and cluster."""
    z = vectors[:, :, None] - np.ascontiguousarray(clusters.centroids.T)
    np.abs(z, out=z)
    z /= np.ascontiguousarray(clusters.sigmas.T)
    return z


@dataclass(frozen=True)
class Vote:
    """Match by plurality vote: each dimension votes for the cluster with the lowest z-score.

    A vector is accepted if its z-score for the winning cluster is at most ``limit`` in every
    dimension. There is no fallback to another cluster.
    """

    limit: float

    measures = {"votes": "int", "max_z": "double"}
    score = "max_z"

    def match(self, vectors: np.ndarray, clusters: Clusters) -> Match:
        index = np.empty(len(vectors), np.int64)
        votes = np.empty(len(vectors), np.int32)
        for rows in iter_tiles(len(vectors), clusters.centroids.size):
            dim_votes = z_scores(vectors[rows], clusters).argmin(axis=2)
            dim_votes += np.arange(len(dim_votes))[:, None] * len(clusters)
            counts = np.bincount(
                dim_votes.ravel(), minlength=len(dim_votes) * len(clusters)
            )
            counts = counts.reshape(len(dim_votes), len(clusters))
            index[rows] = counts.argmax(axis=1)
            votes[rows] = counts[np.arange(len(counts)), index[rows]]
        max_z = (
            np.abs(vectors - clusters.centroids[index]) / clusters.sigmas[index]
        ).max(axis=1)
        return Match(index, max_z <= self.limit, {"votes": votes, "max_z": max_z})


@dataclass(frozen=True)
class Mahalanobis:
    """Match by smallest diagonal Mahalanobis distance (the Euclidean norm of the z-scores).

    A vector is accepted if its distance is strictly below ``factor * sqrt(dims)``.
    """

    factor: float = 2.0

    measures = {"distance": "double"}
    score = "distance"

    def radius(self, dims: int) -> float:
        return self.factor * math.sqrt(dims)

    def match(self, vectors: np.ndarray, clusters: Clusters) -> Match:
        index = np.empty(len(vectors), np.int64)
        distance = np.empty(len(vectors))
        for rows in iter_tiles(len(vectors), clusters.centroids.size):
            distances = np.sqrt(
                np.square(z_scores(vectors[rows], clusters)).sum(axis=1)
            )
            index[rows], distance[rows] = distances.argmin(axis=1), distances.min(
                axis=1
            )
        return Match(
            index, distance < self.radius(clusters.dims), {"distance": distance}
        )


Rule = Vote | Mahalanobis


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, indexed by vector and centre."""
    distances = np.empty((len(vectors), len(centres)), order="F")
    for rows in iter_tiles(len(vectors), centres.size):
        diffs = centres[:, None, :] - vectors[rows]
        distances[rows] = np.einsum("ijk,ijk->ji", diffs, diffs)
    return distances


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre by Euclidean distance.

    Ties go to the lowest index. A matrix product resolves unambiguous cases, and near ties are
    recomputed directly so that the result is independent of batching and the BLAS implementation.
    """
    index = np.zeros(len(vectors), np.int64)
    if len(centres) == 1 or not len(vectors):
        return index
    with np.errstate(over="ignore", invalid="ignore"):
        if len(vectors) * centres.size <= _DIRECT_DISTANCE_THRESHOLD:
            return _nearest_centre_exact(vectors, centres)
        sq_norms = np.square(centres).sum(axis=1)
        scaled_centres = -2 * centres.T
        for rows in iter_tiles(len(vectors), len(centres)):
            tile = vectors[rows]
            scores = tile @ scaled_centres
            scores += sq_norms
            tile_rows, best = np.arange(len(tile)), scores.argmin(axis=1)
            best_scores = scores[tile_rows, best]
            scores[tile_rows, best] = np.inf
            margin = scores[tile_rows, scores.argmin(axis=1)] - best_scores
            is_ambiguous = ~(
                margin > 1e-11 * (np.einsum("ij,ij->i", tile, tile) + sq_norms[best])
            )
            if is_ambiguous.any():
                best[is_ambiguous] = _nearest_centre_exact(tile[is_ambiguous], centres)
            index[rows] = best
    return index


def _nearest_centre_exact(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(vectors[:, None] - centres, order="C").sum(axis=2).argmin(axis=1)
