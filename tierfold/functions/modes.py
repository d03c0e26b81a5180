"""Detection of dense, well-separated modes in a bounded sample (after Pelleg and Moore, ICML 2000).

The sample is split recursively with 2-means. The tree is then pruned wherever the Bayesian
information criterion (BIC) prefers a single Gaussian to the best subtree. Building the full tree
first avoids stopping at a split whose children are both mixtures, and separates noise from a mode.
"""

from __future__ import annotations

import math

import numpy as np

from tierfold.functions.arrays import may_overflow
from tierfold.functions.centres import choose_centres
from tierfold.functions.scoring import Mahalanobis, nearest_centre
from tierfold.model import Clusters, PointBatch

NO_MODE = -1

# Defines a mode's acceptance radius, which covers nearly all of a Gaussian's points.
MODE_ACCEPTANCE_RULE = Mahalanobis(2.0)

# A mode is well separated if doubling its radius increases its size by at most this fraction.
MAX_FRINGE = 0.2

# Iteration limit for growing a partial cluster into the full one; convergence takes far fewer.
MAX_GROWTH_STEPS = 20


def assign_modes(vectors: np.ndarray, modes: Clusters) -> np.ndarray:
    """Return each vector's nearest mode id, or ``NO_MODE`` if outside the acceptance radius."""
    if not (len(modes) and len(vectors)):
        return np.full(len(vectors), NO_MODE)
    best = MODE_ACCEPTANCE_RULE.match(vectors, modes)
    return np.where(
        best.measures["distance"] < _acceptance_radius(modes.dims),
        modes.ids[best.index],
        NO_MODE,
    )


@may_overflow
def with_new_modes(known: Clusters, sample: PointBatch, min_rows: int) -> Clusters:
    """Return the known modes plus any new, well-separated modes of at least ``min_rows`` points."""
    _, unique_indices, counts = np.unique(
        sample.vectors + 0.0, axis=0, return_index=True, return_counts=True
    )
    # Duplicates of one vector would be denser than the surrounding cluster, so try them last.
    distinct = sample[unique_indices]
    candidates = sorted(
        _select_gaussians(distinct, min_rows),
        key=lambda gaussian: np.log(gaussian.sigmas).sum(),
    )
    for candidate in candidates + [
        _summarise_points(sample[[i]]) for i in unique_indices[counts >= min_rows]
    ]:
        candidate = _grow_until_stable(candidate, distinct)
        distances = MODE_ACCEPTANCE_RULE.match(sample.vectors, candidate).measures[
            "distance"
        ]
        num_inliers, num_nearby = (
            np.sum(distances < factor * _acceptance_radius(candidate.dims))
            for factor in (1, 2)
        )
        overlaps = [
            *assign_modes(candidate.centroids, known),
            *assign_modes(known.centroids, candidate),
        ]
        if (
            num_inliers >= min_rows
            and num_nearby <= (1 + MAX_FRINGE) * num_inliers
            and {*overlaps} == {NO_MODE}
        ):
            known += candidate.regroup(np.array([known.ids.max(initial=NO_MODE) + 1]))
    return known


def _acceptance_radius(dims: int) -> float:
    """Return the acceptance rule's radius, with a floor of four sigmas for low-dimensional data."""
    return max(MODE_ACCEPTANCE_RULE.radius(dims), 4.0)


def _summarise_points(points: PointBatch) -> Clusters:
    return points.as_clusters().regroup(np.zeros(len(points), np.int64))


def _grow_until_stable(cluster: Clusters, sample: PointBatch) -> Clusters:
    """Refit the cluster to the points within its acceptance radius until its size converges."""
    for _ in range(MAX_GROWTH_STEPS):
        distances = MODE_ACCEPTANCE_RULE.match(sample.vectors, cluster).measures[
            "distance"
        ]
        inliers = sample[distances < _acceptance_radius(cluster.dims)]
        if len(inliers) in (0, cluster.n[0]):
            break
        cluster = _summarise_points(inliers)
    return cluster


def _select_gaussians(sample: PointBatch, min_rows: int) -> list[Clusters]:
    """Select Gaussians from the 2-means tree by BIC, falling back to one for the whole sample."""
    if len(sample) < min_rows:
        return []
    nodes = [sample]
    children = {}
    background = _summarise_points(sample)
    for node_id, points in enumerate(nodes):
        if len(points) > min_rows:
            is_right = (
                nearest_centre(points.vectors, choose_centres(points, 2, node_id, 1))
                == 1
            )
            if 0 < is_right.sum() < len(points):
                children[node_id] = len(nodes), len(nodes) + 1
                nodes += [points[~is_right], points[is_right]]

    def log_likelihood(points: PointBatch, gaussian: Clusters) -> float:
        log_coefficient = (
            math.log(len(points) / len(sample)) - np.log(gaussian.sigmas).sum()
        )
        z = (points.vectors - gaussian.centroids) / gaussian.sigmas
        return len(points) * log_coefficient - np.square(z).sum() / 2

    penalty = (background.dims + 0.5) * math.log(len(sample))
    best_by_node = {}
    for node_id, points in reversed([*enumerate(nodes)]):
        candidates = [(log_likelihood(points, background), [])]
        if len(points) >= min_rows:
            candidates.append(
                (
                    log_likelihood(points, node_gaussian := _summarise_points(points))
                    - penalty,
                    [node_gaussian],
                )
            )
        if node_id in children:
            (left_score, left_gaussians), (right_score, right_gaussians) = map(
                best_by_node.pop, children[node_id]
            )
            candidates.append(
                (left_score + right_score, left_gaussians + right_gaussians)
            )
        best_by_node[node_id] = max(
            candidates, key=lambda candidate: np.nan_to_num(candidate[0], nan=-np.inf)
        )
    return best_by_node[0][1] or [background]
