"""Full-covariance clusters and exact Mahalanobis distances to them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.arrays import may_overflow
from tierfold.functions.moments import MOMENT_COLUMNS, Moments
from tierfold.functions.scoring import Mahalanobis
from tierfold.operators.assign import with_computed_columns
from tierfold.operators.moments import centred_moments, merge_moments
from tierfold.sources.models import ModelError, max_tier_rows

# Added to every variance, so that a constant dimension gets the standard minimum sigma.
RIDGE = 1e-8


def compute_covariances(
    members: DataFrame, dims: int, previous: DataFrame | None = None
) -> DataFrame:
    """Compute the moments and population ``covariance`` (an array of rows) per ``cluster_id``.

    If a ``previous`` result is given, its moments are merged with those of the new members.
    """
    moments = centred_moments(members, ["cluster_id"], dims, cross=True)
    if previous is not None:
        moments = merge_moments(
            moments.union(previous.select(*moments.columns)), ["cluster_id"]
        )
    row_expr = f"transform(slice(m2, 1 + i * {dims}, {dims}), total -> total / n)"
    return moments.withColumn(
        "covariance", F.expr(f"transform(mean, (x, i) -> {row_expr})")
    )


@dataclass(frozen=True, eq=False)
class Ellipsoids:
    """A bounded set of clusters sorted by id, with lower Cholesky factors of their covariances."""

    ids: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def collect(cls, table: DataFrame, dims: int, ridge: float = RIDGE) -> Ellipsoids:
        """Collect :func:`compute_covariances` output, skipping clusters too small for full rank."""
        limit = max_tier_rows(dims * dims)
        eligible = table.where(F.col("n") > dims).select("cluster_id", *MOMENT_COLUMNS)
        collected = eligible.limit(limit + 1).toArrow().sort_by("cluster_id")
        if len(collected) > limit:
            raise ModelError(
                f"more than {limit} covariances are too many to send to every task"
            )
        if not len(collected):
            return cls(
                np.empty(0, np.int64), np.empty((0, dims)), np.empty((0, dims, dims))
            )
        moments = Moments.from_arrow(collected)
        covariances = (moments.m2 / moments.n[:, None]).reshape(-1, dims, dims)
        if not np.isfinite(covariances).all():
            raise ModelError("a covariance overflows; rescale the features")
        factors = np.array([_cholesky(covariance, ridge) for covariance in covariances])
        return cls(
            collected["cluster_id"].to_numpy().astype(np.int64), moments.mean, factors
        )

    @may_overflow
    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest cluster id and distance, breaking ties by lowest id.

        Whitening uses element-wise forward substitution, so results do not depend on batching.
        """
        ids = np.full(len(vectors), self.ids[0])
        min_distances = np.full(len(vectors), np.inf)
        for cluster_id, mean, factor in zip(self.ids, self.means, self.factors):
            residuals = np.ascontiguousarray((vectors - mean).T)
            squared = np.zeros(len(vectors))
            for dim, column in enumerate(factor.T):
                whitened = residuals[dim] / column[dim]
                residuals[dim + 1 :] -= column[dim + 1 :, None] * whitened
                squared += whitened * whitened
            is_nearer = np.sqrt(squared) < min_distances
            ids[is_nearer], min_distances[is_nearer] = cluster_id, np.sqrt(
                squared[is_nearer]
            )
        return ids, min_distances


def _cholesky(covariance: np.ndarray, ridge: float) -> np.ndarray:
    try:
        return np.linalg.cholesky(covariance + ridge * np.eye(len(covariance)))
    except np.linalg.LinAlgError:
        # Rounding pushed an eigenvalue of a near-singular, high-variance covariance below -ridge.
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        return np.linalg.qr(
            (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0) + ridge)).T, mode="r"
        ).T


def assign_nearest_ellipsoid(
    points: DataFrame, clusters: Ellipsoids, factor: float = 2.0
) -> DataFrame:
    """Add ``cluster_id``, ``distance`` and ``accepted`` (``distance < factor * sqrt(dims)``).

    If there are no clusters, ``accepted`` is false and the other two columns are null.
    """
    dims = clusters.means.shape[1]
    if not len(clusters.ids):
        null_columns = {
            "cluster_id": F.expr("bigint(NULL)"),
            "distance": F.expr("double(NULL)"),
        }
        return points.withColumns({**null_columns, "accepted": F.lit(False)})

    def match(vectors: np.ndarray) -> dict:
        ids, distances = clusters.nearest(vectors)
        accepted = distances < Mahalanobis(factor).radius(dims)
        return {"cluster_id": ids, "distance": distances, "accepted": accepted}

    schema = "cluster_id bigint, distance double, accepted boolean"
    return with_computed_columns(points, match, schema, dims)
