"""Linkage criteria that decide whether two micro-clusters should be merged.

Each criterion implements:

- ``grid``: prepare valid summaries for the grid join.
- ``claims``: a SQL predicate for linked pairs where the bounding box of side ``x`` is guaranteed
  to match side ``y``.
- ``claims_back``: a SQL predicate for whether a pair matched from side ``a`` is also matched from
  side ``b``.
- ``measures``: SQL expressions for the output columns of a pair matched from side ``a``.
- ``linked``: evaluate the criterion on a model's NumPy arrays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.vectors import all_dims, map_dims, evaluate_once, sum_dims
from tierfold.model import Clusters
from tierfold.operators.grid import Grid, as_probes
from tierfold.operators.summaries import CENTROID_SQL, sigma_sql, with_moments

# SQL templates for dimension {j} of the union of clusters ``a`` and ``b``.
_POOLED_MEAN_SQL = "(a_sums[{j}] + b_sums[{j}]) / (a_n + b_n)"
_POOLED_VARIANCE_SQL = (
    f"(a_sumsqs[{{j}}] + b_sumsqs[{{j}}]) / (a_n + b_n) - pow({_POOLED_MEAN_SQL}, 2)"
)


def mahalanobis_distance(x: str, y: str, dims: int) -> str:
    """Return SQL for the Mahalanobis distance between two centroids, using side ``x``'s sigmas."""
    z_score_sql = f"({y}_centre[{{j}}] - {x}_centre[{{j}}]) / {x}_sigma[{{j}}]"
    return f"sqrt({sum_dims(f'pow({z_score_sql}, 2)', dims)})"


def sigma_boxes(clusters: DataFrame, num_sigmas: float, dims: int) -> DataFrame:
    """Build bounding boxes that extend ``num_sigmas * a_sigma`` from each ``a_centre``."""
    reach_sql = map_dims(f"{num_sigmas}D * a_sigma[{{j}}]", dims)
    return clusters.selectExpr("*", f"{reach_sql} AS reach", "0 AS band")


def _sigma_grid(summaries: DataFrame, num_sigmas: float, dims: int) -> Grid:
    clusters = with_moments(summaries, dims).selectExpr(
        "cluster_id AS a_id",
        evaluate_once("centroid", "a_centre"),
        evaluate_once("sigma", "a_sigma"),
    )
    return Grid(
        sigma_boxes(clusters, num_sigmas, dims),
        as_probes(clusters),
        dims,
        width=2 + 2 * dims,
    )


@dataclass(frozen=True)
class WithinSigmas:
    """Link clusters whose centroids differ by at most ``limit`` sigmas in every dimension.

    Either cluster's sigmas may be used, but the same cluster must be used for all dimensions.
    """

    limit: float = 3.0

    def grid(self, summaries: DataFrame, dims: int) -> Grid:
        return _sigma_grid(summaries, self.limit, dims)

    def claims(self, x: str, y: str, dims: int) -> str:
        gap_sql = f"abs({x}_centre[{{j}}] - {y}_centre[{{j}}])"
        return all_dims(f"{gap_sql} <= {self.limit}D * {x}_sigma[{{j}}]", dims)

    def claims_back(self, dims: int) -> str:
        return self.claims("b", "a", dims)

    def measures(self, dims: int) -> dict[str, str]:
        """Return SQL flags for whether the lower and higher id's sigmas satisfy the criterion.

        A pair is emitted from the higher id's side only if the lower id's side does not match.
        """
        return {
            "by_a": "a_id < b_id",
            "by_b": f"a_id > b_id OR {self.claims('b', 'a', dims)}",
        }

    def linked(self, a: Clusters, b: Clusters, dims: int) -> np.ndarray:
        gap = np.abs(a.centroids - b.centroids)
        return (gap <= self.limit * a.sigmas).all(-1) | (
            gap <= self.limit * b.sigmas
        ).all(-1)


@dataclass(frozen=True)
class WithinDistance:
    """Link clusters whose Mahalanobis distance is below ``factor * sqrt(dims)``.

    Either cluster's sigmas may be used.
    """

    factor: float = 2.0

    def grid(self, summaries: DataFrame, dims: int) -> Grid:
        return _sigma_grid(summaries, self.factor * math.sqrt(dims), dims)

    def claims(self, x: str, y: str, dims: int) -> str:
        return (
            f"({mahalanobis_distance(x, y, dims)} < {self.factor * math.sqrt(dims)}D)"
        )

    def claims_back(self, dims: int) -> str:
        return self.claims("b", "a", dims)

    def measures(self, dims: int) -> dict[str, str]:
        distance_a = mahalanobis_distance("a", "b", dims)
        distance_b = mahalanobis_distance("b", "a", dims)
        return {"distance": f"least({distance_a}, {distance_b})"}

    def linked(self, a: Clusters, b: Clusters, dims: int) -> np.ndarray:
        gap = a.centroids - b.centroids
        squared_distance = np.minimum(
            np.square(gap / a.sigmas).sum(-1), np.square(gap / b.sigmas).sum(-1)
        )
        return np.sqrt(squared_distance) < self.factor * math.sqrt(dims)


@dataclass(frozen=True)
class TightUnion:
    """Link clusters whose union has a sigma of at most ``max_sigma`` in every dimension.

    ``max_sigma`` is in feature units. Unlike the other criteria, this one prevents a
    high-variance cluster from absorbing its neighbours.
    """

    max_sigma: float = 20.0

    def grid(self, summaries: DataFrame, dims: int) -> Grid:
        """Build a grid with bounding boxes derived from the law of total variance.

        Given the variance slack ``room = max_sigma^2 - variance``, a linked pair must satisfy
        ``gap^2 <= (n_a + n_b) * (room_a / n_b + room_b / n_a)`` in every dimension. The cluster
        with the larger weight ``n * room`` bounds both terms, given a minimum size for the other.
        Candidates are therefore bucketed into size bands, and a cluster gets one box per band
        whose minimum weight does not exceed its own. A high-variance cluster's size is scaled
        down to match its weight; otherwise a single one would force every cluster to have a box
        in its band.
        """
        # The small tolerances allow for floating-point error in the exact predicate.
        variance_sql = "a_sumsqs[{j}] / a_n - 1.000000000001D * pow(a_centre[{j}], 2)"
        slack_sql = f"{self.max_sigma**2 * 1.000001}D - array_min({map_dims(variance_sql, dims)})"
        centroid_sql = evaluate_once(map_dims(CENTROID_SQL, dims), "a_centre")
        select_exprs = [
            "cluster_id AS a_id",
            "n AS a_n",
            "sums AS a_sums",
            "sumsqs AS a_sumsqs",
            centroid_sql,
        ]
        clusters = summaries.selectExpr(*select_exprs).selectExpr(
            "*", evaluate_once(slack_sql, "a_room")
        )
        effective_size_sql = f"a_n * least(1, try_divide(a_room, {self.max_sigma**2}D))"
        probes = as_probes(
            clusters, band=f"int(log(8, greatest(1, {effective_size_sql})))"
        )
        # Safe to collect: at most 22 rows, one for each power of 8 in a 64-bit count.
        band_stats = (
            probes.groupBy("band")
            .agg(F.min("b_n"), F.expr("min(b_n * b_room)"))
            .collect()
        )
        band_structs_sql = ", ".join(
            f"struct({band} AS band, {min_size}L AS least, double('{min_weight}') AS lightest)"
            for band, min_size, min_weight in band_stats or [(0, 1, 0.0)]
        )
        reach_sql = (
            f"array_repeat(sqrt(2 * a_room * (1 + a_n / least)), {dims}) AS reach"
        )
        boxes = (
            clusters.where("a_room >= 0")
            .selectExpr("*", f"inline(array({band_structs_sql}))")
            .where("a_n * a_room >= lightest")
        )
        return Grid(boxes.selectExpr("*", reach_sql), probes, dims, width=4 + 3 * dims)

    def claims(self, x: str, y: str, dims: int) -> str:
        # The exact predicate is interpreted. This prefilter uses codegen and short-circuits on
        # the first dimension whose variance is too high.
        prefilter_sql = all_dims(
            f"{_POOLED_VARIANCE_SQL} <= {self.max_sigma**2 * 1.000001}D", min(dims, 8)
        )
        exact_sql = f"{self.measures(dims)['max_sigma']} <= {self.max_sigma}D"
        return f"({x}_n * {x}_room >= {y}_n * {y}_room AND {prefilter_sql} AND {exact_sql})"

    def claims_back(self, dims: int) -> str:
        """Compare weights only, as Spark would evaluate a repeated predicate for every candidate."""
        return "(b_n * b_room >= a_n * a_room)"

    def measures(self, dims: int) -> dict[str, str]:
        pooled_sigma_sql = sigma_sql(_POOLED_VARIANCE_SQL.format(j="j"))
        sigma_array_sql = f"transform(a_sums, (total, j) -> {pooled_sigma_sql})"
        return {"n": "a_n + b_n", "max_sigma": f"array_max({sigma_array_sql})"}

    def linked(self, a: Clusters, b: Clusters, dims: int) -> np.ndarray:
        union = Clusters(a.ids, a.n + b.n, a.sums + b.sums, a.sumsqs + b.sumsqs)
        return (union.sigmas <= self.max_sigma).all(-1)


Link = WithinSigmas | WithinDistance | TightUnion
