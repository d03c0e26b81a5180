"""A single round of a fit: initialize a model from the seed chunk, or update it with a later one.

A round collects per-cluster aggregates and the sample used to initialize k-means. It records its
decisions as centres and id mappings, from which any point's assignment can be recomputed later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierfold.functions.scoring import Rule, nearest_centre
from tierfold.model import Clusters, Model, PointBatch
from tierfold.operators.assign import (
    IN_MICRO,
    IN_PRIMARY,
    IN_RETAINED,
    Router,
    tier_names,
    with_computed_columns,
)
from tierfold.operators.kmeans import Grouping
from tierfold.operators.links import Link
from tierfold.operators.tally import REJECTED, Points
from tierfold.plans.params import FitParams
from tierfold.sources.models import ModelError, max_tier_rows

# Maps each micro-cluster to the smallest id in its connected component.
GroupIdsFn = Callable[[Clusters, Link], np.ndarray]


class IdCollisionError(ModelError):
    """Raised when a new retained point or micro-cluster would reuse an id already in the model."""

    def __init__(self, ids: list[int]):
        super().__init__(
            f"point ids {ids} already name micro-clusters or retained points"
        )
        self.ids = ids


@dataclass(frozen=True, eq=False)
class SeedRouter:
    """Routes seed points in sparse groups to the pool, and others to the nearest primary centre."""

    group_centres: np.ndarray
    sparse: np.ndarray
    primary_centres: np.ndarray

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_sparse = self.sparse[nearest_centre(vectors, self.group_centres)]
        tiers = np.where(is_sparse, IN_RETAINED, IN_PRIMARY)
        return tiers, nearest_centre(vectors, self.primary_centres)


class PointAssignments(NamedTuple):
    """Each point's initial routing and its holder (cluster or retained point) after the round."""

    routed_tier: np.ndarray
    routed_id: np.ndarray
    tier: np.ndarray
    holder_id: np.ndarray


@dataclass(frozen=True, eq=False)
class Round:
    """The model produced by a round, plus the state needed to recompute its point assignments.

    Attributes:
        gate: Router that sends each point to a cluster or to the compression pool.
        pool_centres: Centres of the pool's groups. A pooled point is assigned to the nearest one.
        pool_ids: The smallest point id in each of those groups.
        moves: Old-to-new mapping for micro-clusters, groups and retained points whose id changed.
    """

    model: Model
    gate: SeedRouter | Router
    pool_centres: np.ndarray
    pool_ids: np.ndarray
    moves: dict[int, int]

    def place(self, vectors: np.ndarray) -> PointAssignments:
        routed_tiers, routed_ids = self.gate.route(vectors)
        tiers = routed_tiers.copy()
        holder_ids = routed_ids.copy()
        is_pooled = routed_tiers == IN_RETAINED
        is_non_primary = routed_tiers != IN_PRIMARY
        if is_non_primary.any():
            holder_ids[is_pooled] = self.pool_ids[
                nearest_centre(vectors[is_pooled], self.pool_centres)
            ]
            holder_ids[is_non_primary] = self.follow(holder_ids[is_non_primary])
            is_micro = np.isin(
                holder_ids[is_non_primary], self.model.micro.ids, kind="sort"
            )
            tiers[is_non_primary] = np.where(is_micro, IN_MICRO, IN_RETAINED)
        return PointAssignments(routed_tiers, routed_ids, tiers, holder_ids)

    def follow(self, ids: np.ndarray) -> np.ndarray:
        """Map ids from before or during the round to their values after it."""
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        return np.array(
            [self.moves.get(old_id, old_id) for old_id in unique_ids.tolist()], np.int64
        )[inverse]

    def placements(self, chunk_df: DataFrame) -> DataFrame:
        """Add ``routed_tier``, ``routed_id``, ``tier`` and ``cluster_id`` to this round's chunk."""

        def compute_assignments(vectors: np.ndarray) -> dict:
            assignments = self.place(vectors)
            return {
                "routed_tier": tier_names(assignments.routed_tier),
                "routed_id": pa.array(
                    assignments.routed_id, mask=assignments.routed_tier == IN_RETAINED
                ),
                "tier": tier_names(assignments.tier),
                "cluster_id": pa.array(
                    assignments.holder_id, mask=assignments.tier == IN_RETAINED
                ),
            }

        schema = "routed_tier string, routed_id bigint, tier string, cluster_id bigint"
        return with_computed_columns(
            chunk_df, compute_assignments, schema, self.model.dims
        )


def seed_round(seed_points: Points, params: FitParams) -> Round:
    """Over-cluster the seed chunk, then cluster its sparse and dense points separately."""
    kmeans = params.kmeans
    seed_grouping = kmeans.group(seed_points, params.groups)
    sparse_mask = params.sparse_groups(seed_grouping.clusters.n)

    def is_sparse(vectors: np.ndarray) -> np.ndarray:
        return sparse_mask[nearest_centre(vectors, seed_grouping.centres)]

    dense_points = seed_points
    sparse_points = seed_points.where(is_sparse, 0)
    if sparse_mask.any():
        _, sparse_points = seed_points.split(
            lambda vectors: np.where(is_sparse(vectors), REJECTED, 0)
        )
        dense_points = seed_points.where(
            lambda vectors: ~is_sparse(vectors), seed_points.rows - sparse_points.rows
        )
    num_pool_groups = params.pool_groups(sparse_points.rows, seeding=True)
    pool = kmeans.group(
        sparse_points,
        num_pool_groups,
        kmeans.fine_start(sparse_points, num_pool_groups),
    )
    primary = kmeans.group(
        dense_points,
        params.k,
        kmeans.coarse_start(seed_grouping.clusters[~sparse_mask], params.k),
    )
    return finalize_seed_round(
        seed_grouping.centres, sparse_mask, pool, primary, params
    )


def finalize_seed_round(
    centres: np.ndarray,
    sparse_mask: np.ndarray,
    pool: Grouping,
    primary: Grouping,
    params: FitParams,
) -> Round:
    """Build the seed round from the sparse (``pool``) and dense (``primary``) groupings."""
    model = _validate_model(Model(primary.clusters, *_compress_pool(pool)), params)
    router = SeedRouter(centres, sparse_mask, primary.centres)
    return Round(model, router, pool.centres, pool.first_ids, {})


def run_round(
    model: Model, chunk: Points, params: FitParams, group_ids_fn: GroupIdsFn
) -> Round:
    """Route a chunk, add accepted points, compress retained points and merge micro-clusters."""
    accepted, rejected = chunk.split(params.router(model).slots)
    pooled_points = rejected.plus(model.retained)
    k = params.pool_groups(pooled_points.rows)
    pool = (
        params.kmeans.group(pooled_points, k)
        if k > 1
        else _group_as_single_cluster(pooled_points)
    )
    return finalize_round(model, accepted.clusters, pool, params, group_ids_fn)


def _group_as_single_cluster(points: Points) -> Grouping:
    """Aggregate all points into one cluster; k=1 needs no initialization or further iterations."""
    totals = points.tally(lambda vectors: np.zeros(len(vectors), np.int64))
    return Grouping(totals.clusters.centroids, totals.clusters, totals.first_ids)


def finalize_round(
    model: Model,
    accepted: Clusters,
    pool: Grouping,
    params: FitParams,
    group_ids_fn: GroupIdsFn,
) -> Round:
    """Complete a round using only the summaries of each slot and of the compressed pool."""
    router = params.router(model)
    retained_groups = nearest_centre(model.retained.vectors, pool.centres)
    _require_no_id_collisions(model, pool, retained_groups)

    primary_updates, micro_updates = router.split(accepted)
    new_micro, retained = _compress_pool(pool)
    micro = model.micro + micro_updates + new_micro
    _require_finite(micro)
    group_ids = group_ids_fn(micro, params.merge_link)
    updated_model = _validate_model(
        Model(model.primary + primary_updates, micro.regroup(group_ids), retained),
        params,
    )

    moves = dict(zip(micro.ids.tolist(), group_ids.tolist()))
    holder_ids = pool.first_ids[retained_groups].tolist()
    moves.update(
        zip(
            model.retained.ids.tolist(),
            [moves.get(new_id, new_id) for new_id in holder_ids],
        )
    )
    moves = {old_id: new_id for old_id, new_id in moves.items() if old_id != new_id}
    return Round(updated_model, router, pool.centres, pool.first_ids, moves)


def _compress_pool(pool: Grouping) -> tuple[Clusters, PointBatch]:
    """Split the pool into micro-clusters and retained singletons, whose sums are their vectors."""
    groups = pool.clusters.regroup(pool.first_ids)
    is_singleton = groups.n == 1
    return groups[~is_singleton], PointBatch.of(
        groups.ids[is_singleton], groups.sums[is_singleton], groups.dims
    )


def _require_no_id_collisions(
    model: Model, pool: Grouping, retained_groups: np.ndarray
) -> None:
    """Raise if a pool group reuses a model id, other than that of a retained point it contains."""
    group_by_id = dict.fromkeys(model.micro.ids.tolist())
    group_by_id.update(zip(model.retained.ids.tolist(), retained_groups))
    indexed_ids = enumerate(pool.first_ids.tolist())
    if collisions := sorted(
        {
            pool_id
            for index, pool_id in indexed_ids
            if group_by_id.get(pool_id, index) != index
        }
    ):
        raise IdCollisionError(collisions)


def _require_finite(clusters: Clusters) -> None:
    if len(overflow_ids := clusters.ids[np.isinf(clusters.sumsqs).any(axis=1)]):
        raise ModelError(
            f"the squares of cluster {overflow_ids[0]} overflow; rescale the features"
        )


def _validate_model(model: Model, params: FitParams) -> Model:
    _require_finite(model.primary)
    _require_finite(model.micro)
    if len(model.micro) > (
        limit := min(params.max_micro_clusters, max_tier_rows(model.dims))
    ):
        raise ModelError(
            f"{len(model.micro)} micro-clusters exceed max_micro_clusters={limit}; "
            "the primary clusters no longer fit the data and should be refitted"
        )
    return model


class FinalizedModel(NamedTuple):
    """The final model, plus a mapping from each historical holder id to its final tier and id."""

    model: Model
    holder_id: np.ndarray
    tier: np.ndarray
    cluster_id: np.ndarray

    def to_arrow(self) -> pa.Table:
        """Return ``holder_id``, ``tier`` and ``cluster_id`` (null for retained points)."""
        ids = pa.array(self.cluster_id, mask=self.tier == IN_RETAINED)
        return pa.table(
            [self.holder_id, tier_names(self.tier), ids], list(self._fields[1:])
        )


def finalize_model(
    model: Model, moves: Iterable[dict[int, int]], rule: Rule
) -> FinalizedModel:
    """Merge micro-clusters into nearby primary clusters and resolve every round's ``moves``.

    All micro-clusters are evaluated before any primary cluster is updated. A holder whose points
    were all reassigned to newly created clusters is omitted from the final mapping.
    """
    micro = model.micro
    routed_tiers, target_ids = Router(model.primary, micro[:0], rule).route(
        micro.centroids
    )
    absorbed_mask = routed_tiers == IN_PRIMARY
    primary = model.primary + micro[absorbed_mask].regroup(target_ids[absorbed_mask])

    mapping = {
        point_id: (IN_RETAINED, point_id) for point_id in model.retained.ids.tolist()
    }
    for micro_id, target_id, is_absorbed in zip(
        micro.ids.tolist(), target_ids.tolist(), absorbed_mask
    ):
        mapping[micro_id] = (
            (IN_PRIMARY, target_id) if is_absorbed else (IN_MICRO, micro_id)
        )
    for round_moves in reversed(list(moves)):
        mapping.update(
            {
                old_id: mapping[new_id]
                for old_id, new_id in round_moves.items()
                if new_id in mapping
            }
        )
    rows = np.array(
        [(holder_id, *mapping[holder_id]) for holder_id in sorted(mapping)], np.int64
    ).reshape(-1, 3)
    return FinalizedModel(
        Model(primary, micro[~absorbed_mask], model.retained), *rows.T
    )
