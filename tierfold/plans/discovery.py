"""A chunked fit that infers the number of clusters by splitting and creating primary clusters.

Alongside the model, the fit tracks modes: separate, dense groups of points, independent of cluster
assignment. After each regular round, an extra pass aggregates the chunk by cluster and mode. If
many points match no mode, new modes are proposed from a sample of those points, and the pass is
repeated to compute their summaries.

A large enough mode is promoted to its own primary cluster, which receives its points from then on.
Every cluster is a sum of per-mode summaries, so it can be split exactly without rereading points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.functions.modes import NO_MODE, assign_modes, with_new_modes
from tierfold.model import Clusters, Model, PointBatch
from tierfold.operators.assign import IN_PRIMARY
from tierfold.operators.chunks import StagedChunks
from tierfold.operators.tally import Points, TablePoints
from tierfold.operators.validation import infer_vector_length, valid_points
from tierfold.plans.fit import (
    RESERVED_COLUMNS,
    ChunkedFit,
    FitResult,
    primary_or_outlier,
)
from tierfold.plans.params import FitParams
from tierfold.plans.rounds import PointAssignments, Round
from tierfold.sources.files import create_scratch_folder

EVENTS_SCHEMA = (
    "round_no int, event string, cluster_id bigint, parent_id bigint, points bigint"
)


@dataclass(frozen=True)
class Discovery:
    """Settings for detecting modes and promoting them to primary clusters.

    Attributes:
        min_share: The fraction of a chunk that a mode needs to be detected, and of all points read
            to be promoted. Both also require at least ``min_group_size`` points.
        sample_rows: The number of a chunk's unmatched points to sample when detecting new modes.
    """

    min_share: float = 0.01
    sample_rows: int = 2_000

    def __post_init__(self):
        if not (0 < self.min_share <= 1 and self.sample_rows * self.min_share >= 2):
            raise ValueError(
                "min_share must lie in (0, 1] and amount to two rows of the sample"
            )


class Event(NamedTuple):
    """The creation of a primary cluster, by ``seed``, ``split`` (from another one) or ``birth``.

    The parent of a ``birth`` is the micro-cluster that contained most of its points.
    """

    round_no: int
    event: str
    cluster_id: int
    parent_id: int | None
    points: int


@dataclass(frozen=True, eq=False)
class _ModeSummaries:
    """The summary and minimum point id per holder (cluster or retained point) and mode."""

    is_primary: np.ndarray
    holder: np.ndarray
    mode: np.ndarray
    first_id: np.ndarray
    totals: Clusters

    def __add__(self, other: _ModeSummaries) -> _ModeSummaries:
        fields = "is_primary", "holder", "mode", "first_id"
        *key_cols, first_id = (
            np.append(getattr(self, name), getattr(other, name)) for name in fields
        )
        keys, inverse = np.unique(
            np.column_stack(key_cols), axis=0, return_inverse=True
        )
        first_ids = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(first_ids, inverse, first_id)
        self_groups, other_groups = np.split(inverse, [len(self.mode)])
        totals = self.totals.regroup(self_groups) + other.totals.regroup(other_groups)
        return _ModeSummaries(
            keys[:, 0] == 1, keys[:, 1], keys[:, 2], first_ids, totals
        )

    def renamed(self, id_map: dict[int, int]) -> _ModeSummaries:
        """Return a copy with micro-cluster and retained point ids remapped by ``id_map``."""
        new_ids = np.array(
            [id_map.get(old, old) for old in self.holder.tolist()], np.int64
        )
        return replace(self, holder=np.where(self.is_primary, self.holder, new_ids))

    def handed_to(self, owners: dict[int, int]) -> _ModeSummaries:
        """Return a copy with each mode in ``owners`` reassigned to its primary cluster."""
        owner_ids = _lookup_mode_owners(self.mode, owners)
        holder_ids = np.where(owner_ids == NO_MODE, self.holder, owner_ids)
        return replace(
            self, is_primary=self.is_primary | (owner_ids != NO_MODE), holder=holder_ids
        )

    def lone_points(self) -> dict[int, int]:
        """Map the id of each non-primary singleton holder to its point's id, where they differ."""
        non_primary = self._by_holder(~self.is_primary)
        needs_remap = ~self.is_primary & np.isin(
            self.holder, non_primary.ids[non_primary.n == 1]
        )
        needs_remap &= self.holder != self.first_id
        return dict(
            zip(self.holder[needs_remap].tolist(), self.first_id[needs_remap].tolist())
        )

    def modes(self) -> Clusters:
        return self.totals[self.mode != NO_MODE].regroup(
            self.mode[self.mode != NO_MODE]
        )

    def model(self) -> Model:
        primary = self._by_holder(self.is_primary)
        non_primary = self._by_holder(~self.is_primary)
        singletons = non_primary[non_primary.n == 1]
        return Model(
            primary,
            non_primary[non_primary.n > 1],
            PointBatch.of(singletons.ids, singletons.sums, non_primary.dims),
        )

    def _by_holder(self, mask: np.ndarray) -> Clusters:
        return self.totals[mask].regroup(self.holder[mask])


def _lookup_mode_owners(modes: np.ndarray, owners: dict[int, int]) -> np.ndarray:
    distinct, inverse = np.unique(modes, return_inverse=True)
    return np.array(
        [owners.get(mode, NO_MODE) for mode in distinct.tolist()], np.int64
    )[inverse]


def _summarize_by_mode(
    points: Points, round_result: Round, modes: Clusters
) -> _ModeSummaries:
    """Aggregate a round's points by assigned holder and mode in a single pass."""
    primary_ids = round_result.model.primary.ids
    non_primary_ids = np.union1d(
        round_result.model.micro.ids, round_result.model.retained.ids
    )
    stride = modes.ids.max(initial=NO_MODE) + 2

    def assign_slots(vectors: np.ndarray) -> np.ndarray:
        *_, tier, holder = round_result.place(vectors)
        non_primary_idx = len(primary_ids) + non_primary_ids.searchsorted(holder)
        holder_idx = np.where(
            tier == IN_PRIMARY, primary_ids.searchsorted(holder), non_primary_idx
        )
        return holder_idx * stride + assign_modes(vectors, modes) + 1

    tally = points.tally(assign_slots)
    holder_idx, mode = np.divmod(tally.clusters.ids, stride)
    holder_ids = np.append(primary_ids, non_primary_ids)[holder_idx]
    return _ModeSummaries(
        holder_idx < len(primary_ids),
        holder_ids,
        mode - 1,
        tally.first_ids,
        tally.clusters,
    )


@dataclass(frozen=True, eq=False)
class _ReassignedRound(Round):
    """A round that assigns points to their modes' ``owners``, including owners chosen later."""

    modes: Clusters
    owners: dict[int, int]

    def place(self, vectors: np.ndarray) -> PointAssignments:
        assignments = super().place(vectors)
        owner_ids = _lookup_mode_owners(assign_modes(vectors, self.modes), self.owners)
        return assignments._replace(
            tier=np.where(owner_ids == NO_MODE, assignments.tier, IN_PRIMARY),
            holder_id=np.where(owner_ids == NO_MODE, assignments.holder_id, owner_ids),
        )


class _DiscoveryFit(ChunkedFit):
    def __init__(
        self,
        spark: SparkSession,
        chunks: StagedChunks,
        params: FitParams,
        dims: int,
        rule: Discovery,
    ):
        super().__init__(spark, chunks, params, dims, state=None)
        empty = np.empty(0, np.int64)
        self.parts = _ModeSummaries(
            empty == 0, empty, empty, empty, Clusters.empty(dims)
        )
        self.rule, self.owners, self.events = rule, {}, []

    def _take_round(self, chunk: DataFrame, rows: int) -> Round:
        round_result = super()._take_round(chunk, rows)
        points = TablePoints.of(chunk, self.dims, rows)
        modes = known_modes = self.parts.modes()
        summaries = _summarize_by_mode(points, round_result, known_modes)
        num_unmatched = int(summaries.totals.n[summaries.mode == NO_MODE].sum())
        if num_unmatched >= (min_size := self._enough(rows)):
            unmatched = points.where(
                lambda vectors: assign_modes(vectors, known_modes) == NO_MODE,
                num_unmatched,
            )
            sample = unmatched.lowest(
                lambda batch: batch.luck(0), self.rule.sample_rows
            ).in_id_order()
            modes = with_new_modes(
                known_modes, sample, math.ceil(min_size * len(sample) / num_unmatched)
            )
            summaries = (
                _summarize_by_mode(points, round_result, modes)
                if len(modes) > len(known_modes)
                else summaries
            )

        self.parts = self.parts.renamed(round_result.moves) + summaries
        if self.rounds:
            self._promote(len(self.rounds) + 1)
        else:
            seed_sizes = zip(
                round_result.model.primary.ids.tolist(),
                round_result.model.primary.n.tolist(),
            )
            self.events += [
                Event(1, "seed", cluster_id, None, n) for cluster_id, n in seed_sizes
            ]
        self.parts = self.parts.handed_to(self.owners)
        self.parts = self.parts.renamed(singleton_map := self.parts.lone_points())
        id_map = singleton_map | {
            old: singleton_map.get(new, new) for old, new in round_result.moves.items()
        }
        assignment_state = (
            round_result.gate,
            round_result.pool_centres,
            round_result.pool_ids,
        )
        return _ReassignedRound(
            self.parts.model(), *assignment_state, id_map, modes, self.owners
        )

    def _enough(self, rows: int) -> float:
        return max(self.params.min_group_size, self.rule.min_share * rows, 2)

    def _promote(self, round_no: int) -> None:
        """Promote large modes to primary clusters. A cluster's largest mode inherits its id."""
        summaries, modes = self.parts, self.parts.modes()
        large_modes = modes[modes.n >= self._enough(sum(self.chunks.sizes[:round_no]))]
        for size, mode in sorted(
            zip(large_modes.n.tolist(), large_modes.ids.tolist()), reverse=True
        ):
            if mode in self.owners:
                continue
            largest_idx = np.where(
                summaries.mode == mode, summaries.totals.n, 0
            ).argmax()
            parent_id = int(summaries.holder[largest_idx])
            in_primary = summaries.is_primary[largest_idx]
            if in_primary and parent_id not in self.owners.values():
                self.owners[mode] = parent_id
            else:
                self.owners[mode], event = len(self.events), (
                    "split" if in_primary else "birth"
                )
                self.events.append(
                    Event(round_no, event, self.owners[mode], parent_id, size)
                )


def discover(
    points: DataFrame,
    params: FitParams = FitParams(k=2),
    rule: Discovery = Discovery(),
    dims: int | None = None,
) -> tuple[FitResult, DataFrame]:
    """Cluster points like :func:`tierfold.fit`, with ``params.k`` as the initial cluster count.

    Returns the fit result and a log of cluster creation events. The members also have
    ``born_round``, the round that created their primary cluster. A group within the acceptance
    region of an earlier group is merged into it.
    """
    spark = points.sparkSession
    dims = dims or infer_vector_length(points)
    points = valid_points(points, dims).drop(*RESERVED_COLUMNS)
    chunks = StagedChunks.write(points, params.chunking, create_scratch_folder(spark))
    run = _DiscoveryFit(spark, chunks, params, dims, rule)
    result = run.complete()
    event_rounds = F.lit([event.round_no for event in run.events]).cast("array<int>")
    creation_round = F.get(event_rounds, primary_or_outlier().cast("int"))
    members = result.members.withColumn("born_round", creation_round)
    return replace(result, members=members), spark.createDataFrame(
        run.events, EVENTS_SCHEMA
    )
