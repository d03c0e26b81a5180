"""The clustering model: three tiers of cluster summaries, independent of the dataset in size.

A summary is the count, per-dimension sum and per-dimension sum of squares of a cluster's points.
Summaries of disjoint sets are additive, so a fit can discard points once they are aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tierfold.functions.arrays import sum_by_index, to_list_array, to_matrix

# Stored tier codes for primary clusters, micro-clusters and individually retained points.
PRIMARY, MICRO, RETAINED = TIERS = ("DS", "CS", "RS")

# The label of a point that belongs to no primary cluster.
OUTLIER = -1

# The standard deviation used for a zero-variance dimension.
SIGMA_FLOOR = 1e-4


@dataclass(frozen=True, eq=False)
class PointBatch:
    """A bounded set of points held in arrays: one Arrow batch, a sample or the retained tier."""

    ids: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, ids, vectors, dims: int) -> PointBatch:
        """Create a batch in which every point has weight 1."""
        vectors = np.asarray(vectors, float).reshape(len(ids), dims)
        return cls(np.asarray(ids, np.int64), vectors, np.ones(len(ids)))

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch, dims: int) -> PointBatch:
        """Create a batch from ``point_id``, ``features`` and optional ``point_weight`` columns."""
        ids = table["point_id"].to_numpy()
        vectors = to_matrix(table["features"], dims)
        if "point_weight" in table.schema.names:
            return cls(ids, vectors, table["point_weight"].to_numpy().astype(float))
        return cls.of(ids, vectors, dims)

    def to_arrow(self) -> pa.Table:
        return pa.table({"point_id": self.ids, "features": to_list_array(self.vectors)})

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows) -> PointBatch:
        return PointBatch(self.ids[rows], self.vectors[rows], self.weights[rows])

    def in_id_order(self) -> PointBatch:
        return self[np.argsort(self.ids, kind="stable")]

    def luck(self, seed: int) -> np.ndarray:
        """Return a pseudorandom value in (0, 1] per point, determined by its id and the seed."""
        # Constants from the SplitMix64 generator.
        bits = (
            self.ids.astype(np.uint64) + np.uint64(seed << 40 & 2**64 - 1)
        ) * 0x9E3779B97F4A7C15
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            bits = (bits ^ bits >> shift) * multiplier
        return (1 + (bits >> 11)) / 2**53

    def as_clusters(self) -> Clusters:
        """Convert each point to a singleton cluster. Squares that overflow become infinite."""
        with np.errstate(over="ignore"):
            sums = self.vectors * self.weights[:, None]
            sumsqs = sums * self.vectors
        return Clusters(self.ids, self.weights.astype(np.int64), sums, sumsqs)


@dataclass(frozen=True, eq=False)
class Clusters:
    """A bounded table of cluster summaries. Models sort it by id, so ties go to the lowest id."""

    ids: np.ndarray
    n: np.ndarray
    sums: np.ndarray
    sumsqs: np.ndarray

    @classmethod
    def of(cls, ids, n, sums, sumsqs, dims: int) -> Clusters:
        sums, sumsqs = (
            np.asarray(stat, float).reshape(len(ids), dims) for stat in (sums, sumsqs)
        )
        return cls(np.asarray(ids, np.int64), np.asarray(n, np.int64), sums, sumsqs)

    @classmethod
    def empty(cls, dims: int) -> Clusters:
        return cls.of([], [], [], [], dims)

    @classmethod
    def from_arrow(cls, table: pa.Table, dims: int) -> Clusters:
        """Read the ``cluster_id``, ``n``, ``sums`` and ``sumsqs`` columns, sorting rows by id."""
        table = table.sort_by("cluster_id")
        return cls(
            table["cluster_id"].to_numpy(),
            table["n"].to_numpy(),
            to_matrix(table["sums"], dims),
            to_matrix(table["sumsqs"], dims),
        )

    def to_arrow(self) -> pa.Table:
        return pa.table(
            [self.ids, self.n, to_list_array(self.sums), to_list_array(self.sumsqs)],
            names=["cluster_id", "n", "sums", "sumsqs"],
        )

    @property
    def dims(self) -> int:
        return self.sums.shape[-1]

    @cached_property
    def centroids(self) -> np.ndarray:
        return self.sums / self.n[..., None]

    @cached_property
    def variances(self) -> np.ndarray:
        """Population variances, which may be slightly negative due to rounding error."""
        with np.errstate(over="ignore", invalid="ignore"):
            return self.sumsqs / self.n[..., None] - self.centroids * self.centroids

    @cached_property
    def sigmas(self) -> np.ndarray:
        return np.where(
            self.variances > 0, np.sqrt(np.abs(self.variances)), SIGMA_FLOOR
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows) -> Clusters:
        return Clusters(
            self.ids[rows], self.n[rows], self.sums[rows], self.sumsqs[rows]
        )

    def projected(self, dims: np.ndarray) -> Clusters:
        """Return the clusters projected onto the given dimensions."""
        return Clusters(self.ids, self.n, self.sums[:, dims], self.sumsqs[:, dims])

    def regroup(self, new_ids: np.ndarray) -> Clusters:
        """Relabel the clusters with ``new_ids`` and merge those that share an id."""
        new_ids = np.asarray(new_ids)
        if len(new_ids) < 2 or (new_ids[1:] > new_ids[:-1]).all():
            is_unchanged = (new_ids == self.ids).all()
            return (
                self
                if is_unchanged
                else Clusters(new_ids, self.n, self.sums, self.sumsqs)
            )
        ids, index = np.unique(new_ids, return_inverse=True)
        stats = (self.n, self.sums, self.sumsqs)
        return Clusters(ids, *(sum_by_index(index, stat, len(ids)) for stat in stats))

    def __add__(self, other: Clusters) -> Clusters:
        """Return the union of both tables, merging clusters with the same id."""
        if not len(other):
            return self
        combined = Clusters(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.n, other.n]),
            np.concatenate([self.sums, other.sums]),
            np.concatenate([self.sumsqs, other.sumsqs]),
        )
        return combined.regroup(combined.ids)


class TierCounts(NamedTuple):
    """A model's per-tier counts, as logged for each round."""

    ds_points: int
    cs_clusters: int
    cs_points: int
    rs_points: int


@dataclass(frozen=True, eq=False)
class Model:
    """Primary clusters, micro-clusters and retained points.

    A micro-cluster's id is the smallest id among the points that formed it, so micro-clusters and
    retained points share the same id space.
    """

    primary: Clusters
    micro: Clusters
    retained: PointBatch

    @property
    def dims(self) -> int:
        return self.primary.dims

    @property
    def counts(self) -> TierCounts:
        return TierCounts(
            int(self.primary.n.sum()),
            len(self.micro),
            int(self.micro.n.sum()),
            len(self.retained),
        )

    def to_arrow(self) -> pa.Table:
        """Return all summaries with their ``tier``. Retained points become singleton clusters."""
        tiers = zip(TIERS, (self.primary, self.micro, self.retained.as_clusters()))
        return pa.concat_tables(
            clusters.to_arrow().add_column(0, "tier", pa.repeat(tier, len(clusters)))
            for tier, clusters in tiers
        ).combine_chunks()
