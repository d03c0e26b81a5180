"""Distributed Euclidean k-means whose result is independent of partitioning and row order.

Input rows have a unique ``point_id``, valid ``features`` and an optional integer ``point_weight``.
Each step is one pass over the points that collects per-cluster totals, even for small inputs.
Points are collected to the driver only for initialisation, and their number depends on ``k`` alone.
Unlike MLlib's estimator, these methods accept initial centres, never return an empty cluster,
and return the cluster summaries that the chunked fit needs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.arrays import to_list_array
from tierfold.functions.centres import (
    MAX_SQUARED_DISTANCE,
    choose_centres,
    farthest_first,
    first_distinct,
    min_squared_distances,
)
from tierfold.functions.scoring import nearest_centre
from tierfold.model import Clusters, PointBatch
from tierfold.operators.assign import with_computed_columns, with_nearest_centre
from tierfold.operators.tally import Assign, Points, Tally, spread

MAX_STEPS = 300

# A step is skipped as rounding noise if it would reduce the cost by at most this fraction.
ROUNDING_GAIN = 1e-20

# Initialising from existing cluster summaries is cheap, so use the best of this many trials.
COARSE_INIT_TRIALS = 8

# Number of sampling passes for initialisation when k is close to the number of points.
FINE_PASSES = 8


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within ``MAX_STEPS`` steps."""


@dataclass(frozen=True, eq=False)
class Grouping:
    """Non-empty clusters formed by assigning each point to its nearest centre.

    ``clusters`` holds the summaries and ``first_ids`` the smallest point ids, aligned by row.
    """

    centres: np.ndarray
    clusters: Clusters
    first_ids: np.ndarray

    def __len__(self) -> int:
        return len(self.centres)

    @property
    def means(self) -> np.ndarray:
        return self.clusters.centroids

    @property
    def gain(self) -> float:
        """The cost reduction from moving every centre to its cluster's mean."""
        with np.errstate(over="ignore"):
            return float(
                (self.clusters.n[:, None] * np.square(self.means - self.centres)).sum()
            )

    @property
    def cost(self) -> float:
        """The sum of squared distances from points to their centres, ignoring non-finite scatter."""
        scatter = self.clusters.n[:, None] * self.clusters.variances.clip(min=0)
        return float(scatter[np.isfinite(scatter)].sum()) + self.gain

    def renumbered(self) -> Grouping:
        return replace(self, clusters=self.clusters.regroup(np.arange(len(self))))

    def to_arrow(self) -> pa.Table:
        """Return each cluster's ``cluster_id``, size ``n`` and mean (as ``centre``)."""
        sizes = self.clusters.to_arrow().select(["cluster_id", "n"])
        return sizes.append_column("centre", to_list_array(self.means))

    def label(self, points: DataFrame, output_col: str = "cluster_id") -> DataFrame:
        """Add each point's cluster id and its ``squared_distance`` to that cluster's mean."""
        return with_nearest_centre(
            points,
            self.centres,
            output_col,
            ids=self.clusters.ids,
            measure_to=self.means,
        )


class LloydStep(NamedTuple):
    """The centres to assign points to, and the previous grouping whose means they are, if any."""

    centres: np.ndarray
    before: Grouping | None = None


def lloyd_steps(
    points: Points, steps: Sequence[LloydStep]
) -> list[tuple[Grouping, int]]:
    """Run several independent Lloyd steps in one pass. A cluster's id is its centre's row index.

    Returns each grouping with the number of points reassigned since the step's ``before``.
    """
    return read_steps(steps, points.tally(step_slots(steps)))


def step_slots(steps: Sequence[LloydStep]) -> Assign:
    """Build an assigner whose per-step slots encode the nearest centre and whether it changed."""
    stride = 2 * max(len(step.centres) for step in steps)
    centre_pairs = [
        (step.centres, step.before.centres if step.before else None) for step in steps
    ]

    def assign_slots(vectors: np.ndarray) -> np.ndarray:
        slots = []
        for step_idx, (centres, previous_centres) in enumerate(centre_pairs):
            labels = nearest_centre(vectors, centres)
            has_moved = (
                previous_centres is not None
                and nearest_centre(vectors, previous_centres) != labels
            )
            slots.append(step_idx * stride + 2 * labels + has_moved)
        return np.array(slots)

    return assign_slots


def read_steps(steps: Sequence[LloydStep], totals: Tally) -> list[tuple[Grouping, int]]:
    """Decode the totals for :func:`step_slots` into the result of :func:`lloyd_steps`."""
    stride = 2 * max(len(step.centres) for step in steps)
    results = []
    step_indices, slots = np.divmod(totals.clusters.ids, stride)
    for step_idx, step in enumerate(steps):
        step_mask = step_indices == step_idx
        labels, has_moved = np.divmod(slots[step_mask], 2)
        non_empty_ids, offsets = np.unique(labels, return_index=True)
        first_ids = np.minimum.reduceat(totals.first_ids[step_mask], offsets)
        grouping = Grouping(
            step.centres[non_empty_ids],
            totals.clusters[step_mask].regroup(labels),
            first_ids,
        )
        results.append((grouping, int(totals.rows[step_mask] @ has_moved)))
    return results


def lloyd_step(points: Points, centres: np.ndarray) -> Grouping:
    return lloyd_steps(points, [LloydStep(centres)])[0][0]


class KMeansStrategy(ABC):
    """Base class for k-means initialisation and stopping strategies."""

    def fit(
        self,
        points: DataFrame,
        k: int,
        dims: int,
        rows: int | None = None,
        start: np.ndarray | None = None,
    ) -> Grouping:
        """Fit k-means. ``rows`` is the point count if known; ``start`` sets the initial centres."""
        _check_k(k)
        with spread(points, dims, rows) as distributed_points:
            return self.group(distributed_points, k, start)

    @abstractmethod
    def group(
        self, points: Points, k: int, start: np.ndarray | None = None
    ) -> Grouping:
        """Cluster the points into up to ``k`` clusters, numbered from 0."""

    @abstractmethod
    def coarse_start(self, clusters: Clusters, k: int) -> np.ndarray:
        """Choose initial centres from many cluster summaries instead of the underlying points."""

    @abstractmethod
    def fine_start(self, points: Points, k: int) -> np.ndarray:
        """Choose initial centres when ``k`` is too close to the point count to subsample."""


@dataclass(frozen=True)
class KMeans(KMeansStrategy):
    """Lloyd's algorithm, initialised by the best of ``tries`` k-means++ runs on an importance sample.

    The sample has about ``max(sample_rows, rows_per_centre * k)`` points. Lloyd steps use all points
    and stop when another would reassign at most a ``tolerance`` fraction of them and reduce the
    cost by at most a ``min_gain`` fraction. The result has fewer than ``k`` clusters only if there
    are fewer than ``k`` distinct vectors.
    """

    tolerance: float = 0.005
    min_gain: float = 0.005
    seed: int = 0
    tries: int = 8
    sample_rows: int = 2_000
    rows_per_centre: int = 30

    def group(
        self, points: Points, k: int, start: np.ndarray | None = None
    ) -> Grouping:
        if start is None:
            start = choose_centres(self._coreset(points, k), k, self.seed, self.tries)
        return self._converge(points, {k: start})[k]

    def coarse_start(self, clusters: Clusters, k: int) -> np.ndarray:
        return choose_centres(
            _centroids_as_points(clusters), k, self.seed, COARSE_INIT_TRIALS
        )

    def fine_start(self, points: Points, k: int) -> np.ndarray:
        """Sample centres over several passes, weighted by squared distance (Bahmani et al., 2012)."""
        return select_distinct_vectors(points, k, self.fine_rank, -(-k // FINE_PASSES))

    def fine_rank(self, batch: PointBatch, sq_distances: np.ndarray) -> np.ndarray:
        return sq_distances / np.log(batch.luck(self.seed) * (1 - 2**-53))

    def estimate_centres(self, points_df: DataFrame, k: int, dims: int) -> np.ndarray:
        """Estimate centres from a sample, or run a full fit if it has too few distinct vectors."""
        _check_k(k)
        with spread(points_df, dims) as points:
            centres = choose_centres(self._coreset(points, k), k, self.seed, self.tries)
            return (
                centres if len(centres) == k else self.group(points, k, centres).centres
            )

    def fit_each(
        self, points_df: DataFrame, k_values: Sequence[int], dims: int
    ) -> dict[int, Grouping]:
        """Fit every ``k`` using shared passes. The cost never increases with ``k``."""
        k_values = sorted(k_values)
        _check_k(k_values[0])
        with spread(points_df, dims) as points:
            sample = self._coreset(points, k_values[-1])
            initial_centres = {
                k: choose_centres(sample, k, self.seed, self.tries) for k in k_values
            }
            fits = self._converge(points, initial_centres)
            for smaller_k, larger_k in pairwise(k_values):
                if fits[larger_k].cost > fits[smaller_k].cost:
                    extended_centres = first_distinct(
                        np.vstack([fits[smaller_k].centres, initial_centres[larger_k]]),
                        larger_k,
                    )
                    fits |= self._converge(points, {larger_k: extended_centres})
        return fits

    def _coreset(self, points: Points, k: int) -> PointBatch:
        """Build a weighted sample that approximates the full-data cost of any ``k`` centres.

        Pilot centres from a uniform sample identify points that are distant or in small clusters,
        and those are oversampled (sensitivity sampling: Bachem, Lucic and Krause, 2017).
        """
        sample_size = self.sample_size(k)
        pilot = points.lowest(self.pilot_rank, sample_size).in_id_order()
        if len(pilot) == points.rows:
            return pilot
        pilot_fit = lloyd_step(points, choose_centres(pilot, k, self.seed, tries=1))
        sample = points.lowest(
            lambda batch: self.draw_rank(batch, pilot_fit, k), 2 * sample_size
        )
        return self.weighted(sample, pilot_fit, k) if len(sample) else pilot

    def sample_size(self, k: int) -> int:
        return max(self.sample_rows, self.rows_per_centre * k)

    def pilot_rank(self, batch: PointBatch) -> np.ndarray:
        return batch.luck(2 * self.seed)

    def draw_rank(self, batch: PointBatch, pilot_fit: Grouping, k: int) -> np.ndarray:
        ranks = batch.luck(2 * self.seed + 1) / self._chances(batch, pilot_fit, k)
        return np.where(ranks <= 1, ranks, np.inf)

    def weighted(self, sample: PointBatch, pilot_fit: Grouping, k: int) -> PointBatch:
        """Reweight the points sampled with :meth:`draw_rank` by inverse inclusion probability."""
        sample = sample.in_id_order()
        return replace(
            sample, weights=sample.weights / self._chances(sample, pilot_fit, k)
        )

    def _chances(self, batch: PointBatch, pilot_fit: Grouping, k: int) -> np.ndarray:
        # Pad the cost to cover rounding error in the summaries and keep the divisor positive.
        sample_size = self.sample_size(k)
        sumsqs = pilot_fit.clusters.sumsqs
        cost = pilot_fit.cost + 1e-14 * sumsqs[np.isfinite(sumsqs)].sum() + 1e-20
        cluster_sizes = pilot_fit.clusters.n[
            nearest_centre(batch.vectors, pilot_fit.centres)
        ]
        cost_fractions = min_squared_distances(batch, pilot_fit.centres) / min(
            cost, MAX_SQUARED_DISTANCE
        )
        return np.minimum(
            sample_size
            / 2
            * batch.weights
            * (cost_fractions + 1 / (len(pilot_fit) * cluster_sizes)),
            1,
        )

    def _converge(
        self, points: Points, initial_centres: dict[int, np.ndarray]
    ) -> dict[int, Grouping]:
        """Run Lloyd steps until each ``k`` converges, reseeding empty clusters with distant points."""
        pending = {k: LloydStep(centres) for k, centres in initial_centres.items()}
        fits = {}
        max_clusters_seen = {}
        for _ in range(MAX_STEPS):
            current_steps, pending = pending, {}
            for k, (grouping, num_moved) in zip(
                current_steps, lloyd_steps(points, [*current_steps.values()])
            ):
                previous = current_steps[k].before
                previous_max = max_clusters_seen.get(k, 0)
                moved_fraction = num_moved / (points.rows or 1)
                fits[k], next_step, max_clusters_seen[k] = self.after_step(
                    previous, grouping, moved_fraction, k, previous_max
                )
                if next_step or max_clusters_seen[k] > previous_max:
                    pending[k] = next_step or LloydStep(
                        _reseed_empty_clusters(points, grouping, k)
                    )
            if not pending:
                return fits
        raise ConvergenceError(f"{self} has not settled after {MAX_STEPS} steps")

    def after_step(
        self,
        previous: Grouping | None,
        grouping: Grouping,
        moved_fraction: float,
        k: int,
        max_clusters_seen: int,
    ) -> tuple[Grouping, LloydStep | None, int]:
        """Return the current fit, the next step if needed, and the updated ``max_clusters_seen``.

        ``max_clusters_seen`` is the largest cluster count below ``k`` so far. If it has increased,
        the caller should reseed the empty clusters with distant points.
        """
        if previous and self._is_settled(previous, moved_fraction):
            return (
                (previous if moved_fraction else grouping).renumbered(),
                None,
                max_clusters_seen,
            )
        if len(grouping) < k:
            return grouping.renumbered(), None, max(max_clusters_seen, len(grouping))
        if grouping.gain > ROUNDING_GAIN * min(grouping.cost, MAX_SQUARED_DISTANCE):
            return grouping.renumbered(), LloydStep(grouping.means, grouping), 0
        return grouping.renumbered(), None, max_clusters_seen

    def _is_settled(self, grouping: Grouping, moved_fraction: float) -> bool:
        is_gain_small = grouping.gain <= self.min_gain * grouping.cost
        return moved_fraction == 0 or (
            moved_fraction <= self.tolerance and is_gain_small
        )


@dataclass(frozen=True)
class FixedStepKMeans(KMeansStrategy):
    """Deterministic k-means that returns the result of exactly ``steps`` Lloyd steps.

    Initial centres default to the first distinct vectors in id order. Empty clusters are dropped.
    """

    steps: int = 10

    def __post_init__(self):
        if self.steps < 1:
            raise ValueError(f"at least one step is needed: {self}")

    def group(
        self, points: Points, k: int, start: np.ndarray | None = None
    ) -> Grouping:
        return self.run(points, k, start).renumbered()

    def coarse_start(self, clusters: Clusters, k: int) -> np.ndarray:
        return farthest_first(_centroids_as_points(clusters), k)

    def fine_start(self, points: Points, k: int) -> np.ndarray:
        return first_distinct_vectors(points, k)

    def run(self, points: Points, k: int, start: np.ndarray | None = None) -> Grouping:
        """Return the final clusters, each identified by the row index of its initial centre.

        A ``start`` with fewer than ``k`` centres is padded with the first distinct vectors.
        """
        centres = np.empty((0, points.dims)) if start is None else start
        if len(centres) < k:
            centres = first_distinct(
                np.vstack([centres, first_distinct_vectors(points, k)]), k
            )
        cluster_ids = np.arange(len(centres))
        for _ in range(self.steps):
            grouping = lloyd_step(points, centres)
            cluster_ids = cluster_ids[grouping.clusters.ids]
            centres = grouping.means
            if np.array_equal(centres, grouping.centres):
                # A fixed point: the remaining steps would repeat this one.
                break
        return replace(grouping, clusters=grouping.clusters.regroup(cluster_ids))


def refit_centres(
    points_df: DataFrame, centres: np.ndarray, max_steps: int = MAX_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd steps until convergence or ``max_steps``. Empty clusters keep their centres.

    Returns the centres before and after the last step.
    """
    new_centres = centres
    with spread(points_df, centres.shape[1]) as points:
        for _ in range(max_steps):
            centres, new_centres = new_centres, new_centres.copy()
            grouping = lloyd_step(points, centres)
            new_centres[grouping.clusters.ids] = grouping.means
            if np.array_equal(new_centres, centres):
                break
    return centres, new_centres


def compute_centre_costs(
    points: DataFrame, centres_by_k: dict[int, np.ndarray]
) -> DataFrame:
    """Evaluate several sets of centres, keyed by ``k``, in one pass.

    Returns one row per ``k`` and ``cluster_id`` with the ``centre``, the number ``n`` of points
    nearest to it, and their sum of squared distances ``sse``.
    """
    centre_sets = list(centres_by_k.values())
    centres = np.vstack(centre_sets)
    offsets = np.cumsum([0, *map(len, centre_sets)])

    def compute_errors(vectors: np.ndarray) -> dict:
        slots = offsets[:-1] + np.column_stack(
            [nearest_centre(vectors, centre_set) for centre_set in centre_sets]
        )
        errors = np.square(vectors[:, None] - centres[slots]).sum(axis=2)
        return {"slot": to_list_array(slots), "error": to_list_array(errors)}

    schema = "slot array<bigint>, error array<double>"
    totals_df = (
        with_computed_columns(
            points.select("features"), compute_errors, schema, centres.shape[1]
        )
        .select(F.inline(F.arrays_zip("slot", "error")))
        .groupBy("slot")
        .agg(F.count("*").alias("n"), F.sum("error").alias("sse"))
    )
    centre_columns = {
        "slot": np.arange(len(centres)),
        "k": np.repeat(list(centres_by_k), np.diff(offsets)).astype(np.int32),
        "cluster_id": np.concatenate(
            [np.arange(len(centre_set)) for centre_set in centre_sets]
        ),
        "centre": to_list_array(centres),
    }
    centres_df = points.sparkSession.createDataFrame(pa.table(centre_columns))
    return (
        centres_df.join(totals_df, "slot", "left").fillna(0, ["n", "sse"]).drop("slot")
    )


def first_distinct_vectors(points: Points, k: int) -> np.ndarray:
    """Return the first ``k`` distinct vectors in id order."""
    return select_distinct_vectors(
        points, k, lambda _, sq_distances: np.zeros_like(sq_distances), 2 * k
    )


def select_distinct_vectors(
    points: Points,
    k: int,
    rank_fn: Callable[[PointBatch, np.ndarray], np.ndarray],
    per_pass: int,
) -> np.ndarray:
    """Select up to ``k`` distinct vectors, lowest rank first, without shuffling the vectors.

    ``rank_fn`` also receives each point's squared distance to the nearest vector already selected.
    """
    selected = np.empty((0, points.dims))

    def rank_unselected(batch: PointBatch) -> np.ndarray:
        sq_distances = min_squared_distances(batch, selected)
        return np.where(sq_distances > 0, rank_fn(batch, sq_distances), np.inf)

    while len(selected) < k:
        candidates = points.lowest(rank_unselected, per_pass)
        selected = first_distinct(np.vstack([selected, candidates.vectors]), k)
        if len(candidates) < per_pass:
            break
    return selected


def _reseed_empty_clusters(points: Points, grouping: Grouping, k: int) -> np.ndarray:
    """Pad the means with the farthest vectors, or return all distinct vectors if fewer than ``k``."""
    farthest = select_distinct_vectors(
        points, k, lambda batch, _: -min_squared_distances(batch, grouping.means), 2 * k
    )
    return fill_missing_centres(grouping, farthest, k)


def fill_missing_centres(
    grouping: Grouping, farthest: np.ndarray, k: int
) -> np.ndarray:
    return (
        farthest
        if len(farthest) < k
        else first_distinct(np.vstack([grouping.means, farthest]), k)
    )


def _centroids_as_points(clusters: Clusters) -> PointBatch:
    return PointBatch(clusters.ids, clusters.centroids, clusters.n.astype(float))


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"K must be at least 1, not {k}")
