"""Two passes shared by iterative jobs: aggregate points by slot, and select the top K by rank.

Each task reduces its points to a partial result of bounded size, so skewed clusters add no extra
cost. Sums are encoded as integer digits and are therefore exact: results are bit-identical
regardless of partitioning, retries and lost executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.arrays import binary_digits, to_list_array, to_matrix
from tierfold.functions.vectors import sum_vectors
from tierfold.functions.workers import freeze_imports
from tierfold.model import Clusters, PointBatch
from tierfold.operators.ordering import MIN_TASK_ROWS
from tierfold.sources.tables import stage

# Maps a matrix of vectors to one slot (group key) per vector, or to several such rows of slots.
Assign = Callable[[np.ndarray], np.ndarray]

# The partial result for a subset of the points: equal-length columns, keyed by name.
Partial = dict[str, np.ndarray]
Summarise = Callable[[PointBatch], Partial]

# Sentinel slot for an unassigned point.
REJECTED = -1

# Digits of this width can be summed over 2**43 rows before a 64-bit total overflows.
DIGIT_BITS = 20

# Up to this many input values (rows x dimensions), partial aggregates are collected without a
# shuffle, and rejected points are recomputed rather than staged. Does not affect results.
MAX_UNSHUFFLED_VALUES = 1 << 19


class Tally(NamedTuple):
    """The summary (with the slot as id), row count and minimum point id of each non-empty slot."""

    clusters: Clusters
    rows: np.ndarray
    first_ids: np.ndarray


@dataclass(frozen=True)
class Points:
    """A dataset of points with unique ids, accessed only through scans.

    ``scan(summarize, limit)`` runs one pass and returns the tasks' partial results. It may merge
    any of them in advance, following the rules of :func:`merge_partials`.
    """

    scan: Callable[[Summarise, int | None], Partial]
    dims: int
    rows: int

    @staticmethod
    def held(batch: PointBatch) -> Points:
        """Wrap an in-memory batch, such as a sample."""
        dims = batch.vectors.shape[1]
        return _InMemoryPoints(
            lambda summarize, _: summarize(batch), dims, len(batch), batch
        )

    def tally(self, assign: Assign) -> Tally:
        """Aggregate the accepted points by slot."""
        digits = self._pass(
            lambda batch: compute_digit_partial(batch, assign(batch.vectors)), None
        )
        return tally_from_digits(digits, self.dims)

    def lowest(
        self, rank: Callable[[PointBatch], np.ndarray], limit: int
    ) -> PointBatch:
        """Return the first ``limit`` points by rank and then id, excluding those ranked ``inf``."""

        def select_candidates(batch: PointBatch) -> Partial:
            ranks = rank(batch)
            columns = {
                "point_id": batch.ids,
                "features": batch.vectors,
                "weight": batch.weights,
            }
            cutoff = np.partition(ranks, limit)[limit] if limit < len(ranks) else np.inf
            return _take(
                {"rank": ranks, **columns}, (ranks < np.inf) & ~(ranks > cutoff)
            )

        top_k = self._pass(select_candidates, limit)
        return PointBatch(top_k["point_id"], top_k["features"], top_k["weight"])

    def where(self, keep: Callable[[np.ndarray], np.ndarray], rows: int) -> Points:
        """Filter points by a predicate on their vectors. ``rows`` is the known match count."""

        def scan(summarize: Summarise, limit: int | None) -> Partial:
            return self.scan(lambda batch: summarize(batch[keep(batch.vectors)]), limit)

        return Points(scan, self.dims, rows)

    def plus(self, extra: PointBatch) -> Points:
        def scan(summarize: Summarise, limit: int | None) -> Partial:
            return merge_partials(
                [self._pass(summarize, limit), summarize(extra)], limit
            )

        return Points(scan, self.dims, self.rows + len(extra)) if len(extra) else self

    def split(self, assign: Assign) -> tuple[Tally, Points]:
        """Return the result of :meth:`tally` along with the rejected points."""
        totals = self.tally(assign)
        num_rejected = self.rows - int(totals.rows.sum())
        return totals, self.where(
            lambda vectors: assign(vectors) == REJECTED, num_rejected
        )

    def _pass(self, summarize: Summarise, limit: int | None) -> Partial:
        if not self.rows:
            return summarize(PointBatch.of([], [], self.dims))
        return merge_partials([self.scan(summarize, limit)], limit)


@dataclass(frozen=True)
class _InMemoryPoints(Points):
    """A single in-memory batch, which is filtered eagerly and has no partial results to merge."""

    batch: PointBatch

    def tally(self, assign: Assign) -> Tally:
        slots, summaries, starts = _group_by_slot(
            self.batch, assign(self.batch.vectors)
        )
        if len(slots) == len(summaries) and np.isfinite(summaries.sums).all():
            singletons = Clusters(
                slots, summaries.n, summaries.sums + 0.0, summaries.sumsqs + 0.0
            )
            return Tally(singletons, np.ones(len(slots), np.int64), summaries.ids)
        levels = sorted(_digit_sums(summaries, starts).items())
        with np.errstate(over="ignore"):
            totals = sum(np.ldexp(digits, scale, order="C") for scale, digits in levels)
        return _as_tally(
            slots, totals, np.minimum.reduceat(summaries.ids, starts), self.dims
        )

    def where(self, keep: Callable[[np.ndarray], np.ndarray], rows: int) -> Points:
        return Points.held(self.batch[keep(self.batch.vectors) if rows else slice(0)])

    def plus(self, extra: PointBatch) -> Points:
        if not len(extra):
            return self
        columns = zip(
            *(
                (batch.ids, batch.vectors, batch.weights)
                for batch in (self.batch, extra)
            )
        )
        return Points.held(PointBatch(*map(np.concatenate, columns)))

    def split(self, assign: Assign) -> tuple[Tally, Points]:
        slots = assign(self.batch.vectors)
        return self.tally(lambda _: slots), Points.held(self.batch[slots == REJECTED])


@dataclass(frozen=True)
class TablePoints(Points):
    """Points backed by a DataFrame. Each pass runs one Spark job."""

    table: DataFrame

    @classmethod
    def of(cls, table: DataFrame, dims: int, rows: int | None = None) -> TablePoints:
        """Build from ``point_id``, valid ``features`` and an optional integer ``point_weight``."""
        table, rows = _select_point_columns(table), (
            table.count() if rows is None else rows
        )

        def scan(summarize: Summarise, limit: int | None) -> Partial:
            def summarize_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                freeze_imports()
                results = []
                for batch in batches:
                    results.append(summarize(PointBatch.from_arrow(batch, dims)))
                    results = [merge_partials(results, limit)]
                return map(partial_to_arrow, results)

            partials = table.mapInArrow(
                summarize_partition, DIGITS_SCHEMA if limit is None else _RANKED_SCHEMA
            )
            if limit is not None:
                partials = partials.orderBy("rank", "point_id").limit(limit)
            elif rows * dims > MAX_UNSHUFFLED_VALUES:
                partials = sum_digit_partials(partials, dims)
            return _collect_partials(partials, dims)

        return cls(scan, dims, rows, table)

    def split(self, assign: Assign) -> tuple[Tally, Points]:
        """For a large table, assign points once and stage the rejected ones for later passes."""
        if self.rows * (dims := self.dims) <= MAX_UNSHUFFLED_VALUES:
            return super().split(assign)

        def split_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for points in (PointBatch.from_arrow(batch, dims) for batch in batches):
                slots = assign(points.vectors)
                digits = pa.table(
                    partial_to_arrow(compute_digit_partial(points, slots))
                )
                outputs = [digits, points[slots == REJECTED].to_arrow()]
                yield from pa.concat_tables(
                    outputs, promote_options="default"
                ).to_batches()

        staged = stage(
            self.table.mapInArrow(
                split_partition, f"{DIGITS_SCHEMA}, features array<double>"
            )
        )
        digits = _collect_partials(
            sum_digit_partials(staged.where("slot IS NOT NULL"), dims), dims
        )
        totals = tally_from_digits(merge_partials([digits], None), dims)
        num_rejected = self.rows - int(totals.rows.sum())
        return totals, TablePoints.of(staged.where("slot IS NULL"), dims, num_rejected)


@contextmanager
def spread(table: DataFrame, dims: int, rows: int | None = None) -> Iterator[Points]:
    """Yield points for repeated passes, repartitioned and cached if parallelism is too low."""
    points = TablePoints.of(table, dims, rows)
    num_tasks = min(
        table.sparkSession.sparkContext.defaultParallelism, points.rows // MIN_TASK_ROWS
    )
    if num_tasks <= 2 or num_tasks <= 2 * points.table.rdd.getNumPartitions():
        yield points
        return
    cached = points.table.repartition(num_tasks, "point_id").persist()
    try:
        yield TablePoints.of(cached, dims, points.rows)
    finally:
        cached.unpersist()


def merge_partials(partials: list[Partial], limit: int | None) -> Partial:
    """Keep the ``limit`` lowest-ranked points or, with no limit, sum digits by slot and scale."""
    rows = {
        name: np.concatenate([partial[name] for partial in partials])
        for name in partials[0]
    }
    if limit is not None:
        return _take(rows, np.lexsort([rows["point_id"], rows["rank"]])[:limit])
    rows = _take(rows, np.lexsort([rows["point_id"], rows["scale"], rows["slot"]]))
    starts = _run_starts(rows["slot"], rows["scale"])
    return _take(rows, starts) | {"digits": np.add.reduceat(rows["digits"], starts)}


_RANKED_SCHEMA = "rank double, point_id bigint, features array<double>, weight double"
DIGITS_SCHEMA = "slot bigint, scale bigint, point_id bigint, digits array<bigint>"

# Three counts precede a slot's sums and sums of squares: rows, weight, rows with infinite squares.
_NUM_COUNT_FIELDS = 3


def _select_point_columns(table: DataFrame) -> DataFrame:
    columns = [
        name
        for name in table.columns
        if name in ("point_id", "features", "point_weight")
    ]
    return table if columns == table.columns else table.select(*columns)


def _take(partial: Partial, rows: np.ndarray) -> Partial:
    return {name: column[rows] for name, column in partial.items()}


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    is_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def partial_to_arrow(partial: Partial) -> pa.RecordBatch:
    return pa.record_batch(
        {key: to_list_array(x) if x.ndim > 1 else x for key, x in partial.items()}
    )


def _collect_partials(partials: DataFrame, dims: int) -> Partial:
    return partial_from_arrow(partials.toArrow(), dims)


def partial_from_arrow(table: pa.Table | pa.RecordBatch, dims: int) -> Partial:
    widths = {"features": dims, "digits": _NUM_COUNT_FIELDS + 2 * dims}
    return {
        name: (
            to_matrix(table[name], widths[name])
            if name in widths
            else table[name].to_numpy()
        )
        for name in table.schema.names
    }


def _group_by_slot(
    points: PointBatch, slots: np.ndarray
) -> tuple[np.ndarray, Clusters, np.ndarray]:
    """Return the non-empty slots, per-point summaries sorted by slot, and each slot's offset."""
    slots = slots.ravel()
    order = slots.argsort(kind="stable")[np.count_nonzero(slots == REJECTED) :]
    starts = _run_starts(slots[order])
    return slots[order[starts]], points[order % len(points)].as_clusters(), starts


def _digit_sums(summaries: Clusters, starts: np.ndarray) -> dict[int, np.ndarray]:
    is_infinite = np.isinf(summaries.sumsqs)
    counts = np.ones(len(summaries)), summaries.n, is_infinite.any(axis=1)
    terms = np.vstack(
        [counts, summaries.sums.T, np.where(is_infinite, 0, summaries.sumsqs).T]
    )
    return {
        scale: np.add.reduceat(digits, starts, axis=1).T
        for scale, digits in binary_digits(np.ascontiguousarray(terms), DIGIT_BITS)
    }


def compute_digit_partial(points: PointBatch, slots: np.ndarray) -> Partial:
    slots, summaries, starts = _group_by_slot(points, slots)
    levels = _digit_sums(summaries, starts)
    return {
        "slot": np.tile(slots, len(levels)),
        "scale": np.array([*levels], np.int64).repeat(len(starts)),
        "point_id": np.tile(np.minimum.reduceat(summaries.ids, starts), len(levels)),
        "digits": np.array([*levels.values()], np.int64).reshape(
            -1, _NUM_COUNT_FIELDS + 2 * summaries.dims
        ),
    }


def sum_digit_partials(partials: DataFrame, dims: int, *keys: str) -> DataFrame:
    first_id = F.min("point_id").alias("point_id")
    width = _NUM_COUNT_FIELDS + 2 * dims
    return sum_vectors(
        partials, [*keys, "slot", "scale"], width, first_id, digits="digits[{j}]"
    )


def tally_from_digits(merged: Partial, dims: int) -> Tally:
    slots, starts, inverse = np.unique(
        merged["slot"], return_index=True, return_inverse=True
    )
    totals = np.zeros((len(slots), _NUM_COUNT_FIELDS + 2 * dims))
    with np.errstate(over="ignore"):
        np.add.at(
            totals,
            inverse,
            np.ldexp(merged["digits"].astype(float), merged["scale"][:, None]),
        )
    return _as_tally(
        slots, totals, np.minimum.reduceat(merged["point_id"], starts), dims
    )


def _as_tally(
    slots: np.ndarray, totals: np.ndarray, first_ids: np.ndarray, dims: int
) -> Tally:
    (rows, n, num_infinite), sums = (
        totals[:, :_NUM_COUNT_FIELDS].T,
        totals[:, _NUM_COUNT_FIELDS:-dims],
    )
    if not np.isfinite(sums).all():
        raise OverflowError(
            "the features of one cluster add up to more than a double can hold"
        )
    sumsqs = np.where(num_infinite[:, None] > 0, np.inf, totals[:, -dims:])
    return Tally(
        Clusters.of(slots, n, sums, sumsqs, dims), rows.astype(np.int64), first_ids
    )
