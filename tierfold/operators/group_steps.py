"""Run k-means on all groups at once, with the same results as fitting each group separately.

Initialisation state, centres and groupings are columns of a table keyed by group. Each sampling
round and each Lloyd step is one pass over the pending groups.
"""

from __future__ import annotations

from collections.abc import Callable
from enum import Enum

import numpy as np

from tierfold.functions.centres import (
    choose_centres,
    first_distinct,
    min_squared_distances,
)
from tierfold.functions.records import GROUPING_TYPE, MATRIX_TYPE, POINTS_TYPE
from tierfold.model import PointBatch
from tierfold.operators import kmeans
from tierfold.operators.group_passes import (
    GroupPoints,
    Row,
    GroupStates,
    read_group_totals,
)
from tierfold.operators.kmeans import (
    FixedStepKMeans,
    Grouping,
    KMeans,
    KMeansStrategy,
    LloydStep,
)
from tierfold.operators.tally import Points

# Source of the initial centres: the method's default, its ``fine_start``, or column ``centres``.
Start = Enum("Start", "OWN FINE GIVEN")

# Fallback sampler for methods that do not implement sampling.
DEFAULT_SAMPLER = KMeans()

_STATE_SCHEMA = (
    f"wanted bigint, pilot {POINTS_TYPE}, found {MATRIX_TYPE}, centres {MATRIX_TYPE}, before {GROUPING_TYPE}, "
    f"grouping {GROUPING_TYPE}, reached bigint, moving boolean"
)


def cluster_pending_groups(
    points: GroupPoints,
    input_states: GroupStates,
    method: KMeansStrategy,
    init_mode: Start,
) -> GroupStates:
    """Cluster each pending group's ``size`` points into up to ``k`` clusters, adding ``grouping``.

    The first pass draws the initialisation samples. If a sample contains all of its group's
    points, the group is fitted in memory and needs no further passes.
    """
    sampler = method if isinstance(method, KMeans) else DEFAULT_SAMPLER
    dims = input_states.dims

    def process_pilot_sample(row: Row) -> dict:
        pilot = row.drawn.in_id_order()
        if len(pilot) < row.size:
            return {"pilot": pilot, "moving": True}
        local_points = Points.held(pilot)
        centres = (
            method.fine_start(local_points, row.k)
            if init_mode is Start.FINE
            else row.centres
        )
        return {
            "grouping": method.group(local_points, row.k, centres),
            "pending": False,
        }

    def init_state(row: Row) -> dict:
        return {
            "wanted": sampler.sample_size(row.k),
            "found": np.empty((0, dims)),
            "reached": 0,
        }

    states = input_states.update(init_state, _STATE_SCHEMA)
    states = points.lowest(states, lambda _, batch: sampler.pilot_rank(batch))
    states = states.update(process_pilot_sample, _STATE_SCHEMA)
    if states.pending and isinstance(method, FixedStepKMeans):
        states = _run_fixed_steps(points, states, method)
    elif states.pending:
        if init_mode is not Start.GIVEN:
            init_centres = (
                _init_fine_centres if init_mode is Start.FINE else _init_sampled_centres
            )
            states = init_centres(points, states, method)
        states = _converge(points, states, method)
    passthrough_cols = (
        name
        for name in input_states.rows.columns
        if name not in ("group", "pending", "centres")
    )
    return states.select(
        *passthrough_cols, "`grouping`", pending="`grouping` IS NOT NULL"
    )


def _init_sampled_centres(
    points: GroupPoints, states: GroupStates, method: KMeans
) -> GroupStates:
    """Run k-means++ on an importance sample drawn by distance to the pilot centres."""

    def choose_pilot_centres(row: Row) -> dict:
        centres = choose_centres(row.pilot, row.k, method.seed, tries=1)
        return {"centres": centres, "wanted": 2 * row.wanted}

    def choose_initial_centres(row: Row) -> dict:
        sample = (
            method.weighted(row.drawn, row.grouping, row.k)
            if len(row.drawn)
            else row.pilot
        )
        return {
            "centres": choose_centres(sample, row.k, method.seed, method.tries),
            "pilot": None,
        }

    states = _step(
        points,
        states.update(choose_pilot_centres, _STATE_SCHEMA),
        lambda _, grouping, __: {"grouping": grouping},
    )
    sampled_states = points.lowest(
        states, lambda row, batch: method.draw_rank(batch, row.grouping, row.k)
    )
    return sampled_states.update(choose_initial_centres, _STATE_SCHEMA)


def _init_fine_centres(
    points: GroupPoints, states: GroupStates, method: KMeans
) -> GroupStates:
    return _sample_distinct_centres(
        points,
        states,
        lambda _, batch, sq_distances: method.fine_rank(batch, sq_distances),
        per_pass=lambda k: -(-k // kmeans.FINE_PASSES),
        centres=lambda _, selected: selected,
    )


def _sample_distinct_centres(
    points: GroupPoints,
    states: GroupStates,
    rank_fn: Callable[[Row, PointBatch, np.ndarray], np.ndarray],
    per_pass: Callable[[int], int],
    centres: Callable[[Row, np.ndarray], np.ndarray],
) -> GroupStates:
    """Build each pending group's centres from up to ``k`` distinct vectors, lowest rank first."""

    def rank_unselected(row: Row, batch: PointBatch) -> np.ndarray:
        sq_distances = min_squared_distances(batch, row.found)
        return np.where(sq_distances > 0, rank_fn(row, batch, sq_distances), np.inf)

    def add_sampled_vectors(row: Row) -> dict:
        selected = first_distinct(np.vstack([row.found, row.drawn.vectors]), row.k)
        if len(selected) < row.k and len(row.drawn) == row.wanted:
            return {"found": selected}
        return {
            "centres": centres(row, selected),
            "found": selected[:0],
            "pending": False,
        }

    states = states.update(
        lambda row: {"wanted": per_pass(row.k), "pilot": None}, _STATE_SCHEMA
    )
    while states.pending:
        states = points.lowest(states, rank_unselected).update(
            add_sampled_vectors, _STATE_SCHEMA
        )
    return states.wake("moving")


def _step(
    points: GroupPoints,
    states: GroupStates,
    update_fn: Callable[[Row, Grouping, int], dict],
) -> GroupStates:
    """Run one Lloyd step, then pass the grouping and reassigned point count to ``update_fn``."""

    def apply_step_result(row: Row) -> dict:
        return update_fn(
            row,
            *kmeans.read_steps(
                [LloydStep(row.centres, row.before)], read_group_totals(row)
            )[0],
        )

    totals = points.tally(
        states, lambda row: kmeans.step_slots([LloydStep(row.centres, row.before)])
    )
    return totals.update(apply_step_result, _STATE_SCHEMA)


def _converge(points: GroupPoints, states: GroupStates, method: KMeans) -> GroupStates:
    """Run Lloyd steps until all groups converge, reseeding empty clusters with distant points."""

    def check_convergence(row: Row, grouping: Grouping, num_moved: int) -> dict:
        fit, next_step, max_clusters_seen = method.after_step(
            row.before, grouping, num_moved / row.size, row.k, row.reached
        )
        centres, previous = next_step or (None, None)
        needs_step = next_step is not None or max_clusters_seen > row.reached
        changes = {
            "grouping": fit,
            "centres": centres,
            "before": previous,
            "reached": max_clusters_seen,
        }
        return changes | {"pilot": None, "moving": needs_step, "pending": needs_step}

    for _ in range(kmeans.MAX_STEPS):
        states = _step(points, states, check_convergence)
        if not states.pending:
            return states
        reseed_states = states.wake("moving AND centres IS NULL")
        if not reseed_states.rows.where("pending").isEmpty():
            states = _sample_distinct_centres(
                points,
                reseed_states,
                lambda row, batch, _: -min_squared_distances(batch, row.grouping.means),
                per_pass=lambda k: 2 * k,
                centres=lambda row, farthest: kmeans.fill_missing_centres(
                    row.grouping, farthest, row.k
                ),
            )
    raise kmeans.ConvergenceError(
        f"{method} has not settled after {kmeans.MAX_STEPS} steps"
    )


def _run_fixed_steps(
    points: GroupPoints, states: GroupStates, method: FixedStepKMeans
) -> GroupStates:
    def pad_centres(row: Row, first_vectors: np.ndarray) -> np.ndarray:
        if row.centres is None:
            return first_vectors
        has_k_centres = len(row.centres) >= row.k
        return (
            row.centres
            if has_k_centres
            else first_distinct(np.vstack([row.centres, first_vectors]), row.k)
        )

    def check_convergence(_: Row, grouping: Grouping, __: int) -> dict:
        needs_step = not np.array_equal(grouping.means, grouping.centres)
        return {
            "grouping": grouping.renumbered(),
            "centres": grouping.means,
            "pending": needs_step,
        }

    states = _sample_distinct_centres(
        points,
        states,
        lambda _, __, sq_distances: np.zeros_like(sq_distances),
        lambda k: 2 * k,
        pad_centres,
    )
    for _ in range(method.steps):
        states = _step(points, states, check_convergence)
        if not states.pending:
            break
    return states
