"""Tests for vote-based assignment with a large number of clusters."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.support import (
    make_clusters,
    frame,
    column_to_matrix,
    make_points_df,
    parametrize_queries,
)
from tierfold import Clusters, Vote
from tierfold.functions import envelope
from tierfold.functions.envelope import Envelope, build_leaf_ranges
from tierfold.operators.large_vote import vote_by_envelope
from tierfold.queries import assignment, assignment_sql

COORDINATES = st.integers(-8, 8).map(float) | st.floats(
    allow_nan=False, allow_infinity=False
)
SIGMAS = st.sampled_from([1e-4, 0.1, 0.3, 1.0, 2.0, 3.0]) | st.floats(1e-150, 1e150)


def get_winning_ids(centroids, sigmas, values):
    ranges = build_leaf_ranges(centroids, sigmas, np.arange(len(sigmas)))
    row_indices, range_indices = Envelope(ranges).contenders(values)
    assert list(row_indices) == list(range(len(values)))
    return list(ranges["first"]["id"][range_indices])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(COORDINATES, SIGMAS), min_size=1, max_size=40),
    st.lists(COORDINATES, max_size=20),
)
def test_search_matches_full_scan_with_ties_underflow_and_overflow(
    cluster_stats, values
):
    (centroids, sigmas), values = np.array(cluster_stats).T, np.array(values)
    with pytest.MonkeyPatch.context() as patch, np.errstate(over="ignore"):
        patch.setattr(envelope, "MAX_OPEN", 8)
        expected_ids = (np.abs(values[:, None] - centroids) / sigmas).argmin(axis=1)
        assert get_winning_ids(centroids, sigmas, values) == list(expected_ids)


@pytest.mark.parametrize(
    "kind", ["uneven sigmas", "equal sigmas", "a third on one centroid"]
)
def test_search_visits_logarithmic_number_of_ranges(monkeypatch, kind):
    rng = np.random.default_rng(1)
    visit_counts = []
    original_may_win = envelope._may_win
    centroids = rng.normal(0, 1000, 200_000)
    sigmas = rng.lognormal(0, 2, 200_000)
    values = rng.normal(0, 2000, 500)
    if kind == "equal sigmas":
        sigmas[:] = 1e-4
    elif kind == "a third on one centroid":
        centroids[::3], values[::3] = 7, 7

    def may_win_spy(values, rows, ranges):
        visit_counts.append(len(ranges))
        return original_may_win(values, rows, ranges)

    monkeypatch.setattr(envelope, "_may_win", may_win_spy)
    winning_ids = get_winning_ids(centroids, sigmas, values)
    assert winning_ids[:50] == [
        (np.abs(value - centroids) / sigmas).argmin() for value in values[:50]
    ]
    assert sum(visit_counts) < 150 * len(values)


@parametrize_queries(assignment.vote_among_run_clusters, on=["large_dir"])
def test_query_matches_full_scan_vote_exactly(outcome, data_dir):
    points = support.read_valid_rows(data_dir, "run_retained").drop_duplicates(
        "point_id"
    )
    ids, summaries = zip(
        *sorted(support.read_saved_summaries(data_dir, "run_clusters").items())
    )
    clusters = Clusters.of(ids, *zip(*summaries), 8)
    result = outcome.frame("point_id")
    expected = Vote(2.0).match(column_to_matrix(points.features), clusters)
    assert list(result.cluster_id) == list(clusters.ids[expected.index])
    for name, values in {**expected.measures, "accepted": expected.accepted}.items():
        assert list(result[name]) == list(values)


def test_partitioning_and_batching_preserve_results(
    spark, awkward_dir, as_if_large, monkeypatch
):
    as_if_large()
    monkeypatch.setattr("tierfold.operators.joins.ROWS_PER_CALL", 60)
    result = assignment.vote_among_run_clusters(spark, awkward_dir).toArrow()
    expected = support.run_sql(assignment_sql.VOTE_AMONG_RUN_CLUSTERS, awkward_dir)
    support.assert_same_table(result, expected)


def test_handles_empty_clusters_or_points(spark):
    summaries = spark.createDataFrame(make_clusters([[0]]).to_arrow())
    points = make_points_df(spark, [[1]])
    unmatched_df = vote_by_envelope(points, summaries.limit(0), 1)
    assert support.rows(unmatched_df) == [(0, [1.0], None, None, None, False)]
    empty_df = vote_by_envelope(points.limit(0), summaries, 1)
    assert empty_df.dtypes == unmatched_df.dtypes and frame(empty_df, "point_id").empty
