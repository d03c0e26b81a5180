import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException

from tests import support
from tests.support import make_clusters, frame, make_points_df, rows, make_summaries_df
from tierfold import Clusters, Mahalanobis, Vote, nearest
from tierfold.functions.scoring import nearest_centre
from tierfold.operators.assign import MICRO_RULE, PRIMARY_RULE, Router, route
from tierfold.operators.matching import match_by_vote
from tierfold.operators.run_logs import label_members
from tierfold.operators.summaries import (
    add_summaries,
    describe_dimensions,
    summarize,
    with_moments,
)
from tierfold.sources.tables import SCHEMAS

# Use small integers so that ties are common.
GRID_VECTORS = arrays(
    float, st.tuples(st.integers(1, 12), st.just(4)), elements=st.integers(-3, 3)
)


def collect_assignments(spark, vectors, clusters, rule):
    matched_df = nearest(make_points_df(spark, vectors), clusters, rule)
    return [tuple(row)[2:] for row in sorted(matched_df.collect())]


def test_summary_and_moments(spark):
    summary_df = with_moments(
        summarize(make_points_df(spark, [[1, 2], [3, 2], [5, 2]]), [], 2), 2
    )
    sigma = [pytest.approx(1.632993), 0.0001]
    assert rows(summary_df) == [(3, [9, 6], [35, 12], [3, 2], sigma)]


def test_high_dimensional_summaries_are_additive(spark):
    vectors = np.random.default_rng(0).integers(-9, 9, (60, 75)).astype(float)
    points_df = make_points_df(spark, vectors).selectExpr(
        "*", "point_id % 2 AS a", "point_id % 3 AS b"
    )
    aggregated_df = add_summaries(summarize(points_df, ["a", "b"], 75), ["a"], 75)
    actual = {row.a: support.Summary(*row[1:]) for row in aggregated_df.collect()}
    support.assert_same_summaries(
        actual, support.compute_summaries(vectors, np.arange(60) % 2)
    )


def test_constant_dimensions_use_sigma_floor_despite_rounding(spark):
    stats_df = describe_dimensions(
        make_points_df(spark, [np.arange(1, 30) / 10] * 77), []
    )
    assert set(frame(stats_df, "dim").sigma) == {0.0001}


def test_vote_checks_threshold_only_for_winning_cluster(spark):
    clusters = make_clusters([[0, 0, 0], [1, 1, 5]])
    point = [[0, 0, 4]]
    assert collect_assignments(spark, point, clusters, PRIMARY_RULE) == [
        (0, 2, 4.0, False)
    ]
    assert collect_assignments(spark, point, clusters, Mahalanobis()) == [
        (1, math.sqrt(3), True)
    ]


def test_ties_resolve_to_lowest_cluster_id(spark):
    actual = collect_assignments(
        spark, [[2, 0], [1, 1]], make_clusters([[0, 0], [2, 2]]), PRIMARY_RULE
    )
    assert actual == [(0, 1, 2.0, True), (0, 2, 1.0, True)]


@pytest.mark.parametrize(
    ("rule", "inside", "outside"),
    [(PRIMARY_RULE, 2.8, 2.875), (MICRO_RULE, 2, 2.125), (Mahalanobis(), 1.875, 2)],
)
def test_acceptance_thresholds(spark, rule, inside, outside):
    actual = collect_assignments(
        spark, [[inside], [outside]], make_clusters([[0]]), rule
    )
    assert [row[-1] for row in actual] == [True, False]


def test_empty_cluster_set_accepts_no_points(spark):
    empty_clusters = Clusters.empty(1)
    assert collect_assignments(spark, [[0]], empty_clusters, MICRO_RULE) == [
        (None, None, None, False)
    ]
    routed_df = route(
        make_points_df(spark, [[0], [9]]), Router(make_clusters([[0]]), empty_clusters)
    )
    assert rows(routed_df.select("tier", "cluster_id")) == [("DS", 0), ("RS", None)]


@pytest.mark.parametrize("vectors", [[[1], [1, 2, 3]], [[1, 2], [1, math.nan]]])
def test_nearest_raises_on_invalid_vectors(spark, vectors):
    points_df = make_points_df(spark, vectors).coalesce(1)
    with pytest.raises(PythonException, match="filter out invalid ones first"):
        nearest(points_df, make_clusters([[0, 0]])).collect()


def test_absorption_labels_members_but_not_retained_points(spark):
    member_log = [
        (1, "CS", 0, 1),
        (2, "CS", 1, 1),
        (3, "RS", None, 1),
        (4, "CS", 7, 1),
        (5, "DS", 0, 1),
    ]
    labels_df = label_members(
        spark.createDataFrame(member_log, SCHEMAS["run_members"]),
        spark.createDataFrame([(7, 0, 2)], SCHEMAS["run_merges"]),
        make_summaries_df(spark, [[2, 4], [5, 7]]),
        make_clusters([[0]]),
    )
    assert list(frame(labels_df, "point_id").cluster_id) == [0, -1, -1, 0, 0]


def test_chunked_vote_on_oversized_table_matches_in_memory_model(spark, monkeypatch):
    rng = np.random.default_rng(0)
    clusters = make_clusters(rng.integers(-9, 9, (40, 3)), rng.integers(0, 3, (40, 3)))
    points_df = make_points_df(spark, rng.integers(-12, 12, (300, 3)))
    monkeypatch.setattr("tierfold.sources.models.MAX_TIER_VALUES", 30 * 3)
    chunked_df = match_by_vote(
        points_df, spark.createDataFrame(clusters.to_arrow()), dims=3
    )
    expected_df = nearest(points_df, clusters)
    assert chunked_df.dtypes == expected_df.dtypes and rows(chunked_df) == rows(
        expected_df
    )


@settings(deadline=None, database=None)
@given(GRID_VECTORS, GRID_VECTORS, st.sampled_from([0, 0.5, 1]))
def test_vote_matches_reference(vectors, centroids, sigma):
    clusters = make_clusters(centroids, sigma * (1 + np.abs(centroids)))
    summaries = dict(
        enumerate(map(support.Summary, clusters.n, clusters.sums, clusters.sumsqs))
    )
    matches = Vote(2).match(vectors, clusters)
    labels = np.where(matches.accepted, matches.index, -1)
    assert list(labels) == list(support.assign_by_vote(vectors, summaries, 2))


@settings(deadline=None, database=None)
@given(GRID_VECTORS, GRID_VECTORS, st.sampled_from([0, 0.1, 1e9, 1e15]))
def test_nearest_centre_matches_brute_force(vectors, centres, offset):
    vectors = vectors + offset
    centres = centres + offset
    expected = support.pairwise_squared_distances(vectors, centres).argmin(axis=1)
    assert list(nearest_centre(vectors, centres)) == list(expected)
