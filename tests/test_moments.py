"""Tests for central moments and the covariances derived from them."""

import math
from fractions import Fraction

import numpy as np
import pytest

from tests import awkward, support
from tests.support import frame, make_points_df, parametrize_queries
from tierfold import predict
from tierfold.operators.covariance import (
    Ellipsoids,
    compute_covariances,
    assign_nearest_ellipsoid,
)
from tierfold.queries import assignment, summaries
from tierfold.sources.models import ModelError


def exact_sigma(values):
    exact = [*map(Fraction, values)]
    mean = sum(exact) / len(exact)
    return math.sqrt(sum((x - mean) ** 2 for x in exact) / len(exact)) or 1e-4


@parametrize_queries(summaries.moments_far_from_zero)
def test_shift_moves_centroid_and_preserves_sigma(outcome, data_dir):
    result = outcome.frame("cluster_id", "dim")
    baseline, shifted = (result[result["shift"] == shift] for shift in (0, 10**9))
    assert list(baseline.n) == list(shifted.n)
    np.testing.assert_allclose(shifted.centroid - 1e9, baseline.centroid, atol=2e-7)
    np.testing.assert_allclose(shifted.sigma, baseline.sigma, atol=1e-7, rtol=0)
    saved = support.read_pandas_table(outcome.folder, "source_moments")
    assert not saved.duplicated(["shift", "source_id", "cluster_id"]).any()
    assert saved.source_id.isna().any()
    assert saved.n.sum() == 2 * len(
        support.read_valid_rows(data_dir, "unrounded_points")
    )


def test_full_covariance_mahalanobis_matches_numpy_on_correlated_groups(spark):
    rng = np.random.default_rng(2)
    matrices = [
        *([[9, 9 * sign, 0], [1, -sign, 0], [0, 0, 1]] for sign in (1, -1)),
        np.diag([1, 1, 0]),
    ]
    groups = [rng.normal(size=(300, 3)) @ transform + 1e9 for transform in matrices]
    vectors = np.vstack([*groups, np.eye(3)])
    labels = np.repeat([0, 1, 2, 3], [300, 300, 300, 3])
    members = make_points_df(spark, vectors).selectExpr(
        "*", "point_id DIV 300 AS cluster_id"
    )
    partial_covariances = compute_covariances(members.where("point_id % 3 = 0"), 3)
    matrices = compute_covariances(
        members.where("point_id % 3 > 0"), 3, partial_covariances
    ).cache()
    expected = [np.cov((group - 1e9).T, bias=True) for group in groups]
    actual = [row.covariance for row in sorted(matrices.collect())[:3]]
    np.testing.assert_allclose(actual, expected, 1e-11, 1e-13)

    result = frame(
        assign_nearest_ellipsoid(members, Ellipsoids.collect(matrices, 3)), "point_id"
    )
    distances = []
    for group, covariance in zip(groups, expected):
        offsets = (vectors - 1e9) - (group - 1e9).mean(axis=0)
        solved = np.linalg.solve(covariance + 1e-8 * np.eye(3), offsets.T).T
        distances.append(np.sqrt((offsets * solved).sum(axis=1)))
    assert list(result.cluster_id) == list(np.argmin(distances, axis=0))
    np.testing.assert_allclose(result.distance, np.min(distances, axis=0), 1e-9, 1e-6)
    assert list(result.accepted) == list(result.distance < 2 * math.sqrt(3))
    # The first two groups differ only in correlation, which per-dimension sigmas cannot capture.
    assert np.mean(result.cluster_id[:600] == labels[:600]) > 0.85


def test_ellipsoids_handle_singular_covariance_ties_and_size_limit(spark, monkeypatch):
    collinear = np.random.default_rng(3).normal(0, 1e6, (40, 1)) * [1, 0.3, -0.7, 0.9]
    members = make_points_df(spark, collinear).selectExpr(
        "*", "explode(array(5L, 2L)) AS cluster_id"
    )
    covariances = compute_covariances(members.coalesce(1), 4)
    points = make_points_df(
        spark, [collinear[0], collinear[0] + [0, 50, 0, 0], [1e308] * 4]
    )
    result = frame(
        assign_nearest_ellipsoid(points, Ellipsoids.collect(covariances, 4)), "point_id"
    )
    assert list(result.cluster_id) == [2, 2, 2] and list(result.accepted) == [
        True,
        False,
        False,
    ]
    monkeypatch.setattr("tierfold.sources.models.MAX_TIER_VALUES", 16)
    with pytest.raises(ModelError, match="too many"):
        Ellipsoids.collect(covariances, 4)


def test_rejects_all_points_when_no_cluster_has_nine_members(spark, tmp_path):
    arrivals = [
        (i, 1, i, 1, None, None, 1, list(awkward.CENTRES[1] + i)) for i in range(8)
    ]
    data_dir = awkward.write_tables(tmp_path, point_arrivals=arrivals)
    result = assignment.assign_full_covariance(spark, data_dir)
    assert support.rows(result) == [(i, 3, None, None, False) for i in range(8)]
