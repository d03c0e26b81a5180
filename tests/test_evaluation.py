import math

import numpy as np
import pytest

from tests import support
from tests.support import (
    make_clusters,
    frame,
    column_to_matrix,
    make_points_df,
    rows,
    run_sql,
    parametrize_queries,
    read_valid_rows,
)
from tierfold.operators.diagnostics import estimate_shares, silhouette
from tierfold.operators.metrics import build_contingency_table, mutual_information
from tierfold.queries import assignment_sql, evaluation


@pytest.mark.parametrize(
    ("truth", "assigned", "nmi", "geometric"),
    [
        ([0, 0, 1, 1], [1, 1, 0, 0], 1, 1),
        ([0, 0, 1, 1], [0, 1, 0, 1], 0, 0),
        ([0, 0, 1, 1], [0, 0, 1, -1], 0.8, 0.816497),
        ([5, 5, 5], [2, 2, 2], 1, 1),
        ([5, 5, 5], [1, 2, 2], 0, 0),
        ([1, 2, 2], [5, 5, 5], 0, 0),
        ([None], [1], None, None),
    ],
)
def test_nmi(spark, truth, assigned, nmi, geometric):
    points = spark.createDataFrame(
        list(zip(truth, assigned)), "label int, cluster_id bigint"
    )
    (score,) = mutual_information(build_contingency_table(points)).collect()
    assert (score.nmi, score.nmi_geometric) == pytest.approx((nmi, geometric), abs=1e-6)
    assert (score.mutual_info is None) == (score.points == 0) == (nmi is None)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_silhouette_matches_pairwise_definition(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    vectors = column_to_matrix(read_valid_rows(input_dir).features)
    labels = support.assign_by_vote(
        vectors, support.read_saved_summaries(input_dir, "primary_clusters"), 2.8
    )
    groups = {i: vectors[labels == i] for i in sorted(set(labels) - {-1})}
    result = frame(evaluation.cluster_silhouette(spark, input_dir), "cluster_id")
    assert list(result.cluster_id) == list(groups)
    for row, members in zip(result.itertuples(), groups.values()):
        a = support.pairwise_squared_distances(members, members).sum(axis=1) / max(
            1, len(members) - 1
        )
        other_groups = [other for other in groups.values() if other is not members]
        b = np.min(
            [
                support.pairwise_squared_distances(members, other).mean(axis=1)
                for other in other_groups
            ],
            axis=0,
        )
        score = np.mean((b - a) / np.maximum(a, b)) if len(members) > 1 else 0
        expected = len(members), len(members) * members.var(axis=0).sum(), score
        assert (row.points, row.sse, row.silhouette) == pytest.approx(
            expected, rel=1e-9
        )


def test_silhouette_handles_single_cluster_and_singleton_clusters(spark):
    clusters = make_clusters([[0], [100]])
    assert rows(silhouette(make_points_df(spark, [[0], [2], [50]]), clusters)) == [
        (0, 2, 2.0, None)
    ]
    assert rows(silhouette(make_points_df(spark, [[0], [0], [99]]), clusters)) == [
        (0, 2, 0.0, 1.0),
        (1, 1, 0.0, 0.0),
    ]


@parametrize_queries(evaluation.approx_limit_quantiles)
def test_limit_quantiles_are_within_rank_error(outcome, data_dir):
    scores = run_sql(assignment_sql.NEAREST_BY_VOTE, data_dir).to_pandas()
    result = outcome.frame("cluster_id", "pct")
    assert list(result.pct) == [50, 90, 95, 99] * scores.cluster_id.nunique()
    for row in result.itertuples():
        ranked = sorted(scores.max_z[scores.cluster_id == row.cluster_id])
        min_rank = max(1, math.floor((row.pct / 100 - 0.001) * len(ranked)))
        max_rank = min(
            len(ranked), math.ceil((row.pct / 100 + 0.001) * len(ranked)) + 1
        )
        assert (
            row.points == len(ranked)
            and ranked[min_rank - 1] <= row.z_limit <= ranked[max_rank - 1]
        )


@parametrize_queries(evaluation.approx_cluster_shares)
def test_cluster_shares(outcome, data_dir):
    vectors = column_to_matrix(read_valid_rows(data_dir).features)
    labels = support.assign_by_vote(
        vectors, support.read_saved_summaries(data_dir, "primary_clusters"), 2.8
    )
    result = outcome.frame("cluster_id")
    assert list(result.cluster_id) == list(range(-1, 10))
    assert result.share.sum() == pytest.approx(1)
    expected = np.bincount(labels + 1, minlength=11) / len(labels)
    np.testing.assert_allclose(result.share, expected, atol=0.005)


def test_sampled_shares_are_accurate_and_deterministic(spark):
    points = spark.range(2_000_000).selectExpr(
        "id AS point_id", "array(id / 1e5) AS features"
    )
    clusters = make_clusters([[2.8], [11.2], [90]])
    shares = sorted(map(tuple, estimate_shares(points, clusters).collect()))
    assert [share for _, share in shares] == pytest.approx(
        [0.44, 0.28, 0.28, 0], abs=0.005
    )
    assert (
        sorted(map(tuple, estimate_shares(points.coalesce(3), clusters).collect()))
        == shares
    )
    assert (
        sorted(map(tuple, estimate_shares(points, clusters, at_most=10**12).collect()))
        == shares
    )
