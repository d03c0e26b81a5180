"""Tests for pairing high-dimensional micro-clusters with random-projection LSH."""

import numpy as np
import pytest

from tests.support import make_clusters, make_points_df, rows
from tierfold import WithinDistance, WithinSigmas
from tierfold.operators.hashed_links import (
    LSHParams,
    find_candidate_pairs,
    find_lsh_pairs,
)


def linked(clusters, link):
    pairs = np.argwhere(
        np.triu(link.linked(clusters[:, None], clusters, clusters.dims), 1)
    )
    return {*map(tuple, pairs.tolist())}


@pytest.mark.parametrize(
    ("link", "reach"), [(WithinSigmas(), 2.99), (WithinDistance(), 1.99)]
)
def test_lsh_has_high_recall_near_threshold_and_no_false_positives(spark, link, reach):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(150, 48))
    sigmas = rng.lognormal(-6, 1.5, (150, 1))
    offsets = sigmas * rng.choice([-1, 1], (150, 48))
    centroid_blocks = [
        centres,
        centres + reach * offsets,
        centres - (reach + 0.02) * offsets,
        centres[:20],
    ]
    clusters = make_clusters(
        np.vstack(centroid_blocks), np.vstack([sigmas, np.zeros((320, 1))])
    )
    summaries = spark.createDataFrame(clusters.to_arrow())
    actual = rows(find_lsh_pairs(summaries, 48, link))
    expected = linked(clusters, link)
    assert (
        len(actual) == len({*actual}) >= 0.93 * len(expected) and {*actual} <= expected
    )
    assert {(i, 450 + i) for i in range(20)} <= {*actual}


def test_sparse_high_dimensional_centroids_yield_few_candidates(spark):
    sparse_centroids = np.random.default_rng(2).random((1000, 256)) < 0.03
    clusters = (
        make_points_df(spark, sparse_centroids)
        .toDF("id", "centroid")
        .selectExpr("*", "-2 AS scale")
    )
    assert find_candidate_pairs(clusters, 256, LSHParams()).count() < 100


def test_skewed_bucket_is_tiled_and_empty_input_has_no_pairs(spark, as_if_large):
    summaries = spark.createDataFrame(
        make_clusters([[1.0] * 40] * 40 + [[9.0] * 40]).to_arrow()
    )
    assert rows(find_lsh_pairs(summaries.limit(0), 40)) == []
    as_if_large()
    assert {*rows(find_lsh_pairs(summaries, 40))} == {
        (a, b) for b in range(40) for a in range(b)
    }
