"""Tests for adjusted mutual information (AMI)."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tierfold.operators.chance import (
    adjusted_mutual_information,
    expected_cell_information,
)
from tierfold.operators.metrics import build_contingency_table, mutual_information


def make_contingency_df(spark, labels, clusters):
    cell_counts = [
        (*key, count) for key, count in Counter(zip(labels, clusters)).items()
    ]
    return spark.createDataFrame(
        cell_counts, "label int, cluster_id long, points long"
    ).coalesce(1)


def reference_mutual_information(labels_a, labels_b):
    n = len(labels_a)
    counts_a = Counter(labels_a)
    counts_b = Counter(labels_b)
    cells = Counter(zip(labels_a, labels_b)).items()
    return sum(
        k / n * math.log(n * k / (counts_a[a] * counts_b[b])) for (a, b), k in cells
    )


def test_expected_mi_equals_mean_over_all_permutations(spark):
    labels = [0, 0, 0, 1, 1, 2, -1]
    clusters = [5, 5, -1, -1, -1, -1, 6]
    score = adjusted_mutual_information(
        make_contingency_df(spark, labels, clusters)
    ).first()
    expected = np.mean(
        [
            reference_mutual_information(shuffled, clusters)
            for shuffled in permutations(labels)
        ]
    )
    observed = reference_mutual_information(labels, clusters)
    mean_entropy = (
        reference_mutual_information(labels, labels)
        + reference_mutual_information(clusters, clusters)
    ) / 2
    adjusted = (observed - expected) / (mean_entropy - expected)
    assert score == pytest.approx((7, observed, expected, adjusted))


def test_random_labels_have_near_zero_ami_despite_high_nmi(spark):
    random_label_exprs = (
        "int(pmod(hash(id), 4000)) AS label",
        "pmod(xxhash64(id), 300) AS cluster_id",
    )
    contingency_df = build_contingency_table(
        spark.range(20_000).selectExpr(*random_label_exprs)
    )
    assert mutual_information(contingency_df).first().nmi > 0.5
    assert abs(adjusted_mutual_information(contingency_df).first().ami) < 0.003


def test_expected_mi_is_numerically_stable_for_a_trillion_points():
    # For a 2x2 table with large groups, 2 * n * MI is chi-squared with one degree of freedom.
    total, sizes = 10**12, (10**9, 10**12 - 10**9)
    expected = sum(
        expected_cell_information(a, b, total) for a in sizes for b in (total // 2,) * 2
    )
    assert 2 * total * expected == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize(
    ("labels", "clusters", "expected"),
    [
        ([], [], (0, None, None, None)),
        ([4, 4], [1, 1], (2, 0, 0, 1)),
        ([4, 4], [1, 2], (2, 0, 0, 0)),
        ([1, 2, 3], [9, 8, 7], (3, math.log(3), math.log(3), 1)),
    ],
)
def test_degenerate_labelings(spark, labels, clusters, expected):
    (score,) = adjusted_mutual_information(
        make_contingency_df(spark, labels, clusters)
    ).collect()
    assert tuple(score) == pytest.approx(expected)
