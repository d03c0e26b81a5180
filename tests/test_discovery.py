"""Tests for cluster discovery, which splits and creates primary clusters during a fit."""

import numpy as np
import pytest

from tests import support
from tests.support import frame, column_to_matrix, make_points_df, parametrize_queries
from tierfold import Clusters, FitParams, OrderedChunks
from tierfold.functions.modes import NO_MODE, assign_modes, with_new_modes
from tierfold.model import PointBatch
from tierfold.plans.discovery import Discovery, discover
from tierfold.queries import fits


def discover_modes(vectors, min_rows=30):
    dims = vectors.shape[1]
    sample = PointBatch.of(range(len(vectors)), vectors, dims)
    return with_new_modes(Clusters.empty(dims), sample, min_rows)


@parametrize_queries(fits.fit_discover_clusters)
def test_discovers_clusters_in_sorted_input_and_model_matches_labels(outcome, data_dir):
    points = support.read_valid_rows(data_dir, order=["label", "point_id"])
    result = (
        outcome.frame("point_id")
        .set_index("point_id")
        .loc[points.point_id]
        .reset_index()
    )
    vectors = column_to_matrix(points.features)
    sizes = OrderedChunks().sizes(len(points))
    assert list(result.round_no) == list(np.repeat(np.arange(len(sizes)) + 1, sizes))
    support.assert_duplicates_agree(vectors, result.cluster_id, result.round_no)

    is_assigned = (result.cluster_id >= 0).to_numpy()
    support.assert_same_summaries(
        support.read_saved_summaries(outcome.folder, "primary_clusters"),
        support.compute_summaries(vectors[is_assigned], result.cluster_id[is_assigned]),
    )
    saved_labels = (
        support.read_pandas_table(outcome.folder, "labels")
        .set_index("point_id")
        .loc[points.point_id]
    )
    in_micro = saved_labels.micro_id.notna().to_numpy()
    support.assert_same_summaries(
        support.read_saved_summaries(outcome.folder, "micro_clusters"),
        support.compute_summaries(vectors[in_micro], saved_labels.micro_id[in_micro]),
    )
    log, events = (
        support.read_pandas_table(outcome.folder, name) for name in ("rounds", "events")
    )
    assert list(log.ds_points + log.cs_points + log.rs_points) == list(np.cumsum(sizes))
    assert list(events.event[events.round_no == 1]) == ["seed", "seed"]
    creation_rounds = result.cluster_id.map(events.set_index("cluster_id").round_no)
    assert list(result.born_round.fillna(0)) == list(creation_rounds.fillna(0))

    if len(points) >= 10_000:
        dominant_ids = [
            result.cluster_id[points.label == label].mode()[0] for label in range(10)
        ]
        assert sorted(dominant_ids) == sorted(events.cluster_id) == list(range(10))
        assert support.main_group_nmi(points.label, result.cluster_id) > 0.95
        assert set(events.event) == {"seed", "split", "birth"}


def test_creates_cluster_for_late_group_but_not_for_noise_or_small_group(spark):
    rng = np.random.default_rng(1)
    early_labels = rng.choice(5, 2500, p=[0.5, 0.45, 0, 0, 0.05])
    true_labels = np.append(
        early_labels, rng.choice(5, 2500, p=[0.35, 0.3, 0.25, 0.05, 0.05])
    )
    vectors = rng.uniform(-900, 900, (5, 5))[true_labels] + rng.normal(0, 10, (5000, 5))
    vectors[true_labels == 4] = rng.uniform(-2000, 2000, (sum(true_labels == 4), 5))
    params = FitParams(1, OrderedChunks(0.25, 0.25))
    discovery = Discovery(min_share=0.04)
    result, events = discover(make_points_df(spark, vectors), params, discovery)
    logged_events = [row[:3] for row in events.collect()]
    assert logged_events == [(1, "seed", 0), (2, "split", 1), (3, "birth", 2)]
    labels = frame(result.labels, "point_id").cluster_id
    assert np.mean(labels == np.array([0, 1, 2, -1, -1])[true_labels]) > 0.95


@pytest.mark.parametrize("count", [0, 3])
def test_handles_empty_and_tiny_inputs(spark, count):
    result, _ = discover(make_points_df(spark, [[i, i] for i in range(count)]), dims=2)
    assert result.labels.count() == count


@pytest.mark.parametrize("dims", [1, 2, 8, 40])
def test_finds_one_mode_per_group_in_noisy_data(dims):
    rng = np.random.default_rng(dims)
    groups = [rng.normal(300 * i, 5, (50 << i, dims)) for i in range(5)]
    modes = discover_modes(np.vstack([*groups, rng.uniform(-500, 1700, (60, dims))]))
    mode_counts = [
        np.unique(assign_modes(group, modes), return_counts=True) for group in groups
    ]
    assert (
        len({ids[counts.argmax()] for ids, counts in mode_counts} - {NO_MODE})
        == len(modes)
        == 5
    )
    assert min(counts.max() / counts.sum() for _, counts in mode_counts) > 0.97


def test_correlated_group_is_not_split_and_only_isolated_duplicates_form_a_mode():
    correlated = np.random.default_rng(2).normal(size=(2000, 3)) @ [
        [9, 9, 9],
        [1, -1, 0],
        [0, 1, -1],
    ]
    vectors = np.vstack([correlated, [correlated[0]] * 1000, [[500, 0, 0]] * 40])
    modes = discover_modes(vectors)
    mode_ids = assign_modes(vectors, modes)
    assert (
        len(modes) == 2
        and np.mean(mode_ids[:3000] == 0) > 0.95
        and {*mode_ids[3000:]} == {1}
    )
