"""Tests for physical plan properties that matter at scale."""

import pytest

from tierfold.queries import assignment, evaluation, merging, prepare, summaries
from tierfold.sources import files
from tierfold.sources.tables import stage


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        assignment.nearest_by_vote,
        assignment.assign_micro,
        assignment.route_points_mahalanobis,
        merging.absorb_micro,
        summaries.cluster_moments,
    ],
)
def test_scoring_avoids_shuffles_and_prunes_unused_columns(
    spark, small_dir, capsys, query
):
    plan = capture_plan(query(spark, small_dir), capsys)
    assert "Exchange" not in plan and "source_id" not in plan


@pytest.mark.parametrize(
    "query",
    [
        evaluation.nmi_score,
        evaluation.top_outliers_per_source,
        evaluation.outlier_limit_sweep,
        evaluation.cluster_exemplars,
        evaluation.cluster_silhouette,
        evaluation.rejections_by_dimension,
    ],
)
def test_points_are_read_and_scored_once(spark, small_dir, capsys, query):
    plan = capture_plan(query(spark, small_dir), capsys)
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query", [evaluation.top_outliers_per_source, evaluation.cluster_exemplars]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, capsys, query):
    before_shuffle = capture_plan(query(spark, small_dir), capsys).split("Exchange")[-1]
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "query",
    [merging.merge_candidates, merging.pooled_merge_candidates, prepare.index_points],
)
def test_all_joins_are_equi_joins(spark, small_dir, capsys, query):
    plan = capture_plan(query(spark, small_dir), capsys)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = stage(spark.range(3))
    with files.scratch_scope(spark):
        (path,) = stage(spark.range(3).coalesce(1)).inputFiles()
        assert files.shared_folder(spark).removeprefix("file:") in path
    assert not files.exists(spark, path) and outer_df.count() == 3
