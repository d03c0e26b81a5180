"""Tests for the correctness and idempotency of updates to saved models."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward, support
from tests.support import (
    column_to_matrix,
    rows,
    parametrize_queries,
    read_saved_summaries,
    read_valid_rows,
)
from tierfold import FitParams, load_model, save_model
from tierfold.plans.updates import ModelStore, get_loaded_points_log, upsert_lines
from tierfold.queries import assignment, fits, merging, summaries, text, text_sql
from tierfold.sources import files
from tierfold.sources.models import ModelError
from tierfold.sources.tables import read_table
from tierfold.sources.upserts import AppendLog
from tierfold.sources.versions import VersionStore


@parametrize_queries(summaries.update_primary_chunk_by_chunk)
def test_chunked_update_matches_brute_force(outcome, data_dir):
    vectors = column_to_matrix(read_valid_rows(data_dir).features)
    clusters, chunk_size, expected_rows = (
        read_saved_summaries(data_dir, "primary_clusters"),
        len(vectors) // 100,
        [],
    )
    for chunk_no, start in enumerate(range(0, len(vectors), chunk_size), start=1):
        labels = support.assign_by_vote(
            vectors[start : start + chunk_size], clusters, 2.8
        )
        clusters = support.add_accepted_points(
            clusters, vectors[start : start + chunk_size], labels
        )
        expected_rows += [
            (chunk_no, i, int(sum(labels == i)), s.n) for i, s in clusters.items()
        ]
    assert outcome.rows() == sorted(expected_rows, key=repr)
    support.assert_same_summaries(
        read_saved_summaries(outcome.folder, "primary_clusters"), clusters
    )


@parametrize_queries(summaries.refine_primary_passes)
def test_refinement_matches_brute_force(outcome, data_dir):
    vectors = column_to_matrix(read_valid_rows(data_dir).features)
    clusters = read_saved_summaries(data_dir, "primary_clusters")
    result = outcome.frame("pass_no", "cluster_id", "dim")
    assert list(result.pass_no.unique()) == [1, 2, 3, 4, 5]
    for _, actual in result.groupby("pass_no"):
        labels = support.assign_by_vote(vectors, clusters, 2.8)
        clusters |= support.compute_summaries(vectors[labels >= 0], labels[labels >= 0])
        assert list(actual.accepted[::8]) == [sum(labels == i) for i in range(10)]
        for statistic in ("centroid", "sigma"):
            expected = [getattr(clusters[i], statistic) for i in range(10)]
            np.testing.assert_allclose(actual[statistic], np.ravel(expected))


@parametrize_queries(fits.update_model_round)
def test_update_round_matches_brute_force_on_deterministic_outputs(
    spark, outcome, data_dir
):
    points = support.read_first_arrivals(data_dir)
    vectors = column_to_matrix(points.features)
    primary, micro = (
        read_saved_summaries(data_dir, f"{tier}_clusters")
        for tier in ("primary", "micro")
    )
    primary_labels = support.assign_by_vote(vectors, primary, 2.8)
    micro_labels = support.assign_by_vote(vectors, micro, 2)
    result = outcome.frame("point_id")
    assert list(result.point_id) == list(points.point_id)
    assert list(result.routed_tier) == list(
        np.select([primary_labels >= 0, micro_labels >= 0], ["DS", "CS"], "RS")
    )
    assert list(result.routed_id.fillna(-1)) == list(
        np.where(primary_labels >= 0, primary_labels, micro_labels)
    )
    assert list(result.tier == "DS") == list(primary_labels >= 0)
    assert list(result.cluster_id[primary_labels >= 0]) == list(
        primary_labels[primary_labels >= 0]
    )
    routed_to_micro = result[result.routed_tier == "CS"]
    assert (
        set(routed_to_micro.tier) == {"CS"}
        and (routed_to_micro.cluster_id <= routed_to_micro.routed_id).all()
    )
    assert routed_to_micro.groupby("routed_id").cluster_id.nunique().max() == 1
    assert sum(result.tier == "RS") == result.cluster_id.isna().sum() < 100
    support.assert_duplicates_agree(vectors, result.cluster_id.fillna(result.point_id))

    version_dir = VersionStore(spark, f"{outcome.folder}/model").latest.folder
    expected_primary = support.add_accepted_points(primary, vectors, primary_labels)
    support.assert_same_summaries(
        read_saved_summaries(version_dir, "primary_clusters"), expected_primary
    )
    in_micro = result.tier == "CS"
    expected_micro = support.compute_summaries(
        vectors[in_micro], result.cluster_id[in_micro]
    )
    merge_targets = (
        support.read_pandas_table(version_dir, "run_merges")
        .set_index("cluster_id")
        .merged_into.to_dict()
    )
    for old_id, summary in micro.items():
        new_id = merge_targets.get(old_id, old_id)
        expected_micro[new_id] = (
            expected_micro[new_id].plus(summary)
            if new_id in expected_micro
            else summary
        )
    support.assert_same_summaries(
        read_saved_summaries(version_dir, "micro_clusters"), expected_micro
    )


@pytest.mark.parametrize(
    "query",
    [
        summaries.update_summaries,
        fits.update_model_round,
        merging.consolidate_into_primary,
        text.upsert_points_from_lines,
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, query):
    first_result = rows(query(spark, awkward_dir, str(tmp_path)))
    commit_files = set(tmp_path.rglob("_commit.json"))
    assert rows(query(spark, awkward_dir, str(tmp_path))) == first_result
    assert commit_files and set(tmp_path.rglob("_commit.json")) == commit_files


def test_upsert_handles_overlapping_and_out_of_order_loads(spark, awkward_dir, out):
    lines_df = read_table(spark, awkward_dir, "point_lines")
    store = VersionStore(spark, out)
    for predicate in ("line_no > 600", "line_no < 400", "line_no BETWEEN 300 AND 700"):
        upsert_lines(store, lines_df.where(predicate), 8)
    expected = support.run_sql(text_sql.UPSERT_POINTS_FROM_LINES, awkward_dir)
    columns = ["point_id", "line_no", "label"]
    loaded_df = get_loaded_points_log(store).read()
    support.assert_same_table(loaded_df[columns].toArrow(), expected.select(columns))
    reasons = {row.reason for row in store.log("quarantine").collect()}
    assert reasons == {"blank", "field_count", "bad_number", "no_id"}


def test_incremental_load_writes_only_upserted_rows(spark, out):
    def load(indices, value):
        lines = [(value * 100 + i, f"{i << 19},0,{value}") for i in indices]
        return upsert_lines(
            store, spark.createDataFrame(lines, "line_no long, line string"), 1
        )

    store = VersionStore(spark, out)
    first_version = load(range(10), 1)
    second_version = load([4], 2)
    assert [
        len(support.read_pandas_table(v.folder, "points"))
        for v in (first_version, second_version)
    ] == [10, 1]
    loaded = support.frame(
        get_loaded_points_log(VersionStore(spark, out)).read(), "point_id"
    )
    assert column_to_matrix(loaded.features).ravel().tolist() == [
        1,
        1,
        1,
        1,
        2,
        1,
        1,
        1,
        1,
        1,
    ]


def test_log_compacts_periodically_and_allows_deleting_obsolete_folders(
    spark, out, monkeypatch
):
    def sum_by_key(counts_df):
        return counts_df.groupBy("key").agg(F.sum("n").alias("n"))

    monkeypatch.setattr("tierfold.sources.upserts.COMPACT_EVERY", 3)
    rows_written = []
    for batch_no in range(1, 14):
        log = AppendLog(
            VersionStore(spark, out), "counts", "key bigint, n bigint", sum_by_key
        )
        batch_df = spark.range(0, 2, 1, 1).selectExpr(
            f"id * {batch_no} AS key", "1L AS n"
        )
        rows_written.append(
            len(support.read_pandas_table(log.append(batch_df, {}).folder, "counts"))
        )
        for folder in log.obsolete(keep=1):
            shutil.rmtree(folder, ignore_errors=True)
    assert rows_written == [2, 2, 4, 2, 2, 4, 2, 2, 10, 2, 2, 4, 2]
    assert dict(log.read().collect()) == {0: 13} | dict.fromkeys(range(1, 14), 1)
    assert rows(log.matching(spark.range(0, 30, 10).toDF("key"), "key")) == [
        (0, 13),
        (10, 1),
    ]
    assert len([*Path(out).rglob("counts.parquet")]) == 3


def test_reopened_store_reads_commits_lazily(spark, out, monkeypatch):
    for version_no in range(1, 22):
        assert (
            VersionStore(spark, out).commit({"tag": f"load {version_no}"}).number
            == version_no
        )
    read_calls, read_text = [], files.read_text
    monkeypatch.setattr(
        files, "read_text", lambda *args: read_calls.append(args) or read_text(*args)
    )
    store = VersionStore(spark, out)
    assert (store.latest.number, store.find("load 3").number) == (21, 3)
    assert store.find("load 22") is None and len(read_calls) == 2


def test_quarantines_outlier_with_micro_cluster_id_collision(
    spark, small_dir, tmp_path
):
    model = load_model(spark, small_dir)
    colliding_id = int(model.micro.ids[0])
    chunk_df = support.make_points_df(
        spark, [[9e5] * 8, [-9e5] * 8], [colliding_id, 2**60]
    )
    stores = [
        ModelStore(VersionStore(spark, f"{tmp_path}/{name}"), model, FitParams())
        for name in "ab"
    ]
    stores[0].apply(chunk_df)
    stores[1].apply(chunk_df.where(f"point_id != {colliding_id}"))
    assert stores[0].model.to_arrow().equals(stores[1].model.to_arrow())
    assert stores[0].model.counts.cs_points == model.counts.cs_points
    quarantine_df = stores[0].versions.table("quarantine")
    assert rows(quarantine_df.select("point_id", "reason")) == [
        (colliding_id, "id_in_use")
    ]


@parametrize_queries(assignment.route_points)
def test_routing_stores_every_row_in_one_of_three_tables(outcome, data_dir):
    routed = outcome.frame("point_id")
    points = read_valid_rows(data_dir)
    members, retained, quarantine = (
        support.read_pandas_table(outcome.folder, name).sort_values("point_id")
        for name in ("members", "retained_points", "quarantine")
    )
    assert (
        members.to_numpy().tolist() == routed[routed.tier != "RS"].to_numpy().tolist()
    )
    assert np.array_equal(
        column_to_matrix(retained.features),
        column_to_matrix(points.features[routed.tier == "RS"]),
    )
    all_point_ids = sorted(support.read_pandas_table(data_dir, "points").point_id)
    assert (
        sorted([*members.point_id, *retained.point_id, *quarantine.point_id])
        == all_point_ids
    )


@parametrize_queries(merging.consolidate_into_primary)
def test_consolidation_retains_merged_clusters_not_assigned_to_primary(
    spark, outcome, data_dir
):
    merged, _ = support.merge_once(read_saved_summaries(data_dir, "run_clusters"))
    primary = read_saved_summaries(data_dir, "primary_clusters")
    targets = support.assign_by_vote(
        [summary.centroid for summary in merged.values()], primary, 3
    )
    expected = {
        cluster_id: merged[cluster_id]
        for cluster_id, target in zip(merged, targets)
        if target < 0
    }
    version_dir = VersionStore(spark, outcome.folder).latest.folder
    support.assert_same_summaries(
        read_saved_summaries(version_dir, "micro_clusters"), expected
    )


def test_partially_written_version_is_ignored_and_overwritten(spark, out):
    store = VersionStore(spark, out)
    store.commit({"tag": "first"}, numbers=spark.range(3))
    failing_df = spark.range(1).selectExpr(
        "raise_error('made-up failure') IS NULL AS never"
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.commit({"tag": "second"}, numbers=spark.range(50, 60), other=failing_df)
    reopened = VersionStore(spark, out)
    assert reopened.find("second") is None and reopened.log("numbers").count() == 3
    reopened.commit({"tag": "second"}, numbers=spark.range(3, 5))
    assert rows(reopened.log("numbers")) == [(i,) for i in range(5)]


def test_model_save_load_round_trip(spark, awkward_dir, out):
    model = load_model(spark, awkward_dir)
    save_model(spark, model, out)
    assert load_model(spark, out).to_arrow().equals(model.to_arrow())


@pytest.mark.parametrize(
    ("micro", "complaint"),
    [
        ([awkward.make_summary_row(4, 0, 1, 1)], "unsound summary: cluster 4"),
        ([(4, 2, [1.0] * 7, [1.0] * 7)], "unsound summary: cluster 4"),
        ([awkward.make_summary_row(4, 2, 1, 1)] * 2, "cluster 4 more than once"),
        (
            [awkward.make_summary_row(i, 2, 1, 1) for i in range(21)],
            "more than 20 rows",
        ),
    ],
)
def test_load_model_rejects_invalid_model(
    spark, tmp_path, monkeypatch, micro, complaint
):
    monkeypatch.setattr("tierfold.sources.models.MAX_TIER_VALUES", 20 * 8)
    with pytest.raises(ModelError, match=complaint):
        load_model(spark, awkward.write_tables(tmp_path, micro_clusters=micro))
