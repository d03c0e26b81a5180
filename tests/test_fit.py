import dataclasses
import json
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import support
from tests.support import (
    assert_kmeans,
    frame,
    column_to_matrix,
    make_points_df,
    rows,
    parametrize_queries,
    read_valid_rows,
)
from tierfold import (
    ChunkedFit,
    FitParams,
    FixedStepKMeans,
    OrderedChunks,
    fit,
    load_model,
    predict,
)
from tierfold.concurrency import run_concurrently
from tierfold.functions.centres import choose_centres
from tierfold.operators.kmeans import KMeans
from tierfold.plans import fit as fit_module
from tierfold.plans.fit import StateMismatchError, run_seed_round
from tierfold.plans.per_group import fit_per_group
from tierfold.queries import fits, inputs, prepare
from tierfold.sources.models import ModelError

FEW_ROUNDS_PARAMS = FitParams(
    k=4, chunking=OrderedChunks(0.3, 0.25), overcluster=3, min_group_size=8
)


def expected_rounds(num_points):
    seed_size = 3 * num_points // 10
    chunk_size = max(1, num_points // 100)
    return [1] * seed_size + [
        2 + i // chunk_size for i in range(num_points - seed_size)
    ]


def assert_round_log(log, num_points, limit=100):
    assert list(log.round_no) == list(range(1, len(log) + 1))
    assert list(log.points_seen) == list(
        np.bincount(expected_rounds(num_points)).cumsum()[1:]
    )
    assert list(log.ds_points + log.cs_points + log.rs_points) == list(log.points_seen)
    assert log.ds_points.is_monotonic_increasing
    assert (log.cs_points >= 2 * log.cs_clusters).all()
    assert list(log.cs_points == 0) == list(log.cs_clusters == 0)
    assert (log.rs_points[1:] < limit).all() and (
        log.cs_clusters.diff()[1:] <= limit
    ).all()


def assert_model_matches_labels(output_dir, points, vector_col="features", dims=8):
    labels = support.read_pandas_table(output_dir, "labels").sort_values(
        "point_id", ignore_index=True
    )
    vectors = column_to_matrix(points[vector_col])
    for tier, table, ids in (
        ("DS", "primary_clusters", labels.cluster_id),
        ("CS", "micro_clusters", labels.micro_id),
    ):
        in_tier = labels.tier == tier
        expected = support.compute_summaries(vectors[in_tier], ids[in_tier])
        support.assert_same_summaries(
            support.read_saved_summaries(output_dir, table, dims), expected
        )
    micro = labels[labels.tier == "CS"].groupby("micro_id").point_id
    assert all(len(ids) >= 2 and micro_id in set(ids) for micro_id, ids in micro)
    if labels.round_no.is_monotonic_increasing:
        assert list(micro.min()) == list(micro.groups)
    retained = support.read_pandas_table(output_dir, "retained_points").sort_values(
        "point_id"
    )
    assert list(retained.point_id) == list(labels.point_id[labels.tier == "RS"])
    assert (
        column_to_matrix(retained.features).tolist()
        == vectors[labels.tier == "RS"].tolist()
    )
    assert list(labels.cluster_id == -1) == list(labels.tier != "DS")
    support.assert_duplicates_agree(
        vectors, labels.micro_id.fillna(labels.cluster_id), labels.round_no
    )


def fixed_step_kmeans(vectors, k, initial_centres=()):
    centres = list(dict.fromkeys(map(tuple, [*initial_centres, *vectors])))[:k]
    for _ in range(10):
        labels = np.unique(
            support.pairwise_squared_distances(vectors, centres).argmin(1),
            return_inverse=True,
        )[1]
        centres = [vectors[labels == i].mean(axis=0) for i in range(labels.max() + 1)]
    return labels


def brute_force_seed(vectors, params):
    """Return the row indices of each primary cluster, each micro-cluster and the retained set."""
    labels = fixed_step_kmeans(vectors, params.groups)
    dense_ids = np.flatnonzero(np.bincount(labels) >= params.min_group_size)
    means = np.array([vectors[labels == i].mean(axis=0) for i in dense_ids])
    sizes = np.bincount(labels)[dense_ids]
    centres = [means[sizes.argmax()]]
    while len(centres) < params.k:
        centres.append(
            means[
                (
                    sizes
                    * support.pairwise_squared_distances(means, centres).min(axis=1)
                ).argmax()
            ]
        )
    dense_rows = np.flatnonzero(np.isin(labels, dense_ids))
    sparse_rows = np.flatnonzero(~np.isin(labels, dense_ids))
    labels = fixed_step_kmeans(vectors[dense_rows], params.k, centres)
    primary = {i: dense_rows[labels == i].tolist() for i in range(labels.max() + 1)}
    labels = fixed_step_kmeans(vectors[sparse_rows], 7 * len(sparse_rows) // 10)
    groups = [sparse_rows[labels == i].tolist() for i in set(labels)]
    micro = {group[0]: group for group in groups if len(group) > 1}
    return primary, micro, [group[0] for group in groups if len(group) == 1]


def brute_force_fit(vectors, primary, micro, retained, chunks, max_groups):
    """Run a reference fit on lists of row indices, recomputing every summary from its members."""

    def summarise(clusters):
        return {
            i: support.Summary.of(vectors[members]) for i, members in clusters.items()
        }

    def get_tier_counts():
        sizes = [sum(map(len, tier.values())) for tier in (primary, micro)]
        return sizes[0], len(micro), sizes[1], len(retained)

    log = [get_tier_counts()]
    for chunk in chunks:
        primary_ids = support.assign_by_vote(vectors[chunk], summarise(primary), 2.8)
        micro_ids = support.assign_by_vote(vectors[chunk], summarise(micro), 2)
        for row, primary_id, micro_id in zip(chunk, primary_ids, micro_ids):
            (
                primary[primary_id]
                if primary_id >= 0
                else micro[micro_id] if micro_id >= 0 else retained
            ).append(row)
        if len(retained) >= 2:
            pool = np.array(sorted(retained))
            labels = fixed_step_kmeans(
                vectors[pool], min(7 * len(pool) // 10, max_groups)
            )
            groups = [pool[labels == i].tolist() for i in set(labels)]
            micro.update({group[0]: group for group in groups if len(group) > 1})
            retained = [group[0] for group in groups if len(group) == 1]
        for old_id, new_id in support.merge_once(summarise(micro))[1].items():
            if old_id != new_id:
                micro[new_id] += micro.pop(old_id)
        log.append(get_tier_counts())
    centroids = [summary.centroid for summary in summarise(micro).values()]
    for labels, target_id in zip(
        list(micro), support.assign_by_vote(centroids, summarise(primary), 3)
    ):
        if target_id >= 0:
            primary[target_id] += micro.pop(labels)
    assignments = {row: ("RS", None) for row in retained}
    for tier, clusters in (("DS", primary), ("CS", micro)):
        assignments.update(
            {row: (tier, i) for i, members in clusters.items() for row in members}
        )
    return assignments, [*log[:-1], get_tier_counts()]


def test_fixed_step_fit_matches_brute_force(spark, small_dir, any_size, monkeypatch):
    monkeypatch.delattr("tierfold.operators.kmeans.choose_centres")
    vectors = column_to_matrix(read_valid_rows(small_dir).features)
    params = FitParams(
        10, OrderedChunks(0.3, 0.2), 4, min_group_size=6, kmeans=FixedStepKMeans()
    )
    result = fit(make_points_df(spark, vectors), params)

    seed_size = 3 * len(vectors) // 10
    primary, micro, retained = brute_force_seed(vectors[:seed_size], params)
    remaining = range(seed_size, len(vectors))
    chunk_size = len(vectors) // 5
    chunks = [
        list(remaining[i : i + chunk_size])
        for i in range(0, len(remaining), chunk_size)
    ]
    assignments, log = brute_force_fit(vectors, primary, micro, retained, chunks, 40)

    assert {
        r.point_id: (r.tier, r.cluster_id) for r in result.members.collect()
    } == assignments
    assert [tuple(row)[2:] for row in sorted(result.rounds.collect())] == log
    assert {tier for tier, _ in assignments.values()} == {"DS", "CS", "RS"}


@parametrize_queries(fits.seed_model)
def test_seed_model(spark, outcome, data_dir):
    points = read_valid_rows(data_dir)
    seed_points = points[: 3 * len(points) // 10]
    vectors = column_to_matrix(seed_points.features)
    result = outcome.frame("point_id")
    assert list(result.point_id) == list(seed_points.point_id)
    assert_kmeans(vectors, result.group_id, 100, settled=0.95)
    is_sparse = np.bincount(result.group_id)[result.group_id] < 30
    assert list(result.tier != "DS") == list(is_sparse)
    assert_kmeans(vectors[~is_sparse], result.cluster_id[~is_sparse], 10, settled=0.95)
    pool_labels = result.cluster_id.fillna(result.point_id)[is_sparse]
    assert_kmeans(
        vectors[is_sparse], pool_labels, 7 * is_sparse.sum() // 10, settled=0.95
    )
    assert list(result.tier[is_sparse] == "CS") == list(
        pool_labels.duplicated(keep=False)
    )
    counts = [sum(result.tier == "DS"), pool_labels[result.tier == "CS"].nunique()]
    counts += [sum(result.tier == "CS"), sum(result.tier == "RS")]
    assert list(load_model(spark, outcome.folder).counts) == counts
    assert support.read_pandas_table(outcome.folder, "rounds").to_numpy().tolist() == [
        [1, len(seed_points), *counts]
    ]


def test_no_groups_are_marked_sparse_if_too_few_points_would_remain():
    params = FitParams(k=40)
    assert list(params.sparse_groups(np.array([29, 39]))) == [False, False]
    assert list(params.sparse_groups(np.array([29, 40]))) == [True, False]


def test_mostly_sparse_seed_excludes_sparse_groups_and_warns(
    spark, caplog, monkeypatch
):
    calls = []

    def choose_centres_spy(sample, k, *args, **kwargs):
        calls.append((len(sample), k))
        return choose_centres(sample, k, *args, **kwargs)

    monkeypatch.setattr("tierfold.operators.kmeans.choose_centres", choose_centres_spy)
    vectors = [*np.random.default_rng(0).normal(size=(900, 2)), *[[50, 50]] * 40]
    seed_result = run_seed_round(
        make_points_df(spark, vectors).coalesce(2), FitParams(40), dims=2
    )
    assert (
        "900 of 940 seed points" in caplog.text and "min_group_size=30" in caplog.text
    )
    assert len(seed_result.pool_ids) == 630 and calls == [(940, 400), (1, 40)]


def test_huge_feature_is_retained_unchanged_but_overflows_when_summarised(spark):
    vectors = [[i % 2, i % 5] for i in range(40)]
    params = FitParams(2, OrderedChunks(0.5, 0.5))
    retained = fit(
        make_points_df(spark, [*vectors, [1e300, 0.1]]), params
    ).model.retained
    assert retained.vectors.tolist() == [[1e300, 0.1]]
    with pytest.raises(ModelError, match="overflow"):
        fit(make_points_df(spark, vectors + [[1e300, 0.1]] * 2), params)


@parametrize_queries(
    fits.fit_point_labels,
    fits.fit_pooled_merging,
    fits.fit_repeatable,
    on=["medium_dir"],
)
def test_ordered_fits(outcome, data_dir):
    points = read_valid_rows(data_dir)
    result = outcome.frame("point_id")
    output_dir = outcome.folder
    assert list(result.point_id) == list(points.point_id)
    assert list(result.round_no) == expected_rounds(len(points))
    labels = result.cluster_id
    if "tier" in result:
        labels = labels.where(result.tier == "DS", -1)
    assert set(labels) == set(range(-1, 10))
    assert support.main_group_nmi(points.label, labels) >= 0.8
    assert_model_matches_labels(output_dir, points)
    assert_round_log(support.read_pandas_table(output_dir, "rounds"), len(points))
    input_count = len(support.read_pandas_table(data_dir, "points"))
    assert len(
        support.read_pandas_table(output_dir, "quarantine")
    ) == input_count - len(points)


@parametrize_queries(fits.fit_point_labels, on=["awkward_dir"])
def test_fit_handles_edge_case_points(outcome, data_dir):
    points = read_valid_rows(data_dir)
    result = outcome.frame("point_id")
    assert list(result.round_no) == expected_rounds(len(points))
    assert_model_matches_labels(outcome.folder, points)
    assert_round_log(support.read_pandas_table(outcome.folder, "rounds"), len(points))


@parametrize_queries(fits.fit_random_chunks_mahalanobis, on=["medium_dir"])
def test_fit_over_random_chunks(spark, outcome, data_dir):
    points = read_valid_rows(data_dir)
    result = outcome.frame("point_id")
    chunks = frame(prepare.random_chunks(spark, data_dir), "point_id")
    assert result[["point_id", "chunk"]].equals(chunks)
    assert support.main_group_nmi(points.label, result.cluster_id) >= 0.8
    assert_model_matches_labels(outcome.folder, points)
    log = support.read_pandas_table(outcome.folder, "rounds")
    assert list(log.points_seen) == list(np.bincount(chunks.chunk).cumsum())


@parametrize_queries(fits.fit_embedding_model)
def test_embedding_model_summarises_all_vectors(outcome, data_dir):
    points = read_valid_rows(data_dir, "embeddings", "embedding", "vec_id", 64)
    model = outcome.frame("tier", "cluster_id", "dim")
    by_dim = model.groupby("dim")
    expected = support.Summary.of(column_to_matrix(points.embedding))
    assert list(by_dim.n.sum()) == [len(points)] * 64
    np.testing.assert_allclose(
        [by_dim.sum_x.sum(), by_dim.sum_sq.sum()], expected[1:], atol=1e-9
    )
    assert set(model.cluster_id[model.tier == "DS"]) == {0, 1, 2, 3}
    assert sum(model.tier == "RS") < 40 * 64
    assert_model_matches_labels(outcome.folder, points, "embedding", 64)


@parametrize_queries(fits.fit_scored_against_kmeans, on=["medium_dir"])
def test_fit_scored_against_kmeans(outcome, data_dir):
    result = outcome.frame("method")
    assert set(result.method) == {"chunked", "kmeans"}
    for _, contingency in result.groupby("method"):
        label_counts = read_valid_rows(data_dir).label.value_counts().to_dict()
        assert contingency.groupby("label").points.sum().to_dict() == label_counts
        points = contingency.loc[contingency.index.repeat(contingency.points)]
        np.testing.assert_allclose(
            contingency.nmi, support.nmi(points.label, points.cluster_id)
        )
        assert support.main_group_nmi(points.label, points.cluster_id) >= 0.8


@parametrize_queries(fits.fit_order_sensitivity, on=["medium_dir"])
def test_order_sensitivity(outcome, data_dir):
    result = outcome.frame("point_id")
    for labels in (result.forward_id, result.reverse_id):
        assert support.main_group_nmi(read_valid_rows(data_dir).label, labels) >= 0.8
    dominant_ids = result.groupby("forward_id").reverse_id.transform(
        lambda ids: ids.mode().min()
    )
    matched_ids = dominant_ids.where(result.forward_id != -1, -1)
    assert list(result.stable) == list(result.reverse_id == matched_ids)
    assert not result.stable.all()


def test_resumed_fit_matches_uninterrupted_fit(spark, small_dir, tmp_path):
    resumed_dir = str(tmp_path / "stopped")
    baseline_dir = str(tmp_path / "through")
    tasks = [
        partial(fits.fit_resume_after_stop, spark, small_dir, resumed_dir),
        partial(fits.fit_point_labels, spark, small_dir, baseline_dir),
    ]
    log = frame(run_concurrently(spark, tasks)[0], "round_no")
    assert_round_log(log, len(read_valid_rows(small_dir)))
    assert log.equals(support.read_pandas_table(baseline_dir, "rounds"))
    actual, expected = (
        support.read_pandas_table(d, "labels").set_index("point_id")
        for d in (resumed_dir, baseline_dir)
    )
    assert actual.sort_index().equals(expected.sort_index())


def test_resume_ignores_partial_checkpoint_and_skips_committed_rounds(
    spark, awkward_dir, out, monkeypatch
):
    points = inputs.points(spark, awkward_dir)
    expected = fit(points, FEW_ROUNDS_PARAMS)
    run = ChunkedFit.start(points, FEW_ROUNDS_PARAMS, state_dir=out)
    run.run_until(2)
    commit_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out).rglob("_commit.json")
    }
    # Simulate a partial write left by a crash while checkpointing the third round.
    uncommitted_dir = Path(run.state.latest.folder).with_name(
        f"v{run.state.latest.number + 1:09d}"
    )
    uncommitted_dir.mkdir()
    (uncommitted_dir / "_commit.json.0.draft").write_text(json.dumps({"notes": {}})[:7])

    monkeypatch.delattr(fit_module, "seed_round")
    resumed = ChunkedFit.resume(spark, out, FEW_ROUNDS_PARAMS)
    assert len(resumed.rounds) == 2
    result = resumed.complete()
    assert rows(result.rounds) == rows(expected.rounds)
    assert rows(result.members) == rows(expected.members)
    assert commit_mtimes == {path: path.stat().st_mtime_ns for path in commit_mtimes}
    assert len(list(Path(out).rglob("_commit.json"))) == 1 + resumed.total_rounds


def test_rejects_missing_or_mismatched_checkpoint(spark, awkward_dir, out):
    points = inputs.points(spark, awkward_dir)
    with pytest.raises(FileNotFoundError):
        ChunkedFit.resume(spark, out, FEW_ROUNDS_PARAMS)
    ChunkedFit.start(points, FEW_ROUNDS_PARAMS, state_dir=out)
    with pytest.raises(StateMismatchError, match="was made with"):
        fit(points, dataclasses.replace(FEW_ROUNDS_PARAMS, k=5), state_dir=out)
    with pytest.raises(StateMismatchError, match="other points"):
        fit(points.where("point_id > 0"), FEW_ROUNDS_PARAMS, state_dir=out)


@pytest.mark.parametrize("method", [FEW_ROUNDS_PARAMS.kmeans, FixedStepKMeans()])
def test_fit_is_independent_of_partitioning_and_size_limits(spark, as_if_large, method):
    rng = np.random.default_rng(3)
    vectors = rng.standard_t(2, (9000, 3)) + 30 * rng.integers(0, 2, (9000, 3))
    points = make_points_df(spark, vectors)
    params = dataclasses.replace(FEW_ROUNDS_PARAMS, kmeans=method)
    baseline = fit(points.coalesce(1), params)
    as_if_large()
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        repartitioned = fit(points.repartition(7), params)
        assert rows(baseline.members) == rows(repartitioned.members)
    assert baseline.model.to_arrow().equals(repartitioned.model.to_arrow())


@pytest.mark.parametrize("size", [0, 1, 3, 4])
def test_labels_every_point_in_tiny_inputs(spark, size):
    result = fit(
        make_points_df(spark, [[i, i * i] for i in range(size)]), FitParams(k=2), dims=2
    )
    assert [row.point_id for row in sorted(result.labels.collect())] == list(
        range(size)
    )
    assert max(result.rounds.collect()).points_seen == size


def test_fit_and_predict_accept_labelled_output_with_extra_columns(spark, awkward_dir):
    points = inputs.points(spark, awkward_dir).selectExpr("*", "2.5 AS weight")
    result = fit(points, FEW_ROUNDS_PARAMS)
    assert sum(result.model.counts) - result.model.counts.cs_clusters == points.count()
    assert rows(fit(result.labels, FEW_ROUNDS_PARAMS).labels) == rows(result.labels)
    assert predict(result.labels, result.model.primary).dtypes == result.labels.dtypes


def test_chunking_plan_has_no_interpreted_lambda_functions(spark, capsys):
    chunked, _ = OrderedChunks().cut(make_points_df(spark, [[i] for i in range(250)]))
    chunked.explain(extended=True)
    assert "lambdafunction" not in capsys.readouterr().out
    assert list(frame(chunked, "point_id").chunk + 1) == expected_rounds(250)


def test_rejects_duplicate_ids_that_prevent_chunking(spark):
    points = make_points_df(
        spark, [[i] for i in range(90)], [7] * 30 + list(range(10, 70))
    )
    with pytest.raises(ValueError, match="must be unique"):
        fit(points)


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError, match="at least 1"):
        FitParams(k=0)
    with pytest.raises(ValueError, match="between 0 and 1"):
        OrderedChunks(chunk_fraction=0)


@parametrize_queries(fits.fit_per_source)
def test_fit_per_source(outcome, data_dir):
    output_dir = outcome.folder
    points = read_valid_rows(data_dir).fillna({"source_id": -1})
    result = outcome.frame("point_id").fillna(-1)
    assert result[["point_id", "source_id"]].equals(points[["point_id", "source_id"]])
    logs, models = (
        support.read_pandas_table(output_dir, t).fillna({"source_id": -1})
        for t in ("rounds", "models")
    )
    for source_id, labels in result.groupby("source_id"):
        assert list(labels.round_no) == expected_rounds(len(labels))
        log = logs[logs.source_id == source_id].sort_values(
            "round_no", ignore_index=True
        )
        assert_round_log(log, len(labels))
        model = models[models.source_id == source_id]
        members = labels[labels.cluster_id >= 0]
        assert model.n.sum() == len(labels)
        primary = model[model.tier == "DS"].itertuples()
        support.assert_same_summaries(
            {
                row.cluster_id: support.Summary(row.n, row.sums, row.sumsqs)
                for row in primary
            },
            support.compute_summaries(
                column_to_matrix(points.features[members.index]), members.cluster_id
            ),
        )


def test_per_source_fit_matches_standalone_fit(spark, medium_dir):
    points = inputs.points(spark, medium_dir).withColumn(
        "feed", F.expr("point_id % 7 div 5")
    )
    params = FitParams(10, OrderedChunks(0.3, 0.05))
    grouped_fit = fit_per_group(points, "feed", params, 8)
    for feed, min_points in ((0, 10_000), (1, 3_000)):
        standalone_fit = fit(points.where(F.col("feed") == feed), params)
        members, log, model = (
            df.where(F.col("feed") == feed).drop("feed") for df in grouped_fit
        )
        assert rows(members) == rows(standalone_fit.members[members.columns])
        assert rows(log) == rows(standalone_fit.rounds) and members.count() > min_points
        assert rows(model) == rows(
            spark.createDataFrame(standalone_fit.model.to_arrow())
        )
    seed_stats = log.where("round_no = 1").first()
    assert seed_stats.ds_points < 0.75 * seed_stats.points_seen


def test_splitting_skewed_source_into_blocks_preserves_results(
    spark, awkward_dir, monkeypatch
):
    points = inputs.points(spark, awkward_dir).replace(1, None, "source_id")
    params = dataclasses.replace(
        FEW_ROUNDS_PARAMS, chunking=OrderedChunks(0.5, 0.3), min_group_size=2
    )
    baseline = fit_per_group(points, "source_id", params, 8)
    monkeypatch.setattr("tierfold.operators.group_passes.BLOCK_VALUES", 8 * 10)
    for expected_df, actual_df in zip(
        baseline, fit_per_group(points, "source_id", params, 8)
    ):
        assert rows(expected_df) == rows(actual_df)


@pytest.mark.parametrize(
    "method", [KMeans(0.2, 0.3, 0, 1, 12, 2), FixedStepKMeans(2)], ids=repr
)
def test_multi_pass_fit_of_sources_exceeding_sample_size_matches_standalone_fit(
    spark, monkeypatch, method
):
    monkeypatch.setattr("tierfold.operators.group_passes.BLOCK_VALUES", 2 * 25)
    monkeypatch.setattr(
        "tierfold.operators.group_steps.DEFAULT_SAMPLER", KMeans(0, 0, 0, 1, 12, 1)
    )
    monkeypatch.setattr("tierfold.operators.kmeans.FINE_PASSES", 2)
    monkeypatch.setattr("tierfold.plans.per_group.FEW_REJECTED", 4)
    rng = np.random.default_rng(0)
    heavy_tailed = rng.standard_t(2, (400, 2)) * np.repeat([1, 40], 200)[:, None]
    duplicates = rng.integers(2, size=(90, 2)) * np.repeat([1.0, 9.0], 45)[:, None]
    points = make_points_df(
        spark, np.vstack([heavy_tailed, duplicates, [[3, 4]]]).tolist(), range(491)
    )
    points = points.withColumn(
        "feed", F.expr("int(point_id >= 400) + int(point_id >= 490)")
    )
    params = FitParams(2, OrderedChunks(0.5, 0.5), overcluster=3, kmeans=method)
    standalone_tasks = [
        partial(fit, points.where(F.col("feed") == feed), params) for feed in (0, 1)
    ]
    grouped_fit, *standalone_fits = run_concurrently(
        spark, [partial(fit_per_group, points, "feed", params, 2), *standalone_tasks]
    )
    for feed, standalone_fit in enumerate(standalone_fits):
        members, log, model = (
            df.where(F.col("feed") == feed).drop("feed") for df in grouped_fit
        )
        assert rows(members) == rows(standalone_fit.members[members.columns])
        assert rows(log) == rows(standalone_fit.rounds)
        assert rows(model) == rows(
            spark.createDataFrame(standalone_fit.model.to_arrow())
        )
    assert rows(grouped_fit.labels.where("feed = 2")) == [(490, 2, 2, "RS", -1)]


def test_small_sources_need_fewer_spark_jobs_than_rounds(spark):
    vectors = np.random.default_rng(4).standard_t(2, (600, 2))
    points = make_points_df(spark, vectors).withColumn(
        "feed", F.expr("nullif(point_id % 3, 0)")
    )
    run_fit = partial(fit_per_group, points, "feed", FitParams(3), 2)
    result, job_count = support.count_jobs(spark, run_fit)
    assert result.rounds.count() == 3 * 71 and job_count < 15
    assert result.members.columns == [
        "point_id",
        "feed",
        "round_no",
        "tier",
        "cluster_id",
    ]
    assert_round_log(frame(result.rounds.where("feed IS NULL"), "round_no"), 200)


def test_adding_sources_keeps_job_count_bounded_and_existing_results_unchanged(
    spark, small_dir
):
    points = inputs.points(spark, small_dir)
    is_selected = F.col("point_id") % 37 == 0
    points = points.withColumn(
        "source_id", F.when(is_selected, -1).otherwise(F.col("source_id"))
    )
    (subset_fit, subset_jobs), (full_fit, full_jobs) = (
        support.count_jobs(
            spark, partial(fit_per_group, df, "source_id", FEW_ROUNDS_PARAMS, 8)
        )
        for df in (points.where(is_selected), points)
    )
    assert (
        full_fit.rounds.select("source_id").distinct().count() > 10
        and full_jobs <= subset_jobs + 2
    )
    assert rows(full_fit.members.where("source_id = -1")) == rows(subset_fit.members)
    assert (
        fit_per_group(
            points.limit(0), "source_id", FEW_ROUNDS_PARAMS, 8
        ).members.count()
        == 0
    )
