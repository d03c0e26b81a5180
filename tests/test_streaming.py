import shutil
import time
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import support
from tests.support import (
    frame,
    column_to_matrix,
    parametrize_queries,
    read_saved_summaries,
)
from tierfold import FitParams
from tierfold.queries import inputs, streams
from tierfold.sources.tables import read_table
from tierfold.sources.versions import VersionStore
from tierfold.streaming.corrections import CorrectionStream
from tierfold.streaming.intake import ArrivalJob, start_stream
from tierfold.streaming.models import ModelStream, PrimaryStream
from tierfold.streaming.monitors import (
    NmiMonitor,
    ChunkingStream,
    OutlierMonitor,
    RoutingStream,
)
from tierfold.streaming.replay import replay_arrivals


def replay_batches(data_dir):
    """Return deduplicated arrivals with their primary cluster ids, and the final clusters."""
    points = support.read_first_arrivals(data_dir).assign(direct_id=-1)
    clusters = read_saved_summaries(data_dir, "primary_clusters")
    for _, batch in points.groupby("batch_no"):
        labels = support.assign_by_vote(column_to_matrix(batch.features), clusters, 2.8)
        points.loc[batch.index, "direct_id"] = labels
        clusters = support.add_accepted_points(
            clusters, column_to_matrix(batch.features), labels
        )
    return points, clusters


def readings(spark, records):
    """Build 1-D arrivals from (batch_no, point_id, value) records given in delivery order."""
    deliveries = [
        (delivery_id, *ids, None, value)
        for delivery_id, (*ids, value) in enumerate(records)
    ]
    return support.make_arrivals_df(spark, deliveries)


def count_saved_points(data_dir, table_name):
    return support.read_pandas_table(data_dir, table_name).n.sum()


@parametrize_queries(streams.stream_update_primary)
def test_primary_stream_matches_brute_force(outcome, data_dir):
    _, expected = replay_batches(data_dir)
    result = outcome.frame("cluster_id", "dim")
    actual = {
        i: support.Summary(dims.n.max(), dims.sum_x, dims.sum_sq)
        for i, dims in result.groupby("cluster_id")
    }
    support.assert_same_summaries(actual, expected)


@parametrize_queries(streams.stream_fit_model)
def test_model_stream_accounts_for_every_point(spark, outcome, data_dir):
    points, _ = replay_batches(data_dir)
    accepted_by_batch = (points.direct_id >= 0).groupby(points.batch_no)
    n_primary, n_micro = (
        count_saved_points(data_dir, f"{tier}_clusters")
        for tier in ("primary", "micro")
    )
    log = outcome.frame("batch_no")
    assert list(log.batch_no) == list(accepted_by_batch.groups)
    assert list(log.points_seen) == list(accepted_by_batch.size().cumsum())
    assert list(log.ds_points) == list(n_primary + accepted_by_batch.sum().cumsum())
    totals = log.ds_points + log.cs_points + log.rs_points
    assert list(totals) == list(log.points_seen + n_primary + n_micro)
    assert (
        log.cs_points.is_monotonic_increasing
        and (log.cs_points >= 2 * log.cs_clusters).all()
    )
    assert log.cs_clusters.diff().max() <= 100 and log.rs_points.max() < 100
    assert len(VersionStore(spark, f"{outcome.folder}/state").history) == len(log)


@parametrize_queries(streams.stream_snapshot_labels)
def test_snapshot_matches_brute_force_on_saved_logs(spark, outcome, data_dir):
    points, primary = replay_batches(data_dir)
    result = outcome.frame("point_id")
    assert result[["point_id", "batch_no"]].equals(points[["point_id", "batch_no"]])
    assert list(result.direct_id.fillna(-1)) == list(points.direct_id)
    support.assert_duplicates_agree(
        column_to_matrix(points.features), result.cluster_id, result.batch_no
    )

    state = VersionStore(spark, f"{outcome.folder}/state")
    support.assert_same_summaries(
        read_saved_summaries(state.latest.folder, "primary_clusters"), primary
    )
    micro = read_saved_summaries(state.latest.folder, "micro_clusters")
    targets = dict(
        zip(
            micro,
            support.assign_by_vote([s.centroid for s in micro.values()], primary, 3),
        )
    )
    for merge in sorted(state.log("run_merges").collect()):
        targets[merge.cluster_id] = targets[merge.merged_into]
    expected = dict(zip(points.point_id, points.direct_id))
    members = state.log("run_members").where("tier = 'CS'").collect()
    expected |= {member.point_id: targets[member.cluster_id] for member in members}
    assert list(result.cluster_id) == list(expected.values())
    micro_point_count = sum(summary.n for summary in micro.values())
    assert len(members) == micro_point_count - count_saved_points(
        data_dir, "micro_clusters"
    )


@pytest.mark.parametrize(
    ("kind", "settings", "result"),
    [
        (PrimaryStream, lambda model: [model.primary], PrimaryStream.summaries),
        (ModelStream, lambda model: [model], ModelStream.rounds),
        (
            RoutingStream,
            lambda model: [FitParams().router(model)],
            RoutingStream.routed,
        ),
        (ChunkingStream, lambda model: [model.dims, 25], ChunkingStream.chunks),
        (OutlierMonitor, lambda model: [model.primary], OutlierMonitor.hours),
        (NmiMonitor, lambda model: [model.primary], NmiMonitor.scores),
        (CorrectionStream, lambda model: [model.primary], CorrectionStream.history),
    ],
    ids=[
        "primary",
        "model",
        "routing",
        "chunking",
        "outliers",
        "agreement",
        "corrections",
    ],
)
def test_output_is_independent_of_replays_and_micro_batch_boundaries(
    spark, awkward_dir, tmp_path, kind, settings, result
):
    arrivals = read_table(spark, awkward_dir, "point_arrivals")
    model = inputs.model(spark, awkward_dir)
    baseline = kind(spark, str(tmp_path / "at_once"), *settings(model))
    baseline.process(arrivals, epoch=0)
    baseline.close()
    # Batch 2 is split over three micro-batches, with a replay and restarts in between.
    epoch_expr = (
        "CASE batch_no WHEN 1 THEN 0 WHEN 2 THEN pmod(delivery_id, 3) ELSE 2 END"
    )
    for epoch in (0, 0, 1, 2):
        restarted = kind(spark, str(tmp_path / "restarted"), *settings(model))
        restarted.process(arrivals.where(f"{epoch_expr} = {epoch}"), epoch)
    restarted.close()
    expected, actual = (
        result(job).drop("features").toArrow() for job in (baseline, restarted)
    )
    support.assert_same_table(actual, expected)
    invalid_count = arrivals.count() - len(
        support.read_valid_rows(awkward_dir, "point_arrivals")
    )
    assert restarted.quarantine().count() == invalid_count


def test_late_arrivals_count_towards_last_closed_batch(spark, awkward_dir, out):
    arrivals = read_table(spark, awkward_dir, "point_arrivals")
    job = NmiMonitor(spark, out, inputs.primary(spark, awkward_dir))
    is_late = "batch_no = 1 AND delivery_id % 2 = 0"
    job.process(arrivals.where(f"NOT ({is_late})"), epoch=0)
    job.close()
    job.process(arrivals.where(is_late), epoch=1)
    scores = frame(job.scores(), "batch_no")
    labelled = frame(job.ledger.log("points").dropna(subset="label"), "batch_no")
    assert list(scores.batch_no) == list(labelled.batch_no.unique())
    assert scores.points_seen.iloc[-1] == len(labelled)
    assert support.rows(job.ledger.table("points").select("batch_no").distinct()) == [
        (9,)
    ]
    assert job.seen.read().count() == len(support.read_first_arrivals(awkward_dir))


@parametrize_queries(streams.stream_hourly_outliers, on=["medium_dir"])
def test_each_batch_writes_only_affected_hours(spark, outcome, data_dir):
    points = support.read_first_arrivals(data_dir)
    hours_per_batch = points.event_ts.dt.floor("h").groupby(points.batch_no).nunique()
    versions = VersionStore(spark, f"{outcome.folder}/state").history
    rows_written = [
        len(support.read_pandas_table(version.folder, "hours")) for version in versions
    ]
    assert rows_written == list(hours_per_batch) and len(rows_written) == 12


def test_ledger_writes_only_new_ids_per_batch(spark, out):
    class NoOpJob(ArrivalJob):
        def handle(self, batch):
            pass

    job = NoOpJob(spark, out, dims=1)
    for batch_no in range(1, 13):
        sparse_id_records = [(batch_no, (i << 21) + batch_no, 1.0) for i in range(50)]
        job.process(readings(spark, [*sparse_id_records, (batch_no, 1, 1.0)]), batch_no)
    job.close()
    assert [
        len(support.read_pandas_table(v.folder, "ids")) for v in job.ledger.history
    ] == [0] + [50] * 12


def test_redelivered_row_or_batch_does_not_revert_corrections(spark, out):
    arrivals = readings(
        spark, [(1, 7, 0.5), (1, 8, 1), (2, 7, 100), (3, 9, 99), (4, 7, None)]
    )
    job = CorrectionStream(spark, out, support.make_clusters([[0], [100]]))
    job.process(arrivals, epoch=0)
    job.close()
    before = support.rows(job.readings.read()), support.rows(job.history())
    assert [(row[0], row[-1]) for row in before[0]] == [(7, 1), (8, 0), (9, 1)]
    for epoch, replay_filter in enumerate(["delivery_id = 0", "batch_no = 1"], start=1):
        job.process(arrivals.where(replay_filter), epoch)
        assert (
            support.rows(job.readings.read()),
            support.rows(job.history()),
        ) == before


def test_correction_retracts_extreme_reading_without_precision_loss(spark, out):
    first_batch = [(1, 1, 1e200), (1, 2, -1e30), (1, 3, 0.1), (1, 4, 5e-324)]
    job = CorrectionStream(spark, out, support.make_clusters([[100]]))
    job.process(
        readings(spark, [*first_batch, (2, 1, 100.0), (2, 2, 101.0), (2, 4, 0.0)]),
        epoch=0,
    )
    job.close()
    assert support.rows(job.history()) == [
        (1, -1, 4, 0, 4, [1e200], [np.inf]),
        (1, 0, 0, 0, 0, [0.0], [0.0]),
        (2, -1, 0, 2, 2, [0.1], [0.1 * 0.1]),
        (2, 0, 2, 0, 2, [201.0], [20201.0]),
    ]
    assert [
        len(support.read_pandas_table(v.folder, "readings")) for v in job.state.history
    ] == [4, 3]


def test_corrections_read_micro_batch_once_and_handle_null_ids_and_values(spark, out):
    first_batch = [(1, 7, 0.5), (1, 7, 1.0), (1, None, 2.0)]
    second_batch = [(2, 7, 100.0), (2, None, 0.25)]
    records = [*first_batch, *second_batch, (2, 8, None)]
    arrivals, read_counter = support.with_read_counter(readings(spark, records))
    job = CorrectionStream(spark, out, support.make_clusters([[0], [100]]))
    job.process(arrivals, epoch=0)
    job.close()
    # A reading with a null id never replaces a reading from an earlier batch.
    assert support.rows(job.history().where("cluster_id >= 0").drop("sumsqs")) == [
        (1, 0, 2, 0, 2, [3.0]),
        (1, 1, 0, 0, 0, [0.0]),
        (2, 0, 1, 1, 2, [2.25]),
        (2, 1, 1, 0, 1, [100.0]),
    ]
    assert job.quarantine().count() == 1
    assert read_counter.value == len(records)


def test_reassignments_are_counted_without_rescanning_changes(spark, out, monkeypatch):
    original_commit = VersionStore.commit
    shared_files = []

    def spy_commit(store, metadata, **tables):
        if "summaries" in tables:
            shared_files.append(
                {*tables["summaries"].inputFiles()} & {*tables["readings"].inputFiles()}
            )
        return original_commit(store, metadata, **tables)

    monkeypatch.setattr(VersionStore, "commit", spy_commit)
    first_batch = [(1, 7, 0.5), (1, 8, 100.0), (1, 9, 1.0), (1, None, 2.0)]
    corrections = [(2, 7, 101.0), (2, 7, 99.0), (2, 8, 0.25), (2, 9, 1.5), (2, 9, None)]
    job = CorrectionStream(spark, out, support.make_clusters([[0], [100]]))
    job.process(readings(spark, [*first_batch, *corrections]), epoch=0)
    job.close()
    assert support.rows(
        job.history().where("batch_no = 2").drop("batch_no", "sumsqs")
    ) == [
        (-1, 0, 0, 0, [0.0]),
        (0, 1, 1, 3, [3.75]),
        (1, 1, 1, 1, [99.0]),
    ]
    assert shared_files == [set(), set()]


def test_stream_resumes_after_obsolete_folders_are_deleted(spark, awkward_dir, out):
    def delete_obsolete(job):
        for folder in job.obsolete():
            shutil.rmtree(folder, ignore_errors=True)

    arrivals = read_table(spark, awkward_dir, "point_arrivals")
    job_factory = partial(ModelStream, spark, out, inputs.model(spark, awkward_dir))
    job = replay_arrivals(
        arrivals, f"{out}/landing", job_factory, runs=4, after_run=delete_obsolete
    )
    points, _ = replay_batches(awkward_dir)
    assert list(frame(job.snapshot(), "point_id").direct_id.fillna(-1)) == list(
        points.direct_id
    )
    assert len([*Path(out).rglob("micro_clusters.parquet")]) == 2


def test_points_are_processed_exactly_once_after_mid_batch_failure(
    spark, awkward_dir, out
):
    class FailingVersionStore(VersionStore):
        def commit(self, metadata, **tables):
            if self.count == 2:
                raise OSError("made-up failure")
            return super().commit(metadata, **tables)

    primary = inputs.primary(spark, awkward_dir)
    landing_dir = f"{out}/landing"
    read_table(spark, awkward_dir, "point_arrivals").write.parquet(landing_dir)
    job = PrimaryStream(spark, out, primary)
    job.state = FailingVersionStore(spark, job.state.root)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.start(landing_dir).awaitTermination()
    job = PrimaryStream(spark, out, primary)
    job.start(landing_dir).awaitTermination()
    job.close()
    _, expected = replay_batches(awkward_dir)
    assert np.array_equal(job.primary.sums, [expected[i].sums for i in range(10)])


def test_running_stream_ingests_new_files_and_is_queryable(spark, awkward_dir, out):
    arrivals = read_table(spark, awkward_dir, "point_arrivals")
    landing_dir = f"{out}/landing"
    points, _ = replay_batches(awkward_dir)
    arrivals.where("batch_no <= 2").coalesce(1).write.parquet(landing_dir)
    job = ModelStream(spark, out, inputs.model(spark, awkward_dir))
    query = job.start(landing_dir, every="100 milliseconds", max_files=1)
    try:
        query.processAllAvailable()
        assert job.snapshot().count() == sum(points.batch_no == 1)
        arrivals.where("batch_no = 5").coalesce(1).write.mode("append").parquet(
            landing_dir
        )
        deadline = time.monotonic() + 120
        while job.state.count < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
        assert max(job.rounds().collect()).points_seen == sum(points.batch_no <= 2)
    finally:
        query.stop()


def test_points_are_processed_exactly_once_after_checkpoint_reset(
    spark, awkward_dir, out
):
    arrivals = read_table(spark, awkward_dir, "point_arrivals")
    landing_dir = f"{out}/landing"
    for run_no, batch_filter in enumerate(["batch_no <= 2", "batch_no > 2"]):
        arrivals.where(batch_filter).write.mode("append").parquet(landing_dir)
        job = ChunkingStream(spark, out, dims=8, size=25)
        stream = spark.readStream.schema(arrivals.schema).parquet(landing_dir)
        writer = stream.writeStream.foreachBatch(job.process)
        start_stream(
            writer, f"{out}/checkpoint-{run_no}", every=None
        ).awaitTermination()
    job.close()
    expected = support.read_first_arrivals(awkward_dir).point_id
    assert list(frame(job.points(), "point_id").point_id) == list(expected)


def test_stream_fails_when_max_micro_clusters_is_exceeded(spark, awkward_dir, out):
    model = inputs.model(spark, awkward_dir)
    params = FitParams(max_micro_clusters=1)
    arrivals = read_table(spark, awkward_dir, "point_arrivals")
    with pytest.raises(StreamingQueryException, match="exceed max_micro_clusters=1"):
        replay_arrivals(
            arrivals, f"{out}/landing", partial(ModelStream, spark, out, model, params)
        )


def test_text_stream_counts_each_line_exactly_once(spark, awkward_dir, out):
    streams.stream_text_summaries(spark, awkward_dir, out)
    summaries = frame(
        streams.stream_text_summaries(spark, awkward_dir, out), "cluster_id"
    )
    n_rejected = spark.read.parquet(f"{out}/quarantine.parquet").count()
    n_lines = len(support.read_pandas_table(awkward_dir, "point_lines"))
    assert (
        n_rejected > 0 and summaries.n[summaries.dim == 0].sum() + n_rejected == n_lines
    )
