"""Queries that backfill streaming jobs from stored tables. Each job is stopped midway and restarted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierfold.model import TierCounts
from tierfold.operators.summaries import sums_by_dimension
from tierfold.plans.params import FitParams
from tierfold.queries import inputs
from tierfold.queries.inputs import DIMS
from tierfold.sources.files import resolve_output_folder
from tierfold.sources.tables import read_table
from tierfold.sources.versions import VersionStore
from tierfold.streaming.corrections import CorrectionStream
from tierfold.streaming.models import ModelStream, PrimaryStream, read_published_labels
from tierfold.streaming.monitors import (
    NmiMonitor,
    ChunkingStream,
    OutlierMonitor,
    RoutingStream,
)
from tierfold.streaming.replay import Job, replay_arrivals, replay_lines
from tierfold.streaming.text import TextSummaryStream
from tierfold.streaming.windows import WindowStream

CHUNK_SIZE = 250


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    job_cls: type[Job],
    *job_args,
    after_run=None,
) -> Job:
    output_path = resolve_output_folder(spark, output_dir)
    arrivals = read_table(spark, data_dir, "point_arrivals")
    job_factory = partial(job_cls, spark, output_path, *job_args)
    return replay_arrivals(
        arrivals, f"{output_path}/landing", job_factory, after_run=after_run
    )


def stream_fit_model(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Update the full model with one round per batch, and return the totals after each round."""
    job = _run_backfill(
        spark, data_dir, output_dir, ModelStream, inputs.model(spark, data_dir)
    )
    return job.rounds().select("batch_no", "points_seen", *TierCounts._fields)


def stream_snapshot_labels(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Publish labels for all points seen, midway and at the end, without modifying the model."""
    output_path = resolve_output_folder(spark, output_dir)
    model = inputs.model(spark, data_dir)
    label_store = VersionStore(spark, f"{output_path}/published")
    publish_labels = partial(ModelStream.publish_labels, target=label_store)
    _run_backfill(
        spark, data_dir, output_path, ModelStream, model, after_run=publish_labels
    )
    return read_published_labels(label_store)


def stream_update_primary(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Update the primary clusters incrementally from the stream, and return their final summaries."""
    job = _run_backfill(
        spark, data_dir, output_dir, PrimaryStream, inputs.primary(spark, data_dir)
    )
    return sums_by_dimension(job.summaries(), ["cluster_id"])


def stream_route_points(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Route each incoming point to its tier's folder exactly once, and return the routed points."""
    router = FitParams().router(inputs.model(spark, data_dir))
    job = _run_backfill(spark, data_dir, output_dir, RoutingStream, router)
    return job.routed().select("point_id", "delivery_id", "tier", "cluster_id")


def stream_count_chunks(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Regroup variable-size batches into chunks of 250 points, and return per-chunk statistics."""
    return _run_backfill(
        spark, data_dir, output_dir, ChunkingStream, DIMS, CHUNK_SIZE
    ).chunks()


def stream_hourly_outliers(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the outlier rate and the number of late-arriving points per event-time hour."""
    primary = inputs.primary(spark, data_dir)
    return _run_backfill(spark, data_dir, output_dir, OutlierMonitor, primary).hours()


def stream_running_nmi(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the saved model's cumulative NMI against the ground-truth labels after each batch."""
    primary = inputs.primary(spark, data_dir)
    return _run_backfill(spark, data_dir, output_dir, NmiMonitor, primary).scores()


def stream_apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return per-batch cluster summaries of each point's latest reading, with reassignment counts."""
    job = _run_backfill(
        spark, data_dir, output_dir, CorrectionStream, inputs.primary(spark, data_dir)
    )
    move_cols = "moved_in", "moved_out"
    history = sums_by_dimension(job.history(), ["batch_no", "cluster_id"], *move_cols)
    return history.select(*history.drop(*move_cols).columns, *move_cols)


def stream_sliding_summaries(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return cluster summaries over 24-hour event-time windows that slide every 6 hours.

    ``closed_batch`` is the batch in which the window was finalized.
    """
    job = _run_backfill(
        spark, data_dir, output_dir, WindowStream, inputs.primary(spark, data_dir)
    )
    windows = job.windows().selectExpr(
        "*", "date(start) AS start_day", "hour(start) AS start_hour"
    )
    summaries = sums_by_dimension(
        windows, ["start_day", "start_hour", "cluster_id"], "closed_batch"
    )
    return summaries.select(*summaries.drop("closed_batch").columns, "closed_batch")


def stream_text_summaries(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Summarize points from a text stream by assigned cluster, using cluster id -1 for outliers."""
    output_path = resolve_output_folder(spark, output_dir)
    job_factory = partial(
        TextSummaryStream, spark, output_path, inputs.primary(spark, data_dir)
    )
    job = replay_lines(
        read_table(spark, data_dir, "point_lines"),
        f"{output_path}/landing",
        job_factory,
    )
    return sums_by_dimension(job.summaries(), ["cluster_id"])
