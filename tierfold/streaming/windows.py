"""Cluster summaries over sliding event-time windows on an unbounded stream.

Processing has two stages. The first separates out late records, because Spark would drop them
silently and only checks lateness at millisecond precision. The second runs a watermarked query over
the remaining records: it deduplicates them, aggregates by window, writes each window once, and
evicts state older than the watermark.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.model import Clusters
from tierfold.operators.assign import predict
from tierfold.operators.summaries import summarize
from tierfold.operators.validation import first_per_key, with_invalid_reason
from tierfold.sources import files
from tierfold.sources.tables import (
    SUMMARY_SCHEMA,
    kept_on_disk,
    table_path,
    write_table,
)
from tierfold.sources.versions import Version
from tierfold.streaming.intake import (
    DELIVERY_ORDER,
    AdmittedBatch,
    ArrivalJob,
    clone_session,
    start_stream,
)

WINDOWS_SCHEMA = (
    f"start timestamp_ntz, end timestamp_ntz, {SUMMARY_SCHEMA}, closed_batch int"
)

_MICROSECOND = timedelta(microseconds=1)

# SQL expression for event_ts in Unix epoch microseconds, independent of the session time zone.
_EVENT_MICROS = (
    "bigint(cast(event_ts - TIMESTAMP_NTZ '1970-01-01' AS decimal(19, 6)) * 1000000)"
)

# Spark's watermark starts at the Unix epoch, so the query shifts event times forward by at least
# this offset to avoid dropping pre-1970 events.
_EPOCH_OFFSET = timedelta(days=366 * 1970)


def _format_interval(duration: timedelta) -> str:
    return f"{duration // _MICROSECOND} microseconds"


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``length`` that start every ``slide``, aligned to 1970-01-01 00:00 UTC.

    ``patience`` is the watermark delay relative to the maximum event time. A window closes once
    the watermark reaches its end.
    """

    length: timedelta = timedelta(hours=24)
    slide: timedelta = timedelta(hours=6)
    patience: timedelta = timedelta(hours=6)

    def __post_init__(self):
        if not timedelta(0) < self.slide <= self.length or self.patience < timedelta(0):
            raise ValueError(
                "slide must be positive and at most length, and patience not negative"
            )
        if any(
            duration.microseconds % 1000
            for duration in (self.length, self.slide, self.patience)
        ):
            raise ValueError("a watermark counts whole milliseconds")

    @property
    def head_start(self) -> timedelta:
        """The event-time offset, a multiple of ``slide`` to preserve window boundaries."""
        return (_EPOCH_OFFSET // self.slide + 1) * self.slide


class WindowStream(ArrivalJob):
    """Aggregates arrivals by window and cluster using a fixed model; unassigned points get ID -1.

    A record is late if its event time is at or before the watermark set by earlier batches.
    On-time records are deduplicated on ``point_id`` and ``event_ts``, keeping the first. Records
    whose event time is null or after their arrival time are quarantined and do not advance the
    watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        primary: Clusters,
        window_config: SlidingWindows = SlidingWindows(),
    ):
        super().__init__(spark, folder, primary.dims)
        self.primary, self.shape = primary, window_config
        self.checkpoint = f"{folder}/windows-checkpoint"

    def handle(self, batch: AdmittedBatch) -> None:
        version = self.ledger.find(batch.tag)
        if version.notes["cutoffs"]:
            self._add_up(version)

    def closed_windows(self) -> DataFrame:
        """Return finalized window summaries, each with the batch whose watermark closed it."""
        if not self._has_run():
            return self.spark.createDataFrame([], WINDOWS_SCHEMA)
        return self.spark.read.schema(WINDOWS_SCHEMA).parquet(
            table_path(self.folder, "windows")
        )

    def open_windows(self) -> DataFrame:
        """Return a snapshot of the open windows in the state store, with null ``closed_batch``."""
        if not self._has_run():
            return self.spark.createDataFrame([], WINDOWS_SCHEMA)
        # The state value holds the aggregation buffers in aggregate expression order.
        sum_cols, sumsq_cols = (
            [f"{name}{j}" for j in range(self.dims)] for name in ("sum", "sumsq")
        )
        buffer_schema = f"struct<n: bigint, {', '.join(f'{name}: double' for name in sum_cols + sumsq_cols)}>"
        state_df = self._stored_state("stateStoreSave")
        buffers_df = state_df.withColumn(
            "value", F.col("value").cast(buffer_schema)
        ).select("key.*", "value.*")
        totals_df = buffers_df.withColumns(
            {"sums": F.array(*sum_cols), "sumsqs": F.array(*sumsq_cols)}
        )
        scratch_dir = files.create_scratch_folder(self.spark)
        write_table(self._as_windows(totals_df, F.lit(None)), scratch_dir, "open")
        return self.spark.read.schema(WINDOWS_SCHEMA).parquet(
            table_path(scratch_dir, "open")
        )

    def windows(self) -> DataFrame:
        return self.closed_windows().union(self.open_windows())

    def remembered_arrivals(self) -> int:
        """Return the number of records in the deduplication state store."""
        return self._stored_state("dedupe").count() if self._has_run() else 0

    def too_late(self) -> DataFrame:
        """Return all late records, with their lateness in microseconds in ``behind``."""
        return self.ledger.log("too_late")

    def _admit(self, arrivals_df: DataFrame, tag: str, is_last: bool) -> None:
        # Persist the micro-batch, or every action would re-read all its rows and columns.
        with kept_on_disk(arrivals_df):
            super()._admit(arrivals_df, tag, is_last)

    def _sort_out(self, arrivals_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        invalid_time_reason = F.when(F.isnull("event_ts"), "no_time").when(
            F.col("event_ts") > F.col("arrived_ts"), "future_time"
        )
        checked_df = with_invalid_reason(arrivals_df, self.dims)
        checked_df = checked_df.withColumn(
            "reason", F.coalesce("reason", invalid_time_reason)
        )
        return checked_df.where("reason IS NULL").drop("reason"), checked_df.where(
            "reason IS NOT NULL"
        )

    def _record(
        self, ready_df: DataFrame, metadata: dict, **tables: DataFrame
    ) -> Version:
        """Commit on-time records as ``points``, along with late records and batch watermarks."""
        watermark_metadata, on_time_df, late_df = self._screen(ready_df)
        return self.ledger.commit(
            metadata | watermark_metadata, points=on_time_df, too_late=late_df, **tables
        )

    def _screen(self, ready_df: DataFrame) -> tuple[dict, DataFrame, DataFrame]:
        """Return watermarks, deduplicated on-time records with cluster IDs, and late records."""
        watermark = self.ledger.latest.notes["cutoff"] if self.ledger.latest else None
        max_event_times_df = ready_df.groupBy("batch_no").agg(
            F.max(F.expr(_EVENT_MICROS))
        )
        active_watermark = F.when(F.lit(False), 0)
        batch_watermarks = []
        for batch_no, max_event_micros in sorted(max_event_times_df.collect()):
            active_watermark = active_watermark.when(
                F.col("batch_no") == batch_no, watermark
            )
            watermark = max(
                {watermark, max_event_micros - self.shape.patience // _MICROSECOND}
                - {None}
            )
            batch_watermarks.append([batch_no, watermark])

        arrivals_df = ready_df.withColumn(
            "behind", active_watermark - F.expr(_EVENT_MICROS)
        )
        on_time_df = arrivals_df.where("behind IS NULL OR behind < 0").selectExpr(
            "struct(point_id, event_ts) AS reading", "features", *DELIVERY_ORDER
        )
        # Within a micro-batch, dropDuplicates would keep an arbitrary row rather than the first.
        deduped_df = first_per_key(on_time_df, "reading", DELIVERY_ORDER).select(
            "reading.*", "features"
        )
        metadata = {"cutoff": watermark, "cutoffs": batch_watermarks}
        return (
            metadata,
            predict(deduped_df, self.primary),
            arrivals_df.where("behind >= 0"),
        )

    def _add_up(self, version: Version) -> None:
        """Run the watermarked aggregation through this version and write any finalized windows."""
        window_config = self.shape
        schema = self.ledger.table("points", version).schema
        reader = self._session().readStream.schema(schema)
        windowed_df = (
            reader.parquet(table_path(f"{self.ledger.root}/v*", "points"))
            .withColumn(
                "clock",
                F.col("event_ts").cast("timestamp_ltz") + window_config.head_start,
            )
            .withWatermark("clock", _format_interval(window_config.patience))
            .dropDuplicates(["point_id", "clock"])
            .select(
                "*",
                F.window(
                    "clock",
                    _format_interval(window_config.length),
                    _format_interval(window_config.slide),
                ),
            )
        )
        window_end = F.unix_micros("window.end")
        closed_batch = F.when(F.lit(False), 0)
        for batch_no, watermark in version.notes["cutoffs"]:
            shifted_watermark = watermark + window_config.head_start // _MICROSECOND
            closed_batch = closed_batch.when(window_end <= shifted_watermark, batch_no)
        totals_df = summarize(windowed_df, ["window", "cluster_id"], self.dims)
        writer = self._as_windows(totals_df, closed_batch).writeStream.format("parquet")
        writer = writer.option("path", table_path(self.folder, "windows"))
        start_stream(writer, self.checkpoint, every=None).awaitTermination()

    def _as_windows(self, totals_df: DataFrame, closed_batch: Column) -> DataFrame:
        window_bounds = (
            (F.col("window")[name] - self.shape.head_start)
            .cast("timestamp_ntz")
            .alias(name)
            for name in ("start", "end")
        )
        summary_cols = "cluster_id", "n", "sums", "sumsqs"
        return totals_df.select(
            *window_bounds,
            *summary_cols,
            closed_batch.cast("int").alias("closed_batch"),
        )

    def _stored_state(self, operator_name: str) -> DataFrame:
        session = self._session()
        operators_df = session.read.format("state-metadata").load(self.checkpoint)
        operator_id = (
            operators_df.where(F.col("operatorName") == operator_name)
            .first()
            .operatorId
        )
        return (
            session.read.format("statestore")
            .option("operatorId", operator_id)
            .load(self.checkpoint)
        )

    def _has_run(self) -> bool:
        return any(
            map(str.isdigit, files.list_names(self.spark, f"{self.checkpoint}/commits"))
        )

    def _session(self) -> SparkSession:
        settings = {
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        }
        return clone_session(self.spark, settings)
