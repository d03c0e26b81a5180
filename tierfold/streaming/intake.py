"""Shared ingestion logic for streaming jobs: batch buffering, deduplication and idempotent replay.

The queue may redeliver a point after an unbounded delay, and the earliest valid arrival must be
kept. Watermarks cannot guarantee that, so ingested ids are tracked in a Parquet ledger instead of
a state store.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierfold.operators.validation import first_per_key, invalid_points, valid_points
from tierfold.sources import files
from tierfold.sources.files import scratch_scope
from tierfold.sources.tables import SCHEMAS, stage, table_path
from tierfold.sources.upserts import AppendLog
from tierfold.sources.versions import Version, VersionStore

# Late rows may be reassigned to a later batch_no; delivered_in always holds the original batch.
DELIVERY_ORDER = ["delivered_in", "delivery_id"]


def clone_session(spark: SparkSession, overrides: dict) -> SparkSession:
    """Clone the session with config overrides, leaving the caller's session unchanged."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | overrides).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def start_stream(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``; if unset, process available files and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@dataclass(frozen=True)
class AdmittedBatch:
    """New points from closed batches. A replay yields the same points with the same ``tag``."""

    tag: str
    points: DataFrame

    def batches(self) -> Iterator[tuple[int, int, AdmittedBatch]]:
        """Yield ``(batch_no, row_count, batch)`` in ascending ``batch_no`` order."""
        for batch_no, row_count in sorted(
            self.points.groupBy("batch_no").count().collect()
        ):
            points = self.points.where(F.col("batch_no") == batch_no)
            yield batch_no, row_count, AdmittedBatch(
                f"{self.tag}-batch-{batch_no}", points
            )


class ArrivalJob(ABC):
    """Base class for jobs that process each point in a landing folder exactly once.

    All state is stored under ``folder``. A ``batch_no`` may span any number of micro-batches and
    restarts: it stays open until a higher one appears or :meth:`close` is called. Late-arriving
    rows are assigned to the last closed batch rather than dropped.
    """

    def __init__(self, spark: SparkSession, folder: str, dims: int):
        self.spark = spark
        self.folder = folder
        self.dims = dims
        self.ledger = VersionStore(spark, f"{folder}/ledger")
        self.seen = AppendLog(self.ledger, "ids", "point_id bigint")
        self.state = VersionStore(spark, f"{folder}/state")

    @abstractmethod
    def handle(self, admitted: AdmittedBatch) -> None:
        """Process new points. Implementations must be idempotent for a given tag."""

    def start(
        self, landing_path: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Stream Parquet files from a folder recursively, up to ``max_files`` per trigger."""
        reader = self.spark.readStream.schema(SCHEMAS["point_arrivals"])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        arrivals = reader.parquet(landing_path, recursiveFileLookup=True)
        writer = arrivals.writeStream.foreachBatch(self.process)
        return start_stream(writer, f"{self.folder}/checkpoint", every)

    def process(self, arrivals: DataFrame, epoch: int) -> None:
        """Process one micro-batch. Pass this to ``foreachBatch`` to use a different source."""
        # Epochs restart at 0 with a new checkpoint, whose new query id keeps the tag unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self._take(arrivals, f"{query_id or 'manual'}-{epoch}", is_last=False)

    def close(self) -> None:
        """Close and process the open batch. Call this only while no query is running."""
        empty_df = self.spark.createDataFrame([], SCHEMAS["point_arrivals"]).limit(0)
        self._take(empty_df, f"close-{self.ledger.count}", is_last=True)

    def quarantine(self) -> DataFrame:
        """Return all invalid arrivals so far, with their rejection ``reason``."""
        return self.ledger.log("quarantine")

    def obsolete(self) -> list[str]:
        """Return ledger paths that the job no longer reads and that are safe to delete."""
        expired = self.ledger.history[:-2]
        flushed = [
            v for v in expired if v.number not in self.ledger.latest.notes["held_in"]
        ]
        buffer_paths = [table_path(version.folder, "held") for version in flushed]
        return [*self.seen.obsolete(), *self.ledger.obsolete("points"), *buffer_paths]

    def _take(self, arrivals: DataFrame, tag: str, is_last: bool) -> None:
        self._handle_latest()
        if not self.ledger.find(tag):
            with scratch_scope(self.spark):
                self._admit(arrivals, tag, is_last)
            self._handle_latest()

    def _handle_latest(self) -> None:
        """Process the points in the latest ledger version unless its completion marker exists."""
        latest = self.ledger.latest
        if latest and not files.exists(
            self.spark, marker_path := f"{latest.folder}/_handled"
        ):
            with scratch_scope(self.spark):
                self.handle(
                    AdmittedBatch(latest.notes["tag"], self.ledger.table("points"))
                )
            files.publish_text(self.spark, marker_path, "")

    def _admit(self, arrivals: DataFrame, tag: str, is_last: bool) -> None:
        """Buffer valid rows of the open (highest) batch and commit the rest as ready to process."""
        prev_notes = self.ledger.latest.notes if self.ledger.latest else {}
        batch_no = F.greatest("batch_no", F.lit(prev_notes.get("closed")).cast("int"))
        batch_nos = {row[0] for row in arrivals.select(batch_no).distinct().collect()}
        batch_nos = sorted(
            {*batch_nos, prev_notes.get("open"), prev_notes.get("closed")} - {None}
        )
        has_open_batch = (
            batch_nos and batch_nos[-1] != prev_notes.get("closed") and not is_last
        )
        open_batch = batch_nos.pop() if has_open_batch else None

        valid, quarantine = self._sort_out(arrivals)
        valid = valid.withColumns(
            {"delivered_in": F.col("batch_no"), "batch_no": batch_no}
        )
        is_open = F.col("batch_no").eqNullSafe(open_batch)
        buffer_versions = prev_notes.get("held_in", [])
        ready = valid.where(~is_open)
        if buffer_versions and open_batch != prev_notes["open"]:
            buffered = self.ledger.log(
                "held", [*map(self.ledger.version, buffer_versions)]
            )
            ready = ready.unionByName(buffered)
            buffer_versions = []
        notes = {
            "tag": tag,
            "open": open_batch,
            "closed": max(batch_nos, default=None),
            "held_in": (
                [*buffer_versions, self.ledger.count + 1] if has_open_batch else []
            ),
        }
        self._record(ready, notes, held=valid.where(is_open), quarantine=quarantine)

    def _sort_out(self, arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split arrivals into valid rows and invalid rows with a rejection ``reason``."""
        return valid_points(arrivals, self.dims), invalid_points(arrivals, self.dims)

    def _record(self, ready: DataFrame, notes: dict, **tables: DataFrame) -> Version:
        """Deduplicate, commit unseen rows as ``points`` and append only their ids to the ledger."""
        deduplicated = first_per_key(ready, "point_id", DELIVERY_ORDER).drop(
            "delivered_in"
        )
        unseen = deduplicated.join(
            self.seen.matching(ready, "point_id"), "point_id", "left_anti"
        )
        points = stage(unseen.select(*deduplicated.columns))
        return self.seen.append(points, notes, points=points, **tables)
