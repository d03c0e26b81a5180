"""Running cluster summaries of points streamed from a directory of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierfold.model import Clusters
from tierfold.operators.assign import predict
from tierfold.operators.summaries import summarize
from tierfold.sources.tables import SUMMARY_SCHEMA, table_path
from tierfold.sources.text import select_invalid_lines, select_valid_lines, parse_lines
from tierfold.sources.versions import VersionStore
from tierfold.streaming.intake import clone_session, start_stream


class TextSummaryStream:
    """Aggregates streamed points by cluster using a fixed model; unassigned points get ID -1.

    The totals are stored as streaming aggregation state, so a restart never double-counts a file.
    """

    def __init__(self, spark: SparkSession, folder: str, primary: Clusters):
        self.spark = spark
        self.folder = folder
        self.primary = primary
        self.state = VersionStore(spark, f"{folder}/state")

    def start(self, landing_dir: str, every: str | None = None) -> list[StreamingQuery]:
        """Start two queries: one for the summaries, one for the quarantine."""
        dims = self.primary.dims
        reader = self._session().readStream.schema("line string")
        parsed_df = parse_lines(
            reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True), dims
        )
        totals_df = summarize(
            predict(select_valid_lines(parsed_df), self.primary), ["cluster_id"], dims
        )
        quarantine_writer = select_invalid_lines(parsed_df, dims).writeStream.format(
            "parquet"
        )
        writers = {
            "summaries": totals_df.writeStream.outputMode("complete").foreachBatch(
                self._publish
            ),
            "quarantine": quarantine_writer.option(
                "path", table_path(self.folder, "quarantine")
            ),
        }
        return [
            start_stream(writer, f"{self.folder}/checkpoint/{name}", every)
            for name, writer in writers.items()
        ]

    def summaries(self) -> DataFrame:
        if not self.state.latest:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return self.state.table("summaries")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, "quarantine"))

    def _session(self) -> SparkSession:
        """Clone the session with shuffle partitions capped, as state is one row per cluster."""
        configured_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = min(configured_partitions, len(self.primary) + 1)
        return clone_session(
            self.spark, {"spark.sql.shuffle.partitions": num_partitions}
        )

    def _publish(self, totals_df: DataFrame, epoch_id: int) -> None:
        self.state.commit({"epoch": epoch_id}, summaries=totals_df)
