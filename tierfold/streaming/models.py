"""Streaming model updates: each ``batch_no`` is scored against the previous batch's model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.functions.scoring import Rule
from tierfold.model import PRIMARY, Clusters, Model
from tierfold.operators.assign import PRIMARY_RULE, summarize_accepted
from tierfold.operators.run_logs import label_members
from tierfold.operators.tally import TablePoints
from tierfold.operators.validation import last_per_key
from tierfold.plans.params import FitParams
from tierfold.plans.updates import ModelStore
from tierfold.sources.files import scratch_scope
from tierfold.sources.models import MODEL_TABLES, load_primary
from tierfold.sources.tables import stage
from tierfold.sources.upserts import AppendLog
from tierfold.sources.versions import VersionStore
from tierfold.streaming.intake import AdmittedBatch, ArrivalJob

ROUNDS_SCHEMA = (
    "points_seen bigint, ds_points bigint, cs_clusters bigint, cs_points bigint, "
    "rs_points bigint, round_no int, batch_no int"
)
SNAPSHOT_SCHEMA = "point_id bigint, batch_no int, direct_id bigint, cluster_id bigint"


def _get_label_log(versions: VersionStore) -> AppendLog:
    def get_latest_labels(labels: DataFrame) -> DataFrame:
        return last_per_key(labels, "point_id", "version")

    return AppendLog(
        versions, "labels", f"{SNAPSHOT_SCHEMA}, version int", get_latest_labels
    )


def read_published_labels(versions: VersionStore) -> DataFrame:
    """Read the label table maintained by :meth:`ModelStream.publish_labels`."""
    return _get_label_log(versions).read().drop("version")


class PrimaryStream(ArrivalJob):
    """Adds accepted points to the primary clusters and commits the clusters after each batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: Clusters,
        rule: Rule = PRIMARY_RULE,
    ):
        super().__init__(spark, folder, initial.dims)
        latest = self.state.latest
        self.primary = (
            load_primary(spark, latest.folder, self.dims) if latest else initial
        )
        self.rule = rule

    def handle(self, admitted: AdmittedBatch) -> None:
        for _, row_count, batch in admitted.batches():
            if not self.state.find(batch.tag):
                points = TablePoints.of(batch.points, self.dims, row_count)
                updated_primary = self.primary + summarize_accepted(
                    points, self.primary, self.rule
                )
                summaries = self.spark.createDataFrame(
                    updated_primary.to_arrow()
                ).coalesce(1)
                self.state.commit({"tag": batch.tag}, primary_clusters=summaries)
                self.primary = updated_primary

    def summaries(self) -> DataFrame:
        if self.state.latest:
            return self.state.table("primary_clusters")
        return self.spark.createDataFrame(self.primary.to_arrow())


class ModelStream(ArrivalJob):
    """Runs a full clustering round and commits a complete model version for each batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: Model,
        params: FitParams = FitParams(),
    ):
        super().__init__(spark, folder, initial.dims)
        self.store = ModelStore(self.state, initial, params)

    def handle(self, admitted: AdmittedBatch) -> None:
        for batch_no, row_count, batch in admitted.batches():
            self.store.apply(batch.points, batch.tag, row_count, batch_no=batch_no)

    def rounds(self) -> DataFrame:
        """Return the running totals after each batch, including points from the initial model."""
        if not self.state.latest:
            return self.spark.createDataFrame([], ROUNDS_SCHEMA)
        return last_per_key(self.state.log("rounds"), "batch_no", "round_no")

    def snapshot(self) -> DataFrame:
        """Label all points so far as if the run ended now. Safe to call while the stream runs.

        ``direct_id`` is the primary cluster that accepted the point on arrival, or null if none.
        """
        state = self.state.frozen()
        if not state.latest:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        members = state.log("run_members")
        is_direct = F.col("tier") == PRIMARY
        direct_labels = members.where(is_direct).selectExpr(
            "point_id", "batch_no", "cluster_id AS direct_id", "cluster_id"
        )
        labels = label_members(
            members.where(~is_direct).select(
                "point_id", "tier", "cluster_id", "round_no"
            ),
            state.log("run_merges"),
            state.table("micro_clusters"),
            load_primary(self.spark, state.latest.folder, self.dims),
            self.store.params.absorb_rule,
        )
        arrival_batches = members.where(F.col("routed_tier") != PRIMARY).select(
            "point_id", "batch_no"
        )
        indirect_labels = arrival_batches.join(
            labels.select("point_id", "cluster_id"), "point_id"
        )
        return direct_labels.unionByName(indirect_labels, allowMissingColumns=True)

    def publish_labels(self, target: VersionStore) -> DataFrame:
        """Upsert new and changed snapshot labels by ``point_id`` and return the published table."""
        published = read_published_labels(target)
        last_batch_no = target.latest and target.latest.notes["batch_no"]
        # Labels of points assigned to a primary cluster on arrival never change.
        is_final = F.col("direct_id").isNotNull() & (
            F.col("batch_no") < F.lit(last_batch_no)
        )
        may_change = ~is_final.eqNullSafe(True)
        with scratch_scope(self.spark):
            current, existing = (
                df.where(may_change) for df in (self.snapshot(), published)
            )
            changes = stage(current.subtract(existing))
            max_batch_no = changes.agg(F.max("batch_no")).first()[0]
            notes = {
                "batch_no": max({last_batch_no, max_batch_no} - {None}, default=None)
            }
            _get_label_log(target).append(
                changes.withColumn("version", F.lit(target.count + 1)), notes
            )
        return read_published_labels(target)

    def obsolete(self) -> list[str]:
        """Return obsolete ledger paths and model table paths for all but the last two versions."""
        return [*super().obsolete(), *self.state.obsolete(*MODEL_TABLES)]
