"""Streaming upserts in which a later arrival of a point corrects the earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.model import OUTLIER, Clusters
from tierfold.operators import retraction
from tierfold.operators.assign import predict
from tierfold.operators.summaries import add_summaries
from tierfold.operators.validation import last_per_key
from tierfold.sources.tables import kept_on_disk, stage
from tierfold.sources.upserts import AppendLog
from tierfold.sources.versions import Version
from tierfold.streaming.intake import DELIVERY_ORDER, AdmittedBatch, ArrivalJob

READINGS_SCHEMA = (
    "point_id bigint, delivered_in int, delivery_id bigint, "
    "features array<double>, cluster_id bigint"
)
HISTORY_SCHEMA = (
    "batch_no int, cluster_id bigint, moved_in bigint, moved_out bigint, "
    "n bigint, sums array<double>, sumsqs array<double>"
)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return last_per_key(readings, "point_id", *DELIVERY_ORDER)


class CorrectionStream(ArrivalJob):
    """Maintains the latest valid reading per point and cluster summaries under a frozen model.

    Readings are ordered by their original delivery batch, so a redelivered reading never
    overwrites its correction. Each batch writes only changed readings, and superseded readings
    are retracted exactly from the sums.
    """

    def __init__(self, spark: SparkSession, folder: str, primary: Clusters):
        super().__init__(spark, folder, primary.dims)
        self.primary = primary
        self.readings = AppendLog(
            self.state, "readings", READINGS_SCHEMA, _get_latest_readings
        )

    def handle(self, admitted: AdmittedBatch) -> None:
        for batch_no, _, batch in admitted.batches():
            if not self.state.find(batch.tag):
                with kept_on_disk(batch.points):
                    changes = stage(self._changes(batch.points))
                if not changes.isEmpty():
                    self._apply(batch_no, batch.tag, changes)

    def history(self) -> DataFrame:
        """Return summaries and moved-in/out counts per batch and cluster, including outliers (-1)."""
        if not self.state.latest:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        move_aggs = (F.sum(name).alias(name) for name in ("moved_in", "moved_out"))
        latest_aggs = (
            F.max_by(name, "version").alias(name) for name in ("n", "sums", "sumsqs")
        )
        return (
            self.state.log("summaries")
            .groupBy("batch_no", "cluster_id")
            .agg(*move_aggs, *latest_aggs)
        )

    def obsolete(self) -> list[str]:
        """Return obsolete ledger paths, compacted readings and all but the last two sums tables."""
        return [
            *super().obsolete(),
            *self.readings.obsolete(),
            *self.state.obsolete("sums"),
        ]

    def _admit(self, arrivals: DataFrame, tag: str, is_last: bool) -> None:
        # Persist the micro-batch so each action does not rescan all its source rows and columns.
        with kept_on_disk(arrivals):
            super()._admit(arrivals, tag, is_last)

    def _record(self, ready: DataFrame, notes: dict, **tables: DataFrame) -> Version:
        return self.ledger.commit(notes, points=predict(ready, self.primary), **tables)

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Return inserts and updates as ``new`` and ``old`` structs; ``old`` is null for inserts."""
        existing = self.readings.matching(incoming, "point_id")
        latest = _get_latest_readings(incoming.select(*existing.columns)).selectExpr(
            "point_id", "struct(*) AS new"
        )
        joined = latest.join(
            existing.selectExpr("point_id", "struct(*) AS old"), "point_id", "left"
        )
        is_newer = (
            "(new.delivered_in, new.delivery_id) > (old.delivered_in, old.delivery_id)"
        )
        return joined.where(f"old IS NULL OR {is_newer}")

    def _apply(self, batch_no: int, tag: str, changes: DataFrame) -> None:
        signed_updates = (
            changes.selectExpr(
                "NOT new.cluster_id <=> old.cluster_id AS moved",
                "stack(2, 1, new, -1, old) AS (sign, reading)",
            )
            .where("reading IS NOT NULL")
            .select("moved", "sign", "reading.cluster_id", "reading.features")
        )
        # Aggregate cluster totals (account "held") and move counts ("in", "out") in a single pass.
        accounts_expr = (
            "if(moved, array('held', if(sign > 0, 'in', 'out')), array('held'))"
        )
        deltas = signed_updates.withColumn(
            "account", F.explode(F.expr(accounts_expr))
        ).withColumns(
            {
                "sign": F.expr("if(account = 'held', sign, 1)"),
                "features": F.expr("if(account = 'held', features, array())"),
            }
        )
        prev_sums = None
        group_cols = ["cluster_id", "account"]
        if self.state.latest:
            prev_sums = self.state.table("sums").withColumn("account", F.lit("held"))
        totals = stage(retraction.apply_signed_updates(prev_sums, deltas, group_cols))
        sums = totals.where("account = 'held'").drop("account")

        cluster_ids = F.lit([*self.primary.ids.tolist(), OUTLIER])
        clusters = self.spark.range(0, 1, 1, 1).select(
            F.explode(cluster_ids).alias("cluster_id")
        )
        zeros = F.array_repeat(F.lit(0.0), self.dims)
        empty_summaries = clusters.withColumns(
            {"n": F.lit(0), "sums": zeros, "sumsqs": zeros}
        )
        account_summaries = retraction.summarize_ledger(totals, group_cols, self.dims)
        partials = empty_summaries.unionByName(
            account_summaries, allowMissingColumns=True
        ).withColumns(
            {
                name: F.when(F.col("account") == account, F.col("n")).otherwise(0)
                for name, account in {
                    "n": "held",
                    "moved_in": "in",
                    "moved_out": "out",
                }.items()
            }
        )
        move_aggs = (F.sum(name).alias(name) for name in ("moved_in", "moved_out"))
        metadata_cols = {
            "batch_no": F.lit(batch_no),
            "version": F.lit(self.state.count + 1),
        }
        summaries = add_summaries(
            partials, ["cluster_id"], self.dims, *move_aggs
        ).withColumns(metadata_cols)
        self.readings.append(
            changes.select("new.*"), {"tag": tag}, sums=sums, summaries=summaries
        )
