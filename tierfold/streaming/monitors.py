"""Streaming jobs that do not update the model: routing, rechunking and quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.model import Clusters
from tierfold.operators.assign import Router, nearest, predict, route
from tierfold.operators.metrics import build_contingency_table, mutual_information
from tierfold.operators.ordering import with_position
from tierfold.operators.validation import last_per_key
from tierfold.sources.tables import stage, table_path
from tierfold.sources.upserts import AppendLog
from tierfold.streaming.intake import AdmittedBatch, ArrivalJob


class RoutingStream(ArrivalJob):
    """Routes points using a frozen model and writes them partitioned by tier."""

    def __init__(self, spark: SparkSession, folder: str, router: Router):
        super().__init__(spark, folder, router.primary.dims)
        self.router = router
        self.path = table_path(folder, "routed")

    def handle(self, admitted: AdmittedBatch) -> None:
        routed = route(admitted.points, self.router).withColumn(
            "load", F.lit(admitted.tag)
        )
        # Dynamic partition overwrite keeps replays idempotent: each replaces only its partitions.
        writer = routed.write.partitionBy("tier", "load").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def routed(self) -> DataFrame:
        schema = route(self.ledger.table("points"), self.router).schema
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)


class ChunkingStream(ArrivalJob):
    """Numbers points in delivery order and splits them into 1-indexed chunks of ``size`` points."""

    def __init__(self, spark: SparkSession, folder: str, dims: int, size: int):
        super().__init__(spark, folder, dims)
        self.size = size

    def handle(self, admitted: AdmittedBatch) -> None:
        if self.state.find(admitted.tag):
            return
        offset = self.state.latest.notes["points_seen"] if self.state.latest else 0
        numbered, row_count = with_position(admitted.points, "batch_no", "delivery_id")
        globally_numbered = numbered.withColumn("pos", F.col("pos") + offset)
        chunked = globally_numbered.withColumn(
            "chunk", F.expr(f"1 + pos div {self.size}")
        )
        self.state.commit(
            {"tag": admitted.tag, "points_seen": offset + row_count}, points=chunked
        )

    def points(self) -> DataFrame:
        return self.state.log("points")

    def chunks(self) -> DataFrame:
        """Return the size and boundaries of each chunk. The last chunk may be incomplete."""
        chunks = self.points().groupBy("chunk")
        return chunks.agg(
            F.count("*").alias("points"),
            F.min_by("point_id", "pos").alias("first_point_id"),
            F.max_by("point_id", "pos").alias("last_point_id"),
            F.min_by("batch_no", "pos").alias("first_batch"),
            F.max_by("batch_no", "pos").alias("last_batch"),
        )


class OutlierMonitor(ArrivalJob):
    """Tracks the hourly outlier rate by event time. Late points update their original hour.

    Each batch appends only its own counts, which are summed with earlier counts on read.
    """

    COUNTS = ("points", "outliers", "late_points")
    SCHEMA = "event_day date, event_hour int, points bigint, outliers bigint, late_points bigint"

    def __init__(self, spark: SparkSession, folder: str, primary: Clusters):
        super().__init__(spark, folder, primary.dims)
        self.primary = primary
        self.table = AppendLog(self.state, "hours", self.SCHEMA, self._added)

    def handle(self, admitted: AdmittedBatch) -> None:
        scored = nearest(
            admitted.points.where("event_ts IS NOT NULL"), self.primary
        ).selectExpr(
            "batch_no",
            "date(event_ts) AS event_day",
            "hour(event_ts) AS event_hour",
            "1 AS points",
            "int(NOT accepted) AS outliers",
            "int(arrived_ts > event_ts + INTERVAL 1 HOUR) AS late_points",
        )
        deltas = stage(self._added(scored))
        for batch_no, _, batch in admitted.batches():
            if not self.state.find(batch.tag):
                self.table.append(
                    deltas.where(F.col("batch_no") == batch_no), {"tag": batch.tag}
                )

    def hours(self) -> DataFrame:
        share_expr = "outliers / points AS outlier_share"
        metric_exprs = "points", "outliers", share_expr, "late_points"
        return self.table.read().selectExpr("event_day", "event_hour", *metric_exprs)

    def _added(self, df: DataFrame) -> DataFrame:
        group_cols = df.drop(*self.COUNTS).columns
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in self.COUNTS)
        )


class NmiMonitor(ArrivalJob):
    """Appends a frozen model's cumulative NMI over all labelled points after each batch.

    The contingency table is stored as state, so earlier points are never rescanned.
    """

    def __init__(self, spark: SparkSession, folder: str, primary: Clusters):
        super().__init__(spark, folder, primary.dims)
        self.primary = primary

    def handle(self, admitted: AdmittedBatch) -> None:
        if self.state.find(admitted.tag):
            return
        contingency = stage(
            build_contingency_table(
                predict(admitted.points, self.primary), ["batch_no"]
            )
        )
        new_batch_nos = contingency.agg(F.collect_set("batch_no")).scalar()
        if self.state.latest:
            # Previously stored counts have a null batch_no and contribute to every new batch.
            contingency = contingency.unionByName(
                self.state.table("cells"), allowMissingColumns=True
            )
        exploded = contingency.select("*", F.explode(new_batch_nos).alias("up_to"))
        scores = mutual_information(
            exploded.where("coalesce(batch_no <= up_to, true)"), ["up_to"]
        )
        self.state.commit(
            {"tag": admitted.tag},
            scores=scores.selectExpr(
                "up_to AS batch_no", "points AS points_seen", "nmi"
            ),
            cells=contingency.groupBy("label", "cluster_id").agg(
                F.sum("points").alias("points")
            ),
        )

    def scores(self) -> DataFrame:
        return last_per_key(self.state.log("scores"), "batch_no", "points_seen")
