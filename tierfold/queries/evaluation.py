"""Queries for evaluating and tuning the saved primary clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.model import Clusters
from tierfold.operators import diagnostics, metrics
from tierfold.operators.assign import predict
from tierfold.operators.chance import adjusted_mutual_information
from tierfold.queries import inputs
from tierfold.sources.tables import read_table

SWEEP_THRESHOLDS = (2.0, 2.4, 2.8, 3.0, 3.5, 4.0, 5.0)
THRESHOLD_PERCENTILES = (50, 90, 95, 99)


def _load_points_and_primary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Clusters]:
    return inputs.points(spark, data_dir), inputs.primary(spark, data_dir)


def nmi_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalised mutual information (NMI) between predicted and ground-truth labels."""
    contingency = metrics.build_contingency_table(
        predict(*_load_points_and_primary(spark, data_dir))
    )
    return metrics.mutual_information(contingency)


def adjusted_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information adjusted for chance, so many tiny groups do not inflate it."""
    contingency = metrics.build_contingency_table(
        predict(*_load_points_and_primary(spark, data_dir))
    )
    return adjusted_mutual_information(contingency)


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier share and NMI per source to find where the model performs poorly."""
    return metrics.quality(
        predict(*_load_points_and_primary(spark, data_dir)), "source_id"
    )


def label_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate clusters and true labels, showing cluster purity and how each label splits."""
    return metrics.with_shares(
        metrics.build_contingency_table(
            predict(*_load_points_and_primary(spark, data_dir))
        )
    )


def outlier_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on known noise for thresholds of 2 to 5 sigmas in one pass."""
    sweep = diagnostics.sweep_z_limits(
        *_load_points_and_primary(spark, data_dir), SWEEP_THRESHOLDS
    )
    return sweep.selectExpr("int(round(10 * z_limit)) AS limit_tenths", "*").drop(
        "z_limit"
    )


def vote_against_mahalanobis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two rules and count points the vote misses by testing only its top cluster."""
    return diagnostics.compare_rules(*_load_points_and_primary(spark, data_dir))


def rejections_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cluster's rejections by dimension and direction (too low or too high)."""
    return diagnostics.count_rejections(*_load_points_and_primary(spark, data_dir))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's silhouette score (cohesion and separation). Needs no true labels."""
    return diagnostics.silhouette(*_load_points_and_primary(spark, data_dir))


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's five members nearest to the centroid and five farthest from it."""
    members = diagnostics.select_exemplars(
        *_load_points_and_primary(spark, data_dir), count=5
    )
    return members.select("cluster_id", "kind", "place", "point_id", "distance")


def top_outliers_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten outliers per source, ranked by distance to the nearest cluster."""
    outliers = diagnostics.top_outliers(
        *_load_points_and_primary(spark, data_dir), "source_id", count=10
    )
    return outliers.select("point_id", "source_id", "place", "cluster_id", "distance")


def approx_limit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds that accept 50, 90, 95 and 99% of each cluster's matched points."""
    return diagnostics.z_limit_quantiles(
        *_load_points_and_primary(spark, data_dir), THRESHOLD_PERCENTILES
    )


def approx_cluster_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's share of points, and the outlier share, to within half a percent."""
    points, primary = _load_points_and_primary(spark, data_dir)
    raw_row_count = read_table(spark, data_dir, "points").count()
    return diagnostics.estimate_shares(
        points, primary, error=0.005, at_most=raw_row_count
    )


def daily_centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's arrivals from the centroids, to help decide when to refit."""
    arrivals = inputs.load_arrivals(spark, data_dir).where("event_ts IS NOT NULL")
    dated_arrivals = arrivals.withColumn("event_day", F.col("event_ts").cast("date"))
    return diagnostics.centroid_drift(
        dated_arrivals, inputs.primary(spark, data_dir), "event_day"
    )
