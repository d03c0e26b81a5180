"""Outlier detection and micro-cluster compression based on k-means group sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.model import MICRO, RETAINED
from tierfold.operators.kmeans import Grouping


def with_groups(points: DataFrame, groups: Grouping) -> DataFrame:
    """Add ``group_id`` and ``group_size`` to the points that were grouped."""
    labelled = groups.label(points, "group_id").withColumn(
        "group_id", F.expr("int(group_id)")
    )
    group_size = F.lit(groups.clusters.n)[F.col("group_id")]
    return labelled.select(*points.columns, "group_id", group_size.alias("group_size"))


def flag_sparse_groups(points: DataFrame, groups: Grouping, min_size: int) -> DataFrame:
    """Apply :func:`with_groups` and set ``is_outlier`` for groups smaller than ``min_size``."""
    return with_groups(points, groups).withColumn(
        "is_outlier", F.col("group_size") < min_size
    )


def compress(points: DataFrame, groups: Grouping) -> tuple[DataFrame, DataFrame]:
    """Convert each group of two or more points to a micro-cluster keyed by its smallest point id.

    Returns the summaries, and the points with ``tier`` and ``cluster_id`` (null for singletons).
    """
    summaries = groups.clusters.regroup(groups.first_ids)
    micro_summaries = points.sparkSession.createDataFrame(
        summaries[summaries.n > 1].to_arrow()
    )
    in_micro_cluster = F.col("group_size") > 1
    assigned = with_groups(points, groups).select(
        *points.columns,
        F.when(in_micro_cluster, MICRO).otherwise(RETAINED).alias("tier"),
        F.when(in_micro_cluster, F.lit(groups.first_ids)[F.col("group_id")]).alias(
            "cluster_id"
        ),
    )
    return micro_summaries.coalesce(1), assigned
