"""Metrics comparing ground-truth labels (``label``) with assigned clusters (``cluster_id``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfold.model import OUTLIER
from tierfold.operators.joins import lookup_join
from tierfold.sources.tables import stage


def build_contingency_table(
    points: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count labelled ``points`` per group, ``label`` and ``cluster_id``."""
    labelled = points.where("label IS NOT NULL")
    return labelled.groupBy(*group_cols, "label", "cluster_id").agg(
        F.count("*").alias("points")
    )


def mutual_information(
    contingency: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``points``, ``mutual_info``, ``nmi`` and ``nmi_geometric`` for each group.

    The NMI scores are normalized by the arithmetic and geometric means of the two entropies. They
    are 1 if both labelings are constant, 0 if only one is, and null if there are no points.
    Marginals use grouping sets rather than windows to avoid moving a large group into one task.
    """
    grouping_sets = [
        [*group_cols, "label", "cluster_id"],
        [*group_cols, "label"],
        [*group_cols, "cluster_id"],
    ]
    marginals = contingency.groupingSets(
        grouping_sets, *group_cols, "label", "cluster_id"
    ).agg(
        (F.grouping("label") == 0).alias("by_label"),
        (F.grouping("cluster_id") == 0).alias("by_cluster"),
        F.sum("points").alias("size"),
    )

    def build_entropy_expr(condition: str):
        size_sql = f"if({condition}, size, NULL)"
        entropy_sql = (
            f"ln(sum({size_sql})) - sum({size_sql} * ln(size)) / sum({size_sql})"
        )
        return F.expr(f"if(count({size_sql}) = 1, 0D, {entropy_sql})")

    entropies = marginals.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(if(by_label AND by_cluster, size, 0)), 0) AS points"),
        build_entropy_expr("NOT by_cluster").alias("truth"),
        build_entropy_expr("NOT by_label").alias("assigned"),
        build_entropy_expr("by_label AND by_cluster").alias("joint"),
    )
    raw_mi_sql = "truth + assigned - joint"
    mi_sql = f"if(truth = 0 OR assigned = 0 OR {raw_mi_sql} < 0, 0D, {raw_mi_sql})"

    def build_nmi_sql(normalizer: str) -> str:
        return f"if(joint = 0, 1D, if({normalizer} = 0, 0D, {mi_sql} / {normalizer}))"

    return entropies.selectExpr(
        *group_cols,
        "points",
        f"{mi_sql} AS mutual_info",
        f"{build_nmi_sql('((truth + assigned) / 2)')} AS nmi",
        f"{build_nmi_sql('sqrt(truth * assigned)')} AS nmi_geometric",
    )


def with_shares(contingency: DataFrame) -> DataFrame:
    """Add ``share_of_cluster``, ``share_of_label`` and ``is_majority`` to a contingency table."""
    contingency = stage(contingency)
    cluster_stats = contingency.groupBy("cluster_id").agg(
        F.sum("points").alias("cluster_points"),
        F.min_by("label", F.struct(-F.col("points"), "label")).alias("majority"),
    )
    # A window is safe for labels, which have at most one row per cluster. A cluster may contain
    # any number of labels.
    label_points = F.sum("points").over(Window.partitionBy("label"))
    return lookup_join(contingency, cluster_stats, "cluster_id").select(
        "cluster_id",
        "label",
        "points",
        (F.col("points") / F.col("cluster_points")).alias("share_of_cluster"),
        (F.col("points") / label_points).alias("share_of_label"),
        (F.col("label") == F.col("majority")).alias("is_majority"),
    )


def quality(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's outlier share and the NMI of its labelled points."""
    contingency = stage(
        predictions.groupBy(group_col, "label", "cluster_id").agg(
            F.count("*").alias("points")
        )
    )
    counts = contingency.groupBy(group_col).agg(
        F.sum("points").alias("points"),
        F.expr(f"sum(if(cluster_id = {OUTLIER}, points, 0)) AS outliers"),
    )
    scores = mutual_information(contingency.where("label IS NOT NULL"), [group_col])
    scores = scores.selectExpr(f"{group_col} AS scored", "points AS labelled", "nmi")
    return counts.join(
        scores, F.col(group_col).eqNullSafe(F.col("scored")), "left"
    ).selectExpr(
        group_col,
        "points",
        "outliers",
        "outliers / points AS outlier_share",
        "coalesce(labelled, 0) AS labelled",
        "nmi",
    )


def with_stability(points: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Add ``stable``, indicating whether two independently numbered clusterings agree on a point.

    Each cluster in ``first_col`` is mapped to the most frequent ``second_col`` id among its points.
    Outliers are mapped to outliers.
    """
    points = stage(points)
    pair_counts = (
        points.groupBy(first_col, second_col).count().where(F.col(first_col) != OUTLIER)
    )
    id_mapping = pair_counts.groupBy(first_col).agg(
        F.min_by(second_col, F.struct(-F.col("count"), second_col))
    )
    matched = lookup_join(
        points, stage(id_mapping.toDF(first_col, "partner")), first_col
    )
    is_stable = F.col(second_col) == F.coalesce("partner", F.lit(OUTLIER))
    return matched.select(*points.columns, is_stable.alias("stable"))
