"""Queries over the append-only logs written by a run.

``members`` has a row (``point_id``, ``tier``, ``cluster_id``, ``round_no``) for each point
assignment, and ``merges`` has a row (``cluster_id``, ``merged_into``, ``round_no``) for each
retired micro-cluster id. Both logs may contain duplicate rows from retried writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfold.functions.scoring import Rule
from tierfold.model import MICRO, OUTLIER, PRIMARY, RETAINED, Clusters
from tierfold.operators.assign import ABSORB_RULE, match_micro_to_primary
from tierfold.operators.joins import lookup_join
from tierfold.operators.summaries import is_valid_summary
from tierfold.operators.validation import last_per_key
from tierfold.sources.tables import stage

# Pointer jumps between materializations. Each pass multiplies the path length covered by
# JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def retirements(merges: DataFrame) -> DataFrame:
    """Return one row per retired id. Only merges into a smaller id count, which prevents cycles."""
    by_cluster = merges.where("merged_into < cluster_id").groupBy("cluster_id")
    return by_cluster.agg(
        *(F.min(name).alias(name) for name in ("merged_into", "round_no"))
    )


def resolve_live_ids(merges: DataFrame) -> DataFrame:
    """Resolve each retired ``cluster_id`` to its final ``live_id``, with the number of ``hops``.

    Uses pointer jumping, so the number of passes is logarithmic in the longest merge chain.
    """
    initial_exprs = [
        "cluster_id",
        "merged_into AS live_id",
        "1 AS hops",
        "false AS settled",
    ]
    pointers = stage(retirements(merges).selectExpr(*initial_exprs))
    num_pointers = has_unresolved = pointers.count()
    while has_unresolved:
        next_pointers = pointers.toDF("live_id", "next_id", "next_hops", "next_settled")
        unresolved = pointers.where("NOT settled")
        for _ in range(JUMPS_PER_PASS):
            unresolved = lookup_join(
                unresolved, next_pointers, "live_id", at_most=num_pointers
            ).selectExpr(
                "cluster_id",
                "coalesce(next_id, live_id) AS live_id",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_settled, true) AS settled",
            )
        pointers = stage(pointers.where("settled").union(unresolved))
        has_unresolved = not pointers.where("NOT settled").isEmpty()
    return pointers.drop("settled")


def get_latest_assignments(members: DataFrame) -> DataFrame:
    return last_per_key(members, "point_id", "round_no")


def get_unassigned_retained(retained: DataFrame, members: DataFrame) -> DataFrame:
    """Return the deduplicated retained points that were never assigned to a cluster."""
    assigned_ids = (
        members.where(F.col("tier").isin(PRIMARY, MICRO)).select("point_id").distinct()
    )
    return retained.dropDuplicates(["point_id"]).join(
        assigned_ids, "point_id", "left_anti"
    )


def round_counts(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the totals per tier after each round that assigned at least one point.

    Each assignment and micro-cluster contributes +1 in the round it starts and -1 in the round
    it ends, so the running sum covers one row per round rather than one per point.
    """
    # The collected set is bounded: a point has at most one distinct row per round.
    histories = members.groupBy("point_id").agg(
        F.sort_array(F.collect_set(F.struct("round_no", "tier"))).alias("steps")
    )
    interval_sql = "struct(step.tier, false, step.round_no AS since, get(steps, i + 1).round_no AS until)"
    point_intervals = histories.selectExpr(
        f"inline(transform(steps, (step, i) -> {interval_sql}))"
    )
    micro_members = members.where((F.col("tier") == MICRO) & F.isnotnull("cluster_id"))
    cluster_events = micro_members.selectExpr(
        "cluster_id", "round_no AS seen", "int(NULL) AS retired"
    ).union(
        merges.where("merged_into < cluster_id").selectExpr(
            "cluster_id", "NULL", "round_no"
        )
    )
    cluster_intervals = (
        cluster_events.groupBy("cluster_id")
        .agg(F.min("seen").alias("since"), F.min("retired").alias("retired"))
        .where("since IS NOT NULL AND coalesce(retired > since, true)")
        .selectExpr("NULL", "true", "since", "retired")
    )
    intervals = point_intervals.union(cluster_intervals).toDF(
        "tier", "is_cluster", "since", "until"
    )
    deltas = intervals.selectExpr(
        "tier", "is_cluster", "stack(2, since, 1, until, -1) AS (round_no, change)"
    ).where("round_no IS NOT NULL")

    counter_filters = {
        "ds_points": F.col("tier") == PRIMARY,
        "cs_clusters": F.col("is_cluster"),
        "cs_points": F.col("tier") == MICRO,
        "rs_points": F.col("tier") == RETAINED,
    }
    round_deltas = deltas.groupBy("round_no").agg(
        F.max(F.col("change") > 0).alias("placed_any"),
        *(
            F.sum(F.when(cond, F.col("change")).otherwise(0)).alias(name)
            for name, cond in counter_filters.items()
        ),
    )
    running_window = Window.orderBy("round_no")
    totals = round_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in counter_filters}
    )
    return totals.where("placed_any").drop("placed_any")


def audit_micro_clusters(
    summaries: DataFrame, members: DataFrame, merges: DataFrame, dims: int
) -> DataFrame:
    """Reconcile micro-cluster summaries with the logs and return the inconsistent clusters.

    Each row has the ``stored_n``, the number of ``members``, and the first ``problem`` that applies:
    ``retired``, ``no_summary``, ``unsound`` or ``count_mismatch``.
    """
    live_ids = resolve_live_ids(merges)
    in_micro_cluster = (F.col("tier") == MICRO) & F.isnotnull("cluster_id")
    logged_counts = (
        get_latest_assignments(members)
        .where(in_micro_cluster)
        .groupBy("cluster_id")
        .count()
    )
    resolved_counts = (
        logged_counts.join(live_ids, "cluster_id", "left")
        .groupBy(F.coalesce("live_id", "cluster_id").alias("cluster_id"))
        .agg(F.sum("count").alias("members"))
    )
    stored_counts = summaries.select(
        "cluster_id", F.expr("n AS stored_n"), is_valid_summary(dims).alias("ok")
    )
    member_count = F.coalesce("members", F.lit(0))
    problem = (
        F.when(F.isnotnull("live_id"), "retired")
        .when(F.isnull("ok"), "no_summary")
        .when(~F.col("ok"), "unsound")
        .when(F.col("stored_n") != member_count, "count_mismatch")
    )
    return (
        stored_counts.join(resolved_counts, "cluster_id", "full")
        .join(live_ids, "cluster_id", "left")
        .select(
            "cluster_id",
            problem.alias("problem"),
            "stored_n",
            member_count.alias("members"),
        )
        .where("problem IS NOT NULL")
    )


def label_members(
    members: DataFrame,
    merges: DataFrame,
    summaries: DataFrame,
    primary: Clusters,
    rule: Rule = ABSORB_RULE,
) -> DataFrame:
    """Return each point's latest row, with ``cluster_id`` set to its primary cluster or -1.

    ``absorbed_id`` is the live micro-cluster whose absorption determined the point's label.
    """
    live_ids = resolve_live_ids(merges).drop("hops")
    matches = match_micro_to_primary(
        summaries.where(is_valid_summary(primary.dims)), primary, rule
    )
    absorbed = stage(
        matches.where("absorbed")
        .join(live_ids, "cluster_id", "left_anti")
        .selectExpr("cluster_id AS live_id", "primary_id")
    )
    micro_to_live = live_ids.union(absorbed.select("live_id", "live_id"))
    micro_to_primary = stage(
        lookup_join(micro_to_live, absorbed, "live_id")
        .where("primary_id IS NOT NULL")
        .selectExpr("cluster_id AS micro_id", "live_id AS absorbed_id", "primary_id")
    )
    assignments = get_latest_assignments(members).withColumn(
        "micro_id", F.when(F.col("tier") == MICRO, F.col("cluster_id"))
    )
    direct_primary_id = F.when(F.col("tier") == PRIMARY, F.col("cluster_id"))
    return (
        lookup_join(assignments, micro_to_primary, "micro_id")
        .withColumn(
            "cluster_id", F.coalesce(direct_primary_id, "primary_id", F.lit(OUTLIER))
        )
        .select(*members.columns, "absorbed_id")
    )


def with_absorption(round_totals: DataFrame, labels: DataFrame) -> DataFrame:
    """Adjust the last round's counts for the absorption recorded by :func:`label_members`."""
    num_points, num_clusters = labels.agg(
        F.count("absorbed_id"), F.count_distinct("absorbed_id")
    ).first()
    is_last = (F.row_number().over(Window.orderBy(F.desc("round_no"))) == 1).cast(
        "bigint"
    )
    return round_totals.withColumns(
        {
            "ds_points": F.col("ds_points") + is_last * num_points,
            "cs_clusters": F.col("cs_clusters") - is_last * num_clusters,
            "cs_points": F.col("cs_points") - is_last * num_points,
        }
    )
