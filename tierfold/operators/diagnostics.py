"""Diagnostic reports on how well valid points fit a set of primary clusters."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfold.functions.arrays import iter_tiles, to_list_array
from tierfold.functions.scoring import (
    Mahalanobis,
    Rule,
    Vote,
    squared_distances,
    z_scores,
)
from tierfold.functions.vectors import map_dims, sum_vectors, uniform_hash
from tierfold.model import OUTLIER, Clusters
from tierfold.operators.assign import (
    PRIMARY_RULE,
    nearest,
    predict,
    summarize_accepted,
    with_computed_columns,
)
from tierfold.operators.joins import lookup_join
from tierfold.operators.summaries import with_moments
from tierfold.operators.tally import TablePoints
from tierfold.sources.tables import stage

DISTANCE_RULE = Mahalanobis()


def _top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Column, count: int
) -> DataFrame:
    """Return each group's top rows. Spark limits per task first, so hot keys shuffle few rows."""
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(order, "point_id")
    )
    return df.withColumn("place", rank).where(F.col("place") <= count)


def _cluster_ids(points: DataFrame, ids: np.ndarray) -> DataFrame:
    return points.sparkSession.createDataFrame(pa.table({"cluster_id": ids}))


def _measured(
    points: DataFrame,
    primary: Clusters,
    rule: Rule,
    accepted: bool,
    compute_metrics: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Return the accepted or the rejected points with their best ``cluster_id`` and metrics.

    ``compute_metrics`` receives their vectors and cluster ids in the Python call that matches them.
    """

    def match(vectors: np.ndarray) -> dict:
        best = rule.match(vectors, primary)
        is_selected = best.accepted == accepted
        ids = primary.ids[best.index[is_selected]]
        indices = pa.array(is_selected.cumsum() - 1, mask=~is_selected)
        columns = {"cluster_id": ids, **compute_metrics(vectors[is_selected], ids)}
        return {
            name: pa.array(values).take(indices) for name, values in columns.items()
        }

    matchable = points if len(primary) else points.limit(0)
    matched = with_computed_columns(
        matchable, match, f"cluster_id bigint, {schema}", primary.dims
    )
    return matched.where("cluster_id IS NOT NULL")


def top_outliers(
    points: DataFrame,
    primary: Clusters,
    group_col: str,
    count: int,
    rule: Rule = DISTANCE_RULE,
) -> DataFrame:
    """Return the highest-scoring rejected points per group, with a 1-based rank in ``place``."""
    rejected = nearest(points, primary, rule).where("NOT accepted")
    return _top_n_per_group(rejected, [group_col], F.desc(rule.score), count)


def select_exemplars(
    points: DataFrame, primary: Clusters, count: int, rule: Rule = PRIMARY_RULE
) -> DataFrame:
    """Return each cluster's nearest (``core``) and farthest (``rim``) members by ``distance``."""

    def compute_distances(vectors: np.ndarray, ids: np.ndarray) -> dict:
        cluster_idx = primary.ids.searchsorted(ids)
        z = (vectors - primary.centroids[cluster_idx]) / primary.sigmas[cluster_idx]
        return {"distance": np.sqrt(np.square(z).sum(axis=1))}

    metrics = _measured(
        points, primary, rule, True, compute_distances, "distance double"
    )
    stack_expr = "stack(2, 'core', distance, 'rim', -distance) AS (kind, extremity)"
    candidates = metrics.selectExpr("cluster_id", "point_id", "distance", stack_expr)
    return _top_n_per_group(
        candidates, ["cluster_id", "kind"], F.asc("extremity"), count
    ).drop("extremity")


def silhouette(
    points: DataFrame, primary: Clusters, rule: Rule = PRIMARY_RULE
) -> DataFrame:
    """Compute each cluster's number of accepted ``points``, ``sse`` and mean ``silhouette``.

    A point's mean squared distance to a cluster can be derived from that cluster's summary.
    Two linear passes therefore give the exact score without any pairwise comparisons.
    """
    summaries = summarize_accepted(TablePoints.of(points, primary.dims), primary, rule)
    scatter = summaries.variances.clip(min=0).sum(axis=1)

    def compute_distances(vectors: np.ndarray, ids: np.ndarray) -> dict:
        cluster_idx = summaries.ids.searchsorted(ids)
        neighbour_distances = np.empty(len(ids))
        for tile in iter_tiles(len(ids), len(summaries)):
            mean_distances = (
                squared_distances(vectors[tile], summaries.centroids) + scatter
            )
            mean_distances[np.arange(len(mean_distances)), cluster_idx[tile]] = np.inf
            neighbour_distances[tile] = mean_distances.min(axis=1)
        error = np.square(vectors - summaries.centroids[cluster_idx]).sum(axis=1)
        total = (error + scatter[cluster_idx]) * summaries.n[cluster_idx]
        return {
            "error": error,
            "total": total,
            "peers": summaries.n[cluster_idx] - 1,
            "b": neighbour_distances,
        }

    schema = "error double, total double, peers bigint, b double"
    metrics = _measured(points, primary, rule, True, compute_distances, schema)
    score_expr = (
        "coalesce(try_divide(b - a, greatest(a, b)), 0)"
        if len(summaries) > 1
        else "double(NULL)"
    )
    return (
        metrics.withColumn("a", F.try_divide("total", "peers"))
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("points"),
            F.sum("error").alias("sse"),
            F.expr(f"avg({score_expr}) AS silhouette"),
        )
    )


def count_rejections(
    points: DataFrame, primary: Clusters, rule: Vote = PRIMARY_RULE
) -> DataFrame:
    """Count each cluster's ``rejected`` points, and how many exceed the limit in each ``dim``.

    ``too_low`` and ``too_high`` give the direction; ``sole_cause`` counts points that fail only
    in that dimension.
    """

    def find_violations(vectors: np.ndarray, ids: np.ndarray) -> dict:
        cluster_idx = primary.ids.searchsorted(ids)
        z = (vectors - primary.centroids[cluster_idx]) / primary.sigmas[cluster_idx]
        signs = (np.sign(z) * (np.abs(z) > rule.limit)).astype(np.int32)
        return {
            "sides": to_list_array(signs),
            "failures": np.count_nonzero(signs, axis=1),
        }

    violations = _measured(
        points,
        primary,
        rule,
        False,
        find_violations,
        "sides array<int>, failures bigint",
    )
    zero_rows = _cluster_ids(points, primary.ids).selectExpr(
        "cluster_id", f"array_repeat(0, {primary.dims})", "0"
    )
    return (
        violations.select("cluster_id", "sides", "failures")
        .union(zero_rows)
        .selectExpr("cluster_id", "failures", "posexplode(sides) AS (dim, side)")
        .groupBy("cluster_id", "dim")
        .agg(
            F.expr("count_if(failures > 0) AS rejected"),
            F.expr("count_if(side < 0) AS too_low"),
            F.expr("count_if(side > 0) AS too_high"),
            F.expr("count_if(side != 0 AND failures = 1) AS sole_cause"),
        )
    )


def compare_rules(
    points: DataFrame,
    primary: Clusters,
    vote_rule: Vote = PRIMARY_RULE,
    distance_rule: Mahalanobis = DISTANCE_RULE,
) -> DataFrame:
    """Count ``points`` per pair of ``vote_id`` and ``distance_id``, either of which may be -1.

    ``missed`` counts the vote rule's outliers that a cluster other than the best match would accept.
    """

    def apply_rules(vectors: np.ndarray) -> dict:
        ids = {
            name: np.full(len(vectors), OUTLIER) for name in ("vote_id", "distance_id")
        }
        missed = np.zeros(len(vectors), bool)
        if len(primary):
            for name, rule in (("distance_id", distance_rule), ("vote_id", vote_rule)):
                best = rule.match(vectors, primary)
                ids[name][best.accepted] = primary.ids[best.index[best.accepted]]
            rejected_idx = np.flatnonzero(~best.accepted)
            for tile in iter_tiles(len(rejected_idx), primary.sums.size):
                best_fit = (
                    z_scores(vectors[rejected_idx[tile]], primary)
                    .max(axis=1)
                    .min(axis=1)
                )
                missed[rejected_idx[tile]] = best_fit <= vote_rule.limit
        return {**ids, "missed": missed}

    schema = "vote_id bigint, distance_id bigint, missed boolean"
    pairs = with_computed_columns(points, apply_rules, schema, primary.dims).groupBy(
        "vote_id", "distance_id"
    )
    return pairs.agg(F.count("*").alias("points"), F.count_if("missed").alias("missed"))


def sweep_z_limits(
    points: DataFrame, primary: Clusters, limits: Sequence[float]
) -> DataFrame:
    """Compute noise (label -1) precision and recall on labelled points for each ``z_limit``."""
    scored = nearest(points.where("label IS NOT NULL"), primary)
    is_noise = f"label = {OUTLIER}"
    count_structs = ", ".join(
        f"struct({limit}D AS z_limit, count_if(max_z > {limit}D) AS rejected, "
        f"count_if(max_z > {limit}D AND {is_noise}) AS noise_rejected, count_if({is_noise}) AS noise)"
        for limit in limits
    )
    return (
        scored.selectExpr(f"array({count_structs}) AS outcomes")
        .select(F.inline("outcomes"))
        .withColumn("noise_precision", F.try_divide("noise_rejected", "rejected"))
        .withColumn("noise_recall", F.try_divide("noise_rejected", "noise"))
        .drop("noise")
    )


def z_limit_quantiles(
    points: DataFrame,
    primary: Clusters,
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate, per cluster, the ``z_limit`` that accepts ``pct`` percent of its matched points.

    A mergeable sketch keeps the relative rank error to about ``1 / accuracy``.
    """
    fractions = [percent / 100 for percent in percents]
    by_cluster = (
        nearest(points, primary).where("cluster_id IS NOT NULL").groupBy("cluster_id")
    )
    aggregated = by_cluster.agg(
        F.count("*").alias("points"),
        F.percentile_approx("max_z", fractions, accuracy).alias("z_limit"),
    ).withColumn("pct", F.lit(list(percents)))
    quantiles = aggregated.select(
        "cluster_id", "points", F.inline(F.arrays_zip("pct", "z_limit"))
    )
    return quantiles.select("cluster_id", "pct", "points", "z_limit")


def estimate_shares(
    points: DataFrame,
    primary: Clusters,
    error: float = 0.005,
    failure_prob: float = 1e-6,
    rule: Rule = PRIMARY_RULE,
    seed: int = 0,
    at_most: int | None = None,
) -> DataFrame:
    """Estimate the ``share`` of points per ``cluster_id``, including -1, from a seeded sample.

    By Hoeffding's bound, the probability that any share is off by more than ``error`` is about
    ``failure_prob``. The sample size depends on these two, not on the number of points. Passing
    an upper bound ``at_most`` skips counting the points, unless the sample turns out too small.
    """
    min_sample_size = math.log(2 * (len(primary) + 1) / failure_prob) / (2 * error**2)

    def count_sample(rate: float) -> DataFrame:
        sample = points.where(uniform_hash("point_id", seed) < rate)
        return (
            predict(sample, primary, rule)
            .groupBy("cluster_id")
            .agg(F.expr("count(*) AS hits"))
        )

    # Oversample by 10% to allow for sampling variance and a slightly loose upper bound.
    rate = 1.1 * min_sample_size / (at_most or points.count() or 1)
    sample_counts = stage(count_sample(rate))
    if (
        rate < 1
        and (sample_counts.agg(F.sum("hits")).first()[0] or 0) < min_sample_size
    ):
        sample_counts = count_sample(1.1 * min_sample_size / (points.count() or 1))
    zero_counts = _cluster_ids(points, np.append(primary.ids, OUTLIER)).selectExpr(
        "cluster_id", "0"
    )
    counts = (
        sample_counts.union(zero_counts)
        .groupBy("cluster_id")
        .agg(F.sum("hits").alias("hits"))
    )
    # The unpartitioned window covers only one row per cluster.
    return counts.selectExpr(
        "cluster_id", "hits / greatest(sum(hits) OVER (), 1) AS share"
    )


def centroid_drift(
    points: DataFrame, primary: Clusters, period_col: str, rule: Rule = PRIMARY_RULE
) -> DataFrame:
    """Compute matched (``won``) and ``accepted`` counts and the ``shift`` per period and cluster.

    The shift is the largest absolute z-score of the accepted points' mean against the cluster,
    or null if no points were accepted.
    """
    totals = sum_vectors(
        nearest(points, primary, rule),
        [period_col, "cluster_id"],
        primary.dims,
        F.count("*").alias("won"),
        F.count_if("accepted").alias("accepted"),
        total="if(accepted, features[{j}], 0)",
    )
    baseline = with_moments(
        points.sparkSession.createDataFrame(primary.to_arrow()), primary.dims
    )
    z = map_dims(
        "abs(total[{j}] / accepted - centroid[{j}]) / sigma[{j}]", primary.dims
    )
    joined = lookup_join(
        totals, baseline, "cluster_id", at_most=len(primary), width=2 * primary.dims
    )
    shift_expr = f"if(accepted > 0, array_max({z}), NULL) AS shift"
    return joined.selectExpr(period_col, "cluster_id", "won", "accepted", shift_expr)
