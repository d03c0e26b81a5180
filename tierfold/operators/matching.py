"""Match points against cluster tables that may be too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.scoring import Mahalanobis, Vote
from tierfold.operators.assign import PRIMARY_RULE, nearest
from tierfold.operators.grid import Grid
from tierfold.operators.joins import lookup_join
from tierfold.operators.large_vote import vote_by_envelope
from tierfold.operators.links import mahalanobis_distance, sigma_boxes
from tierfold.operators.summaries import with_moments
from tierfold.sources.models import collect_clusters, max_tier_rows
from tierfold.sources.tables import stage

# Scanning this many clusters for a point costs about as much as shuffling its feature values.
MAX_SCANNED_CLUSTERS = 1_000


def match_by_vote(
    points: DataFrame, summaries: DataFrame, dims: int, rule: Vote = PRIMARY_RULE
) -> DataFrame:
    """Assign points to clusters by voting, for any number of valid summaries.

    Small summary tables are collected and scanned by :func:`tierfold.operators.assign.nearest`.
    Large ones use a distributed search that gives the same result.
    """
    summaries = stage(summaries)
    if summaries.count() <= min(MAX_SCANNED_CLUSTERS, max_tier_rows(dims)):
        return nearest(points, collect_clusters(summaries, dims), rule)
    return vote_by_envelope(points, summaries, dims, rule)


def match_within_distance(
    points: DataFrame, summaries: DataFrame, dims: int, factor: float = 2.0
) -> DataFrame:
    """Match points to clusters at a Mahalanobis distance below ``factor * sqrt(dims)``.

    Points and summaries must be valid. Adds the count ``matches``, and the ``cluster_id`` and
    ``distance`` of the nearest match (null if there is none). Identical vectors and clusters are
    deduplicated first to avoid join fan-out.
    """
    radius = Mahalanobis(factor).radius(dims)
    distinct_clusters = stage(
        with_moments(summaries, dims)
        .groupBy(F.col("centroid").alias("a_centre"), F.col("sigma").alias("a_sigma"))
        .agg(F.min("cluster_id").alias("a_id"), F.count("*").alias("a_copies"))
    )
    probes = stage(points.selectExpr("features AS b_centre", "0 AS band").distinct())
    grid = Grid(
        sigma_boxes(distinct_clusters, radius, dims), probes, dims, width=3 + 2 * dims
    )
    distance_sql = mahalanobis_distance("a", "b", dims)
    best_matches = stage(
        grid.candidates()
        .where(f"{distance_sql} < {radius}D")
        .groupBy(F.col("b_centre").alias("features"))
        .agg(
            F.sum("a_copies").alias("matches"),
            F.expr(
                f"min(struct({distance_sql} AS distance, a_id AS cluster_id)) AS best"
            ),
        )
        .select("features", "matches", "best.*")
    )
    matched = lookup_join(points, best_matches, "features", width=dims + 3).fillna(
        {"matches": 0}
    )
    return matched.select(*points.columns, "matches", "cluster_id", "distance")
