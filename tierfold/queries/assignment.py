"""Queries that score points against saved clusters without modifying the clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.functions.scoring import Mahalanobis
from tierfold.model import RETAINED
from tierfold.operators.assign import MICRO_RULE, nearest, route
from tierfold.operators.chunks import SEED_CHUNK
from tierfold.operators.covariance import (
    Ellipsoids,
    compute_covariances,
    assign_nearest_ellipsoid,
)
from tierfold.operators.large_vote import vote_by_envelope
from tierfold.operators.matching import match_within_distance, match_by_vote
from tierfold.operators.summaries import summarize
from tierfold.operators.validation import invalid_points
from tierfold.plans.params import FitParams
from tierfold.queries import inputs
from tierfold.queries.inputs import DIMS, EMBEDDING_DIMS
from tierfold.queries.prepare import SEED_SPLIT_CHUNKING
from tierfold.sources.files import resolve_output_folder
from tierfold.sources.tables import read_table, stage, write_table, write_tables


def nearest_by_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to a primary cluster by per-dimension vote, regardless of distance."""
    matched = nearest(inputs.points(spark, data_dir), inputs.primary(spark, data_dir))
    return matched.select("point_id", "cluster_id", "votes", "max_z")


def assign_primary(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write each arrival's best-matching primary cluster and whether the point is accepted."""
    matched = nearest(
        inputs.load_arrivals(spark, data_dir), inputs.primary(spark, data_dir)
    )
    scores = matched.select("point_id", "delivery_id", "cluster_id", "accepted")
    return write_table(scores, resolve_output_folder(spark, output_dir), "scores")


def assign_micro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the points rejected by the primary tier to micro-clusters with a second vote."""
    model = inputs.model(spark, data_dir)
    rejected = nearest(inputs.points(spark, data_dir), model.primary).where(
        "NOT accepted"
    )
    candidates = rejected.select("point_id", "features")
    return nearest(candidates, model.micro, MICRO_RULE).drop("features")


def route_points(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Route each point to its tier and write memberships, retained points and invalid rows."""
    router = FitParams().router(inputs.model(spark, data_dir))
    routed = route(inputs.points(spark, data_dir), router)
    is_retained = F.col("tier") == RETAINED
    retained_features = F.when(is_retained, F.col("features")).alias("features")
    routed = stage(routed.select("point_id", "tier", "cluster_id", retained_features))
    write_tables(
        resolve_output_folder(spark, output_dir),
        members=routed.where(~is_retained).drop("features"),
        retained_points=routed.where(is_retained).select("point_id", "features"),
        quarantine=invalid_points(read_table(spark, data_dir, "points"), DIMS),
    )
    return routed.drop("features")


def assign_mahalanobis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to a primary cluster by Mahalanobis distance and flag those accepted."""
    points = inputs.points(spark, data_dir)
    primary = inputs.primary(spark, data_dir)
    matched = nearest(points, primary, Mahalanobis())
    return matched.select("point_id", "cluster_id", "distance", "accepted")


def assign_full_covariance(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write the covariance of each primary cluster's accepted arrivals, then reassign all arrivals."""
    matched = nearest(
        inputs.load_arrivals(spark, data_dir), inputs.primary(spark, data_dir)
    )
    member_of = "if(accepted, cluster_id, NULL) AS member_of"
    points = stage(matched.selectExpr("point_id", member_of, "features"))
    members = points.where("member_of IS NOT NULL").withColumnRenamed(
        "member_of", "cluster_id"
    )
    output = resolve_output_folder(spark, output_dir)
    covariances = write_table(compute_covariances(members, DIMS), output, "covariances")
    return assign_nearest_ellipsoid(points, Ellipsoids.collect(covariances, DIMS)).drop(
        "features"
    )


def route_points_mahalanobis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each point to its tier, using Mahalanobis distance for primary and micro-clusters."""
    router = FitParams.mahalanobis().router(inputs.model(spark, data_dir))
    routed = route(inputs.points(spark, data_dir), router)
    return routed.selectExpr("point_id", "tier", "cluster_id", "score AS distance")


def embedding_vote_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the last 70% of the embeddings against the class summaries of the first 30%."""
    chunked, _ = SEED_SPLIT_CHUNKING.cut(inputs.load_embeddings(spark, data_dir))
    in_seed = F.col("chunk") == SEED_CHUNK
    classes = summarize(
        chunked.where(in_seed & F.isnotnull("label")), ["label"], EMBEDDING_DIMS
    )
    clusters = classes.withColumnRenamed("label", "cluster_id")
    matched = match_by_vote(chunked.where(~in_seed), clusters, EMBEDDING_DIMS)
    return matched.selectExpr(
        "point_id AS vec_id", "cluster_id", "votes", "max_z", "accepted"
    )


def match_retained_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the run's micro-clusters within range of each retained point and find the nearest."""
    points = inputs.retained(spark, data_dir)
    clusters = inputs.run_clusters(spark, data_dir)
    return match_within_distance(points, clusters, DIMS).drop("features")


def vote_among_run_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each retained point against all of the run's micro-clusters by per-dimension vote."""
    points = inputs.retained(spark, data_dir)
    clusters = inputs.run_clusters(spark, data_dir)
    return vote_by_envelope(points, clusters, DIMS, MICRO_RULE).drop("features")
