"""Queries for the chunked fit: single rounds, the full job, and its variants."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.concurrency import run_concurrently
from tierfold.functions.vectors import coordinates
from tierfold.ml import Standardizer, TieredClustering
from tierfold.model import PRIMARY
from tierfold.operators.assign import with_nearest_centre
from tierfold.operators.chunks import SEED_CHUNK, OrderedChunks, SortedChunks
from tierfold.operators.joins import lookup_join
from tierfold.operators.kmeans import FixedStepKMeans, KMeans
from tierfold.operators.links import TightUnion
from tierfold.operators.metrics import (
    build_contingency_table,
    mutual_information,
    with_stability,
)
from tierfold.operators.summaries import sums_by_dimension
from tierfold.operators.validation import invalid_points
from tierfold.plans.fit import ChunkedFit, fit, build_round_log, run_seed_round
from tierfold.plans.jobs import discover_table, fit_table
from tierfold.plans.params import FitParams
from tierfold.plans.per_group import fit_per_group
from tierfold.plans.updates import ModelStore
from tierfold.queries import inputs
from tierfold.queries.inputs import DIMS, EMBEDDING_DIMS, K
from tierfold.queries.prepare import SEED_SPLIT_CHUNKING
from tierfold.sources.files import resolve_output_folder
from tierfold.sources.models import load_model, model_to_tables
from tierfold.sources.tables import read_table, stage, write_table, write_tables
from tierfold.sources.versions import VersionStore


def _fit_points(spark: SparkSession, data_dir: str, output_dir: str, params: FitParams):
    points = read_table(spark, data_dir, "points")
    return fit_table(
        points, params, resolve_output_folder(spark, output_dir), dims=DIMS
    )["labels"]


def seed_model(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Fit and save the initial model on the first 30% of points, and return their assignments."""
    chunked, sizes = SEED_SPLIT_CHUNKING.cut(inputs.points(spark, data_dir))
    seed = stage(
        chunked.where(F.col("chunk") == SEED_CHUNK).select("point_id", "features")
    )
    result = run_seed_round(seed, FitParams(K), DIMS, sizes[SEED_CHUNK])
    assigned = with_nearest_centre(
        result.placements(seed), result.gate.group_centres, "group_id"
    )
    members = assigned.selectExpr(
        "point_id", "int(group_id)", "tier", "cluster_id", "1 AS round_no"
    )
    round_log = spark.createDataFrame(build_round_log([result.model.counts], sizes[:1]))
    output = resolve_output_folder(spark, output_dir)
    model_tables = model_to_tables(spark, result.model)
    stored = write_tables(output, run_members=members, rounds=round_log, **model_tables)
    return stored["run_members"].drop("round_no")


def update_model_round(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Update the saved model with all arrivals as one chunk; return routed and final assignments."""
    output = resolve_output_folder(spark, output_dir)
    arrivals = read_table(spark, data_dir, "point_arrivals")
    write_table(invalid_points(arrivals, DIMS), output, "quarantine")
    versions = VersionStore(spark, f"{output}/model")
    store = ModelStore(versions, inputs.model(spark, data_dir), FitParams(K))
    version = store.apply(
        stage(inputs.load_arrivals(spark, data_dir).select("point_id", "features"))
    )
    members = versions.table("run_members", version).where("routed_tier IS NOT NULL")
    return members.drop("round_no")


def fit_point_labels(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Run the full fit with K=10 and return each point's primary cluster, or -1 for an outlier."""
    labels = _fit_points(spark, data_dir, output_dir, FitParams(K))
    return labels.select("point_id", "round_no", "cluster_id")


def fit_random_chunks_mahalanobis(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Fit on five random chunks using Mahalanobis distance, which suits sorted input."""
    labels = _fit_points(spark, data_dir, output_dir, FitParams.mahalanobis(K))
    return labels.selectExpr("point_id", "round_no - 1 AS chunk", "cluster_id")


def fit_pooled_merging(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Fit with a cap on the sigma of merged clusters, so that small groups stay separate."""
    params = FitParams(K, merge_link=TightUnion(max_sigma=20))
    cluster_id = F.when(F.col("tier") == PRIMARY, F.col("cluster_id")).otherwise(
        F.col("micro_id")
    )
    labels = _fit_points(spark, data_dir, output_dir, params)
    return labels.select("point_id", "round_no", "tier", cluster_id.alias("cluster_id"))


def fit_repeatable(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Fit with ten k-means iterations from a fixed start. Labels do not depend on partitioning."""
    params = FitParams(K, kmeans=FixedStepKMeans(steps=10))
    labels = _fit_points(spark, data_dir, output_dir, params)
    return labels.select("point_id", "round_no", "cluster_id")


def fit_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stop the fit halfway, resume it from saved state alone, and return the round log."""
    output = resolve_output_folder(spark, output_dir)
    params = FitParams(K)
    points = read_table(spark, data_dir, "points").select("point_id", "features")
    initial_run = ChunkedFit.start(points, params, DIMS, f"{output}/state")
    initial_run.run_until(initial_run.total_rounds // 2)
    return (
        ChunkedFit.resume(spark, f"{output}/state", params)
        .complete()
        .save(output)["rounds"]
    )


def fit_embedding_model(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Fit the embeddings with K=4 and return the saved model's per-dimension summaries."""
    output = resolve_output_folder(spark, output_dir)
    fit_table(
        inputs.load_raw_embeddings(spark, data_dir), 4, output, dims=EMBEDDING_DIMS
    )
    model = spark.createDataFrame(load_model(spark, output, EMBEDDING_DIMS).to_arrow())
    return sums_by_dimension(model, ["tier", "cluster_id"])


def fit_scored_against_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contingency tables and NMI for the chunked fit and plain k-means on the same points."""
    points = inputs.points(spark, data_dir).drop("source_id")
    runs = [
        partial(fit, points, FitParams(K), DIMS),
        partial(KMeans().fit, points, K, DIMS),
    ]
    chunked_fit, kmeans_fit = run_concurrently(spark, runs)
    labels = chunked_fit.labels.selectExpr(
        "'chunked' AS method", "label", "cluster_id"
    ).union(kmeans_fit.label(points).selectExpr("'kmeans'", "label", "cluster_id"))
    contingency = stage(build_contingency_table(labels, ["method"]))
    scores = mutual_information(contingency, ["method"]).select("method", "nmi")
    return lookup_join(contingency, scores, "method", at_most=len(runs))


def fit_order_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit in ascending and descending id order, and flag the points on which both fits agree."""
    points = read_table(spark, data_dir, "points").select("point_id", "features")

    def fit_labels(output_col: str, descending: bool) -> DataFrame:
        result = fit(points, FitParams(K, OrderedChunks(descending=descending)), DIMS)
        return result.labels.selectExpr("point_id", f"cluster_id AS {output_col}")

    runs = [
        partial(fit_labels, "forward_id", False),
        partial(fit_labels, "reverse_id", True),
    ]
    forward, reverse = run_concurrently(spark, runs)
    return with_stability(forward.join(reverse, "point_id"), "forward_id", "reverse_id")


def fit_per_source(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Run the full fit per source and write each source's labels, round log and model."""
    fits = fit_per_group(
        inputs.points(spark, data_dir), "source_id", FitParams(K), DIMS
    )
    output = resolve_output_folder(spark, output_dir)
    stored = write_tables(
        output, labels=fits.labels, rounds=fits.rounds, models=fits.models
    )
    return stored["labels"].select("point_id", "source_id", "round_no", "cluster_id")


def fit_discover_clusters(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Fit points sorted by true label, starting from K=2 and allowing splits and new clusters."""
    points = read_table(spark, data_dir, "points")
    params = FitParams(2, SortedChunks(by=("label",)))
    stored = discover_table(
        points, params, resolve_output_folder(spark, output_dir), dims=DIMS
    )
    return stored["labels"].select("point_id", "round_no", "cluster_id", "born_round")


def train_and_score_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Fit a scaling and clustering pipeline, save and reload it, then score the arrivals."""
    output = resolve_output_folder(spark, output_dir)
    points, arrivals = (
        read_table(spark, data_dir, name) for name in ("points", "point_arrivals")
    )
    stages = [
        Standardizer(dims=DIMS),
        TieredClustering(k=K, dims=DIMS, featuresCol="scaled"),
    ]
    Pipeline(stages=stages).fit(points).save(f"{output}/model")
    scored = PipelineModel.load(f"{output}/model").transform(
        inputs.load_arrivals(spark, data_dir)
    )
    columns = (
        "point_id",
        "delivery_id",
        *coordinates("scaled", DIMS),
        "cluster_id",
        "max_z",
    )
    return write_tables(
        output,
        scores=scored.select(*columns),
        quarantined_points=invalid_points(points, DIMS),
        quarantined_arrivals=invalid_points(arrivals, DIMS),
    )["scores"]
