"""Queries that build cluster summaries and update saved summaries with new points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfold.functions.vectors import map_dims
from tierfold.operators.assign import predict
from tierfold.operators.moments import centred_moments, merge_moments, with_sigma
from tierfold.operators.summaries import (
    explode_dimensions,
    describe_dimensions,
    summarize,
    sums_by_dimension,
    with_moments,
)
from tierfold.operators.validation import valid_points
from tierfold.plans.adapt import update_clusters_incrementally, reestimate
from tierfold.plans.updates import add_accepted
from tierfold.queries import inputs
from tierfold.queries.inputs import DIMS
from tierfold.sources.files import resolve_output_folder
from tierfold.sources.tables import read_table, stage, write_table
from tierfold.sources.versions import VersionStore


def summarize_by_label(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write one summary per ground-truth label in the model's cluster schema, with the label as id."""
    points = inputs.points(spark, data_dir).selectExpr(
        "bigint(label) AS cluster_id", "features"
    )
    summaries = summarize(points, ["cluster_id"], DIMS)
    stored = write_table(
        summaries, resolve_output_folder(spark, output_dir), "label_summaries"
    )
    return sums_by_dimension(
        stored.selectExpr("*", "int(cluster_id) AS label"), ["label"]
    )


def summarize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-dimension sums, centroid and sigma of each embedding class."""
    return describe_dimensions(inputs.load_embeddings(spark, data_dir), ["label"])


def cluster_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid and sigma of each valid micro-cluster in the stored run."""
    moments = with_moments(inputs.run_clusters(spark, data_dir), DIMS)
    return explode_dimensions(
        moments, ["cluster_id"], ["n"], centroid="centroid", sigma="sigma"
    )


def moments_far_from_zero(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the centroid and sigma of each cluster's unrounded points, unshifted and shifted by 1e9.

    One partial summary is written per shift, source and cluster, and the result is merged from those alone.
    """
    points = valid_points(read_table(spark, data_dir, "unrounded_points"), DIMS)
    assigned = predict(points, inputs.primary(spark, data_dir))
    keys = ["shift", "source_id", "cluster_id"]
    shifted = assigned.selectExpr(
        "*", "explode(array(0L, 1000000000L)) AS shift"
    ).selectExpr(*keys, f"{map_dims('features[{j}] + shift', DIMS)} AS features")
    source_moments = centred_moments(shifted, keys, DIMS)
    stored = write_table(
        source_moments, resolve_output_folder(spark, output_dir), "source_moments"
    )
    merged = with_sigma(merge_moments(stored, ["shift", "cluster_id"]), DIMS)
    return explode_dimensions(
        merged, ["shift", "cluster_id"], ["n"], centroid="mean", sigma="sigma"
    )


def update_summaries(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Idempotently add the accepted arrivals to a stored copy of the saved summaries."""
    store = VersionStore(spark, resolve_output_folder(spark, output_dir))
    arrivals = stage(
        inputs.load_arrivals(spark, data_dir).select("point_id", "features")
    )
    version = add_accepted(store, inputs.model(spark, data_dir), arrivals)
    primary, micro = (
        store.table(f"{tier}_clusters", version) for tier in ("primary", "micro")
    )
    return sums_by_dimension(primary.union(micro), ["tier", "cluster_id"], "added")


def update_primary_chunk_by_chunk(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Update the saved primary clusters in 1% chunks of points, and return their sizes after each."""
    points = inputs.points(spark, data_dir)
    initial_primary = inputs.primary(spark, data_dir)
    primary, history = update_clusters_incrementally(
        points, initial_primary, chunk_fraction=0.01
    )
    summaries = spark.createDataFrame(primary.to_arrow()).coalesce(1)
    write_table(summaries, resolve_output_folder(spark, output_dir), "primary_clusters")
    return history.select("chunk", "cluster_id", "accepted", "n")


def refine_primary_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate the primary clusters in five passes over all points, and return per-pass moments."""
    _, history = reestimate(
        inputs.points(spark, data_dir), inputs.primary(spark, data_dir), passes=5
    )
    keys = ["pass_no", "cluster_id"]
    moments = with_moments(history, DIMS)
    return explode_dimensions(
        moments, keys, ["accepted"], centroid="centroid", sigma="sigma"
    )
