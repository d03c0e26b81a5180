"""Queries that validate, scale, order and chunk points before fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.functions.vectors import coordinates
from tierfold.operators.chunks import SEED_CHUNK, OrderedChunks, RandomChunks
from tierfold.operators.ordering import with_position
from tierfold.operators.validation import (
    compute_validation_counts,
    compute_feature_scales,
    standardize,
)
from tierfold.queries import inputs
from tierfold.queries.inputs import DIMS
from tierfold.sources.files import resolve_output_folder
from tierfold.sources.tables import (
    read_table,
    stage,
    write_partitioned,
    write_table,
    write_tables,
)

SEED_SPLIT_CHUNKING = OrderedChunks(seed_fraction=0.3, chunk_fraction=1)


def validate_points_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, wrong-length, non-finite, unlabelled and distinct vectors per source."""
    return compute_validation_counts(
        read_table(spark, data_dir, "points"), "source_id", DIMS
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Scale each dimension to zero mean and unit variance, and save the scaling parameters for reuse."""
    points = inputs.points(spark, data_dir)
    scales = write_table(
        compute_feature_scales(points),
        resolve_output_folder(spark, output_dir),
        "scales",
    )
    return standardize(points, scales).select(
        "point_id", *coordinates("features", DIMS)
    )


def index_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid points a zero-based index, ordered by source id (nulls last) and point id."""
    keys = stage(inputs.points(spark, data_dir).select("point_id", "source_id"))
    return with_position(keys, F.asc_nulls_last("source_id"), "point_id")[0]


def seed_split(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Write the first 30% of the valid points and the remainder to separate tables."""
    chunked, _ = SEED_SPLIT_CHUNKING.cut(inputs.points(spark, data_dir))
    flagged = chunked.withColumn("is_seed", F.col("chunk") == SEED_CHUNK).drop("chunk")
    output_path = resolve_output_folder(spark, output_dir)
    tables = write_tables(
        output_path, seed=flagged.where("is_seed"), rest=flagged.where("NOT is_seed")
    )
    return tables["seed"].union(tables["rest"]).select("point_id", "is_seed")


def ordered_chunks(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Split points into a 30% seed followed by 1% chunks, and write them partitioned by chunk."""
    indexed = OrderedChunks().number(inputs.points(spark, data_dir))
    write_partitioned(
        indexed, resolve_output_folder(spark, output_dir), "chunks", "chunk"
    )
    return indexed.select("point_id", "pos", "chunk")


def random_chunks(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Split points into five pseudo-random chunks by point id, and write them partitioned by chunk."""
    chunked = inputs.points(spark, data_dir).withColumn("chunk", RandomChunks().chunk())
    write_partitioned(
        chunked, resolve_output_folder(spark, output_dir), "chunks", "chunk"
    )
    return chunked.select("point_id", "chunk")


def seed_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ground-truth label's share of points in the seed chunk and its chunk coverage."""
    chunked, _ = OrderedChunks().cut(inputs.points(spark, data_dir))
    seed_count_sql = f"sum(if(chunk = {SEED_CHUNK}, count, 0))"
    return (
        chunked.groupBy("label", "chunk")
        .count()
        .groupBy("label")
        .agg(
            F.sum("count").alias("points"),
            F.expr(f"{seed_count_sql} AS seed_points"),
            F.expr(f"{seed_count_sql} / sum(count) AS seed_share"),
            F.min("chunk").alias("first_chunk"),
            F.count("*").cast("int").alias("chunks"),
        )
    )
