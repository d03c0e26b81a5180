"""Loaders for the standard tables, with the validation and deduplication most queries need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfold.model import Clusters, Model
from tierfold.operators.summaries import is_valid_summary
from tierfold.operators.validation import deduplicate_valid_arrivals, valid_points
from tierfold.sources.models import load_model, load_primary
from tierfold.sources.tables import read_table

DIMS = 8
EMBEDDING_DIMS = 64
K = 10


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_points(read_table(spark, data_dir, "points"), DIMS)


def load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_valid_arrivals(
        read_table(spark, data_dir, "point_arrivals"), DIMS
    )


def load_raw_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    column_mapping = {"vec_id": "point_id", "embedding": "features"}
    return read_table(spark, data_dir, "embeddings").withColumnsRenamed(column_mapping)


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_points(load_raw_embeddings(spark, data_dir), EMBEDDING_DIMS)


def retained(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "run_retained").select("point_id", "features")
    return valid_points(raw_df, DIMS).dropDuplicates(["point_id"])


def run_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_clusters").where(is_valid_summary(DIMS))


def primary(spark: SparkSession, data_dir: str) -> Clusters:
    return load_primary(spark, data_dir, DIMS)


def model(spark: SparkSession, data_dir: str) -> Model:
    return load_model(spark, data_dir, DIMS)
