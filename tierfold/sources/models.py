"""Save a model as three tables and load it with validation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.model import Clusters, Model, PointBatch
from tierfold.operators.summaries import is_valid_summary
from tierfold.operators.validation import infer_vector_length
from tierfold.sources import files
from tierfold.sources.tables import read_table, table_path, write_tables

MODEL_TABLES = ("primary_clusters", "micro_clusters", "retained_points")

# Maximum number of coordinates (rows x dimensions) per tier, since each is sent to every task.
MAX_TIER_VALUES = 1 << 22


class ModelError(ValueError):
    """Raised when a model is invalid or too large to send to every task."""


def max_tier_rows(dims: int) -> int:
    return MAX_TIER_VALUES // dims


def collect_tier(df: DataFrame, dims: int, name: str):
    """Collect a tier as an Arrow table, raising ``ModelError`` if it exceeds the size limit."""
    table = df.limit(max_tier_rows(dims) + 1).toArrow()
    if len(table) > max_tier_rows(dims):
        raise ModelError(
            f"{name} has more than {max_tier_rows(dims)} rows, too many for a model; "
            "match against it as a table with tierfold.operators.matching"
        )
    return table


def collect_clusters(
    summaries: DataFrame, dims: int, name: str = "the summary table"
) -> Clusters:
    """Collect summaries as a model tier, validating the row count, values and cluster ids."""
    flagged = summaries.select(
        F.col("cluster_id").cast("bigint"),
        "n",
        "sums",
        "sumsqs",
        (~is_valid_summary(dims) | F.isnull("cluster_id")).alias("damaged"),
    )
    table = collect_tier(flagged, dims, name)
    invalid_ids = table.filter(table["damaged"])["cluster_id"]
    if len(invalid_ids):
        raise ModelError(f"{name} holds an unsound summary: cluster {invalid_ids[0]}")
    clusters = Clusters.from_arrow(table, dims)
    duplicate_ids = clusters.ids[1:][np.diff(clusters.ids) == 0]
    if len(duplicate_ids):
        raise ModelError(f"{name} holds cluster {duplicate_ids[0]} more than once")
    return clusters


def load_primary(spark: SparkSession, folder: str, dims: int | None = None) -> Clusters:
    """Load only the primary clusters of a saved model, which are sufficient for scoring."""
    summaries = read_table(spark, folder, "primary_clusters")
    return collect_clusters(
        summaries, dims or infer_vector_length(summaries, "sums"), "primary_clusters"
    )


def load_model(spark: SparkSession, folder: str, dims: int | None = None) -> Model:
    """Load a saved model. A missing ``retained_points`` table is treated as empty."""
    primary = load_primary(spark, folder, dims)
    dims = primary.dims
    micro = collect_clusters(
        read_table(spark, folder, "micro_clusters"), dims, "micro_clusters"
    )
    retained = PointBatch.of([], [], dims)
    if files.exists(spark, table_path(folder, "retained_points")):
        table = collect_tier(
            read_table(spark, folder, "retained_points"), dims, "retained_points"
        )
        retained = PointBatch.from_arrow(table, dims).in_id_order()
    return Model(primary, micro, retained)


def model_to_tables(spark: SparkSession, model: Model) -> dict[str, DataFrame]:
    """Convert a model to one DataFrame per tier, keyed by table name."""
    tiers = zip(MODEL_TABLES, (model.primary, model.micro, model.retained))
    return {
        name: spark.createDataFrame(tier.to_arrow()).coalesce(1) for name, tier in tiers
    }


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    write_tables(folder, **model_to_tables(spark, model))
