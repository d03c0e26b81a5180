"""Validation, deduplication and feature scaling of points before clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.vectors import is_valid_vector


def infer_vector_length(df: DataFrame, vector_col: str = "features") -> int:
    """Return the most common length of the non-empty vectors."""
    length_counts = (
        df.where(F.size(vector_col) > 0)
        .groupBy(F.size(vector_col).alias("dims"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "dims").first()
    if most_common is None:
        raise ValueError(
            f"cannot tell the vector length: column {vector_col} holds no vectors"
        )
    return most_common.dims


def valid_points(points: DataFrame, dims: int) -> DataFrame:
    """Return the rows with exactly ``dims`` finite features, cast to double."""
    valid_df = points.where(is_valid_vector("features", dims))
    return valid_df.withColumn("features", F.col("features").cast("array<double>"))


def with_invalid_reason(points: DataFrame, dims: int) -> DataFrame:
    """Add ``reason``: ``missing``, ``wrong_length``, ``not_finite``, or null for a valid row."""
    return points.withColumn(
        "reason",
        F.when(F.isnull("features"), "missing")
        .when(F.size("features") != dims, "wrong_length")
        .when(~is_valid_vector("features", dims), "not_finite"),
    )


def invalid_points(points: DataFrame, dims: int) -> DataFrame:
    """Return the rows that :func:`valid_points` filters out, unchanged, with their ``reason``."""
    return with_invalid_reason(points.where(~is_valid_vector("features", dims)), dims)


def first_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Return the first row per key, using an aggregate to reduce hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name != key]
    first_df = df.groupBy(key).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("row")
    )
    return first_df.select(key, "row.*").select(*df.columns)


def last_per_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    value_cols = [name for name in df.columns if name != key]
    last_df = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("row")
    )
    return last_df.select(key, "row.*").select(*df.columns)


def deduplicate_valid_arrivals(arrivals: DataFrame, dims: int) -> DataFrame:
    """Deduplicate at-least-once deliveries, keeping each point's earliest valid arrival."""
    return first_per_key(
        valid_points(arrivals, dims), "point_id", ["batch_no", "delivery_id"]
    )


def compute_validation_counts(
    points: DataFrame, group_col: str, dims: int
) -> DataFrame:
    """Count each group's rows by validation result, unlabeled valid rows and distinct vectors."""
    is_valid = F.isnull("reason")
    vector_counts = (
        with_invalid_reason(points, dims)
        .groupBy(
            group_col, "reason", F.when(is_valid, F.col("features")).alias("vector")
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("label")).alias("unlabelled"),
        )
    )

    def sum_if(column: str, condition):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return vector_counts.groupBy(group_col).agg(
        F.sum("rows").alias("total"),
        *(
            sum_if("rows", F.col("reason") == reason).alias(reason)
            for reason in ("missing", "wrong_length", "not_finite")
        ),
        sum_if("rows", is_valid).alias("valid"),
        sum_if("unlabelled", is_valid).alias("unlabelled"),
        F.count_if(is_valid).alias("distinct_vectors"),
    )


def compute_feature_scales(points: DataFrame) -> DataFrame:
    """Compute ``mean`` and population standard ``deviation`` (exactly 0 if constant) by ``dim``."""
    values = points.select(F.posexplode("features").alias("dim", "x"))
    stddev = F.when(F.min("x") < F.max("x"), F.stddev_pop("x")).otherwise(0.0)
    return values.groupBy("dim").agg(
        F.avg("x").alias("mean"), stddev.alias("deviation")
    )


def standardize(points: DataFrame, scales: DataFrame) -> DataFrame:
    """Center and scale ``features`` by the per-dimension rows of :func:`compute_feature_scales`."""
    scaled_cols = [
        (F.col("features")[dim] - mean) / stddev if stddev else F.lit(0.0)
        for dim, mean, stddev in sorted(
            scales.select("dim", "mean", "deviation").collect()
        )
    ]
    return (
        points.withColumn("features", F.array(*scaled_cols)) if scaled_cols else points
    )
