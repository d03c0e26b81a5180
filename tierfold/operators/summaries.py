"""Operations on cluster summary tables (``n``, ``sums``, ``sumsqs``) of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfold.functions.vectors import map_dims, is_valid_vector, sum_vectors
from tierfold.model import SIGMA_FLOOR

# SQL templates for dimension {j} of a summary.
CENTROID_SQL = "sums[{j}] / n"
VARIANCE_SQL = f"sumsqs[{{j}}] / n - ({CENTROID_SQL}) * ({CENTROID_SQL})"


def sigma_sql(variance: str) -> str:
    """Return SQL for the standard deviation, or ``SIGMA_FLOOR`` if the variance is not positive."""
    return f"if({variance} > 0, sqrt({variance}), {SIGMA_FLOOR}D)"


def is_valid_summary(dims: int) -> Column:
    """Return a predicate checking that ``n`` is positive and ``sums`` and ``sumsqs`` are valid."""
    has_points = F.coalesce(F.col("n") > 0, F.lit(False))
    return has_points & is_valid_vector("sums", dims) & is_valid_vector("sumsqs", dims)


def summarize(points: DataFrame, group_cols: Sequence[str], dims: int) -> DataFrame:
    """Aggregate points into one summary per group. Also supports streaming DataFrames."""
    point_count = F.count("*").alias("n")
    square_sql = "features[{j}] * features[{j}]"
    return sum_vectors(
        points, group_cols, dims, point_count, sums="features[{j}]", sumsqs=square_sql
    )


def add_summaries(
    summaries: DataFrame, group_cols: Sequence[str], dims: int, *extra_aggs: Column
) -> DataFrame:
    """Combine summaries into one per group, also computing any ``extra_aggs``."""
    point_count = F.sum("n").alias("n")
    return sum_vectors(
        summaries,
        group_cols,
        dims,
        *extra_aggs,
        point_count,
        sums="sums[{j}]",
        sumsqs="sumsqs[{j}]",
    )


def add_points(
    summaries: DataFrame, points: DataFrame, group_cols: Sequence[str], dims: int
) -> DataFrame:
    """Add points to the summaries keyed by ``group_cols``; ``added`` counts new points per summary."""
    increments = summarize(points, group_cols, dims).withColumn("added", F.col("n"))
    existing = summaries.select(
        *group_cols, "n", "sums", "sumsqs", F.lit(0).alias("added")
    )
    return add_summaries(
        existing.unionByName(increments),
        group_cols,
        dims,
        F.sum("added").alias("added"),
    )


def with_moments(summaries: DataFrame, dims: int) -> DataFrame:
    """Add the ``centroid`` and ``sigma`` arrays to valid summaries.

    Sigma is the population standard deviation, or ``SIGMA_FLOOR`` if the variance is not positive.
    """
    return summaries.withColumns(
        {
            "centroid": F.expr(map_dims(CENTROID_SQL, dims)),
            "sigma": F.expr(map_dims(sigma_sql(VARIANCE_SQL), dims)),
        }
    )


def explode_dimensions(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str], **array_cols: str
):
    """Explode array columns into one row per input row and dimension.

    The output has ``key_cols``, ``dim``, ``value_cols``, then the array elements. ``array_cols``
    maps each output column name to its source array.
    """
    exploded_col = F.posexplode(next(iter(array_cols.values()))).alias("dim", "entry")
    element_cols = [
        F.expr(f"{array_col}[dim] AS {name}") for name, array_col in array_cols.items()
    ]
    return df.select("*", exploded_col).select(
        *key_cols, "dim", *value_cols, *element_cols
    )


def sums_by_dimension(
    summaries: DataFrame, key_cols: Sequence[str], *value_cols: str
) -> DataFrame:
    """Convert summaries to long format, with ``n``, ``sum_x`` and ``sum_sq`` as the last columns."""
    return explode_dimensions(
        summaries, key_cols, [*value_cols, "n"], sum_x="sums", sum_sq="sumsqs"
    )


def describe_dimensions(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, sums, centroid and sigma per group and ``dim``.

    The query plan is the same for any number of dimensions.
    """
    exploded = points.select(*group_cols, F.posexplode("features").alias("dim", "x"))
    totals = exploded.groupBy(*group_cols, "dim").agg(
        F.count("*").alias("n"),
        F.sum("x").alias("sum_x"),
        F.sum(F.col("x") * F.col("x")).alias("sum_sq"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    stddev_sql = sigma_sql("if(varies, sum_sq / n - centroid * centroid, 0D)")
    return (
        totals.withColumn("centroid", F.col("sum_x") / F.col("n"))
        .withColumn("sigma", F.expr(stddev_sql))
        .drop("varies")
    )
