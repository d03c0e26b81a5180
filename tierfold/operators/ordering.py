"""Consecutive row numbering and balanced partitioning without moving all rows into one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfold.functions.vectors import uniform_hash
from tierfold.operators.joins import lookup_join
from tierfold.sources.tables import stage

# Bounds on the rows per task when this package chooses the number of partitions.
MIN_TASK_ROWS = 16_000
MAX_TASK_ROWS = 2_000_000


def number_rows_in_runs(
    df: DataFrame,
    run_key: Column,
    output_col: str,
    sort_order: Callable[[Column], Column] = F.asc,
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers to data already in sorted runs, and also return the row count.

    A run is a sequence of consecutive rows in one partition with the same ``run_key``, and
    ``sort_order`` orders those keys. Rows are materialized once with a monotonically increasing
    id, so the cumulative sum only needs one row per run.
    """
    staged = stage(
        df.withColumns({"_run": run_key, "_serial": F.monotonically_increasing_id()})
    )
    num_rows = staged.count()
    run_stats = staged.groupBy("_run").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.orderBy(sort_order(F.col("_run")))
    ) - F.col("rows")
    offsets = run_stats.select(
        F.xxhash64("_run").alias("_run"),
        (preceding_rows - F.col("first")).alias(output_col),
    )
    joined = lookup_join(
        staged.withColumn("_run", F.xxhash64("_run")), offsets, "_run", at_most=num_rows
    )
    return (
        joined.select(
            *df.columns, (F.col("_serial") + F.col(output_col)).alias(output_col)
        ),
        num_rows,
    )


def with_position(df: DataFrame, *sort_cols: str | Column) -> tuple[DataFrame, int]:
    """Add the zero-based global row number ``pos``, and also return the row count.

    ``sort_cols`` must define a total order.
    """
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return number_rows_in_runs(ordered, F.spark_partition_id(), "pos")


def repartition_balanced(
    points: DataFrame, partition_col: str, row_counts: Sequence[int]
) -> DataFrame:
    """Repartition points evenly, with few distinct values of ``partition_col`` per partition.

    The column's values are zero-based indices into ``row_counts``. Each key gets a range of
    partitions proportional to its row count, so skewed keys are split without a sampling pass.
    """
    num_rows = max(1, sum(row_counts))
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(parallelism, num_rows // MIN_TASK_ROWS), num_rows // MAX_TASK_ROWS
    )
    boundaries = F.expr(
        f"array({', '.join(f'{end / num_rows}D' for end in accumulate(row_counts, initial=0))})"
    )
    start = boundaries[F.col(partition_col)]
    end = boundaries[F.col(partition_col) + 1]
    salted_position = start + (end - start) * uniform_hash("point_id", seed=-1)
    return points.repartitionById(
        num_partitions, (salted_position * num_partitions).cast("int")
    )
