"""Read and write Parquet tables, each stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tierfold.concurrency import run_concurrently
from tierfold.sources.files import create_scratch_folder, scratch_scope

POINTS_SCHEMA = "point_id bigint, source_id bigint, label int, features array<double>"
SUMMARY_SCHEMA = "cluster_id bigint, n bigint, sums array<double>, sumsqs array<double>"

SCHEMAS = {
    "points": POINTS_SCHEMA,
    "unrounded_points": POINTS_SCHEMA,
    "point_lines": "line_no bigint, line string",
    "point_arrivals": (
        "delivery_id bigint, batch_no int, point_id bigint, source_id bigint, "
        "event_ts timestamp_ntz, arrived_ts timestamp_ntz, label int, features array<double>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "primary_clusters": SUMMARY_SCHEMA,
    "micro_clusters": SUMMARY_SCHEMA,
    "retained_points": "point_id bigint, features array<double>",
    "run_clusters": SUMMARY_SCHEMA,
    "run_members": "point_id bigint, tier string, cluster_id bigint, round_no int",
    "run_merges": "cluster_id bigint, merged_into bigint, round_no int",
    "run_retained": "point_id bigint, round_no int, features array<double>",
}

# Coordinates rarely repeat, so dictionary encoding costs a third of the write and saves little.
WRITE_OPTIONS = {"parquet.enable.dictionary#features.list.element": "false"}

# Processing intermediate tables is CPU-bound; small row groups let Spark split a file across tasks.
SCRATCH_OPTIONS = {**WRITE_OPTIONS, "parquet.block.size": str(4 << 20)}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def write_table(
    rows: DataFrame, folder: str, name: str, options: dict[str, str] = WRITE_OPTIONS
) -> DataFrame:
    """Write a table in overwrite mode and return a DataFrame backed by the written files."""
    path = table_path(folder, name)
    rows.write.options(**options).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the stored tables, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, df, folder, name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes)))


def write_partitioned(
    rows: DataFrame,
    folder: str,
    name: str,
    column: str,
    options: dict[str, str] = WRITE_OPTIONS,
) -> str:
    """Write a table partitioned by ``column`` and return its path."""
    path = table_path(folder, name)
    writer = rows.write.options(partitionOverwriteMode="static", **options)
    writer.partitionBy(column).mode("overwrite").parquet(path)
    return path


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared scratch storage to truncate lineage and survive executor loss."""
    return write_table(
        rows, create_scratch_folder(rows.sparkSession), "staged", SCRATCH_OPTIONS
    )


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows to executor disk for reuse within the context, unless already persisted."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and clean up any intermediate tables it staged."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return write_table(compute(), folder, "staged", SCRATCH_OPTIONS)
