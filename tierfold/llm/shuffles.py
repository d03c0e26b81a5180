"""Skew-resistant grouping and running totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfold.llm.batches import Batches, rebatch_by_key
from tierfold.operators import joins
from tierfold.sources.tables import stage

# Each key is salted into at most this many join keys, one per bit of a long.
NUM_SALTS = 64


def compute_salt(id_col: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(NUM_SALTS)).cast("int")


def aggregate_with_salts(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and add ``salts``, a bitmask of the salts present in each group."""
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("long"), compute_salt())
    return df.groupBy(*keys).agg(*aggregates, F.bit_or(salt_bit).alias("salts"))


def join_totals(df: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join rows to all or part of their :func:`aggregate_with_salts` output on salted keys.

    A group's totals are replicated only to the salts it uses, so small groups add no overhead and
    hot keys need not be known in advance. If one group could overload all of its salts, group sizes
    are computed first and each group is salted according to its size. Keys must not be null.
    """
    if df.count() > NUM_SALTS * joins.ROWS_PER_SLICE:
        lookup = stage(totals.withColumn("group", F.struct(*keys)).drop(*keys))
        keyed = df.withColumn("group", F.struct(*keys))
        joined = joins.lookup_join(keyed, lookup, "group", width=len(totals.columns))
        return joined.where("salts IS NOT NULL").drop("group", "salts")
    used_salts = F.filter(
        F.expr(f"sequence(0, {NUM_SALTS - 1})"), lambda i: F.getbit("salts", i) == 1
    )
    salted_totals = (
        totals.withColumn("salt", F.explode(used_salts)).drop("salts").hint("merge")
    )
    return (
        df.withColumn("salt", compute_salt())
        .join(salted_totals, [*keys, "salt"])
        .drop("salt")
    )


def map_groups(
    df: DataFrame,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups, keyed by the integer ``sort_cols[0]``.

    Many small groups share one call. The caller must bound the group size. Set ``num_partitions``
    for compute-heavy work, whose cost adaptive coalescing would underestimate from its byte size.
    """

    def map_partition(batches: Batches) -> Batches:
        return map(func, rebatch_by_key(batches, sort_cols[0]))

    partitioned = (
        df.repartition(num_partitions, sort_cols[0])
        if num_partitions
        else df.repartition(sort_cols[0])
    )
    return partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
        map_partition, schema
    )


def stage_and_release(df: DataFrame) -> DataFrame:
    """Stage a DataFrame and let Spark clean up the shuffle files that only it needed.

    Spark's ContextCleaner relies on garbage collection, which it triggers only every 30 minutes.
    """
    staged = stage(df)
    df.sparkSession._jvm.System.gc()
    return staged


def with_offset(
    df: DataFrame,
    size_col: str,
    sort_cols: Sequence[str],
    range_id: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``, the sum of ``size_col`` over the preceding rows with the same ``by``.

    ``range_id`` must be non-decreasing in ``sort_cols`` order. Prefix sums are computed within each
    range, so the window across ranges sees only one total per range.
    """

    def exclusive_prefix_sum(window) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(size_col)

    keys = [*by, "stretch"]
    df = df.withColumn("stretch", range_id)
    range_totals = df.groupBy(*keys).agg(F.sum(size_col).alias(size_col))
    range_offsets = range_totals.select(
        *keys,
        exclusive_prefix_sum(Window.partitionBy(*by).orderBy("stretch")).alias("outer"),
    )
    local_offsets = df.withColumn(
        "offset", exclusive_prefix_sum(Window.partitionBy(*keys).orderBy(*sort_cols))
    )
    global_offsets = local_offsets.join(range_offsets, keys).withColumn(
        "offset", F.col("offset") + F.col("outer")
    )
    return global_offsets.drop("stretch", "outer")
