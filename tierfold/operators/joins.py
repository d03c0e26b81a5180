"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tierfold.sources.tables import stage

# A table is broadcast only if it is known to hold at most this many values (rows x width).
MAX_BROADCAST_VALUES = 4_000_000

# A key with more rows than this is salted into slices of about this size.
ROWS_PER_SLICE = 500_000

# Only the most frequent keys are salted; any other key has under 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 100_000

# Target number of rows from each side in one tile of a many-to-many join.
ROWS_PER_TILE = 1_000

# Target number of probe rows, all with the same key, per Python function call.
ROWS_PER_CALL = 1 << 16


def _content_salt(df: DataFrame, num_salts: Column) -> Column:
    """Derive a salt from row contents, so that retried tasks partition the rows identically."""
    return F.pmod(F.xxhash64(*df.columns), F.greatest(num_salts, F.lit(1))).cast("int")


def _replicate_across_salts(
    df: DataFrame, num_salts: Column, salt_col: str
) -> DataFrame:
    copies = F.posexplode(F.array_repeat(F.lit(0), num_salts.cast("int"))).alias(
        salt_col, "_copy"
    )
    return df.select("*", copies).drop("_copy")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    at_most: int | None = None,
    width: int | None = None,
) -> DataFrame:
    """Left join to a lookup table with one row per key: broadcast if small, salted otherwise.

    The lookup table is counted unless the row bound ``at_most`` already allows a broadcast, so
    stage it if it is expensive to compute. ``width`` is the number of values per row, for tables
    with array columns.
    """
    max_broadcast_rows = MAX_BROADCAST_VALUES // (width or len(lookup_df.columns))
    if (
        at_most is not None and at_most <= max_broadcast_rows
    ) or lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), join_key, "left")

    salt_counts_df = df.groupBy(F.xxhash64(join_key).alias("_hot")).agg(
        F.ceil(F.count("*") / ROWS_PER_SLICE).alias("_slices")
    )
    hot_keys_df = stage(
        salt_counts_df.where("_slices > 1")
        .orderBy(F.desc("_slices"))
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_slices", F.lit(1))

    def with_salt_counts(side_df: DataFrame) -> DataFrame:
        return side_df.withColumn("_hot", F.xxhash64(join_key)).join(
            F.broadcast(hot_keys_df), "_hot", "left"
        )

    salted_df = with_salt_counts(df).withColumn("_salt", _content_salt(df, num_salts))
    replicated_df = _replicate_across_salts(
        with_salt_counts(lookup_df), num_salts, "_salt"
    ).drop("_hot", "_slices")
    joined_df = salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"], "left")
    return joined_df.drop("_hot", "_slices", "_salt")


def semi_join_keys(df: DataFrame, keys_df: DataFrame, at_most: int) -> DataFrame:
    """Semi join to up to ``at_most`` keys, broadcasting a small key set to avoid shuffling ``df``."""
    can_broadcast = at_most * len(keys_df.columns) <= MAX_BROADCAST_VALUES
    distinct_keys_df = keys_df.distinct().hint(
        "broadcast" if can_broadcast else "merge"
    )
    return df.join(distinct_keys_df, keys_df.columns, "semi")


def probe_groups(
    probes_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    cogroup_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_call: int | None = None,
) -> DataFrame:
    """Apply ``cogroup_fn`` to each slice of a key's probe rows and all lookup rows for that key.

    ``probes_df`` is evaluated twice, and the groups in ``lookup_df`` must be of bounded size. A key
    may have any number of probe rows: they are salted into slices of about ``rows_per_call``, and
    the matching lookup rows are replicated to every slice.
    """
    rows_per_call = rows_per_call or ROWS_PER_CALL
    call_counts_df = stage(
        probes_df.groupBy(join_key).agg(
            F.ceil(F.count("*") / rows_per_call).alias("_calls")
        )
    )
    num_keys, total_calls = call_counts_df.agg(F.count("*"), F.sum("_calls")).first()
    num_partitions = choose_num_partitions(probes_df.sparkSession, total_calls or 0)
    num_salts = F.coalesce("_calls", F.lit(0))
    salted_df = lookup_join(
        probes_df, call_counts_df, join_key, at_most=num_keys
    ).withColumn("_slice", _content_salt(probes_df, num_salts))
    replicated_df = _replicate_across_salts(
        lookup_join(lookup_df, call_counts_df, join_key, at_most=num_keys),
        num_salts,
        "_slice",
    )

    def group_by_slice(side_df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguity when both sides derive from the same table.
        return (
            side_df.toDF(*side_df.columns)
            .repartition(num_partitions, join_key, "_slice")
            .groupBy(join_key, "_slice")
        )

    return (
        group_by_slice(salted_df)
        .cogroup(group_by_slice(replicated_df))
        .applyInArrow(cogroup_fn, schema)
    )


def choose_num_partitions(spark: SparkSession, num_calls: int) -> int:
    """Choose a partition count for expensive calls, since AQE coalescing only considers bytes."""
    return max(
        1, num_calls // 4, min(2 * num_calls, 4 * spark.sparkContext.defaultParallelism)
    )


def tiled_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Hot keys are salted on each side, and each pair of salts (a tile) forms a separate join key,
    so no task processes more than one tile of a hot key at a time.
    """
    keys_df = left_df.select(join_key, F.lit(True).alias("is_left")).union(
        right_df.select(join_key, F.lit(False))
    )
    salt_counts_df = keys_df.groupBy(join_key).agg(
        F.ceil(F.count_if("is_left") / ROWS_PER_TILE).alias("_lefts"),
        F.ceil(F.count_if(~F.col("is_left")) / ROWS_PER_TILE).alias("_rights"),
    )
    hot_keys_df = stage(salt_counts_df.where("_lefts > 1 OR _rights > 1"))
    num_hot_keys = hot_keys_df.count()
    if not num_hot_keys:
        return left_df.join(right_df.hint("merge"), join_key)

    def salt_and_replicate(
        side_df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        with_counts_df = lookup_join(
            side_df, hot_keys_df, join_key, at_most=num_hot_keys
        )
        salted_df = with_counts_df.withColumn(
            salt_col, _content_salt(side_df, F.coalesce(f"{salt_col}s", F.lit(1)))
        )
        replicated_df = _replicate_across_salts(
            salted_df, F.coalesce(f"{other_salt_col}s", F.lit(1)), other_salt_col
        )
        return replicated_df.drop("_lefts", "_rights")

    left_tiled_df = salt_and_replicate(left_df, "_left", "_right")
    right_tiled_df = salt_and_replicate(right_df, "_right", "_left")
    return left_tiled_df.join(
        right_tiled_df.hint("merge"), [join_key, "_left", "_right"]
    ).drop("_left", "_right")
