"""Two-pass shuffle into shards: hash rows into buckets, then Fisher-Yates shuffle each bucket.

Assigning buckets uniformly, shuffling each uniformly and concatenating them gives a uniform
permutation (Sanders, 1998), which is split into shards of equal row count. Only Spark SQL
expressions over seeded hashes are used, so task retries are deterministic, and the texts cross the
network once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfold.llm.copies import explode_copies, with_copy_numbers, with_record_digest
from tierfold.llm.corpus import pack_records, unpack_records, bind_once
from tierfold.llm.shuffles import with_offset
from tierfold.sources.tables import stage

# Upper bounds on the expected text size and row count of a bucket.
BUCKET_BYTES = 8 << 20
BUCKET_ROWS = 20_000


def shuffle_into_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot``, its zero-based position within the shard.

    Shard row counts differ by at most one. Rows with nulls are assigned like any other, duplicate
    rows are shuffled independently, and existing ``shard`` or ``slot`` columns are replaced. The
    result depends on the seed and the rows, but not on their order or partitioning. Empty input
    returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    records = with_record_digest(pack_records(docs))
    aggregates = F.count("*").alias("copies"), F.sum(
        F.octet_length("record.text")
    ).alias("size")
    digest_stats = stage(records.groupBy("digest").agg(*aggregates))
    num_rows, total_bytes = (
        total or 0 for total in digest_stats.agg(F.sum("copies"), F.sum("size")).first()
    )
    num_buckets = max(
        1, math.ceil(num_rows / BUCKET_ROWS), math.ceil(total_bytes / BUCKET_BYTES)
    )

    row_hash = F.xxhash64(F.lit(seed), "digest", "copy")
    bucket_columns = {"draw": row_hash, "bucket": F.pmod(row_hash, F.lit(num_buckets))}
    bucketed_records = with_copy_numbers(records, digest_stats).withColumns(
        bucket_columns
    )
    bucketed_digests = explode_copies(digest_stats).withColumns(bucket_columns)
    bucket_sizes = stage(
        bucketed_digests.groupBy("bucket").agg(F.count("*").alias("n"))
    )
    range_id = F.expr(f"bucket DIV {math.isqrt(num_buckets)}")
    bucket_offsets = stage(
        with_offset(bucket_sizes, "n", ["bucket"], range_id)
    ).repartition("bucket")
    permutation = fisher_yates(
        F.col("n").cast("int"), F.xxhash64(F.lit(seed), "bucket")
    )

    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("draw", "digest")) - 1
    )
    joined = bucketed_records.withColumn("arrival", index_in_bucket).join(
        bucket_offsets.withColumn("places", permutation).hint("merge"), "bucket"
    )
    assigned = (
        joined.selectExpr("record", "offset + places[arrival] AS position")
        .withColumn(
            "shard", F.expr(f"int(position * {num_shards} DIV {max(1, num_rows)})")
        )
        .withColumn(
            "slot",
            F.expr(
                f"position - (shard * {num_rows}L + {num_shards - 1}) DIV {num_shards}"
            ),
        )
    )
    return unpack_records(assigned, "shard", "slot")


def write_shards(
    docs: DataFrame, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new folder and read it back.

    Each shard is a subfolder of Parquet files whose rows are in ``slot`` order.
    """
    assigned = shuffle_into_shards(docs, num_shards, seed)
    write_assigned_shards(assigned, path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def write_assigned_shards(assigned: DataFrame, path: str) -> None:
    """Write rows that already have ``shard`` and ``slot`` in the :func:`write_shards` layout."""
    ordered = assigned.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")


def fisher_yates(n: Column, seed: Column) -> Column:
    """Return the final positions of ``n >= 1`` items after an inside-out Fisher-Yates shuffle.

    Step ``t`` writes item ``t`` to a random position from 0 to ``t`` and moves the displaced item
    to position ``t``. SQL arrays are immutable, so instead of swapping, this sorts the writes to
    each position to find the displacements, then resolves them by pointer doubling in O(n log n).
    """

    def random_position(step: Column) -> Column:
        return F.pmod(F.xxhash64(seed, step), step + 1).cast("int")

    def build_write(write_id: Column) -> Column:
        # Write t puts item t at its random position; write n + t moves the displaced item to t.
        step = write_id % n
        position = F.when(write_id < n, random_position(step)).otherwise(step)
        return F.struct(
            position.alias("place"), step.alias("step"), write_id.alias("number")
        )

    def find_successors(writes: Column) -> Column:
        def link_to_successor(write: Column, i: Column) -> Column:
            next_write = F.get(writes, i + 1)
            successor = F.when(
                next_write["place"] == write["place"], n + next_write["step"]
            )
            return F.struct(
                write["number"], successor.otherwise(write["number"]).alias("onward")
            )

        return F.sort_array(F.transform(writes, link_to_successor))["onward"]

    final_writes = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(n))),
        bind_once(
            F.sort_array(F.transform(F.sequence(F.lit(0), 2 * n - 1), build_write)),
            find_successors,
        ),
        lambda successors, _: F.transform(
            successors, lambda write_id: successors[write_id]
        ),
    )
    return F.transform(
        F.slice(final_writes, 1, n), lambda write_id: build_write(write_id)["place"]
    )
