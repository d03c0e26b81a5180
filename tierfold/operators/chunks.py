"""Strategies for splitting points into a seed chunk (chunk 0) and subsequent chunks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.functions.vectors import evaluate_once
from tierfold.operators.ordering import repartition_balanced, with_position
from tierfold.sources.files import scratch_scope
from tierfold.sources.tables import (
    SCRATCH_OPTIONS,
    stage,
    table_path,
    write_partitioned,
)

SEED_CHUNK = 0

# Small staged chunks share a ``shelf`` partition of about this many rows to avoid small files.
MIN_SHELF_ROWS = 10_000

# Each pass of the search for a chunk's first id splits its range into 2**RANGE_BITS buckets.
RANGE_BITS = 12


def floor_fraction(count: int, fraction: float) -> int:
    """Compute ``floor(fraction * count)`` in exact arithmetic, so 0.7 of 90 is 63, not 62."""
    return int(Fraction(str(fraction)) * count)


@dataclass(frozen=True)
class OrderedChunks:
    """Splits points in ``point_id`` order into a seed and equal chunks. The last may be smaller."""

    seed_fraction: float = 0.3
    chunk_fraction: float = 0.01
    descending: bool = False

    def __post_init__(self):
        if not (0 <= self.seed_fraction <= 1 and 0 < self.chunk_fraction <= 1):
            raise ValueError(f"fractions must lie between 0 and 1: {self}")

    def sizes(self, total: int) -> list[int]:
        """Return the number of points in each chunk, starting with the seed."""
        seed_size = floor_fraction(total, self.seed_fraction)
        step = max(1, floor_fraction(total, self.chunk_fraction))
        return [
            seed_size,
            *(min(step, total - start) for start in range(seed_size, total, step)),
        ]

    @property
    def regular_chunks(self) -> int:
        """The nominal number of chunks after the seed.

        This is also an upper bound on the points left over from rounding the chunk sizes down.
        """
        seed, step = (
            Fraction(str(value)) for value in (self.seed_fraction, self.chunk_fraction)
        )
        return -((seed - 1) // step)

    def seed_and_step(self, total: Column) -> tuple[Column, Column]:
        """Return column expressions for the seed size and the full chunk size."""

        def compute_size(fraction: float) -> Column:
            numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
            return F.call_function(
                "div", total.cast("decimal(18)") * numerator, F.lit(denominator)
            )

        return compute_size(self.seed_fraction), F.greatest(
            compute_size(self.chunk_fraction), F.lit(1)
        )

    def chunk_at(self, pos: Column, total: Column) -> Column:
        """Return the chunk index for the point at zero-based position ``pos``."""
        seed_size, step = self.seed_and_step(total)
        chunk_index = 1 + F.call_function("div", pos - seed_size, step)
        return F.when(pos < seed_size, SEED_CHUNK).otherwise(chunk_index).cast("int")

    def order(self) -> Column:
        return F.desc("point_id") if self.descending else F.asc("point_id")

    def number(self, points: DataFrame) -> DataFrame:
        """Add ``pos`` and ``chunk``. This sorts entire rows; :meth:`cut` avoids the sort."""
        indexed_df, total = with_position(points, self.order())
        return indexed_df.withColumn("chunk", self.chunk_at(F.col("pos"), F.lit(total)))

    def cut(self, points: DataFrame) -> tuple[DataFrame, list[int]]:
        """Add ``chunk`` by comparing ids with the chunk boundaries. Also return the chunk sizes."""
        with scratch_scope(points.sparkSession):
            ids_df = stage(points.selectExpr("bigint(point_id) AS id").dropna())
            total, min_id, max_id = ids_df.agg(
                F.count("*"), F.min("id"), F.max("id")
            ).first()
            sizes = self.sizes(total)
            ranks = [
                total - 1 - pos if self.descending else pos
                for pos in accumulate(sizes[:-1])
            ]
            first_ids = (
                _find_ids_at_ranks(ids_df, np.array(ranks), min_id, max_id)
                if ranks
                else []
            )
        return _with_chunk(points, first_ids, "<=" if self.descending else ">="), sizes


@dataclass(frozen=True)
class SortedChunks(OrderedChunks):
    """Like ``OrderedChunks``, but sorted by the ``by`` columns (nulls last), then ``point_id``."""

    by: tuple[str, ...] = ()

    def cut(self, points: DataFrame) -> tuple[DataFrame, list[int]]:
        packed_df = points.select(F.struct("*").alias("record"), "point_id")
        sort_keys = (F.col("record")[name].asc_nulls_last() for name in self.by)
        indexed_df, total = with_position(packed_df, *sort_keys, self.order())
        chunk = self.chunk_at(F.col("pos"), F.lit(total))
        return indexed_df.select("record.*", chunk.alias("chunk")), self.sizes(total)


def _find_ids_at_ranks(
    ids_df: DataFrame, ranks: np.ndarray, min_id: int, max_id: int
) -> list[int]:
    """Find the ids at the given zero-based ascending ranks using successively finer histograms."""
    shift = max(0, (max_id - min_id).bit_length() - RANGE_BITS)
    while True:
        bucket_col = F.shiftright("id", shift)
        histogram = (
            ids_df.groupBy(bucket_col.alias("range")).count().toArrow().sort_by("range")
        )
        buckets, counts = (column.to_numpy() for column in histogram.columns)
        bucket_idx = counts.cumsum().searchsorted(ranks, side="right")
        if not shift:
            return buckets[bucket_idx].tolist()
        skipped_counts = np.where(np.isin(buckets, buckets[bucket_idx]), 0, counts)
        ids_df = ids_df.where(bucket_col.isin(buckets[bucket_idx].tolist()))
        ranks = ranks - skipped_counts.cumsum()[bucket_idx]
        shift = max(0, shift - RANGE_BITS)


def _with_chunk(
    points: DataFrame, first_ids: Sequence[int], comparison_op: str
) -> DataFrame:
    """Add ``chunk``: the number of boundaries in the sorted ``first_ids`` at or before each point.

    The binary search is unrolled into one projection per step because projections support code
    generation, whereas lambda functions do not.
    """
    boundaries_sql = f"CAST(array({', '.join(map(str, first_ids))}) AS array<bigint>)"
    df = points.withColumn("_found", F.lit(0))
    for step in (1 << bit for bit in reversed(range(len(first_ids).bit_length()))):
        condition = (
            f"point_id {comparison_op} get({boundaries_sql}, _found + {step - 1})"
        )
        df = df.withColumn("_found", F.expr(f"_found + if({condition}, {step}, 0)"))
    return df.selectExpr("*", evaluate_once("_found", "chunk")).drop("_found")


@dataclass(frozen=True)
class RandomChunks:
    """Splits points into ``count`` roughly equal chunks by hashing ``point_id`` and ``seed``."""

    count: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.count < 1:
            raise ValueError(f"at least one chunk is needed: {self}")

    def chunk(self) -> Column:
        id_hash = F.xxhash64(F.lit("chunk"), "point_id", F.lit(self.seed))
        return F.pmod(id_hash, F.lit(self.count)).cast("int")

    def cut(self, points: DataFrame) -> tuple[DataFrame, list[int]]:
        """Return the points with a ``chunk`` column, and the chunk sizes."""
        chunked_df = points.withColumn("chunk", self.chunk())
        sizes = dict(chunked_df.groupBy("chunk").count().collect())
        return chunked_df, [sizes.get(chunk, 0) for chunk in range(self.count)]


Chunking = OrderedChunks | RandomChunks


@dataclass(frozen=True)
class StagedChunks:
    """Points staged as partitioned Parquet so that reading one chunk avoids a full scan."""

    folder: str
    schema: str
    sizes: list[int]
    chunks_per_shelf: int

    @classmethod
    def write(cls, points: DataFrame, chunking: Chunking, folder: str) -> StagedChunks:
        chunked_df, sizes = chunking.cut(points)
        chunks_per_partition = max(1, MIN_SHELF_ROWS // max([1, *sizes[1:]]))
        keyed_df = chunked_df.withColumn(
            "shelf", F.ceil(F.col("chunk") / chunks_per_partition)
        )
        balanced_df = repartition_balanced(keyed_df, "chunk", sizes)
        write_partitioned(balanced_df, folder, "chunks", "shelf", SCRATCH_OPTIONS)
        staged = cls(folder, chunked_df.schema.toDDL(), sizes, chunks_per_partition)
        # Validate the written row counts: downstream steps rely on the sizes without recounting.
        counts_df = (
            staged.between(points.sparkSession, 0, len(sizes)).groupBy("chunk").count()
        )
        if dict(counts_df.collect()) != {
            chunk: size for chunk, size in enumerate(sizes) if size
        }:
            raise ValueError(
                "point_id must be unique and not null, and the input must not change"
            )
        return staged

    def read(
        self, spark: SparkSession, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[DataFrame, int]]:
        """Yield each chunk and its size, from ``start`` (inclusive) to ``stop`` (exclusive)."""
        for partition, chunks in groupby(
            range(len(self.sizes))[start:stop], self._shelf
        ):
            chunks = list(chunks)
            if any(self.sizes[chunk] for chunk in chunks):
                path = f"{table_path(self.folder, 'chunks')}/shelf={partition}"
                partition_df = spark.read.schema(self.schema).parquet(path)
            else:
                partition_df = spark.createDataFrame([], self.schema)
            for chunk in chunks:
                yield partition_df.where(f"chunk = {chunk}"), self.sizes[chunk]

    def between(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        """Read the chunks from ``first`` to ``last`` inclusive as one DataFrame."""
        reader = spark.read.schema(f"{self.schema}, shelf bigint")
        staged_df = reader.parquet(table_path(self.folder, "chunks"))
        pruned_df = staged_df.where(
            F.col("shelf").between(self._shelf(first), self._shelf(last))
        )
        return pruned_df.where(F.col("chunk").between(first, last)).drop("shelf")

    def _shelf(self, chunk: int) -> int:
        return -(-chunk // self.chunks_per_shelf)
