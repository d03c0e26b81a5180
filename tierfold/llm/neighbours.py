"""Approximate nearest neighbour search by inner product, using an LSH forest.

Rows are hash-partitioned into shards of bounded size, and queries into blocks. Each task builds
prefix trees from one shard's LSH codes and searches them for one query block. The codes are
reproducible from a seed and larger than the vectors, so they are computed within the task instead
of being stored and shuffled.

Shards are searched in waves. Each query's k-th best score so far becomes its threshold in the next
wave, which stops the tree traversal earlier and limits the results to improvements.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfold.functions.arrays import to_matrix
from tierfold.llm.batches import positions_in_runs
from tierfold.llm.prefix_trees import MAX_TREES, PrefixTrees, compute_lsh_codes
from tierfold.llm.vectors import infer_embedding_dims, filter_valid_vectors
from tierfold.sources.tables import stage, stage_result

NEIGHBOURS_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"

# A block needs about this many queries to justify sorting a shard's LSH codes again.
MIN_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class ForestParams:
    """Index and search parameters for the LSH forest.

    Attributes:
        trees: Number of trees. More trees allow longer prefixes and therefore fewer candidates.
        recall: Minimum probability of finding each true neighbour, for any data (Aumueller et al.,
            ESA 2019). Less clustered data requires scanning more rows; 1 gives an exact search.
        shard_values: Approximate number of vector coordinates and LSH codes per shard or block.
    """

    trees: int = 128
    recall: float = 0.95
    seed: int = 0
    shard_values: int = 6 << 20

    def __post_init__(self):
        if not (1 <= self.trees <= MAX_TREES and 0 < self.recall <= 1):
            raise ValueError(
                f"need 1 to {MAX_TREES} trees, and a recall above 0 and at most 1"
            )


def find_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    forest: ForestParams = ForestParams(),
    dims: int | None = None,
) -> DataFrame:
    """Return each query's neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision, with ties broken by the smaller id. Each query returns ``k`` rows,
    or all rows if there are fewer, always excluding the row with its own id.

    ``dims`` defaults to the most common vector length in ``rows``. A row or query is skipped if its
    id is null, or its vector is null, zero, of the wrong length, or contains a null or non-finite
    value. Duplicate ids are resolved by taking the maximum vector.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = rows.sparkSession
    dims = dims or infer_embedding_dims(rows)
    return stage_result(spark, partial(_search_forest, rows, queries, k, forest, dims))


def _search_forest(
    rows: DataFrame, queries: DataFrame, k: int, forest: ForestParams, dims: int
) -> DataFrame:
    spark = rows.sparkSession
    rows_per_task = max(1, forest.shard_values // (dims + forest.trees))
    rows, queries = (
        stage(_select_valid_embeddings(df, dims)) for df in (rows, queries)
    )
    row_count = rows.count()
    query_count = queries.count()
    num_shards = math.ceil(row_count / rows_per_task) if query_count else 0

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k, forest, dims)

    top_k = _rank_top_k(spark.createDataFrame([], NEIGHBOURS_SCHEMA).limit(0), k)
    # Queries are replicated to each shard in a wave, so cap waves to shuffle about 2 * row_count.
    for wave in _waves(num_shards, widest=max(1, row_count // max(1, query_count))):
        cores_per_shard = spark.sparkContext.defaultParallelism // len(wave)
        parallel_blocks = min(cores_per_shard, query_count // MIN_BLOCK_ROWS)
        num_blocks = max(math.ceil(query_count / rows_per_task), parallel_blocks)
        thresholds = top_k.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        wave_queries = queries.join(thresholds, "vec_id", "left").select(
            "*",
            _hash_partition_id(num_blocks).alias("block"),
            _explode_range(wave).alias("shard"),
        )
        wave_rows = rows.withColumn("shard", _hash_partition_id(num_shards))
        wave_rows = wave_rows.where(F.col("shard").between(wave[0], wave[-1]))
        wave_rows = wave_rows.withColumn("block", _explode_range(range(num_blocks)))
        grouped_sides = (
            side.repartition(len(wave) * num_blocks * 2, "shard", "block").groupBy(
                "shard", "block"
            )
            for side in (wave_rows, wave_queries)
        )
        candidates = (
            next(grouped_sides)
            .cogroup(next(grouped_sides))
            .applyInArrow(search_tile, NEIGHBOURS_SCHEMA)
        )
        top_k = stage(_rank_top_k(top_k.drop("rank").union(candidates), k))
    return top_k


def _select_valid_embeddings(rows: DataFrame, dims: int) -> DataFrame:
    valid = filter_valid_vectors(
        rows.selectExpr("bigint(vec_id) AS vec_id", "embedding"), dims
    )
    non_zero = valid.where("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
    return non_zero.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _waves(num_shards: int, widest: int) -> Iterator[range]:
    """Yield shard ranges that grow fourfold, since thresholds start low and tighten quickly."""
    offset = 0
    while offset < num_shards:
        yield range(
            offset, offset := min(num_shards, offset + min(widest, max(1, 3 * offset)))
        )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, forest: ForestParams, dims: int
) -> pa.Table:
    if not (len(shard) and len(block)):
        return NEIGHBOURS_ARROW_SCHEMA.empty_table()
    shard, block = shard.sort_by("vec_id"), block.sort_by("vec_id")
    vectors, queries = (
        to_matrix(side["embedding"], dims).astype(float) for side in (shard, block)
    )
    # Ties go to the smaller id, so keep a vector's first k + 1 duplicates (one may be the query).
    _, group_ids, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    row_indices = group_ids.argsort(kind="stable")[positions_in_runs(counts) <= k]
    trees = PrefixTrees(
        shard["vec_id"].to_numpy()[row_indices],
        vectors[row_indices],
        forest.trees,
        forest.seed,
    )

    query_ids = block["vec_id"].to_numpy()
    thresholds = block["bar"].fill_null(-math.inf).to_numpy()
    codes = compute_lsh_codes(queries, forest.trees, forest.seed)
    ids, scores = zip(
        *(
            trees.search(query, query_codes, query_id, k, threshold, 1 - forest.recall)
            for query, query_codes, query_id, threshold in zip(
                queries, codes, query_ids, thresholds
            )
        )
    )
    result_query_ids = query_ids.repeat([*map(len, ids)])
    return pa.table(
        [result_query_ids, np.concatenate(ids), np.concatenate(scores)],
        NEIGHBOURS_ARROW_SCHEMA,
    )
