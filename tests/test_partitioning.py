"""Tests that row positions, chunks, exact sums and joins do not depend on partitioning or skew."""

import math
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tests.support import (
    frame,
    make_points_df,
    rows,
    parametrize_queries,
    read_valid_rows,
)
from tierfold import OrderedChunks, RandomChunks
from tierfold.functions.arrays import binary_digits, label_components
from tierfold.operators.joins import lookup_join, tiled_join
from tierfold.operators.ordering import repartition_balanced, with_position
from tierfold.operators.tally import DIGIT_BITS, TablePoints
from tierfold.queries import inputs, prepare

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_positions_are_contiguous_across_partitions(spark):
    keys = spark.range(5000).selectExpr(
        "id * 7919 % 5000 AS id", "if(id < 2000, 0, id % 9) AS hot"
    )
    with support.settings(spark, AQE_DISABLED_CONF):
        numbered, total = with_position(keys, "hot", "id")
    assert total == 5000 and list(frame(numbered, "hot", "id").pos) == list(range(5000))


def test_skewed_key_is_split_into_balanced_partitions(spark, monkeypatch):
    monkeypatch.setattr("tierfold.operators.ordering.MAX_TASK_ROWS", 1000)
    points = spark.range(10000).selectExpr(
        "id AS point_id", "greatest(id div 1000 - 4, 0) AS part"
    )
    balanced = repartition_balanced(points, "part", [5000] + [1000] * 5)
    assert largest_partition_share(balanced) < 0.12
    assert balanced.select("part", F.spark_partition_id()).distinct().count() == 10


def test_chunk_sizes():
    assert OrderedChunks().sizes(1000) == [300] + [10] * 70
    assert OrderedChunks().sizes(5) == [1, 1, 1, 1, 1]
    assert OrderedChunks(0.7, 0.2).sizes(90) == [63, 18, 9]
    assert OrderedChunks().sizes(0) == [0]


@pytest.mark.parametrize("descending", [False, True])
def test_chunking_by_id_range_matches_row_numbering(spark, awkward_dir, descending):
    points = inputs.points(spark, awkward_dir)
    chunking = OrderedChunks(descending=descending)
    chunked, sizes = chunking.cut(points)
    assert rows(chunked) == rows(chunking.number(points).drop("pos"))
    chunks = frame(chunked, "point_id").chunk
    assert list(chunks) == sorted(
        np.repeat(range(len(sizes)), sizes), reverse=descending
    )


def test_chunk_boundaries_handle_sparse_and_extreme_ids(spark):
    ids = [-(2**63), *range(-40, 40), *(2**power for power in range(8, 63)), 2**63 - 1]
    chunked, sizes = OrderedChunks(0.3, 0.05).cut(
        make_points_df(spark, [[0]] * len(ids), ids)
    )
    assert list(frame(chunked, "point_id").chunk) == list(
        np.repeat(range(len(sizes)), sizes)
    )


def test_rerun_overwrites_chunk_partitions(spark, awkward_dir, small_dir, out):
    prepare.ordered_chunks(spark, awkward_dir, out)
    result = frame(prepare.ordered_chunks(spark, small_dir, out), "point_id")
    partition_dirs = {path.name for path in Path(out, "chunks.parquet").glob("chunk=*")}
    assert partition_dirs == {f"chunk={chunk}" for chunk in result.chunk}
    assert support.read_pandas_table(out, "chunks").features.count() == len(result)


@parametrize_queries(prepare.random_chunks, on=["medium_dir"])
def test_random_chunks_are_balanced_within_each_stratum(outcome, data_dir):
    points = read_valid_rows(data_dir)
    chunks = outcome.frame("point_id").chunk
    deciles = np.arange(len(points)) * 10 // len(points)
    for strata in (np.zeros(len(points)), points.label, points.point_id % 2, deciles):
        for _, group in chunks.groupby(strata):
            if len(group) >= 1000:
                assert np.abs(
                    np.bincount(group) - len(group) / 5
                ).max() <= 2 * math.sqrt(len(group))
    assert len(list(Path(outcome.folder, "chunks.parquet").glob("chunk=*"))) == 5


def test_random_chunk_depends_only_on_id_and_seed(spark, awkward_dir):
    points = inputs.points(spark, awkward_dir).select("point_id")
    all_assignments = set(rows(RandomChunks().cut(points)[0]))
    subset = points.where("point_id > 99").repartition(5)
    assert set(rows(RandomChunks().cut(subset)[0])) < all_assignments
    assert set(rows(RandomChunks(seed=1).cut(points)[0])) != all_assignments


@settings(deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=6)
)
def test_binary_digits_reconstruct_values_exactly(values):
    totals = [Fraction(0)] * len(values)
    for scale, digits in binary_digits(np.array(values), DIGIT_BITS):
        assert np.abs(digits).max() < 2**DIGIT_BITS
        totals = [
            t + int(digit) * Fraction(2) ** scale for t, digit in zip(totals, digits)
        ]
    assert totals == [Fraction(value) for value in values]


def test_tally_avoids_catastrophic_cancellation(spark, any_size):
    points = make_points_df(
        spark, [[1e20], [0.1], [-1e20], [0.2]] * 50, range(200, 0, -1)
    )
    total = TablePoints.of(points.repartition(5), 1).tally(
        lambda v: np.zeros(len(v), np.int64)
    )
    assert total.clusters.sums[0, 0] == pytest.approx(15, rel=1e-15)
    assert (total.clusters.n[0], total.rows[0], total.first_ids[0]) == (200, 200, 1)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_local_connected_components_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    expected = support.components(range(20), edges)
    assert list(label_components(20, left, right)) == list(expected.values())


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large, hot_key):
    as_if_large()
    skewed_df = spark.range(6000).selectExpr(
        "id", f"if(id < 4000, {hot_key}, id % 500) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    with support.settings(spark, AQE_DISABLED_CONF):
        joined = lookup_join(skewed_df, lookup_df, "key")
        assert rows(joined) == rows(skewed_df.join(lookup_df, "key", "left"))
        assert largest_partition_share(joined.where("coalesce(value, 0) >= 0")) < 0.25


def test_tiled_join_balances_key_skewed_on_both_sides(spark, as_if_large):
    as_if_large()
    left = spark.range(400).selectExpr("id AS a", "if(id < 300, id div 250, id) AS key")
    right = spark.range(380).selectExpr(
        "id AS b", "if(id < 300, -(id div 250), id) AS key"
    )
    with support.settings(spark, AQE_DISABLED_CONF):
        joined = tiled_join(left, right, "key")
        assert rows(joined) == rows(left.join(right, "key"))
        assert largest_partition_share(joined) < 0.25
