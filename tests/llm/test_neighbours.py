import math

import numpy as np
import pytest

from tests.llm.support import CONFLICTING_COLUMNS, make_embeddings_df, read_arrow_table
from tierfold.llm.neighbours import ForestParams, find_neighbours
from tierfold.llm.prefix_trees import PrefixTrees, compute_lsh_codes
from tierfold.llm.queries import embedding_neighbours

EXPECTED_DTYPES = [
    ("query_id", "bigint"),
    ("rank", "int"),
    ("vec_id", "bigint"),
    ("score", "double"),
]


def brute_force_neighbours(vectors, ids, k, every=20):
    vectors, ids, neighbours = np.array(vectors, float), np.array(ids), []
    for query, query_id in zip(vectors[ids % every == 0], ids[ids % every == 0]):
        scores = sum(vectors[:, dim] * value for dim, value in enumerate(query))
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


def search(spark, vectors, k, params, every=20):
    df = make_embeddings_df(spark, vectors)
    return sorted(
        find_neighbours(df, df.where(f"vec_id % {every} = 0"), k, params).collect()
    )


def recall(actual, expected):
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    retrieved, ground_truth = (
        {(row[0], *row[2:]) for row in rows} for rows in (actual, expected)
    )
    return len(retrieved & ground_truth) / len(ground_truth)


def test_query_meets_recall_target(spark, large_dir):
    table = read_arrow_table(large_dir, "embeddings")
    result = embedding_neighbours(spark, large_dir)
    expected = brute_force_neighbours(
        table["embedding"].to_pylist(), table["vec_id"], 20
    )
    assert (
        result.dtypes == EXPECTED_DTYPES
        and recall(sorted(result.collect()), expected) >= 0.95
    )


@pytest.mark.parametrize("kind", ["uneven lengths", "clustered", "opposed"])
def test_sharded_search_maintains_recall_across_distributions(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 24))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (1500, 1))
    elif kind == "clustered":
        vectors = vectors[rng.integers(15, size=1500)] + vectors / 5
    else:
        vectors = (np.abs(vectors) + 1) * np.where(np.arange(1500) % 300, 1, -1)[
            :, None
        ]
    actual = search(spark, vectors, 10, ForestParams(trees=40, shard_values=64 * 400))
    assert recall(actual, brute_force_neighbours(vectors, range(1500), 10)) >= 0.93


def test_full_recall_is_exact_with_ties_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).choice([-2.0, -1.0, 1.0, 2.0], (300, 4))
    vectors[::3] = [2, 2, -2, 1]
    # Search multiple query blocks against multiple batches of shards.
    actual = search(
        spark, vectors, 6, ForestParams(trees=4, recall=1, shard_values=8 * 70), every=2
    )
    assert actual == brute_force_neighbours(vectors, range(300), 6, every=2)


def test_results_are_independent_of_partitioning(spark):
    embeddings_df = make_embeddings_df(
        spark, np.random.default_rng(3).normal(size=(800, 32))
    )
    baseline, repartitioned = (
        sorted(
            find_neighbours(
                df, df.where("vec_id < 40"), 5, ForestParams(8, 0.3)
            ).collect()
        )
        for df in (embeddings_df, embeddings_df.repartition(7))
    )
    assert baseline == repartitioned


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors = [
        *invalid_vectors,
        [1.0, 0.0],
        [1.0, 0.0],
        [-3.0, 1.0],
        [-4.0, 0.0],
        [1e-30, 0.0],
        [5.0, 5.0],
    ]
    df = make_embeddings_df(spark, vectors, [*range(10, 17), 1, 1, 2, 2, 3, None])
    extra_cols = [*CONFLICTING_COLUMNS, "query_id", "rank", "bar", "block", "dims"]
    df = df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_cols))
    expected = brute_force_neighbours(
        [[1, 0], [-3, 1], [1e-30, 0]], [1, 2, 3], 5, every=1
    )
    assert sorted(find_neighbours(df, df, 5).collect()) == expected


@pytest.mark.parametrize(("rows", "asked"), [(0, "true"), (1, "true"), (1, "false")])
def test_returns_empty_result_without_queries_or_candidates(spark, rows, asked):
    df = make_embeddings_df(spark, [[1.0]] * rows)
    result = find_neighbours(df, df.where(asked), 3)
    assert result.dtypes == EXPECTED_DTYPES and result.collect() == []


def test_search_scores_few_candidates_on_clustered_data():
    class CountingArray(np.ndarray):
        taken = 0

        def take(self, indices, axis):
            CountingArray.taken += len(indices)
            return np.asarray(self).take(indices, axis)

    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(200, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.2, (10_000, 32)
    )
    trees = PrefixTrees(np.arange(10_000), vectors, trees=32, seed=0)
    trees.vectors = vectors.view(CountingArray)
    lsh_codes = compute_lsh_codes(vectors[:1], trees=32, seed=0)
    ids, _ = trees.search(
        vectors[0], lsh_codes[0], skip=0, k=10, bar=-math.inf, risk=0.05
    )
    assert list(ids) == [
        row[2]
        for row in brute_force_neighbours(vectors, range(10_000), 10, every=10_000)
    ]
    assert CountingArray.taken < 2000


@pytest.mark.parametrize(
    "settings", [{"trees": 0}, {"trees": 255}, {"recall": 0}, {"recall": 1.1}]
)
def test_rejects_invalid_forest_params(settings):
    with pytest.raises(ValueError, match="trees"):
        ForestParams(**settings)
