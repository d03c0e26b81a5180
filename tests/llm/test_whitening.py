import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_embeddings_df,
    make_embeddings_table,
    read_arrow_table,
)
from tierfold.llm.queries import whitened_embeddings
from tierfold.llm.whitening import fit_whitening, solve_triangular

INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    [1.0, None, 2.0],
    [math.nan, 1.0, 2.0],
    [1.0, 2.0, -math.inf],
]
EXPECTED_DTYPES = [
    *[
        ("vec_id", "bigint"),
        ("component", "int"),
        ("n", "bigint"),
        ("deviation", "bigint"),
    ],
    *[("whitened", "double"), ("explained", "double"), ("identity_error", "double")],
]


def write_embeddings(data_dir, vectors):
    pq.write_table(
        make_embeddings_table(vectors, kind=pa.float32()),
        data_dir / "embeddings.parquet",
    )
    return str(data_dir)


def assert_equals_eigendecomposition(spark, data_dir, dims, rank=4):
    quantized_by_id = {
        row["vec_id"]: [math.floor(256 * value) for value in row["embedding"]]
        for row in read_arrow_table(data_dir, "embeddings")
        .sort_by("vec_id")
        .to_pylist()
        if len(row["embedding"] or []) == dims
        and np.isfinite(np.array(row["embedding"], float)).all()
    }
    vectors = np.array([*quantized_by_id.values()])
    unique_vectors = np.unique(vectors, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    eigenvalues, eigenvectors, trace = (
        eigenvalues[::-1][:rank],
        eigenvectors[:, ::-1][:, :rank],
        eigenvalues.sum(),
    )
    expected = (
        (vectors - unique_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )

    result_df = whitened_embeddings(spark, data_dir)
    assert result_df.dtypes == EXPECTED_DTYPES
    actual = result_df.toPandas().sort_values(["vec_id", "component"])
    assert list(actual.vec_id) == list(np.repeat([*quantized_by_id], rank))
    assert list(actual.component) == [*range(1, rank + 1)] * len(quantized_by_id)
    assert {*actual.n} == {len(unique_vectors)} and actual.identity_error.max() < 1e-12
    deviations = np.square(
        len(unique_vectors) * vectors - unique_vectors.sum(axis=0)
    ).sum(axis=1)
    assert list(actual.deviation) == list(deviations.repeat(rank))
    whitened = actual.whitened.to_numpy().reshape(-1, rank)
    signs = np.sign((whitened * expected).sum(axis=0))
    np.testing.assert_allclose(whitened * signs, expected, atol=1e-10)
    np.testing.assert_allclose(
        actual.explained, np.tile(eigenvalues / trace, len(quantized_by_id)), 1e-12
    )


def test_query_matches_eigendecomposition(spark, medium_dir):
    assert_equals_eigendecomposition(spark, medium_dir, dims=64)


def test_query_fits_on_distinct_vectors_and_drops_invalid_ones(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(0, [3, 1, 0.2], (40, 3)).tolist()
    duplicates = [[9.0, -9.0, 0.0]] * 30 + [[9.001, -8.999, -0.0], [0.0] * 3]
    assert_equals_eigendecomposition(
        spark,
        write_embeddings(tmp_path, INVALID_VECTORS + vectors + duplicates),
        3,
        rank=3,
    )


def test_query_limits_components_to_data_rank(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(3, 16)).tolist()
    assert_equals_eigendecomposition(
        spark, write_embeddings(tmp_path, vectors), 16, rank=2
    )


@pytest.mark.parametrize("vectors", [[], [None, [math.nan]], [[0.1, 0.7]] * 3])
def test_query_is_empty_with_fewer_than_two_distinct_vectors(spark, tmp_path, vectors):
    result_df = whitened_embeddings(spark, write_embeddings(tmp_path, vectors))
    assert result_df.dtypes == EXPECTED_DTYPES and result_df.collect() == []


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    actual = whitened_embeddings(
        spark, write_embeddings(tmp_path, [[-1e9], [0.0], [1e9]])
    ).collect()
    assert [row.deviation for row in sorted(actual)] == [None, 0, None]


def test_whitens_stddevs_spanning_ten_orders_of_magnitude(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(3000, 12))
    whitened = np.linalg.qr(noise - noise.mean(axis=0))[0] * math.sqrt(3000)
    stddevs = np.logspace(0, -10, 12)
    rotation = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    vectors = whitened * stddevs @ rotation
    # The covariance matrix loses its small eigenvalues to rounding error.
    assert abs(np.linalg.eigvalsh(np.cov(vectors.T))[0] / stddevs[-1] ** 2 - 1) > 1

    model = fit_whitening(df := make_embeddings_df(spark, vectors))
    np.testing.assert_allclose(np.sqrt(model.variances), stddevs, 1e-5)
    assert model.passes == 3 and model.identity_error(df) < 1e-5


def test_constant_and_collinear_dimensions_add_no_components(spark):
    independent = np.random.default_rng(4).normal(size=(500, 3))
    vectors = (
        np.column_stack(
            [independent, np.full(500, 0.1), independent[:, 0] - 2 * independent[:, 1]]
        )
        + 1e6
    )
    model = fit_whitening(df := make_embeddings_df(spark, vectors))
    assert len(model.components) == 3 and model.identity_error(df) < 1e-9
    assert model.explained.sum() == pytest.approx(1)


def test_equal_eigenvalues_and_duplicate_rows(spark):
    corners = [[x, y] for x in (-1.0, 1.0) for y in (-1.0, 1.0)] * 5
    model = fit_whitening(df := make_embeddings_df(spark, corners, [None, 1, 1, 2] * 5))
    assert model.rows == 20 and model.variances == pytest.approx([1, 1])
    assert model.identity_error(df) < 1e-14


def test_identity_error_detects_rescaled_input(spark):
    vectors = np.random.default_rng(5).normal(size=(200, 3))
    model = fit_whitening(make_embeddings_df(spark, vectors))
    assert model.identity_error(
        make_embeddings_df(spark, 2 * vectors + 7)
    ) == pytest.approx(3)


def test_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    vectors = np.random.default_rng(6).normal(0, [3, 2, 1], (50, 3))
    extra_columns = [*CONFLICTING_COLUMNS, "cell", "value", "dim", "x", "dims"]
    df = make_embeddings_df(spark, [*vectors, *INVALID_VECTORS]).selectExpr(
        "*", "0 AS Whitened", *(f"'mine' AS `{name}`" for name in extra_columns)
    )
    model = fit_whitening(df)
    np.testing.assert_allclose(
        fit_whitening(df.repartition(7)).components, model.components
    )
    result = model.apply(df).toArrow().sort_by("vec_id")
    assert result.schema.names == ["vec_id", "embedding", *extra_columns, "whitened"]
    np.testing.assert_allclose(result["whitened"].to_pylist(), model.project(vectors))


@pytest.mark.parametrize("dims", [1, 2, 7])
def test_solve_triangular_inverts_matrix_product(dims):
    rng = np.random.default_rng(dims)
    rows = rng.normal(size=(5, dims))
    upper = np.triu(rng.uniform(1, 2, (dims, dims)))
    np.testing.assert_allclose(solve_triangular(rows @ upper, upper), rows)
