"""Whitening embeddings by shifted CholeskyQR (Fukaya et al., SIAM J. Sci. Comput. 2020).

The centred rows X are factored as QR with orthonormal Q, and the SVD of the small matrix R gives
the principal components. Each pass scans the rows, solves them against the triangular factors found
so far, and aggregates their Gram matrix, whose Cholesky decomposition gives the next factor. Q is
never materialised and the rows are never shuffled. Unlike the covariance matrix, R does not square
the condition number, so directions with a standard deviation as small as 1e-10 of the largest are
still whitened correctly.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.arrays import to_list_array, to_matrix
from tierfold.llm.batches import Batches
from tierfold.llm.vectors import infer_embedding_dims, filter_valid_vectors
from tierfold.operators.assign import with_computed_columns

ROUNDOFF = 2.0**-53

# A standard deviation below this fraction of the vectors' norm is lost in rounding error.
RESOLUTION = 1e-13


@dataclass(frozen=True, eq=False)
class Whitening:
    """A linear transform that gives the training vectors zero mean and identity covariance.

    Attributes:
        rows: The number of training vectors, used as the covariance denominator.
        components: Unit eigenvectors of the covariance, one per row, by descending eigenvalue.
            The largest-magnitude entry of each is positive. Zero-variance directions are omitted.
        variances: The corresponding eigenvalues.
        total_variance: The trace of the covariance.
        passes: The number of Gram matrices computed during fitting.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    passes: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def leading(self, count: int) -> Whitening:
        """Return a copy truncated to at most the first ``count`` components."""
        return replace(
            self, components=self.components[:count], variances=self.variances[:count]
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components.T / np.sqrt(self.variances))

    def apply(self, rows: DataFrame) -> DataFrame:
        """Drop rows with invalid embeddings and add or replace the array column ``whitened``."""

        def whiten(vectors: np.ndarray) -> dict:
            return {"whitened": to_list_array(self.project(vectors))}

        dims = len(self.mean)
        valid_df = filter_valid_vectors(rows, dims).drop("whitened")
        return with_computed_columns(
            valid_df, whiten, "whitened array<double>", dims, "embedding"
        )

    def identity_error(self, rows: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and identity."""

        def project_with_intercept(vectors: np.ndarray) -> np.ndarray:
            return np.column_stack([np.ones(len(vectors)), self.project(vectors)])

        dims, rank = len(self.mean), len(self.components)
        gram = _compute_gram_matrix(
            filter_valid_vectors(rows, dims), dims, project_with_intercept, 1 + rank
        )
        moments = gram / max(1, gram[0, 0])
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(rank)).max(initial=0))


def fit_whitening(rows: DataFrame, dims: int | None = None) -> Whitening:
    """Fit a whitening transform to the ``embedding`` column of a materialised table.

    The table is scanned three to five times. ``dims`` defaults to the most common vector length.
    Vectors that are null, have a different length, or contain a null or non-finite value are
    excluded, and other columns are ignored. Vectors are not deduplicated. Repeated eigenvalues get
    an arbitrary orthonormal basis of their eigenspace. With fewer than two distinct vectors, the
    result has no components.
    """
    dims = dims or infer_embedding_dims(rows)
    valid_df = filter_valid_vectors(rows.select("embedding"), dims)
    count, mean, has_variance = _compute_mean_stats(valid_df, dims)
    if not has_variance:
        return Whitening(count, mean, np.empty((0, dims)), np.empty(0), 0.0, 0)

    # With the shifts, R'R = scale * X'X + ridge * I, which has the same eigenvectors as X'X.
    factors = []
    r_matrix = np.eye(dims)
    scale = 0.0
    ridge = 1.0
    tolerance = 0.0
    while ridge > tolerance:
        gram = _compute_gram_matrix(
            valid_df, dims, partial(_orthogonalise, mean, factors), dims
        )
        if not factors:
            tolerance = RESOLUTION**2 * (gram.trace() + count * (mean @ mean))
        factor, shift = _shifted_cholesky(gram, count)
        factors = [*factors, factor]
        r_matrix = factor @ r_matrix
        scale, ridge = 1 + shift * scale, shift * ridge

    _, singular_values, axes = np.linalg.svd(r_matrix)
    eigenvalues = (singular_values**2 - ridge) / scale
    axes = axes[eigenvalues > tolerance]
    variances = eigenvalues[eigenvalues > tolerance] / count
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )
    return Whitening(
        count, mean, axes * signs, variances, float(variances.sum()), len(factors)
    )


def _compute_mean_stats(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, bool]:
    """Return the count, mean (exact for constant dimensions) and whether any dimension varies."""
    exploded = vectors.selectExpr(
        "posexplode(cast(embedding AS array<double>)) AS (dim, x)"
    )
    stats = (
        exploded.groupBy("dim")
        .agg(F.count("x"), F.avg("x"), F.min("x"), F.max("x"))
        .collect()
    )
    if not stats:
        return 0, np.zeros(dims), False
    _, counts, means, mins, maxs = zip(*sorted(stats))
    return counts[0], np.clip(means, mins, maxs), mins != maxs


def _compute_gram_matrix(
    vectors: DataFrame,
    dims: int,
    transform: Callable[[np.ndarray], np.ndarray],
    width: int,
) -> np.ndarray:
    """Compute M'M for the matrix M of transformed vectors. Tasks emit only the upper triangle."""

    def compute_partial_gram(batches: Batches) -> Batches:
        gram = np.zeros((width, width))
        for batch in batches:
            block = transform(to_matrix(batch["embedding"], dims))
            gram += block.T @ block
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": flat_indices, "value": gram.flat[flat_indices]})

    partials_df = vectors.select("embedding").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    sums = partials_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((width, width))
    upper.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return upper + np.triu(upper, 1).T


def _shifted_cholesky(gram: np.ndarray, row_count: int) -> tuple[np.ndarray, float]:
    """Return the upper Cholesky factor of ``gram + shift * I`` and the shift used.

    Nearly orthonormal columns need no shift.
    """
    dims, identity = len(gram), np.eye(len(gram))
    if np.linalg.norm(gram - identity) < 0.5:
        return np.linalg.cholesky(gram, upper=True), 0.0
    # Use the paper's shift, but assume rounding error grows with the square root of the row count.
    shift = (
        11
        * dims
        * (math.sqrt(row_count) + dims + 1)
        * ROUNDOFF
        * np.linalg.norm(gram, 2)
    )
    while True:
        try:
            return np.linalg.cholesky(gram + shift * identity, upper=True), shift
        except np.linalg.LinAlgError:
            shift *= 10


def _orthogonalise(
    mean: np.ndarray, factors: list[np.ndarray], vectors: np.ndarray
) -> np.ndarray:
    """Compute rows of Q, applying one factor at a time as their product may be nearly singular."""
    return reduce(solve_triangular, factors, vectors - mean)


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``Q @ upper == rows`` for Q by recursive block substitution."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = solve_triangular(rows[:, :half], upper[:half, :half])
    right = solve_triangular(
        rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
    )
    return np.hstack([left, right])
