"""A second-order factorization machine over sparse rows (Rendle, 2010), with logistic loss."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tierfold.llm.batches import positions_in_runs, run_offsets

# Standard deviation of the random initial factors. All-zero factors would have no gradient.
INIT_SCALE = 0.05

# Smoothing prior: each feature's label counts get this many pseudo-rows at the base rate.
PRIOR_ROWS = 10


class SparseRows(NamedTuple):
    """Sparse rows stored as concatenated feature indices and a feature count per row."""

    features: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        counts = self.counts[rows]
        indices = np.repeat(run_offsets(self.counts)[rows], counts) + positions_in_runs(
            counts
        )
        return SparseRows(self.features[indices], counts)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per row, given one vector for each entry in ``features``."""
        totals = np.zeros((len(self.counts), values.shape[1]), np.float32)
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(values, run_offsets(self.counts)[non_empty])
        return totals


@dataclass(frozen=True)
class TrainingParams:
    """Hyperparameters for mini-batch Adagrad with sparsity-inducing regularization.

    Attributes:
        rank: The number of latent factors per feature; 0 gives plain logistic regression.
        epochs: The number of passes over the data, increased if needed to reach ``least_steps``.
        penalty: The strength of the lasso on the weights and the group lasso on the factors, in
            units of one row's loss.
    """

    rank: int = 4
    epochs: int = 3
    least_steps: int = 500
    batch_rows: int = 128
    learning_rate: float = 0.2
    penalty: float = 0.3
    seed: int = 0

    def batches(self, rows: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
        """Yield the row indices of each mini-batch over whole epochs, reshuffling every epoch."""
        steps_per_epoch = -(-rows // self.batch_rows)
        for _ in range(
            max(self.epochs, -(-self.least_steps // steps_per_epoch)) if rows else 0
        ):
            yield from np.array_split(rng.permutation(rows), steps_per_epoch)


@dataclass(frozen=True, eq=False)
class FactorizationMachine:
    """A model with a bias and a ``table`` of each feature's linear weight followed by its factors.

    A row's log odds sum its features' weights and the pairwise dot products of their factors. The
    interaction term is divided by the square root of the row length so it can't dominate long rows.
    """

    bias: np.ndarray
    table: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        features: int,
        training: TrainingParams,
    ) -> FactorizationMachine:
        """Fit a model to 0/1 labels. With no training rows, every prediction is 0.5."""
        rng = np.random.default_rng(training.seed)
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        table = rng.normal(0, INIT_SCALE, (features, 1 + training.rank)).astype(
            np.float32
        )
        table[:, 0] = 0
        model = cls(np.log([base_rate / (1 - base_rate)]), table)
        sq_grad_sums = np.ones((features, 2), np.float32)
        bias_sq_grad_sum = 1.0
        relevance = _feature_log_odds(rows, labels, features)
        for batch_indices in training.batches(len(labels), rng):
            batch, batch_size = rows.take(batch_indices), len(batch_indices)
            probabilities, entry_grads = model._forward(batch)
            errors = (probabilities - labels[batch_indices]).astype(np.float32)
            bias_sq_grad_sum += errors.sum() ** 2
            model.bias[0] -= (
                training.learning_rate * errors.sum() / bias_sq_grad_sum**0.5
            )
            entry_grads *= np.repeat(errors, batch.counts)[:, None]
            gradient = np.array(
                [np.bincount(batch.features, col, features) for col in entry_grads.T]
            ).T
            for group, scale, sq_grad_sum in zip(
                (slice(1), slice(1, None)), (relevance, 1), sq_grad_sums.T
            ):
                sq_grad_sum += np.square(gradient[:, group]).sum(axis=1)
                rates = training.learning_rate / np.sqrt(sq_grad_sum)[:, None]
                updated = table[:, group] - scale * rates * gradient[:, group]
                table[:, group] = _soft_threshold(
                    updated, rates * training.penalty * batch_size / len(labels)
                )
        return model

    def predict(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and the log-odds gradient for each entry's parameters."""
        params = self.table.take(rows.features, 0)
        totals = rows.sum(params)
        scales = (np.maximum(rows.counts, 1) ** -0.5).astype(np.float32)[:, None]
        interactions = (totals[:, 1:] ** 2 - rows.sum(params**2)[:, 1:]) * scales / 2
        log_odds = self.bias + totals[:, 0] + interactions.sum(axis=1)
        entry_grads = (np.repeat(totals, rows.counts, 0) - params) * np.repeat(
            scales, rows.counts, 0
        )
        entry_grads[:, 0] = 1
        return (1 + np.tanh(log_odds / 2)) / 2, entry_grads


def _feature_log_odds(
    rows: SparseRows, labels: np.ndarray, features: int
) -> np.ndarray:
    """Return the absolute shift in log odds from each feature alone, smoothed towards zero.

    Linear weight updates are scaled by this value, which identifies the few informative features
    among many from a small number of rows (following Wang and Manning, 2012).
    """
    class_counts = np.bincount(labels, minlength=2) + 1
    counts = np.bincount(
        2 * rows.features + np.repeat(labels, rows.counts), minlength=2 * features
    )
    rates = counts.reshape(-1, 2) / class_counts + PRIOR_ROWS / class_counts.sum()
    return np.abs(np.diff(np.log(rates)))


def _soft_threshold(vectors: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Shrink each vector's L2 norm by ``threshold``, clipping at zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors * (norms - threshold).clip(min=0) / norms.clip(min=1e-30)
