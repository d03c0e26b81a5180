"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (NCE).

The embeddings of the preceding symbols are multiplied by position-specific matrices and summed
into a prediction vector. A symbol's score is the sum of its log frequency, its bias, and the dot
product of its target embedding with that prediction (Mnih and Hinton, 2007; Mnih and Teh, 2012).

The model uses a two-level hierarchical softmax. The first symbols are classes, and each later
symbol is nested in one of them. A class's probability is split among its nested symbols and the
class symbol itself. The class is predicted from the preceding classes only, so contexts repeat and
can share a normaliser. For the within-class prediction, each nested symbol in the context adds a
residual embedding to that of its class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tierfold.functions.arrays import iter_tiles
from tierfold.llm.batches import hash_windows, positions_in_runs, split_runs

# End-of-text symbol, also used to pad contexts at the start of a text.
END = 0

# A minibatch has STEP_GROUPS groups of tokens, and the tokens in a group share noise samples.
STEP_GROUPS = 64
GROUP_TOKENS = 16
NOISE_SAMPLES = 8

# Number of within-class noise samples drawn for each token.
RIVALS = 2

# Scale a step down when the mean squared gradient per token exceeds this, e.g. on repetitive text.
MAX_GRADIENT = 4.0


def build_contexts(symbols: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width`` symbols preceding each symbol in concatenated texts, nearest first."""
    positions = positions_in_runs(lengths)
    lagged = [
        np.where(positions < lag, END, np.roll(symbols, lag))
        for lag in range(1, width + 1)
    ]
    return np.column_stack(lagged)


@dataclass(frozen=True, eq=False)
class LogBilinear:
    """Model state: symbol ``frequencies`` (also the noise distribution) and a flat weight array."""

    frequencies: np.ndarray
    class_of: np.ndarray
    width: int
    dims: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        frequencies: np.ndarray,
        width: int,
        dims: int,
        seed: int,
        nested: Sequence[int] = (),
    ) -> LogBilinear:
        """Initialise a model that predicts the unigram ``frequencies``.

        ``nested`` holds the class of each of the last ``len(nested)`` symbols.
        """
        n_classes = len(frequencies) - len(nested)
        class_of = np.append(np.arange(n_classes), nested).astype(np.int32)
        n_weights = (n_classes + len(frequencies)) * (
            2 * dims + 1
        ) + width * dims * dims
        model = cls(frequencies, class_of, width, dims, np.zeros(n_weights, np.float32))
        input_emb, _, _ = model.class_parts()
        input_emb[:] = np.random.default_rng(seed).normal(
            0, (width * dims) ** -0.5, input_emb.shape
        )
        model.mixing()[:] = np.tile(np.eye(dims), (width, 1))
        return model

    @cached_property
    def class_frequencies(self) -> np.ndarray:
        return np.bincount(self.class_of, self.frequencies)

    @cached_property
    def class_sizes(self) -> np.ndarray:
        return np.bincount(self.class_of)

    def class_parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the class-level context embeddings, target embeddings and biases."""
        return self._parts(0, len(self.class_sizes))

    def symbol_parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the within-class residual embeddings, target embeddings and biases."""
        return self._parts(len(self.class_sizes), len(self.class_of))

    def mixing(self) -> np.ndarray:
        """Return a view of the position-specific matrices, stacked vertically."""
        return self.weights[-self.width * self.dims**2 :].reshape(-1, self.dims)

    def _parts(
        self, offset: int, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entry_size = 2 * self.dims + 1
        block = self.weights[offset * entry_size : (offset + count) * entry_size]
        return *block[:-count].reshape(2, count, self.dims), block[-count:]

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's natural log probability, normalised over all symbols."""
        (input_emb, output_emb, biases), mixing = self.class_parts(), self.mixing()
        residual_emb, symbol_emb, symbol_biases = self.symbol_parts()
        context_classes = self.class_of[contexts]
        classes = self.class_of[symbols]
        log_priors = biases + np.log(self.class_frequencies).astype(np.float32)
        keys = hash_windows(context_classes.ravel().astype(np.uint64), self.width)[
            :: self.width
        ]
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        unique_rows = np.empty(len(unique_keys), int)
        unique_rows[inverse] = np.arange(len(inverse))
        class_preds = np.empty((len(unique_keys), self.dims), np.float32)
        for tile in iter_tiles(len(unique_keys), len(mixing)):
            context_vecs = input_emb.take(context_classes[unique_rows[tile]], 0)
            class_preds[tile] = context_vecs.reshape(-1, len(mixing)) @ mixing
        log_probs = (
            log_priors[classes]
            - _log_normalisers(class_preds, output_emb, log_priors)[inverse]
        )
        for tile in iter_tiles(len(inverse), self.dims):
            pairs = class_preds.take(inverse[tile], 0), output_emb.take(
                classes[tile], 0
            )
            log_probs[tile] += np.einsum("ij,ij->i", *pairs)

        log_priors = symbol_biases + np.log(self.frequencies).astype(np.float32)
        class_rows = split_runs(classes.argsort(), np.bincount(classes))
        for rows, members in zip(
            class_rows, split_runs(self.class_of.argsort(), self.class_sizes)
        ):
            for tile in iter_tiles(len(rows), self.dims) if len(members) > 1 else ():
                symbol_preds = class_preds.take(inverse[rows[tile]], 0)
                targets = symbols[rows[tile]]
                symbol_preds += (
                    residual_emb.take(contexts[rows[tile]], 0).reshape(-1, len(mixing))
                    @ mixing
                )
                scores = (
                    np.einsum("ij,ij->i", symbol_preds, symbol_emb.take(targets, 0))
                    + log_priors[targets]
                )
                log_probs[rows[tile]] += scores - _log_normalisers(
                    symbol_preds, symbol_emb[members], log_priors[members]
                )
        return log_probs

    def learn(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        lr: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one shuffled pass of gradient ascent, decaying the learning rate linearly to zero."""
        n_groups = -(-len(symbols) // GROUP_TOKENS)
        class_freqs = self.class_frequencies
        order = np.resize(rng.permutation(len(symbols)), (n_groups, GROUP_TOKENS))
        noise = rng.choice(len(class_freqs), (n_groups, NOISE_SAMPLES), p=class_freqs)
        candidates = self._with_rivals(symbols, rng)
        # Frequent symbols accumulate many gradients per step, so damp them to avoid overshooting.
        damping = [
            (1 + STEP_GROUPS * GROUP_TOKENS * freqs).astype(np.float32) ** -0.75
            for freqs in (class_freqs, self.frequencies)
        ]
        for start in range(0, n_groups, STEP_GROUPS):
            batch = slice(start, start + STEP_GROUPS)
            rows = order[batch]
            step_lr = lr * (1 - start / n_groups)
            self._step(contexts[rows], candidates[rows], noise[batch], step_lr, damping)

    def _with_rivals(self, symbols: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return each target symbol followed by noise samples drawn from its class."""
        candidates = symbols[:, None].repeat(1 + RIVALS, 1)
        order = self.class_of.argsort(stable=True)
        shared_rows = np.flatnonzero(self.class_sizes[self.class_of[symbols]] > 1)
        classes = self.class_of[symbols[shared_rows], None]
        freqs = self.class_frequencies
        draws = freqs.cumsum()[classes] - freqs[classes] * rng.random(
            (len(shared_rows), RIVALS)
        )
        candidates[shared_rows, 1:] = order[
            self.frequencies[order].cumsum()[:-1].searchsorted(draws)
        ]
        return candidates

    def _step(
        self,
        contexts: np.ndarray,
        candidates: np.ndarray,
        noise: np.ndarray,
        lr: float,
        damping: list[np.ndarray],
    ) -> None:
        """Take one gradient ascent step on the NCE objective, updating the weights in place."""
        (input_emb, output_emb, biases), mixing = self.class_parts(), self.mixing()
        residual_emb, symbol_emb, symbol_biases = self.symbol_parts()
        context_classes = self.class_of[contexts]
        classes = self.class_of[candidates[..., 0]]
        context_vecs = input_emb.take(context_classes, 0).reshape(classes.size, -1)
        class_preds = (context_vecs @ mixing).reshape(*classes.shape, -1)
        pos_vecs = output_emb.take(classes, 0)
        neg_vecs = output_emb.take(noise, 0)
        pos_errors = 1 - _data_posterior(
            np.einsum("gtd,gtd->gt", class_preds, pos_vecs) + biases[classes]
        )
        neg_errors = -_data_posterior(
            class_preds @ neg_vecs.mT + biases[noise][:, None]
        )
        pred_grad = pos_errors[..., None] * pos_vecs + neg_errors @ neg_vecs

        is_shared = self.class_sizes[classes] > 1
        candidates = candidates[is_shared]
        contexts = contexts[is_shared]
        residuals = residual_emb.take(contexts, 0).reshape(-1, len(mixing))
        symbol_preds = class_preds[is_shared] + residuals @ mixing
        symbol_vecs = symbol_emb.take(candidates, 0)
        log_ratios = (
            np.einsum("td,tcd->tc", symbol_preds, symbol_vecs)
            + symbol_biases[candidates]
        )
        errors = -_data_posterior(log_ratios, RIVALS)
        errors[:, 0] += 1
        pred_grad[is_shared] += (
            symbol_pred_grad := np.einsum("tc,tcd->td", errors, symbol_vecs)
        )

        def apply_grads(
            level: int, table: np.ndarray, rows: np.ndarray, grads: np.ndarray
        ) -> None:
            rows = rows.reshape(-1, 1).astype(int)
            size = table[0].size
            updates = lr * damping[level][rows] * grads.reshape(-1, size)
            np.add.at(
                table.ravel(), (rows * size + np.arange(size)).ravel(), updates.ravel()
            )

        pred_grad = pred_grad.reshape(classes.size, -1)
        input_grad = pred_grad @ mixing.T
        is_nested = contexts != context_classes[is_shared]
        residual_grad = (symbol_pred_grad @ mixing.T).reshape(-1, self.width, self.dims)
        pos_grad = pos_errors[..., None] * class_preds
        symbol_grad = errors[..., None] * symbol_preds[:, None]
        mean_sq_grad = (
            sum(np.vdot(g, g) for g in (input_grad, pos_grad, symbol_grad))
            / classes.size
        )
        lr /= max(1.0, float(mean_sq_grad) / MAX_GRADIENT)
        apply_grads(0, output_emb, classes, pos_grad)
        apply_grads(0, output_emb, noise, neg_errors.mT @ class_preds)
        apply_grads(0, biases, classes, pos_errors)
        apply_grads(0, biases, noise, neg_errors.sum(axis=1))
        apply_grads(0, input_emb, context_classes, input_grad)
        apply_grads(1, symbol_emb, candidates, symbol_grad)
        apply_grads(1, symbol_biases, candidates, errors)
        apply_grads(1, residual_emb, contexts[is_nested], residual_grad[is_nested])
        mixing += (
            lr
            / (STEP_GROUPS * GROUP_TOKENS)
            * (context_vecs.T @ pred_grad + residuals.T @ symbol_pred_grad)
        )


def _log_normalisers(
    predictions: np.ndarray, targets: np.ndarray, log_priors: np.ndarray
) -> np.ndarray:
    """Return the log-sum-exp of the target scores for each prediction."""
    log_sums = np.empty(len(predictions))
    priors = np.exp(log_priors)
    targets = np.ascontiguousarray(targets.T)
    for tile in iter_tiles(len(predictions), len(log_priors)):
        scores = predictions[tile] @ targets
        scores -= (max_scores := scores.max(axis=1, keepdims=True))
        log_sums[tile] = np.log(np.exp(scores, out=scores) @ priors) + max_scores[:, 0]
    return log_sums


def _data_posterior(
    log_ratios: np.ndarray, n_samples: int = NOISE_SAMPLES
) -> np.ndarray:
    """Return the posterior that a symbol came from the data, given its model-to-noise log ratio."""
    return 1 / (1 + n_samples * np.exp(-log_ratios.clip(min=-60)))
