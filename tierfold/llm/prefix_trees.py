"""Task-local LSH forest over one shard of vectors (Bawa et al., WWW 2005)."""

from __future__ import annotations

import math

import numpy as np

from tierfold.llm.batches import positions_in_runs

# Hash bits per LSH code. Prefixed with the tree number, a code fills 64 bits.
HASH_BITS = 56
MAX_TREES = 254

# Number of vectors hashed per batch.
_HASH_BATCH_SIZE = 512

# Relative to the product of the two norms; well above an inner product's rounding error.
_TOLERANCE = 1e-11


def compute_lsh_codes(vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Return a code per non-zero vector and tree: the tree number, then hyperplane sign bits."""
    shape = vectors.shape[1], trees * HASH_BITS
    hyperplanes = np.random.default_rng(seed).standard_normal(shape, np.float32)
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    codes = np.empty((len(vectors), trees, 8), np.uint8)
    codes[:, :, 0] = np.arange(1, trees + 1)
    for start in range(0, len(vectors), _HASH_BATCH_SIZE):
        rows = slice(start, start + _HASH_BATCH_SIZE)
        codes[rows, :, 1:] = np.packbits(scaled[rows] @ hyperplanes > 0).reshape(
            -1, trees, HASH_BITS // 8
        )
    return codes.view(">u8")[:, :, 0].astype(np.uint64)


class PrefixTrees:
    """An LSH forest stored as one sorted array of codes, where each prefix is a contiguous range."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self.ids = ids
        self.vectors = vectors
        self.trees = trees
        self.lengths = np.hypot.reduce(vectors, axis=1, initial=0)
        self.shortest, self.longest = float(self.lengths.min()), float(
            self.lengths.max()
        )
        codes = np.ascontiguousarray(compute_lsh_codes(vectors, trees, seed).T)
        order = codes.argsort(axis=1)
        # Pad both ends with a sentinel that belongs to no tree.
        self.rows = np.pad(order.ravel().astype(np.int32), 1)
        self.strings = np.pad(np.take_along_axis(codes, order, axis=1).ravel(), 1)
        self.strings[-1] = 2**64 - 1

    def search(
        self,
        query: np.ndarray,
        query_codes: np.ndarray,
        skip: int,
        k: int,
        bar: float,
        risk: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to ``k`` best rows that score at least ``bar``.

        The row with id ``skip`` is excluded. The search starts at the longest prefix that any tree
        shares with ``query_codes``, then ascends all trees in lockstep until the probability of
        having missed a row that belongs in the result is at most ``risk``.
        """
        ids = self.ids[:0]
        scores = np.empty(0)
        query_norm = math.hypot(*query)
        unvisited = self.ids != skip
        low = high = self.strings.searchsorted(query_codes)
        while unvisited.any():
            adjacent_xor = np.minimum(
                self.strings[low - 1] ^ query_codes, self.strings[high] ^ query_codes
            )
            suffix_bits = int(adjacent_xor.min()).bit_length()
            if (
                suffix_bits
                and self._miss(bar / query_norm, HASH_BITS - suffix_bits + 1) < risk
            ):
                break
            suffix_mask = np.uint64(2**suffix_bits - 1)
            new_low = self.strings.searchsorted(query_codes & ~suffix_mask)
            new_high = self.strings.searchsorted(query_codes | suffix_mask, "right")
            sizes = np.concatenate([low - new_low, new_high - high])
            entries = np.concatenate([new_low, high]).repeat(sizes) + positions_in_runs(
                sizes
            )
            is_candidate = np.zeros_like(unvisited)
            is_candidate[self.rows[entries]] = True
            rows = np.flatnonzero(is_candidate & unvisited)
            unvisited[rows], low, high = False, new_low, new_high

            approx_scores = self.vectors.take(rows, axis=0) @ query
            rows = rows[approx_scores >= bar - _TOLERANCE * query_norm * self.longest]
            if len(rows):
                # Sum from left to right so that identical vectors tie exactly on any machine.
                exact_scores = (self.vectors[rows] * query).cumsum(axis=1)[:, -1]
                ids = np.append(ids, self.ids[rows])
                scores = np.append(scores, exact_scores)
                top_k = np.lexsort((ids, -scores))[: min(k, (scores >= bar).sum())]
                ids, scores = ids[top_k], scores[top_k]
                bar = scores[-1] if len(top_k) == k else bar
        return ids, scores

    def _miss(self, score: float, depth: int) -> float:
        """Bound the miss probability at ``depth`` for a row with this unit-query ``score``."""
        cosine = score / (self.longest if score > 0 else self.shortest)
        collision_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return (1 - collision_prob**depth) ** self.trees
