"""SetSketch: a mergeable, locality-sensitive sketch of a set (Ertl, VLDB 2021)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tierfold.llm.batches import GOLDEN_RATIO_64, run_bounds

# Register values are exponents of BASE. With exponential hashes at this RATE, they fit in 16 bits
# for cardinalities from one to hundreds of millions.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

# Elements are sketched in blocks that fit in CPU cache, then the partial sketches are merged.
BLOCK_ELEMENTS = 1 << 16

_BISECTION_STEPS = 12


def build_sketches(
    hashes: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers per set from the sets' concatenated 64-bit element hashes.

    Each register encodes the minimum of the elements' exponentially distributed hashes, truncated
    to a power of ``BASE``. An empty set has all-zero registers.
    """
    factors, shifts = np.random.default_rng(0).integers(
        2**32, size=(2, num_registers), dtype=np.uint32
    )
    hashes_u32 = (hashes * np.uint64(GOLDEN_RATIO_64) >> np.uint64(32)).astype(
        np.uint32
    )
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    sketches = np.zeros((len(sizes), num_registers), REGISTER_DTYPE)
    for start in range(0, len(hashes_u32), BLOCK_ELEMENTS):
        block = slice(start, start + BLOCK_ELEMENTS)
        set_offsets = run_bounds(set_ids[block])[:-1]
        min_hashes = [
            np.minimum.reduceat(hashes_u32[block] * factor + shift, set_offsets)
            for factor, shift in zip(factors | 1, shifts)
        ]
        exponential = -np.log1p(-(np.transpose(min_hashes) + 0.5) / 2**32) / RATE
        levels = (1 - np.log(exponential) / math.log(BASE)).clip(
            0, np.iinfo(REGISTER_DTYPE).max
        )
        rows = set_ids[block][set_offsets]
        sketches[rows] = merge(sketches[rows], levels.astype(REGISTER_DTYPE))
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


@dataclass(frozen=True, eq=False)
class SketchComparison:
    """Statistics for estimating the Jaccard similarity of sets from pairs of sketches.

    Attributes:
        counts: Per pair, how many registers are higher on the left, higher on the right, and equal.
        shares: Per pair, each set's size as a fraction of the sum of both sizes.
    """

    counts: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, sketches: np.ndarray, sizes: np.ndarray) -> SketchComparison:
        """Build a comparison from arrays indexed by side (left or right), then by pair."""
        n_higher = np.count_nonzero(sketches > sketches[::-1], axis=2)
        n_equal = sketches.shape[2] - n_higher.sum(axis=0)
        return cls(np.vstack([n_higher, n_equal]), sizes / sizes.sum(axis=0))

    def estimate(self) -> np.ndarray:
        """Find the maximum likelihood similarity by bisection on the concave log-likelihood."""
        low = 0.0
        high = self.shares.min(axis=0) / self.shares.max(axis=0)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            is_increasing = self.log_likelihood(mid * (1 + 1e-6)) > self.log_likelihood(
                mid
            )
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive_shares = self.shares - self.shares[::-1] * similarity
        p_higher = -np.log1p(-exclusive_shares * (BASE - 1) / BASE) / math.log(BASE)
        probabilities = np.vstack([p_higher, 1 - p_higher.sum(axis=0)])
        return (self.counts * np.log(probabilities.clip(min=1e-300))).sum(axis=0)

    def may_reach(self, similarity: float, min_ratio: float) -> np.ndarray:
        """Test whether each pair could reach ``similarity``, using a likelihood ratio.

        Returns False where the likelihood at or above it is under ``min_ratio`` times the maximum.
        """
        estimate = self.estimate()
        log_ratio = self.log_likelihood(similarity) - self.log_likelihood(estimate)
        return (estimate >= similarity) | (log_ratio >= math.log(min_ratio))
