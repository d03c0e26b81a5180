"""Task-local prefilter for text pairs with enough nearby matching words to share a passage.

Texts are run-length encoded, so consecutive repeats of a word become one entry. Texts that repeat
the same word match on every diagonal and are the most expensive to align, but the cheapest to prune
in this form.
"""

from __future__ import annotations

import numpy as np

from tierfold.llm.batches import (
    positions_in_runs,
    chunk_ranges,
    run_bounds,
    run_offsets,
)
from tierfold.llm.stretches import RepeatCriteria

_RUNS_PER_BATCH = 1 << 16


class WordRuns:
    """Run-length encoding of texts with the given ``lengths``. Word ids must fit in 32 bits."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, repeats: RepeatCriteria):
        keys = np.arange(len(lengths)).repeat(lengths) << 32 | words
        bounds, self.repeats = run_bounds(keys), repeats
        self.words = words[bounds[:-1]]
        self.sizes = np.diff(bounds)
        self.firsts = bounds.searchsorted(run_offsets(lengths))
        self.counts = np.diff(self.firsts, append=len(self.sizes))
        self.is_stutter = 2 * self.counts <= lengths
        keys.sort()
        bounds = run_bounds(keys)
        self.held = keys[bounds[:-1]]
        self.holdings = np.diff(bounds)

    def with_enough_matches(self, pairs: np.ndarray, stutters: bool) -> np.ndarray:
        """Drop candidate pairs that have too few matching words to share a passage.

        If ``stutters`` is true, check only the repetitive texts in each pair (mean run length of
        at least 2). Otherwise, check only the non-repetitive ones.
        """
        for side in (0, 1):
            keep_mask = self.is_stutter[pairs[side]] != stutters
            to_check = np.flatnonzero(~keep_mask)
            for start, end in chunk_ranges(
                self.counts[pairs[side, to_check]], _RUNS_PER_BATCH
            ):
                batch = to_check[start:end]
                keep_mask[batch] = self._may_match(
                    pairs[side, batch], pairs[1 - side, batch]
                )
            pairs = pairs[:, keep_mask]
        return pairs

    def _may_match(self, text_ids: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the texts that could share a passage with their paired text.

        On both sides, all but one in ``words_per_edit`` of the passage's words must match. A run's
        matches are capped at its word's frequency in the other text. If the word is absent there,
        the run costs one edit per word.
        """
        words_per_edit = self.repeats.words_per_edit
        run_counts = self.counts[text_ids]
        min_matches = self.repeats.min_words - self.repeats.min_words // words_per_edit
        pair_idx = np.arange(len(text_ids)).repeat(run_counts)
        run_idx = self.firsts[text_ids][pair_idx] + positions_in_runs(run_counts)
        keys = other_ids[pair_idx] << 32 | self.words[run_idx]
        run_lengths = self.sizes[run_idx]
        pos = self.held.searchsorted(keys).clip(max=len(self.held) - 1)
        matches = np.where(
            self.held[pos] == keys, np.minimum(run_lengths, self.holdings[pos]), 0
        )
        run_scores = np.where(matches > 0, matches, (1 - words_per_edit) * run_lengths)
        # Offset each pair far below the previous one so the running minimum resets for every pair.
        cum_scores = run_scores.cumsum() - (pair_idx << 36)
        ends = np.flatnonzero(matches)
        running_min = np.minimum.accumulate((cum_scores - run_scores)[ends])
        cum_matches = np.append(0, matches[ends].cumsum())
        latest_start = (
            cum_matches.searchsorted(cum_matches[1:] - min_matches, "right") - 1
        )
        is_feasible = (latest_start >= 0) & (
            cum_scores[ends] >= running_min[latest_start]
        )
        return np.bincount(pair_idx[ends[is_feasible]], minlength=len(text_ids)) > 0
