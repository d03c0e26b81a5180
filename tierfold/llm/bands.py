"""Vectorised banded alignment that extends many exact matches at once, one word per step."""

from __future__ import annotations

import numpy as np

from tierfold.llm.stretches import RepeatCriteria

# Alignments still active this many words or diagonals from their match are left to the caller.
BAND_WORDS = 256
BAND_RADIUS = 56
UNDECIDED = -1

_MATCH_BATCH_SIZE = 1024
_PRUNED_SCORE = -20_000
# Finished alignments are dropped from the batch at this interval, in steps.
_STRIDE = 8


def extend_matches(
    words: np.ndarray,
    matches: np.ndarray,
    max_end: np.ndarray,
    max_source_end: np.ndarray,
    rule: RepeatCriteria,
) -> np.ndarray:
    """Extend each match to its furthest seed within the edit rate and the two end limits.

    ``matches`` and the result have five rows: starts, ends, source starts, source ends and edit
    counts. All positions index into ``words``. If the edit count is ``UNDECIDED``, the returned
    end is only an upper bound.
    """
    extended = matches.copy()
    words_per_edit = rule.words_per_edit
    max_end = np.minimum(
        max_end,
        matches[0]
        + (max_source_end - matches[2]) * words_per_edit // (words_per_edit - 1),
    )
    is_extendable = (max_end > matches[1]) & (max_end - matches[0] >= rule.min_words)
    candidates = np.flatnonzero(is_extendable)
    for offset in range(0, len(candidates), _MATCH_BATCH_SIZE):
        batch = candidates[offset : offset + _MATCH_BATCH_SIZE]
        extended[:, batch] = _extend_banded(
            words, extended[:, batch], max_end[batch], max_source_end[batch], rule
        )
    return extended


def _extend_banded(
    words: np.ndarray,
    matches: np.ndarray,
    max_end: np.ndarray,
    max_source_end: np.ndarray,
    rule: RepeatCriteria,
) -> np.ndarray:
    """Extend matches in place, scoring each cell as its words minus ``words_per_edit`` per edit.

    A cell is pruned once it falls more than ``stray_edits`` edits behind the best score so far.
    """
    penalty = np.int16(rule.words_per_edit)
    width = 2 * BAND_RADIUS + 1
    xdrop = np.int16(
        min((rule.stray_edits + 1) * rule.words_per_edit, -_PRUNED_SCORE // 2)
    )
    start, end, _, source_end, _ = matches.copy()
    active = np.arange(len(end))
    diagonals = np.arange(width)[:, None] - BAND_RADIUS
    scores = (
        np.where(diagonals < 0, _PRUNED_SCORE, -penalty * diagonals)
        .astype(np.int16)
        .repeat(len(active), 1)
    )
    run_lengths, best_scores = np.zeros_like(scores), np.zeros(len(active), np.int16)
    is_undecided = np.zeros(len(end), bool)
    for offset in range(0, BAND_WORDS, _STRIDE):
        if not len(active):
            break
        source_pos = (
            source_end[active]
            + np.arange(offset, offset + _STRIDE + width)[:, None]
            - BAND_RADIUS
        )
        source_words = words.take(source_pos, mode="clip")
        in_bounds = source_pos < max_source_end[active]
        for step in range(_STRIDE):
            pos = end[active] + offset + step
            band = slice(step, step + width)
            is_equal = (source_words[band] == words.take(pos, mode="clip")) & in_bounds[
                band
            ]
            edit_scores = scores + (1 - penalty)
            scores = edit_scores + is_equal * penalty
            np.maximum(scores[:-1], edit_scores[1:], out=scores[:-1])
            for gap in (
                1 << bit
                for bit in range(int(min(xdrop // penalty, width)).bit_length())
            ):
                np.maximum(
                    scores[gap:], scores[:-gap] - gap * penalty, out=scores[gap:]
                )
            np.maximum(best_scores, scores.max(axis=0), out=best_scores)
            np.putmask(scores, scores < best_scores - xdrop, _PRUNED_SCORE)
            is_undecided[
                active[(scores[0] > _PRUNED_SCORE) | (scores[-1] > _PRUNED_SCORE)]
            ] = True
            run_lengths = (run_lengths + 1) * is_equal

            seed_hits = np.flatnonzero(
                (run_lengths.max(axis=0) >= rule.seed_words) & (pos < max_end[active])
            )
            if len(seed_hits):
                seed_scores = np.where(
                    run_lengths[:, seed_hits] >= rule.seed_words,
                    scores[:, seed_hits],
                    _PRUNED_SCORE,
                )
                idx = active[seed_hits]
                score = seed_scores.max(axis=0)
                consumed = offset + step + 1
                is_valid = (score > _PRUNED_SCORE) & (score >= start[idx] - end[idx])
                idx = idx[is_valid]
                diagonal = seed_scores.argmax(axis=0)[is_valid] - BAND_RADIUS
                matches[1, idx], matches[3, idx] = (
                    end[idx] + consumed,
                    source_end[idx] + consumed + diagonal,
                )
                matches[4, idx] = (consumed - score[is_valid]) // penalty
        is_active = (
            (scores.max(axis=0) > _PRUNED_SCORE)
            & (pos + 1 < max_end[active])
            & ~is_undecided[active]
        )
        scores, run_lengths = (
            matrix.compress(is_active, axis=1) for matrix in (scores, run_lengths)
        )
        active = active[is_active]
        best_scores = best_scores[is_active]
    is_undecided[active] = True
    matches[1, is_undecided], matches[4, is_undecided] = (
        max_end[is_undecided],
        UNDECIDED,
    )
    return matches
