"""Find near-duplicate passages in two word sequences by chaining and aligning exact matches."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np

from tierfold.llm.bands import UNDECIDED, extend_matches
from tierfold.llm.batches import run_bounds
from tierfold.llm.stretches import RepeatCriteria

# Chain score penalty per word skipped in either sequence; each matched word scores 1.
GAP_COST = 0.1

# X-drop threshold: extension past a chain stops once it falls this many edits behind its best.
END_EDITS = 5


class ExactMatch(NamedTuple):
    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _Extension(NamedTuple):
    words: int
    source_words: int
    edits: int


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries."""

    def __init__(self, size: int, min_value):
        self.nodes = [min_value] * (size + 1)

    def offer(self, index: int, value) -> None:
        index += 1
        while index < len(self.nodes):
            self.nodes[index] = max(self.nodes[index], value)
            index += index & -index

    def best_before(self, end: int):
        best = self.nodes[0]
        while end:
            best = max(best, self.nodes[end])
            end &= end - 1
        return best


def passages_between(
    words: Sequence,
    source: Sequence,
    repeats: RepeatCriteria,
    already_covered: np.ndarray | None = None,
) -> Iterator[Passage]:
    """Yield the passages of ``words`` that repeat ``source``, each bounded by exact matches.

    Chaining resolves most matches, but it is greedy and can miss a passage that is barely within
    the edit rate. Each remaining match is therefore tried as both the start and end of a passage.
    Every passage covers at least one word not in an earlier passage or in ``already_covered``.
    """
    min_words = repeats.min_words
    words_per_edit = repeats.words_per_edit
    is_candidate = _mark_overlapping_runs(words, source, min_words, words_per_edit)
    is_covered = bytearray(
        len(words) if already_covered is None else already_covered.tobytes()
    )
    if np.frombuffer(is_covered, bool)[is_candidate].all():
        return
    # The source span can be shorter than the passage by one word per edit, raising its edit rate.
    is_source_candidate = _mark_overlapping_runs(
        source, words, min_words - min_words // words_per_edit, words_per_edit - 1
    )
    if not is_source_candidate.any():
        return
    matches = [
        match
        for match in find_maximal_matches(words, source, repeats.seed_words)
        if is_candidate[match.start] and is_source_candidate[match.source_start]
    ]

    def has_uncovered_words(match: ExactMatch) -> bool:
        return is_covered.find(0, match.start, match.start + match.length) >= 0

    def iter_candidates() -> Iterator[Passage]:
        for chain in chain_matches(_drop_redundant_matches(matches, min_words)):
            span = chain[-1].start + chain[-1].length - chain[0].start
            if span >= min_words and any(map(has_uncovered_words, chain)):
                end_seeds = (
                    (match, offset)
                    for match in chain
                    for offset in (0, match[2] - repeats.seed_words)
                )
                anchors = [
                    (match.start + offset, match.source_start + offset)
                    for match, offset in end_seeds
                ]
                yield from align_chain(words, source, anchors, words_per_edit)
        if remaining := [*filter(has_uncovered_words, matches)]:
            bounds = matches[0].start, max(
                match.start + match.length for match in matches
            )
            is_candidate[: bounds[0]] = is_candidate[bounds[1] :] = False
            yield from _extend_from_both_ends(
                words, source, remaining, is_candidate, has_uncovered_words, repeats
            )

    for passage in iter_candidates() if any(map(has_uncovered_words, matches)) else ():
        if (
            passage.end - passage.start >= min_words
            and is_covered.find(0, passage.start, passage.end) >= 0
        ):
            is_covered[passage.start : passage.end] = b"\1" * (
                passage.end - passage.start
            )
            yield passage


def _extend_from_both_ends(
    words: Sequence,
    source: Sequence,
    matches: Sequence[ExactMatch],
    is_candidate: np.ndarray,
    has_uncovered_words: Callable[[ExactMatch], bool],
    repeats: RepeatCriteria,
) -> Iterator[Passage]:
    """Yield the longest passages of candidate words that start or end with each match.

    Both texts are concatenated with their reverses so that every extension runs forwards.
    """
    combined = np.concatenate([words, source])
    num_words = len(words)
    combined = np.append(combined, combined[::-1])
    pos, source_pos, length = np.array(matches).T
    forward = np.array(
        [
            pos,
            pos + length,
            num_words + source_pos,
            num_words + source_pos + length,
            0 * pos,
        ]
    )
    backward = np.vstack([len(combined) - forward[[1, 0, 3, 2]], forward[4]])
    bounds = run_bounds(is_candidate)
    run_idx = bounds.searchsorted(pos, "right")
    max_end = np.append(bounds[run_idx], len(combined) - bounds[run_idx - 1])
    max_source_end = np.repeat(
        [len(combined) // 2, len(combined) - num_words], len(pos)
    )
    extended = extend_matches(
        combined, np.hstack([forward, backward]), max_end, max_source_end, repeats
    )

    for idx in np.lexsort(
        [extended[0] - extended[1], extended[4] == UNDECIDED]
    ).tolist():
        start, end, source_start, source_end, edits = extended[:, idx].tolist()
        if edits == UNDECIDED:
            if not has_uncovered_words(matches[idx % len(matches)]):
                continue
            sequences = (
                combined[start:end].tolist(),
                combined[source_start : max_source_end[idx]].tolist(),
            )
            consumed, source_consumed, edits = _longest_extension(*sequences, repeats)
            end = start + consumed
            source_end = source_start + source_consumed
        if idx >= len(matches):
            start, end = len(combined) - end, len(combined) - start
            source_start, source_end = (
                len(combined) - source_end,
                len(combined) - source_start,
            )
        yield Passage(
            start, end, source_start - num_words, source_end - num_words, edits
        )


def _mark_overlapping_runs(
    words: Sequence, reference: Sequence, min_length: int, words_per_miss: int
) -> np.ndarray:
    """Mark runs of at least ``min_length`` words that mostly also occur in ``reference``.

    At most one word in every ``words_per_miss``, averaged over the run, may be missing from it.
    """
    vocabulary = set(reference)
    is_shared = np.fromiter(map(vocabulary.__contains__, words), bool, len(words))
    scores = np.append(0, np.where(is_shared, 1, 1 - words_per_miss).cumsum())
    ends = (
        np.minimum.accumulate(-scores[::-1])[::-1].searchsorted(-scores[:-1], "right")
        - 1
    )
    positions = np.arange(len(words))
    return (
        np.maximum.accumulate(np.where(ends - positions >= min_length, ends, 0))
        > positions
    )


def _drop_redundant_matches(
    matches: Sequence[ExactMatch], min_words: int
) -> list[ExactMatch]:
    """Return a minimal cover of the verbatim passages, plus the shorter matches outside it.

    Two runs of a repeated word match on every diagonal, and chaining needs only a few of those.
    """
    cover, short_matches, ends = [], [], [0, 0]
    for match in sorted(matches, key=lambda m: (m.start, -m.length)):
        if match.start + match.length <= ends[-1]:
            continue
        if match.length < min_words:
            short_matches.append(match)
            continue
        if cover and match.start <= ends[-2]:
            del cover[-1], ends[-1]
        cover.append(match)
        ends.append(match.start + match.length)
    return cover + short_matches


def find_maximal_matches(
    words: Sequence, source: Sequence, seed_words: int
) -> list[ExactMatch]:
    """Return all maximal exact matches of at least ``seed_words`` words, sorted by position.

    Only the first and last seeds of each match are paired, so repetitive runs take linear time.
    """
    seeds, source_seeds = (
        list(zip(*(seq[i:] for i in range(seed_words))))
        for seq in (list(words), list(source))
    )
    shared_seeds = set(seeds).intersection(source_seeds)
    positions, source_positions = (
        [pos for pos, seed in enumerate(seq) if seed in shared_seeds]
        for seq in (seeds, source_seeds)
    )

    def find_boundary_seeds(offset: int) -> list[tuple[int, int]]:
        """Return (diagonal, position) for seed hits where the sequences differ at ``offset``."""
        by_neighbour, boundaries = defaultdict(dict), []
        for pos in source_positions:
            neighbour = (
                source[pos + offset] if 0 <= pos + offset < len(source) else None
            )
            by_neighbour[source_seeds[pos]].setdefault(neighbour, []).append(pos)
        for pos in positions:
            for neighbour, hits in by_neighbour[seeds[pos]].items():
                if (
                    not 0 <= pos + offset < len(words)
                    or words[pos + offset] != neighbour
                ):
                    boundaries += [(source_pos - pos, pos) for source_pos in hits]
        return sorted(boundaries)

    runs = zip(find_boundary_seeds(-1), find_boundary_seeds(seed_words))
    return sorted(
        ExactMatch(pos, pos + diagonal, last + seed_words - pos)
        for (diagonal, pos), (_, last) in runs
    )


def chain_matches(matches: Sequence[ExactMatch]) -> list[list[ExactMatch]]:
    """Group matches into colinear chains, highest score first.

    The gap cost separates into one term for each of the two matches. In a sweep along one
    sequence, a match's best predecessor is therefore a prefix maximum along the other (Abouelhoda
    and Ohlebusch, 2005), so chaining takes O(n log n).
    """
    matches = sorted(matches)
    ends = [
        (match.start + match.length, match.source_start + match.length)
        for match in matches
    ]
    source_ends = sorted(source_end for _, source_end in ends)
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = _MaxFenwickTree(len(matches), (0.0, -1))
    scores = []
    predecessors = {}
    for idx, (start, source_start, length) in enumerate(matches):
        while ends[pending[-1]][0] <= start:
            ended_idx = pending.pop()
            entry = scores[ended_idx] + GAP_COST * sum(ends[ended_idx]), ended_idx
            tree.offer(bisect_left(source_ends, ends[ended_idx][1]), entry)
        prefix_max, best_idx = tree.best_before(bisect_right(source_ends, source_start))
        gain = prefix_max - GAP_COST * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors[idx] = best_idx if gain > 0 else None

    chains = []
    for idx in sorted(predecessors, key=scores.__getitem__, reverse=True):
        chain = []
        while idx in predecessors:
            chain.append(matches[idx])
            idx = predecessors.pop(idx)
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: Sequence,
    source: Sequence,
    anchors: Sequence[tuple[int, int]],
    words_per_edit: int,
) -> Iterator[Passage]:
    """Yield passages along a chain's anchors with at most one edit per ``words_per_edit`` words.

    A passage continues to the next anchor as long as some later anchor is within the edit rate.
    Both of its ends are extended with X-drop alignment.
    """
    max_edits = (anchors[-1][0] - anchors[0][0]) // words_per_edit + END_EDITS
    gaps = ((words[a:c], source[b:d]) for (a, b), (c, d) in pairwise(anchors))
    cumulative_edits = [
        *accumulate(
            (_bounded_edit_distance(*gap, max_edits) for gap in gaps), initial=0
        )
    ]
    scores = [
        pos - words_per_edit * edits
        for (pos, _), edits in zip(anchors, cumulative_edits)
    ]
    suffix_max = [*accumulate(reversed(scores), max, initial=-math.inf)][::-1]
    passage_start, end = None, 0
    for idx, (pos, source_pos) in enumerate(anchors):
        if passage_start is None:
            if anchors[min(idx + 1, len(anchors) - 1)][0] < end:
                continue
            backward = _extend_xdrop(
                words[:pos][::-1], source[:source_pos][::-1], words_per_edit
            )
            passage_start = pos - backward.words, source_pos - backward.source_words
            baseline_edits = cumulative_edits[idx] - backward.edits
        if suffix_max[idx + 1] < passage_start[0] - words_per_edit * baseline_edits:
            forward = _extend_xdrop(words[pos:], source[source_pos:], words_per_edit)
            end, edits = (
                pos + forward.words,
                cumulative_edits[idx] - baseline_edits + forward.edits,
            )
            yield Passage(
                passage_start[0],
                end,
                passage_start[1],
                source_pos + forward.source_words,
                edits,
            )
            passage_start = None


def _extend_xdrop(words: Sequence, source: Sequence, penalty: int) -> _Extension:
    """Align two sequences from their starts using greedy X-drop (Zhang et al., 2000).

    Returns the best-scoring prefixes, where the score is their length minus ``penalty`` per edit.
    """
    if words == source:
        return _Extension(len(words), len(source), 0)
    best, best_score = _Extension(0, 0, 0), 0
    for pos, source_pos, edits, score in _iter_wavefronts(
        words, source, penalty, END_EDITS
    ):
        if score > best_score:
            best = _Extension(pos, source_pos, edits)
            best_score = score
        if pos == len(words) and source_pos == len(source):
            break
    return best


def _bounded_edit_distance(words: Sequence, source: Sequence, max_edits: int) -> int:
    """Return the edit distance if at most ``max_edits``, otherwise the longer sequence's length."""
    max_length = max(len(words), len(source))
    if words == source:
        return 0
    if max_length - sum(map(set(source).__contains__, words)) <= max_edits:
        if max_length - min(len(words), len(source)) <= max_edits:
            if (
                edits := _edit_distance(*sorted((words, source), key=len))
            ) <= max_edits:
                return edits
    return max_length


def _edit_distance(shorter: Sequence, longer: Sequence) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    Each DP column is encoded as bit vectors of its vertical and horizontal +1 and -1 deltas.
    """
    match_masks = defaultdict(int)
    for pos, word in enumerate(longer):
        match_masks[word] |= 1 << pos
    column_mask = (1 << len(longer)) - 1
    v_plus, v_minus = column_mask, 0
    for word in shorter:
        x = match_masks[word] | v_minus
        diag_zero = ((x & v_plus) + v_plus ^ v_plus) | x
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & column_mask
        v_minus = h_plus & diag_zero & column_mask
    return len(shorter) + v_plus.bit_count() - v_minus.bit_count()


def _longest_extension(
    words: Sequence, source: Sequence, repeats: RepeatCriteria
) -> _Extension:
    """Return the longest prefixes that are within the edit rate and end in the same seed."""
    words_per_edit = repeats.words_per_edit
    seed_words = repeats.seed_words
    best = _Extension(0, 0, 0)
    for pos, source_pos, edits, _ in _iter_wavefronts(
        words, source, words_per_edit, repeats.stray_edits
    ):
        if best.words == len(words) or edits * words_per_edit > len(words):
            break
        if pos > best.words and edits * words_per_edit <= pos:
            if (
                words[pos - seed_words : pos]
                == source[source_pos - seed_words : source_pos]
            ):
                best = _Extension(pos, source_pos, edits)
    return best


def _iter_wavefronts(
    words: Sequence, source: Sequence, penalty: int, xdrop_edits: float
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each diagonal's furthest (position, source position, edits, score) by edit count."""
    best_score, wavefront = 0, {0: 0}
    for edits in count():
        current, wavefront = wavefront, {}
        for diagonal, pos in current.items():
            limit = min(len(words), len(source) - diagonal)
            if pos > limit:
                continue
            while pos < limit and words[pos] == source[pos + diagonal]:
                pos += 1
            score = min(pos, pos + diagonal) - penalty * edits
            best_score = max(best_score, score)
            yield pos, pos + diagonal, edits, score
            if score > best_score - penalty * xdrop_edits:
                for next_diagonal, next_pos in (
                    (diagonal - 1, pos + 1),
                    (diagonal, pos + 1),
                    (diagonal + 1, pos),
                ):
                    if next_pos > wavefront.get(next_diagonal, -1):
                        wavefront[next_diagonal] = next_pos
        if not wavefront:
            return
