"""Task-local search for passages shared between a tile's target and source segments.

All segments in a tile share a seed family. To avoid an all-pairs comparison, a seed index pairs
only those that also share a second, distant seed. Word count and bigram filters, followed by a
banded alignment from every exact match, then remove false positives without losing true passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierfold.llm.bands import UNDECIDED, extend_matches
from tierfold.llm.batches import (
    GOLDEN_RATIO_64,
    hash_windows,
    positions_in_runs,
    chunk_ranges,
    run_bounds,
    run_offsets,
)
from tierfold.llm.chaining import Passage, passages_between
from tierfold.llm.stretches import RepeatCriteria
from tierfold.llm.word_runs import WordRuns

# Approximate number of array elements processed per batch.
MAX_BATCH_ELEMENTS = 1 << 18

# Repetitive pairs averaging more matches per seed than this go straight to chaining.
MATCHES_PER_SEED = 16

_SEED_SLOT_BITS = 22
_WORD_PAIR_BITS = 13


class Tiles:
    """Rows sorted by ``tile``, ``doc_id`` and ``is_source``, with their words in one flat array.

    Truncating words to a narrow ``dtype`` can cause false positives but never false negatives.
    """

    def __init__(self, rows: pa.RecordBatch, dtype: type, repeats: RepeatCriteria):
        self.rows, self.repeats = rows, repeats
        self.words = np.frombuffer(b"".join(rows["words"].to_numpy(False)), dtype)
        self.lengths = pc.binary_length(rows["words"]).to_numpy() // self.words.itemsize
        self.begins = run_offsets(self.lengths)
        self.ends, self.shifts = (
            self.begins + self.lengths,
            self.begins - rows["start"].to_numpy(),
        )
        self.family_start, self.family_end, self.known_start, self.known_end = (
            rows[name].fill_null(0).to_numpy() + self.shifts
            for name in ("family_start", "family_end", "known_start", "known_end")
        )
        self.row_of = np.arange(len(rows), dtype=np.int32).repeat(self.lengths)
        self.runs = WordRuns(self.words, self.lengths, repeats)
        self._index_seeds()

    def _index_seeds(self) -> None:
        """Build the sorted source (seed, position) index ``offered`` and query positions ``asked``."""
        seed_len = self.repeats.seed_words
        words_u64 = self.words.astype(np.uint64)
        bigram_hashes = hash_windows(
            np.append(words_u64[:1], words_u64), 2
        ) * np.uint64(GOLDEN_RATIO_64)
        self.word_pairs = (bigram_hashes >> 64 - _WORD_PAIR_BITS).astype(np.int16)
        keys = hash_windows(np.pad(words_u64, (0, seed_len - 1)), seed_len)
        keys += self.rows["tile"].to_numpy().view(np.uint64).repeat(self.lengths)
        slots = (keys * np.uint64(GOLDEN_RATIO_64) >> 64 - _SEED_SLOT_BITS).view(
            np.int64
        )

        is_source = self.rows["is_source"].to_numpy(False)
        counts = np.where(is_source, 0, self.lengths - seed_len + 1)
        query_pos = _concat_ranges(self.begins, counts)
        is_queried = np.zeros(2**_SEED_SLOT_BITS, bool)
        is_queried[slots[query_pos]] = True
        source_pos = np.flatnonzero(is_queried[slots] & is_source.repeat(self.lengths))
        source_pos = source_pos[
            source_pos + seed_len <= self.ends[self.row_of[source_pos]]
        ]
        seed_ids = (
            pa.array(keys[np.append(query_pos, source_pos)])
            .dictionary_encode()
            .indices.to_numpy()
        )
        query_seeds, source_seeds = np.split(
            seed_ids.astype(np.int64) << 32, [len(query_pos)]
        )
        self.offered = np.sort(source_seeds | source_pos)
        postings = self.offered >> 32 << 32 | self.row_of[self.offered & 2**32 - 1]
        bounds = run_bounds(postings)
        self.holders, self.holdings = postings[bounds[:-1]], np.diff(bounds)
        has_earlier_match = self.offered.searchsorted(
            query_seeds
        ) < self.offered.searchsorted(query_seeds | query_pos)
        self.asked, self.seeds = (
            query_pos[has_earlier_match],
            query_seeds[has_earlier_match],
        )

    def with_passages(self) -> pa.RecordBatch:
        """Return the rows that may be a passage's target or source, without the ``words`` column."""
        is_needed = np.zeros(len(self.rows), bool)
        for alignments in self._alignments(lambda pairs: ~is_needed[pairs].all(axis=0)):
            is_needed[self.row_of[alignments[:, [0, 2]]]] = True
        return self.rows.drop_columns("words").filter(is_needed)

    def passages(self) -> Iterator[tuple[int, ...]]:
        """Yield the target id, source id and :class:`Passage` fields of each passage.

        Sources are chained in order, and only if they cover new words.
        """
        doc_ids = self.rows["doc_id"].to_pylist()
        pos = np.arange(len(self.words))
        is_covered = (self.known_start[self.row_of] <= pos) & (
            pos < self.known_end[self.row_of]
        )
        words, chained_pair = memoryview(self.words), None
        for alignments in self._alignments(
            partial(self._may_add, is_covered), is_covered
        ):
            for alignment in map(Passage._make, alignments.tolist()):
                if is_covered[alignment.start : alignment.end].all():
                    continue
                pair, candidates = (
                    self.row_of[[alignment.start, alignment.source_start]],
                    [],
                )
                if chained_pair != (chained_pair := pair.tolist()):
                    target, source = (
                        slice(self.begins[row], self.ends[row]) for row in pair
                    )
                    shift = np.append(self.begins[pair].repeat(2), 0)
                    local_passages = passages_between(
                        words[target], words[source], self.repeats, is_covered[target]
                    )
                    candidates = [
                        Passage(*(shift + passage)) for passage in local_passages
                    ]
                for passage in [*candidates, alignment]:
                    coverage = is_covered[passage.start : passage.end]
                    if passage.edits != UNDECIDED and not coverage.all():
                        coverage[:] = True
                        shift = np.append(self.shifts[pair].repeat(2), 0)
                        yield doc_ids[pair[0]], doc_ids[pair[1]], *(
                            passage - shift
                        ).tolist()

    def _alignments(
        self,
        is_pending: Callable[[np.ndarray], np.ndarray],
        is_covered: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield arrays of :class:`Passage` fields by target and source; edits may be ``UNDECIDED``.

        Each target is compared with its sources in batches of increasing size. Pairs that no
        longer satisfy ``is_pending`` are dropped before any of their words are compared.
        """
        for pairs in (
            batch
            for candidates in self._pairs()
            for batch in _iter_pair_batches(candidates)
        ):
            pairs = self.runs.with_enough_matches(
                pairs[:, is_pending(pairs)], stutters=True
            )
            similar_pairs = [
                self._sharing_words(pairs[:, start:end])
                for start, end in chunk_ranges(
                    self.lengths[pairs[0]], MAX_BATCH_ELEMENTS
                )
            ]
            pairs = self.runs.with_enough_matches(
                np.hstack([pairs[:, :0], *similar_pairs]), stutters=False
            )
            for start, end in chunk_ranges(self.lengths[pairs[0]], MAX_BATCH_ELEMENTS):
                chunk = pairs[:, start:end]
                yield self._align(*chunk[:, is_pending(chunk)], is_covered)

    def _may_add(self, is_covered: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return a mask that excludes repetitive pairs whose shared seeds are already covered.

        Chaining adds nothing for those pairs. Cost scales with a target's number of distinct
        seeds rather than its length.
        """
        targets, target_idx = np.unique(pairs[0], return_inverse=True)
        low, high = self.asked.searchsorted([self.begins[targets], self.ends[targets]])
        query_idx = _concat_ranges(low, high - low)
        query_targets = np.arange(len(targets)).repeat(high - low)
        keys, key_inverse = np.unique(
            query_targets << 32 | self.seeds[query_idx] >> 32, return_inverse=True
        )
        is_new = ~is_covered[
            self.asked[query_idx] + np.arange(self.repeats.seed_words)[:, None]
        ].all(0)
        seed_counts = np.bincount(key_inverse)
        new_seed_counts = np.bincount(key_inverse, is_new)

        sizes = np.bincount(keys >> 32, minlength=len(targets))
        offsets = run_offsets(sizes)[target_idx]
        sizes = sizes[target_idx]
        matches, new_matches = np.zeros((2, len(target_idx)))
        for start, end in chunk_ranges(sizes, MAX_BATCH_ELEMENTS):
            key_idx = _concat_ranges(offsets[start:end], sizes[start:end])
            pair_idx = np.arange(end - start).repeat(sizes[start:end])
            lookup_keys = keys[key_idx] << 32 | pairs[1][start + pair_idx]
            idx = self.holders.searchsorted(lookup_keys).clip(max=len(self.holders) - 1)
            source_counts = np.where(
                self.holders[idx] == lookup_keys, self.holdings[idx], 0
            )
            matches[start:end] = np.bincount(
                pair_idx, source_counts * seed_counts[key_idx], end - start
            )
            new_matches[start:end] = np.bincount(
                pair_idx, source_counts * new_seed_counts[key_idx], end - start
            )
        return (new_matches > 0) | (
            matches <= MATCHES_PER_SEED * (high - low)[target_idx]
        )

    def _pairs(self) -> Iterator[np.ndarray]:
        """Yield (target, earlier source) pairs that could share the far end of a new passage."""
        seed_len = self.repeats.seed_words
        pos = self.asked
        row = self.row_of[self.asked]
        min_distance = (self.repeats.min_words - seed_len + 1) // 2
        is_probe = np.where(
            self.known_start[row] < self.known_end[row],
            (pos < self.known_start[row]) | (pos + seed_len > self.known_end[row]),
            (pos >= self.family_start[row] + min_distance)
            | (pos + seed_len + min_distance <= self.family_end[row]),
        )
        probes = _deduplicate_sorted(
            (row.astype(np.int64) << 32 | self.seeds >> 32)[is_probe]
        )
        low = self.holders.searchsorted(probes << 32)
        counts = self.holders.searchsorted(probes << 32 | probes >> 32) - low
        for start, end in chunk_ranges(counts, 8 * MAX_BATCH_ELEMENTS):
            sources = (
                self.holders[_concat_ranges(low[start:end], counts[start:end])]
                & 2**32 - 1
            )
            pairs = _deduplicate_sorted(
                (probes[start:end] >> 32 << 32).repeat(counts[start:end]) | sources
            )
            yield np.array(np.divmod(pairs, 2**32))

    def _sharing_words(self, pairs: np.ndarray) -> np.ndarray:
        """Keep the pairs that share enough bigrams, given that one edit breaks at most two."""
        targets, (sources, source_idx) = pairs[0], np.unique(
            pairs[1], return_inverse=True
        )
        sizes = self.lengths[sources]
        has_bigram = np.zeros(len(sources) << _WORD_PAIR_BITS, bool)
        table_offsets = np.arange(len(sources)) << _WORD_PAIR_BITS
        has_bigram[
            table_offsets.repeat(sizes)
            + self.word_pairs[_concat_ranges(self.begins[sources], sizes)]
        ] = True

        sizes = self.lengths[targets]
        words_per_edit = self.repeats.words_per_edit
        min_words = self.repeats.min_words
        pos = _concat_ranges(self.begins[targets], sizes)
        offsets = run_offsets(sizes)
        gains = np.where(
            has_bigram[table_offsets[source_idx].repeat(sizes) + self.word_pairs[pos]],
            2,
            2 - words_per_edit,
        )
        # Start each pair's score far below the previous one to reset the running minimum.
        gains[offsets] = -(2**36)
        scores = gains.cumsum()
        is_valid_start = pos < self.family_end[targets].repeat(sizes)
        running_min = np.roll(
            np.minimum.accumulate(np.where(is_valid_start, scores, 0)), min_words - 1
        )
        min_end = np.maximum(
            self.begins[targets] + min_words - 1, self.family_start[targets]
        )
        is_valid_end = (pos >= min_end.repeat(sizes)) & (scores + 2 >= running_min)
        return pairs[:, np.logical_or.reduceat(is_valid_end, offsets)]

    def _align(
        self, targets: np.ndarray, sources: np.ndarray, is_covered: np.ndarray | None
    ) -> np.ndarray:
        """Extend exact matches to their longest passages, keeping new ones that overlap the family.

        Matches that can only reach words marked in ``is_covered`` are skipped. Without that mask,
        one passage per pair is enough, so each pair's longest match is tried first.
        """
        (pair_idx, start, end, source_start), repetitive = self._matches(
            targets, sources
        )
        row = targets[pair_idx]
        last_match_end = np.zeros(len(targets), int)
        np.maximum.at(last_match_end, pair_idx, end)
        min_end = np.maximum(start + self.repeats.min_words, self.family_start[row] + 1)
        min_end = np.maximum(
            min_end, (start >= self.known_start[row]) * (self.known_end[row] + 1)
        )
        alignments = np.array(
            [start, end, source_start, source_start + end - start, 0 * start]
        )

        words_per_edit = self.repeats.words_per_edit
        max_source_end = self.ends[sources[pair_idx]]
        max_end = np.minimum(
            last_match_end[pair_idx],
            start
            + (max_source_end - source_start) * words_per_edit // (words_per_edit - 1),
        )

        def extend_and_filter(idx: np.ndarray) -> np.ndarray:
            limits = max_end[idx], max_source_end[idx]
            alignments[:, idx] = extend_matches(
                self.words, alignments[:, idx], *limits, self.repeats
            )
            return idx[alignments[1, idx] >= min_end[idx]]

        candidates = np.flatnonzero(
            (min_end <= max_end) & (start < self.family_end[row])
        )
        if is_covered is None:
            candidates = candidates[
                np.lexsort([(start - end)[candidates], pair_idx[candidates]])
            ]
            longest = run_bounds(pair_idx[candidates])[:-1]
            accepted = extend_and_filter(candidates[longest])
            remaining = np.delete(candidates, longest)
            accepted = np.append(
                accepted,
                extend_and_filter(
                    remaining[~np.isin(pair_idx[remaining], pair_idx[accepted])]
                ),
            )
        else:
            uncovered = np.append(np.flatnonzero(~is_covered), len(is_covered))
            accepted = extend_and_filter(
                candidates[
                    uncovered[uncovered.searchsorted(start[candidates])]
                    < max_end[candidates]
                ]
            )
        targets, sources = targets[repetitive], sources[repetitive]
        spans = (
            bounds[side]
            for side in (targets, sources)
            for bounds in (self.begins, self.ends)
        )
        combined = np.hstack(
            [alignments[:, accepted], [*spans, np.full(len(targets), UNDECIDED)]]
        ).T
        return combined[
            np.append(pair_idx[accepted], repetitive).argsort(kind="stable")
        ]

    def _matches(
        self, targets: np.ndarray, sources: np.ndarray
    ) -> tuple[tuple, np.ndarray]:
        """Return the maximal exact matches and the indices of pairs skipped as too repetitive.

        Matches are given as arrays of pair index, start, end and source start.
        """
        low, high = self.asked.searchsorted([self.begins[targets], self.ends[targets]])
        query_idx, pair_idx = _concat_ranges(low, high - low), np.arange(
            len(targets)
        ).repeat(high - low)
        first_hit = self.offered.searchsorted(
            self.seeds[query_idx] | self.begins[sources][pair_idx]
        )
        counts = (
            self.offered.searchsorted(
                self.seeds[query_idx] | self.ends[sources][pair_idx]
            )
            - first_hit
        )
        is_repetitive = np.bincount(
            pair_idx, counts, len(targets)
        ) > MATCHES_PER_SEED * (high - low)
        counts[is_repetitive[pair_idx]] = 0
        pair_idx, target_pos = pair_idx.repeat(counts), self.asked[query_idx].repeat(
            counts
        )
        source_pos = self.offered[_concat_ranges(first_hit, counts)] & 2**32 - 1

        def find_boundaries(step: int, limits: np.ndarray) -> np.ndarray:
            target_next = target_pos + step
            source_next = source_pos + step
            is_boundary = self.words.take(target_next, mode="clip") != self.words.take(
                source_next, mode="clip"
            )
            is_boundary |= (target_next == limits[targets][pair_idx]) | (
                source_next == limits[sources][pair_idx]
            )
            idx = np.flatnonzero(is_boundary)
            return idx[np.lexsort([source_pos[idx] - target_pos[idx], pair_idx[idx]])]

        seed_len = self.repeats.seed_words
        first_idx = find_boundaries(-1, self.begins - 1)
        last_idx = find_boundaries(seed_len, self.ends)
        matches = (
            pair_idx[first_idx],
            target_pos[first_idx],
            target_pos[last_idx] + seed_len,
            source_pos[first_idx],
        )
        return matches, np.flatnonzero(is_repetitive)


def _iter_pair_batches(pairs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield sorted pairs in growing batches: each target's first 3, then its next 12, and so on."""
    rank = positions_in_runs(np.diff(run_bounds(pairs[0])))
    batch_ids = np.log2(rank + 1).astype(int) // 2
    return (
        pairs[:, batch_ids == batch_id]
        for batch_id in range(batch_ids.max(initial=-1) + 1)
    )


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (starts - run_offsets(counts)).repeat(counts) + np.arange(counts.sum())


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]
