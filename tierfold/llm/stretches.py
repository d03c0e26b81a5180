"""Candidate spans for repeated passages, based on seeds (word n-grams) shared with other texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

Span = tuple[int, int]

# The low bits of a family id hold the log2 of its seeds' approximate document frequency.
COMMONNESS_BITS = 6


@dataclass(frozen=True)
class RepeatCriteria:
    """Thresholds that define a repeated passage. Words are compared after ASCII lowercasing.

    Attributes:
        min_words: Minimum passage length.
        words_per_edit: A passage has at most one substitution, insertion or deletion per this many
            words.
        seed_words: Seed length, at most the exact-match length that the edit rate guarantees. A
            passage begins and ends with a seed, so edits cannot pad it to the minimum length.
        stray_edits: Number of edits an isolated seed can bridge. A chain bridges any gap that its
            match score covers and the edit rate allows; this limit stops chance matches from adding
            pages of unrelated words to a long passage. With ``math.inf``, only the rate applies.
    """

    min_words: int = 50
    words_per_edit: int = 5
    seed_words: int = 4
    stray_edits: float = 25

    def __post_init__(self):
        if min(self.seed_words, self.words_per_edit - 1) < 1:
            raise ValueError(f"seeds need a length, and edits a rate below 1: {self}")
        if self.least_seeds < 2:
            raise ValueError(
                f"the edits might leave no seed for one end of a passage: {self}"
            )

    @property
    def least_seeds(self) -> int:
        """Minimum number of intact seeds in a passage, as an edit breaks at most ``seed_words``."""
        lengths = range(self.min_words, self.min_words + self.words_per_edit)
        return min(
            n + 1 - self.seed_words * (n // self.words_per_edit + 1) for n in lengths
        )


class Run(NamedTuple):
    """Words ``start`` to ``end`` of a text, whose seeds all belong to one ``family``.

    A family groups seeds of similar frequency that first occur in the same ``source_id``. In that
    source, the run's seeds lie between positions ``source_first`` and ``source_last``.
    """

    start: int
    end: int
    family: int
    source_id: int
    source_first: int
    source_last: int


class Probe(NamedTuple):
    """A candidate span to match against the texts that contain a seed of ``family``.

    Those seeds lie in words ``family_start`` to ``family_end``. If known passages already cover
    that range, ``known_start`` and ``known_end`` are their bounds; otherwise both are 0.
    """

    family: int
    start: int
    end: int
    family_start: int
    family_end: int
    known_start: int
    known_end: int


def find_candidate_spans(
    runs: Sequence[tuple],
    repeats: RepeatCriteria,
    known_spans: Sequence[Span] = (),
    as_source: bool = False,
) -> Iterator[slice]:
    """Yield slices of ``runs`` such that every passage not covered by ``known_spans`` lies in one.

    Missing seeds imply edits, and a passage needs ``words_per_edit`` words per edit. Its source may
    be shorter by the number of inserted words, and an insertion breaks one fewer seed there.
    """
    seed_words = repeats.seed_words
    words_per_edit = repeats.words_per_edit
    min_length = repeats.min_words - as_source * (repeats.min_words // words_per_edit)
    start_scores = []
    end_scores = []
    penalty = 0
    next_seed = 0
    for run in runs:
        negated_edits, remainder = divmod(next_seed - run[0], seed_words)
        penalty -= words_per_edit * negated_edits + (
            min(-negated_edits, remainder) if as_source else 0
        )
        start_scores.append(run[0] - penalty)
        end_scores.append(run[1] - penalty)
        next_seed = run[1] - seed_words + 1

    suffix_maxima = [*accumulate(reversed(end_scores), max)]
    slice_start = 0
    slice_stop = 0
    for index, start_score in enumerate(start_scores):
        max_stop = len(runs) - bisect_left(suffix_maxima, start_score)
        start, end = runs[index][0], runs[max_stop - 1][1]
        if (
            max_stop > slice_stop
            and end - start >= min_length
            and not _find_enclosing_span(known_spans, start, end)
        ):
            if index >= slice_stop:
                if slice_stop:
                    yield slice(slice_start, slice_stop)
                slice_start = index
            slice_stop = max_stop
    if slice_stop:
        yield slice(slice_start, slice_stop)


def find_likely_sources(
    runs: Sequence[Run], repeats: RepeatCriteria
) -> Iterator[tuple[int, ...]]:
    """Yield the sources in which many of a candidate span's seeds first occur.

    Each result is ``(source_id, start, end, source_start, source_end)``.
    """
    for candidate in find_candidate_spans(runs, repeats):
        start, end, runs_by_source = (
            runs[candidate.start].start,
            runs[candidate.stop - 1].end,
            {},
        )
        for run in runs[candidate]:
            runs_by_source.setdefault(run.source_id, []).append(run)
        max_edits = (end - start) // repeats.words_per_edit
        for source_id, source_runs in runs_by_source.items():
            num_seeds = sum(
                run.end - run.start + 1 - repeats.seed_words for run in source_runs
            )
            if 2 * num_seeds >= repeats.min_words:
                source_start = (
                    min(run.source_first - (run.end - start) for run in source_runs)
                    - max_edits
                )
                source_end = (
                    max(run.source_last + (end - run.start) for run in source_runs)
                    + max_edits
                )
                yield source_id, start, end, max(source_start, 0), source_end


def probes(
    runs: Sequence[Run], matched_spans: Sequence[Span], repeats: RepeatCriteria
) -> Iterator[Probe]:
    """Yield probes for at least one family of every passage not covered by ``matched_spans``.

    Each candidate span's rarest families are probed and removed until no passage fits in the rest.
    A frequent line is therefore looked up only where a passage could consist entirely of lines that
    are at least as frequent.
    """
    known_spans = _merge_spans(matched_spans)
    pending = [runs]
    while pending:
        for candidate in find_candidate_spans(
            runs := pending.pop(), repeats, known_spans
        ):
            candidate_runs, family_spans = runs[candidate], {}
            for run in candidate_runs:
                family_spans[run.family] = family_spans.get(run.family, run)[0], run.end
            rarest_first = sorted(
                family_spans, key=lambda family: family % 2**COMMONNESS_BITS
            )
            for family in rarest_first[: 1 + len(family_spans) // 16]:
                span = family_spans.pop(family)
                enclosing_span = _find_enclosing_span(known_spans, *span) or (0, 0)
                yield Probe(
                    family,
                    candidate_runs[0].start,
                    candidate_runs[-1].end,
                    *span,
                    *enclosing_span,
                )
            pending.append(
                [run for run in candidate_runs if run.family in family_spans]
            )


def _merge_spans(spans: Sequence[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _find_enclosing_span(spans: Sequence[Span], start: int, end: int) -> Span | None:
    """Return the span enclosing ``start`` to ``end``, if any. Spans must be sorted and disjoint."""
    index = bisect_right(spans, start, key=lambda span: span[0])
    return spans[index - 1] if index and end <= spans[index - 1][1] else None
