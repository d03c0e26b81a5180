"""Benchmark decontamination: q-gram lemma filtering in diagonal bands, then banded alignment.

A string of n characters that is within k edits of a substring of a text shares at least
n + 1 - q(k + 1) of its q-grams with it, all on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991;
Rasmussen, Stoye and Myers, 2006). Counting them in overlapping bands therefore misses no match. The
benchmark is indexed in blocks of bounded size, and the documents are scanned without a shuffle,
once per block. Overlapping windows share characters and q-grams, which keeps the block count low.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.arrays import iter_tiles
from tierfold.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    hash_windows,
    split_batches,
    positions_in_runs,
    chunk_ranges,
    run_bounds,
    split_runs,
    run_offsets,
)
from tierfold.llm.corpus import pack_records, unpack_records, with_join_hint
from tierfold.operators import joins
from tierfold.sources.tables import stage, stage_result

# Approximate number of benchmark characters per index (about 100 MB). It is sent to every task.
INDEX_CHARACTERS = 4_000_000

# Items are assigned to indexes by strand: a group of windows starting within this many characters.
STRAND = 1 << 12

# Number of text characters per q-gram lookup, sized to fit in a CPU cache.
SEGMENT = 1 << 16

# Approximate number of (text q-gram, window q-gram) pairs counted per chunk.
PAIRS_AT_ONCE = 1 << 19

_CODE_POINT_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class LeakRule:
    """Leak detection settings. Only lowercased alphanumeric characters are compared and counted.

    Attributes:
        window: Benchmark items are split into windows of this length; a shorter item is one window.
        stride: The distance between window starts. The last window ends where the item does. If at
            most twice ``edits``, every verbatim excerpt as long as a window is found.
        edits: A document leaks an item if it contains a window within this edit distance. The
            limit is scaled down proportionally for shorter windows.
        shortest: The minimum item length for a leak. Shorter items occur by chance, so they must
            match exactly and are reported separately. Set to 1 to count every item.
        q: The q-gram length. It affects only performance.
    """

    window: int = 50
    stride: int = 8
    edits: int = 4
    shortest: int = 24
    q: int = 9

    def __post_init__(self):
        if min(self.q, self.stride, self.edits + 1) < 1 or self.shortest > self.window:
            raise ValueError(
                f"lengths must be positive, and shortest at most window: {self}"
            )
        if self.least_shared(np.arange(1, self.window + 1)).min() < 1:
            raise ValueError(
                f"q is too large to find every match with so many edits: {self}"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        max_edits = np.maximum(lengths * (self.edits + 1) // self.window - 1, 0)
        return np.where(lengths < self.shortest, 0, max_edits)

    def gram_length(self, lengths: np.ndarray) -> np.ndarray:
        """Return ``q``, or the largest power of two that fits a window shorter than ``q``."""
        return np.where(lengths < self.q, 2 ** np.log2(lengths).astype(int), self.q)

    def least_shared(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.gram_length(lengths) * (self.budget(lengths) + 1)

    @property
    def band_step(self) -> int:
        """Diagonals between band starts. Bands are twice this wide, so every match fits in one."""
        return self.edits + 1


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``leaks`` and ``short_items`` per row.

    ``benchmark`` has ``item_id`` and ``text``. A leak has the ``item_id``, the number of matched
    ``windows``, their minimum ``edits``, and the code point range from ``start`` to ``end`` that
    they span, accurate to a few characters. A window shared by several items counts for each of
    them. Rows are evaluated independently, so null and duplicate ids pass through. Null texts on
    either side match nothing, and other columns are ignored.

    ``short_items`` lists matched items under ``rule.shortest`` characters, in the same format.
    """
    leaks = _match_benchmark(docs, benchmark, rule, every_item=True)
    leak = F.struct(*leaks.drop("key", "is_short").columns)
    filters = {"leaks": ~F.col("is_short"), "short_items": F.col("is_short")}
    aggs = (
        F.sort_array(F.collect_list(F.when(cond, leak))).alias(n)
        for n, cond in filters.items()
    )
    joined = (
        _with_document_key(docs)
        .select("key")
        .join(leaks.groupBy("key").agg(*aggs), "key", "left")
    )
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in filters}
    ).selectExpr(
        "key.doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        *filters,
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the input rows that :func:`find_leaks` does not flag as contaminated, unchanged."""
    leak_keys = _match_benchmark(docs, benchmark, rule, every_item=False).select("key")
    return unpack_records(
        _with_document_key(docs).join(
            with_join_hint(leak_keys, 2 * leak_keys.count()), "key", "anti"
        )
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Pack records with a ``key`` that distinguishes texts even if ids are null or duplicated."""
    return pack_records(
        docs, F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, every_item: bool
) -> DataFrame:
    """Return one staged row per document key and matched item.

    Without ``every_item``, short items are skipped and each window reports only its lowest item id.
    """
    texts = _with_document_key(docs).selectExpr("key", "string(record.text) AS text")
    id_field = f"item_id {benchmark.select('item_id').dtypes[0][1]}"
    match_schema = f"key {texts.dtypes[0][1]}, {id_field}, window long, edits long, start long, end long"
    length = F.expr(f"length(letters) DIV {_CODE_POINT_DTYPE.itemsize}")

    def compute_matches() -> DataFrame:
        items = benchmark.selectExpr("item_id", "string(text) AS text")
        window_schema = f"{id_field}, letters binary, strand long, start long"
        all_windows = items.mapInArrow(
            partial(_split_into_windows, rule=rule), window_schema
        )
        eligible = (
            all_windows if every_item else all_windows.where(length >= rule.shortest)
        )
        min_aggs = F.expr("min(item_id) AS item_id"), F.expr(
            "min(struct(strand, start)) AS place"
        )
        deduped = (
            eligible.groupBy("letters")
            .agg(*min_aggs)
            .select("letters", "item_id", "place.*")
        )
        windows = stage(deduped).withColumns(
            {"window": F.xxhash64("letters"), "length": length}
        )
        num_blocks = _count_blocks(windows)
        block_matches = []
        for block in range(num_blocks):
            block_windows = windows.where(
                F.pmod("strand", F.lit(num_blocks)) == block
            ).toArrow()
            q_values = rule.gram_length(block_windows["length"].to_numpy())
            indexes = [
                _QGramIndex(block_windows.filter(q_values == q), rule)
                for q in np.unique(q_values)
            ]
            hits = texts.mapInArrow(
                partial(_search_indexes, indexes), f"{match_schema}, is_short boolean"
            )
            block_matches.append(stage(hits))
        matches = reduce(DataFrame.union, block_matches)
        if every_item:
            members = stage(
                all_windows.select(
                    F.xxhash64("letters").alias("window"), "item_id"
                ).distinct()
            )
            matches = _join_matches_to_items(matches.drop("item_id"), members)
        return matches.groupBy("key", "item_id", "is_short").agg(
            F.count_distinct("window").alias("windows"),
            F.min("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )

    return stage_result(docs.sparkSession, compute_matches)


def _count_blocks(windows: DataFrame) -> int:
    strand_chars = F.expr(
        "least(sum(length), max(start + length) - min(start)) AS held"
    )
    total_chars = (
        windows.groupBy("strand").agg(strand_chars).agg(F.sum("held")).first()[0]
    )
    return math.ceil((total_chars or 1) / INDEX_CHARACTERS)


def _join_matches_to_items(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Join each match to every item with its window. The join key may be skewed on both sides."""
    if members.count() * len(members.columns) <= joins.MAX_BROADCAST_VALUES:
        return matches.join(F.broadcast(members), "window")
    return joins.tiled_join(matches, members, "window")


def _search_indexes(indexes: list[_QGramIndex], batches: Batches) -> Batches:
    for batch in batches:
        for index in indexes:
            yield from index.search([batch])


def _extract_alphanumerics(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased alphanumerics, their original positions, and their count per text."""
    strings = texts.fill_null("").to_pylist()
    codes = np.frombuffer(
        "".join(strings).encode("utf-32-le"), _CODE_POINT_DTYPE
    ).astype(np.intp)
    char_map = np.bincount(codes).astype(_CODE_POINT_DTYPE)
    for code in np.flatnonzero(char_map).tolist():
        char_map[code] = ord(chr(code).lower()[0]) if chr(code).isalnum() else 0
    chars = char_map[codes]
    positions = np.flatnonzero(chars > 0)
    offsets = run_offsets(np.array([len(string) for string in strings]))
    counts = np.diff(positions.searchsorted(offsets), append=len(positions))
    return chars[positions], positions - np.repeat(offsets, counts), counts


def _split_into_windows(batches: Batches, rule: LeakRule) -> Batches:
    for batch in split_batches(batches):
        chars, _, counts = _extract_alphanumerics(batch["text"])
        locations, windows = [], []
        for row, item in enumerate(split_runs(chars, counts)):
            if len(item):
                last_start = max(0, len(item) - rule.window)
                digest = xxhash.xxh3_128_digest(item)
                for start in (*range(0, last_start, rule.stride), last_start):
                    strand = xxhash.xxh3_64_intdigest(digest, seed=start // STRAND) >> 1
                    locations.append((row, strand, start))
                    windows.append(item[start : start + rule.window].tobytes())
        rows, strands, starts = np.array(locations, np.int64).reshape(-1, 3).T
        columns = [
            batch["item_id"].take(rows),
            pa.array(windows, pa.binary()),
            strands,
            starts,
        ]
        yield pa.record_batch(columns, ["item_id", "letters", "strand", "start"])


class _QGramIndex:
    """A hash index of q-gram positions for benchmark windows with the same q-gram length.

    The windows of a strand overlap in ``letters`` as they do in their item, so a q-gram is indexed
    once for all of them. Hash collisions can only inflate a count, and alignment removes the
    resulting false positives.
    """

    def __init__(self, windows: pa.Table, rule: LeakRule):
        windows = windows.sort_by([("strand", "ascending"), ("start", "ascending")])
        self.rule = rule
        self.names = windows.select(["item_id", "window"])
        self._lay_out(windows)

        self.q = int(rule.gram_length(self.lengths).min(initial=rule.q))
        _, window_counts = self._holders(np.arange(len(self.letters)))
        entries = np.flatnonzero(window_counts > 0)
        self.most_holders = int(window_counts.max(initial=1))
        self.bits = min(23, (128 * len(entries) + 1).bit_length())
        slots = self._slots(self.letters)[entries]
        self.entries = entries[np.argsort(slots)].astype(np.int32)
        self.firsts = run_offsets(
            np.bincount(slots, minlength=2**self.bits + 1)
        ).astype(np.int32)
        self.is_used = np.diff(self.firsts) > 0
        self.least_shared = rule.least_shared(self.lengths)

    def _lay_out(self, windows: pa.Table) -> None:
        """Pack the windows into one buffer, storing the overlap of consecutive windows once."""
        encoded = windows["letters"].to_pylist()
        self.lengths = np.array(
            [len(window) // _CODE_POINT_DTYPE.itemsize for window in encoded], int
        )
        added_lengths = np.minimum(
            np.diff(windows["start"].to_numpy(), prepend=0), self.lengths
        )
        strand_starts = run_bounds(windows["strand"].to_numpy())[:-1]
        added_lengths[strand_starts] = self.lengths[strand_starts]
        overlap_bytes = (
            (self.lengths - added_lengths) * _CODE_POINT_DTYPE.itemsize
        ).tolist()
        packed = b"".join(
            window[overlap:] for window, overlap in zip(encoded, overlap_bytes)
        )
        self.letters = np.pad(
            np.frombuffer(packed, _CODE_POINT_DTYPE), (0, self.rule.window)
        )
        self.ends = added_lengths.cumsum()
        self.begins = self.ends - self.lengths

    def _holders(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window and the number of windows containing each entry's q-gram."""
        first_windows = self.ends.searchsorted(entries + self.q)
        return first_windows, self.begins.searchsorted(entries, "right") - first_windows

    def search(self, batches: Batches) -> Batches:
        """Yield batches with one row per band in which a window matches within its edit budget."""
        # Zero padding between texts prevents a band, and so a match, from spanning two of them.
        padding = self.rule.window + 4 * self.rule.band_step
        for batch in split_batches(batches):
            chars, positions, counts = _extract_alphanumerics(batch["text"])
            shifts = padding * np.arange(1, len(counts) + 1)
            text = np.zeros(len(chars) + shifts[-1] + 2 * padding, _CODE_POINT_DTYPE)
            text[np.arange(len(chars)) + np.repeat(shifts, counts)] = chars
            offsets = run_offsets(counts)
            for hits in self._hits(text, padding):
                windows, edits, ends = self._matches(
                    text, *self._dense_bands(text, *hits)
                )
                rows = (offsets + shifts).searchsorted(ends) - 1
                span = np.array([ends - self.lengths[windows], ends - 1]) - shifts[rows]
                start, last = positions[
                    span.clip(offsets[rows], (offsets + counts - 1)[rows])
                ]
                keys = batch["key"].take(rows)
                id_columns = self.names.take(windows)
                match_columns = (
                    edits,
                    start,
                    last + 1,
                    self.lengths[windows] < self.rule.shortest,
                )
                names = [
                    "key",
                    "item_id",
                    "window",
                    "edits",
                    "start",
                    "end",
                    "is_short",
                ]
                yield from pa.table(
                    [keys, *id_columns, *match_columns], names
                ).to_batches()

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        hashes = hash_windows(chars.astype(np.uint64), self.q) * np.uint64(
            GOLDEN_RATIO_64
        )
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)

    def _hits(self, text: np.ndarray, overlap: int) -> Iterator[np.ndarray]:
        """Yield the positions and hash slots of a text's indexed q-grams, in overlapping chunks.

        A phrase shared by thousands of items produces that many pairs per q-gram, so chunks are
        sized by pair count. The padding between texts produces no hits.
        """
        segment_hits = []
        for start in range(0, len(text), SEGMENT):
            segment = text[start : start + SEGMENT + self.q - 1]
            slots = self._slots(segment)
            hit_indices = np.flatnonzero(self.is_used[slots])
            hit_indices = hit_indices[segment[hit_indices] > 0]
            segment_hits.append([hit_indices + start, slots[hit_indices]])
        positions, slots = hits = np.hstack(segment_hits)
        slot_sizes = (self.firsts[slots + 1] - self.firsts[slots]).astype(int)
        for first, end in chunk_ranges(slot_sizes * self.most_holders, PAIRS_AT_ONCE):
            yield hits[:, first : positions.searchsorted(positions[end - 1] + overlap)]

    def _dense_bands(
        self, text: np.ndarray, places: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and first diagonal of each band with enough shared q-grams."""
        step = self.rule.band_step
        slot_offsets = self.firsts[slots]
        slot_sizes = self.firsts[slots + 1] - slot_offsets
        entries = self.entries[
            slot_offsets.repeat(slot_sizes) + positions_in_runs(slot_sizes)
        ].astype(int)
        places = places.repeat(slot_sizes)
        # Comparing the first and last characters filters out nearly all hash collisions.
        for offset in (0, self.q - 1):
            is_match = text[places + offset] == self.letters[entries + offset]
            places = places[is_match]
            entries = entries[is_match]
        first_windows, window_counts = self._holders(entries)
        windows = first_windows.repeat(window_counts) + positions_in_runs(window_counts)
        diagonals = (places - entries).repeat(window_counts) + self.begins[windows]
        keys = (windows << 32) + diagonals // step
        keys = np.sort(np.concatenate([keys, keys - 1]))
        bounds = run_bounds(keys)
        keys = keys[bounds[:-1]]
        keys = keys[np.diff(bounds) >= self.least_shared[keys >> 32]]
        return keys >> 32, keys % 2**32 * step

    def _matches(
        self, text: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return the window, edit distance and end of each band aligning within the edit budget."""
        edits, ends = np.empty((2, len(windows)), int)
        for tile in iter_tiles(len(windows), 2 * self.rule.band_step):
            edits[tile], ends[tile] = self._align(text, windows[tile], diagonals[tile])
        return np.array([windows, edits, ends])[
            :, edits <= self.rule.budget(self.lengths[windows])
        ]

    def _align(
        self, text: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end position of each window's best alignment in its band."""
        width = 2 * self.rule.band_step
        lengths = self.lengths[windows]
        band_text = text[diagonals + np.arange(self.rule.window + width)[:, None]]
        costs, final_costs = np.zeros(
            (2, width, len(windows)), np.min_scalar_type(len(band_text))
        )
        patterns = self.letters[
            self.begins[windows] + np.arange(self.rule.window)[:, None]
        ]
        for pos, chars in enumerate(patterns):
            prev_costs = costs
            costs = costs + (band_text[pos : pos + width] != chars)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for left_cells, cells in pairwise(costs):
                np.minimum(cells, left_cells + 1, out=cells)
            np.copyto(final_costs, costs, where=lengths == pos + 1)
        return final_costs.min(axis=0), diagonals + final_costs.argmin(axis=0) + lengths
