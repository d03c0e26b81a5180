"""Executor-side helpers for resizing Arrow batches and tokenizing texts into word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

# Tasks process about this many bytes at a time, regardless of the session's batch size.
PIECE_BYTES = 1 << 20

# The odd integer nearest to 2**64 divided by the golden ratio, a multiplier that mixes bits well.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES
) -> Batches:
    """Split batches into chunks of ``size`` bytes of ``column``, exceeded by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in chunk_ranges(sizes, size):
            yield batch[start:end]


def chunk_ranges(
    sizes: np.ndarray, size: int = PIECE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return index ranges whose ``sizes`` sum to about ``size``, exceeded by at most one entry."""
    return pairwise(run_bounds(run_offsets(sizes) // size))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that rows with the same key stay in one batch."""
    pending = []
    for batch in batches:
        if len(batch):
            batch = pa.concat_batches([*pending, batch])
            key_starts = run_bounds(batch[key].to_numpy())[:-1]
            rows_per_chunk = 1 + len(batch) * PIECE_BYTES // batch.nbytes
            for start, end in pairwise(
                key_starts[run_bounds(key_starts[:-1] // rows_per_chunk)]
            ):
                yield batch[start:end]
            pending = [batch[key_starts[-1] :]]
    yield from pending


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run in a flattened array."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its own run of a flattened array."""
    return np.arange(lengths.sum()) - np.repeat(run_offsets(lengths), lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_runs(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    return [
        values[start : start + length]
        for start, length in zip(run_offsets(lengths), lengths)
    ]


def runs_to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Convert flattened runs to an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of 64-bit values by repeated doubling."""
    if len(values) < width:
        return values[:0]
    hashes, hashed_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-hashed_width]
            * np.uint64(pow(GOLDEN_RATIO_64, hashed_width, 2**64))
            + hashes[hashed_width:]
        )
        hashed_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + values[hashed_width:]
            hashed_width += 1
    return hashes


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        vocabulary: The distinct words.
        index: The vocabulary index of each word.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    index: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts after lowercasing ASCII letters."""
        return cls.as_written(pc.ascii_lower(texts))

    @classmethod
    def as_written(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        counts = np.bincount(
            tokens.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
        )
        encoded = tokens.values.filter(is_word).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def with_ends(self) -> TokenizedTexts:
        """Append an empty end-of-text token to each text, stored as the last vocabulary entry."""
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        index = np.insert(self.index, np.cumsum(self.counts), len(self.vocabulary))
        return TokenizedTexts(vocabulary, index, self.counts + 1)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every n-gram of ``width`` words, and the n-gram count per text."""
        hashes = hash_windows(hash_strings(self.vocabulary)[self.index], width)
        counts = np.maximum(self.counts - width + 1, 0)
        return (
            hashes[
                np.repeat(run_offsets(self.counts), counts) + positions_in_runs(counts)
            ],
            counts,
        )
