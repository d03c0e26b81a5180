"""Self-join of a corpus's seeds (word n-grams), in compressed blocks of about six bytes per seed.

Texts are read in size-bounded chunks, identified by the ``lot`` column. Each chunk deduplicates its
seeds before they are partitioned by hash, so even a seed in a third of all texts is not a hot key.
Only seeds found in multiple texts are sent back as matches, and the chunk keeps only the regions
with a high density of matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierfold.llm.batches import (
    Batches,
    TokenizedTexts,
    to_record_batch,
    runs_to_list_array,
    split_batches,
    positions_in_runs,
    run_bounds,
    run_offsets,
)
from tierfold.llm.shuffles import map_groups
from tierfold.llm.stretches import (
    COMMONNESS_BITS,
    RepeatCriteria,
    Run,
    find_candidate_spans,
)

# Approximate amount of text covered by one chunk, and by one hash range.
LOT_BYTES = 6 << 20

# "place" is a seed's position in its chunk; "origin" is the position of a document's first seed.
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("origin", "<u4")])
_SEED_DTYPE = np.dtype(
    [("place", "<u4"), *_DOCUMENT_DTYPE.descr, ("code", "<u4"), ("holders", "<u4")]
)
_SEED_REPEAT_DTYPE = np.dtype([("place", "<u4"), ("heard", "<u4")])
_SEED_MATCH_DTYPE = np.dtype(
    [("place", "<u4"), ("source_id", "<i8"), ("at", "<u4"), ("commonness", "u1")]
)
# These fields change little between consecutive records, so they are delta-encoded.
_DELTA_ENCODED_FIELDS = frozenset({"doc_id", "origin", "place", "heard", "source_id"})

_BLOCKS_SCHEMA = pa.schema(
    {
        "range": pa.int64(),
        "lot": pa.int64(),
        "block": pa.binary(),
        "documents": pa.binary(),
    }
)
_RUN_TYPE = pa.struct(dict.fromkeys(Run._fields, pa.int64()))
_REGIONS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "start", "end"), pa.int64()),
        "runs": pa.list_(_RUN_TYPE),
    }
)


def find_shared_regions(texts: DataFrame, repeats: RepeatCriteria) -> DataFrame:
    """Find the regions of each ``doc_id`` that could be a repeated passage or the source of one.

    A region covers words ``start`` to ``end``, and ``runs`` lists all of its seeds that also occur
    in another document. Ids must be unique and non-null.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    emit_blocks = partial(
        _emit_seed_blocks,
        seed_words=repeats.seed_words,
        ranges=math.ceil(total_bytes / LOT_BYTES),
    )
    # Sort by id so a seed's first occurrence in a chunk has the lowest id, and retries produce the
    # same chunks.
    seed_blocks = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_blocks, from_arrow_schema(_BLOCKS_SCHEMA)
    )
    match_blocks = map_groups(
        seed_blocks, ["range"], _find_first_occurrences, seed_blocks.schema
    )
    build_regions = partial(_build_regions, repeats=repeats)
    return map_groups(
        match_blocks,
        ["lot", "documents"],
        build_regions,
        from_arrow_schema(_REGIONS_SCHEMA),
    )


def iter_duplicate_runs(regions: pa.RecordBatch) -> Iterator[tuple[int, list[Run]]]:
    """Yield each region's ``doc_id`` and the runs whose seeds occur in an earlier document."""
    fields = (
        field.to_numpy().tolist() for field in regions["runs"].flatten().flatten()
    )
    runs = map(Run._make, zip(*fields))
    counts = regions["runs"].value_lengths().to_pylist()
    for doc_id, count in zip(regions["doc_id"].to_pylist(), counts):
        yield doc_id, [run for run in islice(runs, count) if run.source_id < doc_id]


def _pack(dtype: np.dtype, *columns: np.ndarray) -> bytes:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = (
            np.ediff1d(column, to_begin=column[:1])
            if name in _DELTA_ENCODED_FIELDS
            else column
        )
    byte_planes = records.view(np.uint8).reshape(-1, dtype.itemsize).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack(dtype: np.dtype, block: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(block[8:], int.from_bytes(block[:8]), "zstd"), np.uint8
    )
    records = byte_planes.reshape(dtype.itemsize, -1).T.flatten().view(dtype)
    for name in _DELTA_ENCODED_FIELDS.intersection(dtype.names):
        records[name] = records[name].cumsum()
    return records


def _emit_seed_blocks(batches: Batches, seed_words: int, ranges: int) -> Batches:
    """Yield, for each chunk, one block of distinct seeds per hash range and one metadata row.

    The metadata row holds the chunk's duplicate seed positions and its document offsets.
    """
    for chunk in split_batches(batches, size=LOT_BYTES):
        hashes, counts = TokenizedTexts.of(chunk["text"]).ngrams(seed_words)
        doc_ids = chunk["doc_id"].to_numpy()
        doc_offsets = run_offsets(counts)
        doc_indices = np.arange(len(chunk), dtype=np.int32).repeat(counts)
        seed_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        first_positions = run_bounds(np.maximum.accumulate(seed_ids))[:-1]
        duplicates = np.delete(np.arange(len(hashes)), first_positions)
        originals = first_positions[seed_ids[duplicates]]
        frequencies = 1 + np.bincount(
            originals[doc_indices[originals] != doc_indices[duplicates]],
            minlength=len(hashes),
        )

        range_ids = ((hashes[first_positions] >> 32) * ranges >> 32).astype(
            np.min_scalar_type(ranges)
        )
        order = range_ids.argsort(kind="stable")
        chunk_id = int(doc_ids[0])
        rows = [
            (
                chunk_id % ranges,
                chunk_id,
                _pack(_SEED_REPEAT_DTYPE, duplicates, originals),
                _pack(_DOCUMENT_DTYPE, doc_ids, doc_offsets),
            )
        ]
        for start, end in pairwise(run_bounds(range_ids[order])):
            positions = first_positions[order[start:end]]
            seed_docs = doc_indices[positions]
            block = _pack(
                _SEED_DTYPE,
                positions,
                doc_ids[seed_docs],
                doc_offsets[seed_docs],
                hashes[positions],
                frequencies[positions],
            )
            rows.append((int(range_ids[order[start]]), chunk_id, block, None))
        yield to_record_batch(rows, _BLOCKS_SCHEMA)


def _find_first_occurrences(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Find the first occurrence of each chunk's shared seeds. Metadata rows pass through.

    Seeds with colliding hashes are treated as one, which can only add candidates.
    """
    seed_blocks = blocks.filter(blocks["documents"].is_null())
    rows = []
    for start, end in pairwise(run_bounds(seed_blocks["range"].to_numpy())):
        parts = [
            _unpack(_SEED_DTYPE, block)
            for block in seed_blocks["block"][start:end].to_pylist()
        ]
        seeds = np.concatenate([part.view(np.uint8) for part in parts]).view(
            _SEED_DTYPE
        )
        sort_keys = np.sort(
            seeds["code"].astype(np.int64) << 32 | np.arange(len(seeds))
        )
        order = sort_keys & 2**32 - 1
        bounds = run_bounds(sort_keys >> 32)
        frequencies = np.add.reduceat(seeds["holders"].astype(int)[order], bounds[:-1])
        sizes = np.diff(bounds)
        is_shared = frequencies > 1
        order = order[is_shared.repeat(sizes)]
        sizes = sizes[is_shared]

        shared = seeds.take(order)
        group_starts = run_offsets(sizes)
        source_id = np.minimum.reduceat(shared["doc_id"], group_starts).repeat(sizes)
        source_offsets = np.where(
            shared["doc_id"] == source_id, shared["place"] - shared["origin"], 2**32 - 1
        )
        log_frequencies = np.log2(frequencies[is_shared]).astype(np.uint8).repeat(sizes)
        match_columns = (
            shared["place"],
            source_id,
            np.minimum.reduceat(source_offsets, group_starts).repeat(sizes),
            log_frequencies,
        )
        input_order_keys = np.sort(order << 32 | np.arange(len(order)))
        split_points = input_order_keys.searchsorted(
            np.cumsum([len(part) for part in parts]) << 32
        )
        for chunk_id, indices in zip(
            seed_blocks["lot"][start:end],
            np.split(input_order_keys & 2**32 - 1, split_points),
        ):
            if len(indices):
                rows.append(
                    (
                        0,
                        chunk_id.as_py(),
                        _pack(
                            _SEED_MATCH_DTYPE,
                            *(column[indices] for column in match_columns),
                        ),
                        None,
                    )
                )
    metadata_rows = blocks.filter(blocks["documents"].is_valid()).cast(_BLOCKS_SCHEMA)
    return pa.concat_batches([metadata_rows, to_record_batch(rows, _BLOCKS_SCHEMA)])


def _build_regions(blocks: pa.RecordBatch, repeats: RepeatCriteria) -> pa.RecordBatch:
    """Build candidate regions. Each chunk's match blocks must come before its metadata row."""
    region_batches = [to_record_batch([], _REGIONS_SCHEMA)]
    for start, end in pairwise(run_bounds(blocks["lot"].to_numpy())):
        *match_blocks, duplicates = blocks["block"][start:end].to_pylist()
        if not match_blocks:
            continue
        doc_ids, runs = _build_runs(
            match_blocks,
            duplicates,
            blocks["documents"][end - 1].as_py(),
            repeats.seed_words,
        )
        spans = [*zip(runs.start.tolist(), runs.end.tolist())]
        candidates = []
        for doc_start, doc_end in pairwise(run_bounds(doc_ids).tolist()):
            for candidate in find_candidate_spans(
                spans[doc_start:doc_end], repeats, as_source=True
            ):
                candidates.append(
                    (doc_start + candidate.start, candidate.stop - candidate.start)
                )
        first_runs, counts = np.array(candidates, int).reshape(-1, 2).T
        run_indices = first_runs.repeat(counts) + positions_in_runs(counts)
        run_lists = runs_to_list_array(
            pa.StructArray.from_arrays([x[run_indices] for x in runs], Run._fields),
            counts,
        )
        columns = [
            doc_ids[first_runs],
            runs.start[first_runs],
            runs.end[first_runs + counts - 1],
            run_lists,
        ]
        region_batches.append(pa.record_batch(columns, schema=_REGIONS_SCHEMA))
    return pa.concat_batches(region_batches)


def _build_runs(
    match_blocks: list[bytes], duplicates: bytes, documents: bytes, seed_words: int
) -> tuple[np.ndarray, Run]:
    """Return the ``doc_id`` and the fields of every run in a chunk, as parallel arrays."""
    matches = np.concatenate(
        [_unpack(_SEED_MATCH_DTYPE, block).view(np.uint8) for block in match_blocks]
    ).view(_SEED_MATCH_DTYPE)
    duplicates = _unpack(_SEED_REPEAT_DTYPE, duplicates)
    documents = _unpack(_DOCUMENT_DTYPE, documents)
    match_index = np.full(
        1 + int(duplicates["place"].max(initial=matches["place"].max())), -1, np.int32
    )
    match_index[matches["place"]] = np.arange(len(matches))
    match_index[duplicates["place"]] = match_index[duplicates["heard"]]
    positions = np.flatnonzero(match_index >= 0)
    matches = matches.take(match_index[positions])
    doc_indices = documents["origin"].searchsorted(positions, "right") - 1
    word_offsets = positions - documents["origin"][doc_indices]

    is_run_start = np.zeros(len(positions), bool)
    for run_key in (
        positions - np.arange(len(positions)),
        doc_indices,
        matches["source_id"],
        matches["commonness"],
    ):
        is_run_start[run_bounds(run_key)[:-1]] = True
    first_seeds = np.flatnonzero(is_run_start)
    last_seeds = np.flatnonzero(np.roll(is_run_start, -1))
    source_id = matches["source_id"][first_seeds]
    return documents["doc_id"][doc_indices[first_seeds]], Run(
        word_offsets[first_seeds],
        word_offsets[last_seeds] + seed_words,
        source_id << COMMONNESS_BITS | matches["commonness"][first_seeds],
        source_id,
        np.minimum.reduceat(matches["at"].astype(int), first_seeds),
        np.maximum.reduceat(matches["at"].astype(int), first_seeds),
    )
