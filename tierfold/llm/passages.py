"""Detect exact and near-duplicate passages across documents using seed-chain-align.

A seed is the hash of a word n-gram, short enough that the edits in a passage cannot change all of
its seeds. Seeds that also occur in earlier documents identify candidate spans that may contain a
duplicate passage. A candidate span is always aligned in full.

Each span is first aligned with the documents where many of its seeds first occur, so a passage in
a third of all documents yields one match per document rather than all pairs. Those documents may
contain only fragments of it, so when many spans remain unresolved, one of them is selected as the
next source. Any remaining span is compared with every earlier document that contains one of its
rarest seeds, in tiles of bounded size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierfold.llm.batches import (
    Batches,
    TokenizedTexts,
    to_record_batch,
    split_batches,
    chunk_ranges,
    split_runs,
)
from tierfold.llm.chaining import Passage, passages_between
from tierfold.llm.corpus import (
    semi_join_ids,
    select_texts_by_id,
    with_join_hint,
    join_texts,
    anti_join_ids,
)
from tierfold.llm.screening import Tiles
from tierfold.llm.shared_seeds import iter_duplicate_runs, find_shared_regions
from tierfold.llm.shuffles import map_groups, compute_salt, stage_and_release
from tierfold.llm.stretches import Probe, RepeatCriteria, find_likely_sources, probes
from tierfold.operators.joins import lookup_join, choose_num_partitions
from tierfold.sources.tables import stage, stage_result

# A new source is selected for each family probed by more than this many unresolved spans.
HOT_FAMILY_THRESHOLD = 100

# Approximate limits on the number of words and rows on each side of a tile.
TILE_WORDS = 1_000_000
TILE_ROWS = 1_000

_SPAN_COLUMNS = ["doc_id", "start", "end"]
_ID_FIELDS = {"doc_id": pa.int64(), "source_id": pa.int64()}
_PASSAGES_SCHEMA = pa.schema(
    {**_ID_FIELDS, **dict.fromkeys(Passage._fields, pa.int32())}
)
_PAIRS_SCHEMA = _PASSAGES_SCHEMA.remove(_PASSAGES_SCHEMA.get_field_index("edits"))
_PROBES_SCHEMA = pa.schema(dict.fromkeys(("doc_id", *Probe._fields), pa.int64()))
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shared_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "text": pa.string(),
    }
)


def find_passages(
    docs: DataFrame, repeats: RepeatCriteria = RepeatCriteria()
) -> DataFrame:
    """Find word spans (``doc_id``, ``start``, ``end``) repeated from an earlier ``source_id``.

    Each row also has ``source_start``, ``source_end`` and the number of ``edits`` between the two
    spans. Passages may overlap, and repeats within one document are not reported. Rows with a null
    ``doc_id`` are dropped, and duplicate ids are resolved by taking the maximum text. Texts are
    searched in full regardless of length; null texts, empty texts and empty input return no rows.
    Other columns are ignored. If a span matches several sources, the smallest id is reported.
    """

    def search() -> DataFrame:
        texts = select_texts_by_id(docs)
        regions = stage_and_release(find_shared_regions(texts, repeats))
        find_pairs = partial(_find_initial_pairs, repeats=repeats)
        matches = _align_pairs(
            regions.mapInArrow(find_pairs, from_arrow_schema(_PAIRS_SCHEMA)),
            texts,
            repeats,
        )

        unresolved = stage(_build_probes(regions, matches, repeats))
        unresolved_count = unresolved.count()
        eligible = unresolved
        while unresolved_count > HOT_FAMILY_THRESHOLD:
            hot_families = stage(_find_hot_families(eligible))
            previous_count = unresolved_count
            if not (hot_probe_count := hot_families.agg(F.sum("size")).first()[0]):
                break
            pairs = lookup_join(unresolved, hot_families, "family").where(
                "source_id < doc_id"
            )
            new_matches = _align_pairs(_keep_widest_pairs(pairs), texts, repeats)
            new_probes = _build_probes(
                semi_join_ids(regions, new_matches),
                matches := matches.union(new_matches),
                repeats,
            )
            unresolved = stage(anti_join_ids(unresolved, new_matches).union(new_probes))
            eligible = anti_join_ids(
                unresolved, hot_families.selectExpr("source_id AS doc_id")
            )
            if (
                previous_count - (unresolved_count := unresolved.count())
                < hot_probe_count / 4
            ):
                break
        if unresolved_count:
            sources = stage(_find_candidate_sources(regions, unresolved, repeats))
            matches = matches.union(_match_probes(unresolved, sources, texts, repeats))
        source = F.min(
            F.struct("source_id", "edits", "source_start", "source_end")
        ).alias("source")
        earliest = (
            matches.groupBy(*_SPAN_COLUMNS)
            .agg(source)
            .select(*_SPAN_COLUMNS, "source.*")
        )
        return earliest.select(*_PASSAGES_SCHEMA.names)

    return stage_result(docs.sparkSession, search)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages returned by :func:`find_passages`, keeping only first occurrences.

    Returns one row per document with ``doc_id``, ``n_shared_words`` (words in any occurrence of a
    passage, including the first), ``n_removed_words``, the ``removed`` spans in code points, and
    the remaining ``text`` (empty if the input was null). Null and duplicate ids are handled as in
    :func:`find_passages`, and other columns are ignored.
    """
    texts = select_texts_by_id(docs)
    duplicate_spans = passages.select(
        "doc_id", "start", "end", F.lit(True).alias("is_later")
    )
    source_spans = passages.select(
        "source_id", "source_start", "source_end", F.lit(False)
    )
    # Keep one span per start, so a heavily quoted document's span list is bounded by its length.
    longest = (
        duplicate_spans.union(source_spans)
        .groupBy("doc_id", "start", "is_later")
        .agg(F.expr("max(end) end"))
    )
    span_list = F.collect_list(F.struct("start", "end", "is_later")).alias("spans")
    spans = stage(longest.groupBy("doc_id").agg(span_list))
    matched = join_texts(
        spans, texts, 2 * len(duplicate_spans.columns) * passages.count()
    )
    unmatched = anti_join_ids(texts, spans).selectExpr(
        "doc_id", "0L", "0L", "array()", "text"
    )
    return matched.mapInArrow(_remove_spans, from_arrow_schema(_CLEANED_SCHEMA)).union(
        unmatched
    )


def _find_initial_pairs(batches: Batches, repeats: RepeatCriteria) -> Batches:
    for regions in _rebatch_by_run_count(batches):
        duplicate_runs = iter_duplicate_runs(regions)
        pairs = [
            (doc_id, *pair)
            for doc_id, runs in duplicate_runs
            for pair in find_likely_sources(runs, repeats)
        ]
        yield to_record_batch(pairs, _PAIRS_SCHEMA)


def _rebatch_by_run_count(batches: Batches) -> Batches:
    for regions in batches:
        for start, end in chunk_ranges(
            regions["runs"].value_lengths().to_numpy(), 1 << 16
        ):
            yield regions[start:end]


def _build_probes(
    regions: DataFrame, matches: DataFrame, repeats: RepeatCriteria
) -> DataFrame:
    """Return a ``doc_id`` and :class:`Probe` wherever a passage could add words to ``matches``."""

    def generate_probes(batches: Batches) -> Batches:
        for batch in _rebatch_by_run_count(batches):
            rows = []
            for (doc_id, runs), spans in zip(
                iter_duplicate_runs(batch), batch["spans"].to_pylist()
            ):
                rows += [
                    (doc_id, *probe) for probe in probes(runs, spans or [], repeats)
                ]
            yield to_record_batch(rows, _PROBES_SCHEMA)

    matched_spans = matches.groupBy("doc_id").agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    joined = regions.join(
        with_join_hint(matched_spans, 2 * matches.count()), "doc_id", "left"
    )
    is_unresolved = (
        "spans IS NULL OR forall(spans, span -> span[0] > start OR span[1] < end)"
    )
    return joined.where(is_unresolved).mapInArrow(
        generate_probes, from_arrow_schema(_PROBES_SCHEMA)
    )


def _find_hot_families(unresolved: DataFrame) -> DataFrame:
    """Return each hot ``family`` with its ``size`` and its earliest span as the source."""
    source = F.expr(
        "struct(doc_id AS source_id, start AS source_start, end AS source_end)"
    )
    earliest = F.min(source).alias("earliest")
    size = F.count("*").alias("size")
    families = (
        unresolved.groupBy("family")
        .agg(size, earliest)
        .where(F.col("size") > HOT_FAMILY_THRESHOLD)
    )
    return families.select("family", "size", "earliest.*")


def _keep_widest_pairs(pairs: DataFrame) -> DataFrame:
    """Merge pairs with the same document, source and start, taking the widest bounds."""
    bounds = (
        "max(end) AS end",
        "min(source_start) AS source_start",
        "max(source_end) AS source_end",
    )
    return pairs.groupBy("doc_id", "source_id", "start").agg(*map(F.expr, bounds))


def _find_candidate_sources(
    regions: DataFrame, unresolved: DataFrame, repeats: RepeatCriteria
) -> DataFrame:
    """Return, per ``family`` and region, the word range a later document's probe could match."""
    max_edits = f"(end - start) DIV {repeats.words_per_edit}"
    extents = unresolved.groupBy("family").agg(
        F.expr(f"max(family_end - start + {max_edits}) AS back"),
        F.expr(f"max(end - family_start + {max_edits}) AS ahead"),
        F.max("doc_id").alias("last_id"),
    )
    runs = regions.select(*_SPAN_COLUMNS, F.explode("runs").alias("run")).selectExpr(
        *_SPAN_COLUMNS, "run.family", "run.start AS run_start", "run.end AS run_end"
    )
    source_runs = lookup_join(runs, stage(extents), "family").where("doc_id < last_id")
    spans = source_runs.groupBy("family", *_SPAN_COLUMNS).agg(
        F.expr("min(run_start - back) AS low"), F.expr("max(run_end + ahead) AS high")
    )
    bounds = "greatest(start, low) AS start", "least(end, high) AS end"
    return spans.selectExpr("family", "doc_id", *bounds)


def _match_probes(
    unresolved: DataFrame, sources: DataFrame, texts: DataFrame, repeats: RepeatCriteria
) -> DataFrame:
    """Find passages shared by probes and earlier candidate sources in the same family.

    Rows are first screened using one-byte word hashes, and only those that pass get full hashes.
    """

    def count_slices(side_filter: Column) -> Column:
        weight = F.greatest(F.expr("end - start"), F.lit(TILE_WORDS // TILE_ROWS))
        return F.ceil(F.sum(F.when(side_filter, weight)) / TILE_WORDS)

    def screen(tiles: pa.RecordBatch) -> pa.RecordBatch:
        return Tiles(tiles, np.uint8, repeats).with_passages()

    def align(tiles: pa.RecordBatch) -> pa.RecordBatch:
        return to_record_batch(
            [*Tiles(tiles, np.uint32, repeats).passages()], _PASSAGES_SCHEMA
        )

    rows = unresolved.unionByName(sources, allowMissingColumns=True).selectExpr(
        "*", "doc_id AS owner", "family_start IS NULL AS is_source"
    )
    is_source = F.col("is_source")
    sort_keys = ["tile", "doc_id", "is_source", "start"]
    slice_counts = count_slices(~is_source).alias("askers"), count_slices(
        is_source
    ).alias("sources")
    large_families = stage(
        rows.groupBy("family").agg(*slice_counts).where("askers > 1 OR sources > 1")
    )
    with_counts = stage(
        lookup_join(rows, large_families, "family").fillna(1, ["askers", "sources"])
    )
    slice_id = F.expr("pmod(xxhash64(doc_id, start), if(is_source, sources, askers))")
    slice_pair = F.when(is_source, F.array("other", slice_id)).otherwise(
        F.array(slice_id, "other")
    )
    tiled = (
        _with_excerpts(with_counts, texts, np.uint8)
        .withColumn(
            "other", F.expr("explode(sequence(0L, if(is_source, askers, sources) - 1))")
        )
        .withColumn("tile", F.xxhash64("family", slice_pair))
        .drop("family", "askers", "sources", "other", "salt")
    )
    num_partitions = choose_num_partitions(
        texts.sparkSession, with_counts.count() // TILE_ROWS + 1
    )
    candidates = stage_and_release(
        map_groups(tiled, sort_keys, screen, tiled.drop("words").schema, num_partitions)
    )
    excerpts = _with_excerpts(candidates, texts)
    schema = from_arrow_schema(_PASSAGES_SCHEMA)
    return stage_and_release(
        map_groups(excerpts, sort_keys, align, schema, num_partitions)
    )


def _align_pairs(
    pairs: DataFrame, texts: DataFrame, repeats: RepeatCriteria
) -> DataFrame:
    source = F.expr(
        "struct(source_id AS doc_id, source_start AS start, source_end AS end)"
    )
    sides = F.inline(F.array(F.struct(*_SPAN_COLUMNS), source))
    target_id = F.col("doc_id").alias("owner")
    target_start = F.col("start").alias("number")
    spans = stage(pairs.select(target_id, "source_id", target_start, sides))
    pair_keys = ["owner", "source_id", "number"]
    excerpts = _with_excerpts(spans, texts).withColumn("pair", F.xxhash64(*pair_keys))
    align = partial(_align_excerpts, repeats=repeats)
    schema = from_arrow_schema(_PASSAGES_SCHEMA)
    return stage_and_release(
        map_groups(excerpts, ["pair", *pair_keys, "doc_id"], align, schema)
    )


def _with_excerpts(
    spans: DataFrame, texts: DataFrame, dtype: type = np.uint32
) -> DataFrame:
    """Add a ``words`` column with the document's word hashes from ``start`` to ``end``.

    A join would duplicate a long text for each of its excerpts. Instead, the text is replicated
    once per salt and sorted immediately before the span rows that reference it.
    """
    salted = spans.withColumn("salt", compute_salt("owner"))
    salted_texts = join_texts(
        salted.select("doc_id", "salt").distinct(), texts, 2 * spans.count()
    )
    combined = salted.unionByName(salted_texts, allowMissingColumns=True).repartition(
        "doc_id", "salt"
    )
    schema = (
        combined.drop("text").withColumn("words", F.lit(None).cast("binary")).schema
    )
    extract = partial(_extract_excerpts, dtype=dtype)
    return combined.sortWithinPartitions("doc_id", "salt", "owner").mapInArrow(
        extract, schema
    )


def _extract_excerpts(batches: Batches, dtype: type = np.uint32) -> Batches:
    """Extract excerpts as views, copied only on output, as thousands of rows may share one text."""
    words = None
    for batch in split_batches(batches):
        hashes, counts = TokenizedTexts.of(batch["text"].drop_null()).ngrams(1)
        texts, excerpts = iter(split_runs(hashes.astype(dtype), counts)), []
        for start, end in zip(batch["start"].to_pylist(), batch["end"].to_pylist()):
            if start is None:
                words = next(texts)
            else:
                excerpts.append(words[start:end])
        spans = batch.drop_columns("text").filter(batch["start"].is_valid())
        for first, end in chunk_ranges(
            np.array([excerpt.nbytes for excerpt in excerpts], int)
        ):
            serialized = pa.array(
                [excerpt.tobytes() for excerpt in excerpts[first:end]], pa.binary()
            )
            yield spans[first:end].append_column("words", serialized)


def _align_excerpts(
    excerpts: pa.RecordBatch, repeats: RepeatCriteria
) -> pa.RecordBatch:
    """Align consecutive pairs of excerpts, each ordered as source first, then later document."""
    sides = excerpts.select(["doc_id", "start", "words"]).to_pylist()
    rows = []
    for pair in zip(sides[1::2], sides[::2]):
        words, source = (memoryview(side["words"]).cast("I") for side in pair)
        (doc_id, offset), (source_id, source_offset) = (
            (s["doc_id"], s["start"]) for s in pair
        )
        match_start, is_inexact = divmod(source.obj.find(words), words.itemsize)
        exact_matches = [
            Passage(0, len(words), match_start, match_start + len(words), 0)
        ]
        for passage in (
            passages_between(words, source, repeats) if is_inexact else exact_matches
        ):
            span = passage.start + offset, passage.end + offset
            source_span = (
                passage.source_start + source_offset,
                passage.source_end + source_offset,
            )
            rows.append((doc_id, source_id, *span, *source_span, passage.edits))
    return to_record_batch(rows, _PASSAGES_SCHEMA)


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        yield to_record_batch(
            [_clean_document(**row) for row in batch.to_pylist()], _CLEANED_SCHEMA
        )


def _clean_document(doc_id: int, text: str, spans: list[dict]) -> tuple:
    """Remove the words in duplicate spans, along with each word's trailing whitespace."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word = (code_points != ord(" ")) & (
        (code_points < ord("\t")) | (code_points > ord("\r"))
    )
    word_starts = np.flatnonzero(np.diff(in_word, prepend=False) & in_word)
    is_shared, is_removed = np.zeros((2, len(word_starts)), bool)
    for span in spans:
        is_shared[span["start"] : span["end"]] = True
        is_removed[span["start"] : span["end"]] |= span["is_later"]
    word_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    offsets = np.append(word_starts, len(text))[word_bounds].tolist()
    cleaned_text = "".join(
        text[start:end]
        for start, end in zip([0, *offsets[1::2]], [*offsets[::2], len(text)])
    )
    return (
        doc_id,
        is_shared.sum(),
        is_removed.sum(),
        list(zip(offsets[::2], offsets[1::2])),
        cleaned_text,
    )
