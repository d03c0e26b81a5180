"""Near-duplicate detection with SetSketch LSH banding, a likelihood test and exact verification.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by band and
compared in tiles of bounded size, each returning a spanning forest rather than all matching pairs.
A bucket too large for one tile is first linked within slices. Documents still outside its largest
connected component are then compared with the rest of the bucket, so no candidate is lost and a
cluster of near duplicates takes linear time. If both sides of that comparison would still be large,
as with pages sharing a template, the bucket is first split by an exact prefix filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfold.llm import setsketch
from tierfold.llm.batches import (
    Batches,
    TokenizedTexts,
    hash_strings,
    hash_windows,
    split_batches,
    positions_in_runs,
    run_bounds,
    split_runs,
    run_offsets,
)
from tierfold.llm.corpus import (
    semi_join_ids,
    select_texts_by_id,
    deduplicate_by_id,
    anti_join_ids,
)
from tierfold.llm.prefix_filter import find_families
from tierfold.llm.shuffles import aggregate_with_salts, join_totals, map_groups
from tierfold.operators.components import connected_components
from tierfold.sources.tables import stage, stage_result

# Approximate limits on the number of documents and shingles in one slice of a bucket.
SLICE_DOCUMENTS = 500
SHINGLES_PER_SLICE = 1_000_000

# Approximate number of sketch pairs that a task compares per batch.
PAIRS_AT_ONCE = 20_000

_BUCKET_KEYS = ["band", "bucket"]


@dataclass(frozen=True)
class SimilarityParams:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A document is represented by its set of shingles, with A-Z
            lower-cased. A shorter document has a single shingle containing all of its words.
        percent: Minimum Jaccard similarity, as a percentage, for two sets to be linked.
        band_registers: Registers per band. Two sets are candidates if they match on an entire band.
        risk: Probability that banding misses a pair at the threshold, which determines the number
            of bands. It also bounds the likelihood test's miss rate. There are no false positives.
    """

    shingle_words: int = 5
    percent: int = 80
    band_registers: int = 5
    risk: float = 1e-7

    def __post_init__(self):
        if min(self.shingle_words, self.band_registers) < 1:
            raise ValueError(f"shingles and bands cannot be empty: {self}")
        if not (0 < self.percent <= 100 and 0 < self.risk < 1):
            raise ValueError(
                f"percent must be in 1..100, and risk between 0 and 1: {self}"
            )

    @property
    def bands(self) -> int:
        miss_prob = 1 - (self.percent / 100) ** self.band_registers
        return math.ceil(math.log(self.risk, miss_prob)) if miss_prob else 1

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def find_duplicate_components(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in a connected component of near duplicates, and the
    document with that id is kept. Texts without words are never linked. Rows with a null ``doc_id``
    are dropped, and duplicate ids are resolved by taking the maximum text. Other columns are
    ignored. Texts are compared in full regardless of length, and empty input returns no rows.
    """
    return stage_result(
        docs.sparkSession,
        lambda: _assign_components(select_texts_by_id(docs), similarity),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep one row per :func:`find_duplicate_components` component, plus all null-id rows."""
    duplicates = find_duplicate_components(docs, similarity).where(~F.col("kept"))
    return anti_join_ids(deduplicate_by_id(docs), duplicates)


def _assign_components(texts: DataFrame, similarity: SimilarityParams) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    sketches = stage(
        texts.mapInArrow(partial(_sketch_texts, similarity=similarity), schema)
    )
    non_empty = sketches.where("n_shingles > 0")
    digests = non_empty.select("doc_id", "digest")
    digest_groups = aggregate_with_salts(
        digests, ["digest"], F.expr("min(doc_id) AS node"), F.expr("count(*) AS n")
    )
    duplicate_groups = stage(digest_groups.where("n > 1"))
    duplicates = stage(
        join_totals(digests, duplicate_groups, ["digest"]).where("doc_id != node")
    )
    components = _find_linked_components(
        anti_join_ids(non_empty, duplicates).drop("digest"), texts, similarity
    )

    labelled_groups = duplicate_groups.join(components, "node", "left")
    labelled_duplicates = join_totals(
        duplicates.select("doc_id", "digest"), labelled_groups, ["digest"]
    )
    labels = labelled_duplicates.selectExpr(
        "doc_id", "coalesce(component, node) AS component"
    )
    labelled = sketches.select("doc_id", "n_shingles").join(
        labels.union(components), "doc_id", "left"
    )
    assignments = labelled.withColumn(
        "component_id", F.coalesce("component", "doc_id")
    ).drop("component")
    return assignments.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _find_linked_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return ``node`` and ``component`` for linked documents. Shingle sets must be distinct."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        sort_keys = ["tile", "doc_id"]
        with_sketches = tiles.join(sketches, "doc_id")
        filter_candidates = partial(_rows_with_candidates, similarity=similarity)
        candidates = stage(
            map_groups(
                with_sketches, sort_keys, filter_candidates, with_sketches.schema
            )
        )
        with_texts = candidates.join(semi_join_ids(texts, candidates), "doc_id")
        verify = partial(_verify_candidates, similarity=similarity)
        return stage(map_groups(with_texts, sort_keys, verify, "a long, b long"))

    members = stage(_bucket_members(sketches, similarity))
    sketches = semi_join_ids(sketches, members)
    edges = find_edges(_tiles_within_slices(members))
    oversized = members.where("slices > 1")
    if not oversized.isEmpty():
        components, _ = connected_components(edges)
        labelled = oversized.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labelled = stage(
            labelled.withColumn("component", F.coalesce("component", "doc_id"))
        )
        rebucketed = _split_mixed_buckets(labelled, texts, similarity)
        edges = edges.union(find_edges(_tiles_across_classes(rebucketed)))
    return connected_components(edges)[0]


def _bucket_members(sketches: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Return the members of each multi-document bucket, with its ``leader`` and ``slices`` count."""
    width = similarity.band_registers * setsketch.REGISTER_DTYPE.itemsize
    buckets = (
        F.xxhash64(F.substring("registers", band * width + 1, width))
        for band in range(similarity.bands)
    )
    weight = F.greatest(
        "n_shingles", F.lit(SHINGLES_PER_SLICE // SLICE_DOCUMENTS)
    ).alias("weight")
    banded = sketches.select(
        "doc_id", weight, F.posexplode(F.array(*buckets)).alias(*_BUCKET_KEYS)
    )
    bucket_stats = aggregate_with_salts(
        banded,
        _BUCKET_KEYS,
        F.count("*").alias("n"),
        F.min("doc_id").alias("leader"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
        _slices(F.sum("weight")).alias("slices"),
    )
    # A pair is compared in its first matching band, so drop later buckets with the same members.
    first_bucket = F.min(F.struct(*_BUCKET_KEYS, "slices", "salts")).alias("first")
    distinct_buckets = (
        bucket_stats.where("n > 1").groupBy("leader", "roster").agg(first_bucket)
    )
    return join_totals(
        banded, distinct_buckets.select("leader", "first.*"), _BUCKET_KEYS
    )


def _slices(weight: Column) -> Column:
    return F.ceil(weight / SHINGLES_PER_SLICE)


def _assign_slice(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "band"), F.col(slice_count_col))


def _tiles_within_slices(members: DataFrame) -> DataFrame:
    """Build one tile per slice, replicating the bucket leader to connect duplicates across slices.

    Two rows in a tile are compared only if both their ``side`` and ``component`` differ.
    """
    is_leader = F.col("doc_id") == F.col("leader")
    all_slices = F.expr("sequence(0L, slices - 1)")
    assigned_slices = F.when(is_leader, all_slices).otherwise(
        F.array(_assign_slice("slices"))
    )
    return members.withColumn("slice", F.explode(assigned_slices)).selectExpr(
        "xxhash64(band, bucket, slice) AS tile",
        "band",
        "doc_id",
        "doc_id AS side",
        "doc_id AS component",
    )


def _largest_components(labelled: DataFrame) -> DataFrame:
    """Return each bucket's ``largest`` known component and ``inside``/``outside`` slice counts."""
    component_weights = aggregate_with_salts(
        labelled, [*_BUCKET_KEYS, "component"], F.sum("weight").alias("weight")
    )
    return component_weights.groupBy(*_BUCKET_KEYS).agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        _slices(F.max("weight")).alias("inside"),
        _slices(F.sum("weight") - F.max("weight")).alias("outside"),
        F.bit_or("salts").alias("salts"),
    )


def _split_mixed_buckets(
    labelled: DataFrame, texts: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Split buckets by family when more than one slice lies outside their largest component."""
    buckets = (
        _largest_components(labelled)
        .where("outside > 1")
        .select(*_BUCKET_KEYS, "salts")
    )
    mixed = stage(join_totals(labelled, buckets, _BUCKET_KEYS))
    if mixed.isEmpty():
        return labelled
    explode_shingles = partial(_explode_shingles, width=similarity.shingle_words)
    shingles = semi_join_ids(texts, mixed).mapInArrow(
        explode_shingles, "doc_id long, size long, element long"
    )
    families = find_families(stage(shingles), similarity.percent)
    rebucketed = mixed.join(families, "doc_id").withColumn(
        "bucket", F.xxhash64("bucket", "family")
    )
    unchanged = labelled.join(mixed, ["doc_id", "band"], "anti")
    return stage(unchanged.unionByName(rebucketed.drop("family")))


def _tiles_across_classes(labelled: DataFrame) -> DataFrame:
    """Build one tile per slice pair in a bucket, unless both are in its largest known component."""
    buckets = _largest_components(labelled)
    in_largest = F.col("component") == F.col("largest")
    inside_slice = F.when(in_largest, F.col("outside") + _assign_slice("inside"))
    num_paired_slices = F.col("outside") + F.when(in_largest, 0).otherwise(
        F.col("inside")
    )
    return (
        join_totals(labelled, buckets.where("outside > 0"), _BUCKET_KEYS)
        .withColumn("own", inside_slice.otherwise(_assign_slice("outside")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_slices - 1)))
        .selectExpr(
            "xxhash64(band, bucket, least(own, other), greatest(own, other)) AS tile",
            "band",
            "doc_id",
            "if(own = other, doc_id, own) AS side",
            "component",
        )
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    tokens = TokenizedTexts.of(texts)
    shingle_sets = []
    for hashes in split_runs(
        hash_strings(tokens.vocabulary)[tokens.index], tokens.counts
    ):
        shingles = np.sort(hash_windows(hashes, min(width, len(hashes)) or 1))
        shingle_sets.append(shingles[run_bounds(shingles)[:-1]])
    return shingle_sets


def _explode_shingles(batches: Batches, width: int) -> Batches:
    for batch in split_batches(batches):
        shingle_sets = _shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        doc_ids = batch["doc_id"].to_numpy().repeat(sizes)
        elements = np.concatenate(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "size": sizes.repeat(sizes),
                "element": elements.view(np.int64),
            }
        )


def _sketch_texts(batches: Batches, similarity: SimilarityParams) -> Batches:
    for batch in split_batches(batches):
        shingle_sets = _shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketches = setsketch.build_sketches(
            np.concatenate(shingle_sets), sizes, similarity.registers
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "registers": [registers.tobytes() for registers in sketches],
            }
        )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityParams
) -> Iterator[np.ndarray]:
    """Yield row index pairs that pass the size and sketch filters, as arrays of shape (2, n)."""
    sketches = np.frombuffer(
        b"".join(tiles["registers"].to_pylist()), setsketch.REGISTER_DTYPE
    )
    sketches = sketches.reshape(len(tiles), -1)
    band_hashes = hash_windows(
        sketches.ravel().astype(np.uint64), similarity.band_registers
    )
    band_hashes = (
        band_hashes[:: similarity.band_registers].reshape(len(tiles), -1).copy()
    )
    tile, band, side, component, sizes = (
        tiles[name].to_numpy()
        for name in ("tile", "band", "side", "component", "n_shingles")
    )
    tile_positions = positions_in_runs(np.diff(run_bounds(tile)))
    bounds = run_bounds(run_offsets(tile_positions) // PAIRS_AT_ONCE)
    for rows in np.split(np.arange(len(tiles)), bounds[1:-1]):
        left = np.repeat(rows, tile_positions[rows])
        right = left - 1 - positions_in_runs(tile_positions[rows])
        pairs = np.array([left, right])
        needs_comparison = (side[left] != side[right]) & (
            component[left] != component[right]
        )
        passes_size_filter = 100 * sizes[pairs].min(
            axis=0
        ) >= similarity.percent * sizes[pairs].max(axis=0)
        left, right = pairs = pairs[:, needs_comparison & passes_size_filter]
        pairs = pairs[
            :, (band_hashes[left] == band_hashes[right]).argmax(axis=1) == band[left]
        ]
        comparison = setsketch.SketchComparison.of(sketches[pairs], sizes[pairs])
        yield pairs[:, comparison.may_reach(similarity.percent / 100, similarity.risk)]


def _rows_with_candidates(
    tiles: pa.RecordBatch, similarity: SimilarityParams
) -> pa.RecordBatch:
    """Keep rows that appear in a candidate pair, since only their texts need to be fetched."""
    is_candidate = np.zeros(len(tiles), bool)
    for pairs in _iter_candidate_pairs(tiles, similarity):
        is_candidate[pairs] = True
    return tiles.filter(is_candidate)


def _verify_candidates(
    tiles: pa.RecordBatch, similarity: SimilarityParams
) -> pa.RecordBatch:
    """Return edges verified by exact Jaccard similarity, skipping pairs already connected."""
    shingle_sets = _shingle_sets(tiles["text"], similarity.shingle_words)
    component = tiles["component"].to_numpy().copy()
    edges = []
    for pairs in _iter_candidate_pairs(tiles, similarity):
        for left, right in pairs.T[np.not_equal(*component[pairs])].tolist():
            if component[left] == component[right]:
                continue
            overlap = len(
                np.intersect1d(
                    shingle_sets[left], shingle_sets[right], assume_unique=True
                )
            )
            if 100 * overlap >= similarity.percent * (
                len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            ):
                component[component == component[right]] = component[left]
                edges.append((left, right))
    endpoints = tiles["doc_id"].to_numpy()[np.array(edges, int).reshape(-1, 2)]
    return pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})
