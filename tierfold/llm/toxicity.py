"""Toxicity scores from a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so it can flag an insult aimed
at a group where neither word alone is enough. It is fitted on a bounded sample of labelled texts,
and then scores whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfold.functions.arrays import to_list_array, to_matrix
from tierfold.llm.batches import (
    Batches,
    TokenizedTexts,
    runs_to_list_array,
    hash_strings,
    split_batches,
    run_bounds,
)
from tierfold.llm.corpus import (
    pack_records,
    unpack_records,
    select_texts_by_id,
    with_join_hint,
)
from tierfold.llm.factorization import FactorizationMachine, SparseRows, TrainingParams
from tierfold.sources.files import scratch_scope
from tierfold.sources.tables import stage

HASH_BITS = 22

# A word's prefix of this length is also a term, so that its inflections share a feature.
STEM_LENGTH = 5

# A repeated stem adds one term for each of these relative frequency thresholds that it exceeds.
RECURRING_SHARES = (0, 0.005, 0.01)

# Terms that occur in fewer training texts get no weights.
MIN_DOC_FREQUENCY = 2

_OUTER_PUNCTUATION = r"^[^\pL\pN]+|[^\pL\pN]+$"
_BIAS = -1


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted factorization machine and the hashed ``terms`` it uses as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the text is toxic.

        Rows are scored independently, so null and duplicate ids pass through. A null or empty text
        scores the same as one with no known terms. Texts are never truncated, and empty input
        returns no rows.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            term_index = _build_term_index(self.terms)
            for texts in batches:
                chunks = split_batches([pa.record_batch({"text": texts})])
                features = (
                    _reindex_features(_extract_term_hashes(chunk["text"]), term_index)
                    for chunk in chunks
                )
                yield pa.array(
                    np.concatenate([[], *map(self.machine.predict, features)])
                )

        score = F.arrow_udf(score_batches, "double")(F.col("text").cast("string"))
        # The generator blocks filter pushdown, which would score the text a second time.
        return unpack_records(
            pack_records(docs, F.explode(F.array(score)).alias("score")), "score"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingParams = TrainingParams(),
    max_rows: int = 20_000,
    max_terms: int = 10_000_000,
) -> ToxicityModel:
    """Fit a model using only the texts and ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Labelled texts are sampled in hash order, up to ``max_rows`` texts and ``max_terms`` terms. Null
    labels and ids are ignored. A duplicate id is toxic if any of its labels is, and uses its
    maximum text. Without any labels, all scores are 0.5.
    """
    labels_by_id = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    hash_order = F.xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        labels_by_id.agg(F.expr("max(int(int(toxic) > 0)) AS toxic"))
        .orderBy(*hash_order)
        .limit(max_rows)
    )
    with scratch_scope(docs.sparkSession):
        labelled = select_texts_by_id(docs).join(
            with_join_hint(sampled_labels, max_rows), "doc_id"
        )
        hashed = stage(
            labelled.mapInArrow(_hash_texts, "doc_id long, toxic int, terms array<int>")
        )
        cumulative_terms = F.sum(F.size("terms")).over(Window.orderBy(*hash_order))
        sample = hashed.withColumn("so_far", cumulative_terms).where(
            F.col("so_far") <= max_terms
        )
        fit = partial(_fit_sample, training=training)
        fitted = (
            sample.coalesce(1).mapInArrow(fit, "term int, line array<float>").toArrow()
        )
    terms = fitted["term"].to_numpy()
    weights = to_matrix(fitted["line"], 1 + training.rank)
    bias = weights[terms == _BIAS, :1].sum(axis=0, dtype=float)
    return ToxicityModel(
        terms[terms != _BIAS], FactorizationMachine(bias, weights[terms != _BIAS])
    )


def _extract_term_hashes(texts: pa.Array) -> SparseRows:
    """Return the distinct hashes of each text's lowercased, punctuation-trimmed words and stems."""
    words = TokenizedTexts.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), _OUTER_PUNCTUATION, ""
    )
    row_prefixes = words.owners() << HASH_BITS

    def count_terms(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes = (hash_strings(vocabulary) % 2**HASH_BITS).astype(np.int64)
        return np.unique(row_prefixes | hashes[words.index], return_counts=True)

    stems, counts = count_terms(pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH))
    frequencies = np.where(counts > 1, counts / words.counts[stems >> HASH_BITS], 0)
    recurring = (
        stems[frequencies > threshold] ^ level
        for level, threshold in enumerate(RECURRING_SHARES, 1)
    )
    keys = np.sort(np.concatenate([count_terms(normalized)[0], stems, *recurring]))
    row_indices, terms = np.divmod(keys[run_bounds(keys)[:-1]], 2**HASH_BITS)
    return SparseRows(
        terms.astype(np.int32), np.bincount(row_indices, minlength=len(texts))
    )


def _build_term_index(terms: np.ndarray) -> np.ndarray:
    """Build a lookup array from every possible hash to its index in ``terms``, or -1 if absent."""
    term_index = np.full(2**HASH_BITS, -1, np.int32)
    term_index[terms] = np.arange(len(terms))
    return term_index


def _reindex_features(rows: SparseRows, term_index: np.ndarray) -> SparseRows:
    features = term_index[rows.features]
    valid_indices = np.flatnonzero(features >= 0)
    return SparseRows(
        features[valid_indices],
        np.diff(valid_indices.searchsorted(rows.counts.cumsum()), prepend=0),
    )


def _hash_texts(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        yield batch.drop_columns("text").append_column(
            "terms", runs_to_list_array(*_extract_term_hashes(batch["text"]))
        )


def _fit_sample(batches: Batches, training: TrainingParams) -> Batches:
    """Fit the model and yield a bias row followed by the non-zero rows of the weight table."""
    if not (batches := list(batches)):
        return
    sample = pa.Table.from_batches(batches)
    term_lists = sample["terms"]
    rows = SparseRows(
        pc.list_flatten(term_lists).to_numpy(),
        pc.list_value_length(term_lists).to_numpy(),
    )
    terms = np.flatnonzero(np.bincount(rows.features) >= MIN_DOC_FREQUENCY)
    rows = _reindex_features(rows, _build_term_index(terms))
    model = FactorizationMachine.fit(
        rows, sample["toxic"].to_numpy(), len(terms), training
    )
    is_nonzero = model.table.any(axis=1)
    weights = np.vstack(
        [np.resize(model.bias, 1 + training.rank), model.table[is_nonzero]]
    )
    term_ids = np.append(_BIAS, terms[is_nonzero])
    yield pa.record_batch(
        {"term": term_ids.astype(np.int32), "line": to_list_array(np.float32(weights))}
    )
