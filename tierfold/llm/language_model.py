"""Score texts with a neural language model trained on the corpus itself.

Texts are tokenized into words, with A-Z lowercased, plus one end token per text. The most frequent
words each get a dedicated class, and the others are hashed into shared classes by suffix. Within a
shared class, every word that reaches a minimum count is a symbol with its own embeddings, so the
vocabulary grows with the corpus. A log-bilinear model predicts the class and then the symbol.
Smoothed counts over the full training set distribute a class's remaining probability among its
rare words, reserving one share for unseen words, so probabilities sum to 1 over an open vocabulary.

Counts for a bounded number of frequent words are shipped to every task. The remaining words, none
of which can be a hot key in the training set, are looked up with a join. Training reads every
training token, in shards. Updates are averaged over a bounded number of shards per round, so a
larger corpus results in more update steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfold.llm.batches import (
    Batches,
    TokenizedTexts,
    runs_to_list_array,
    hash_strings,
    split_batches,
    run_bounds,
    split_runs,
    run_offsets,
    rebatch_by_key,
)
from tierfold.llm.corpus import select_texts_by_id
from tierfold.llm.log_bilinear import END, LogBilinear, build_contexts
from tierfold.llm.shuffles import map_groups
from tierfold.sources.files import create_scratch_folder
from tierfold.sources.tables import stage, stage_result, write_partitioned

# Additive smoothing constant, applied to every count including that of an unseen word.
SMOOTHING = 0.1

# Maximum number of words whose counts are shipped to every task.
CARRIED_WORDS = 1 << 20

# Number of text batches whose word counts a task pre-aggregates before emitting them.
BATCHES_PER_COUNT = 32

# Tokens per scoring batch. The normaliser is computed once per distinct context in a batch.
SCORED_TOKENS = 1_500_000

# Updates are quantized to integer multiples of this value, so their sum is order-independent.
UPDATE_UNIT = 2.0**-30

# Number of weights per chunk when aggregating updates.
WEIGHTS_PER_PART = 1 << 11

_SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class LanguageModelParams:
    """Model size and training hyperparameters.

    Attributes:
        own_symbols: Number of most frequent words that get a dedicated class. Ties are broken by
            ascending hash.
        shared_symbols: Number of classes that other words hash into by their last two characters.
        context: Number of preceding tokens in the context window.
        dims: Embedding dimension.
        shard_tokens: Expected tokens per shard, the unit one task trains on before averaging.
        min_count: Minimum training count for a word to get its own symbol within a shared class.
        max_nested: Cap on such words, most frequent first, since every task holds the full model.
        round_shards: Maximum number of shards that start from the same weights and are averaged.
    """

    own_symbols: int = 511
    shared_symbols: int = 512
    context: int = 2
    dims: int = 16
    shard_tokens: int = 1_000_000
    epochs: int = 1
    learning_rate: float = 0.2
    seed: int = 0
    min_count: int = 100
    max_nested: int = 64_000
    round_shards: int = 4096

    def __post_init__(self):
        sizes = (
            self.shared_symbols,
            self.context,
            self.dims,
            self.shard_tokens,
            self.round_shards,
        )
        if min(sizes) < 1:
            raise ValueError(f"sizes must be positive: {self}")
        if self.symbols > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError(
                f"symbols must fit into {_SYMBOL_DTYPE.itemsize} bytes: {self}"
            )

    @property
    def symbols(self) -> int:
        """Maximum symbol count: the end token, shared and dedicated classes, and nested words."""
        return 1 + self.shared_symbols + self.own_symbols + self.max_nested


def score_texts(
    docs: DataFrame,
    held_out: Column,
    params: LanguageModelParams = LanguageModelParams(),
) -> DataFrame:
    """Train a language model on the documents that are not held out, then score all documents.

    ``held_out`` is a predicate on id and text. The result has one row per document: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (smoothed unigram baseline) and ``score`` (model), and the model's
    ``perplexity``.

    A null or empty text is a single end token. If there is no training text, the model stays
    untrained. Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` are
    deduplicated by keeping the maximum text value. Other columns are ignored.
    """

    def train_and_score() -> DataFrame:
        texts = select_texts_by_id(docs).withColumn(
            "held_out", held_out.eqNullSafe(True)
        )
        counts = stage(_count_tokens(texts.where("NOT held_out"), params))
        lexicon = _Lexicon(counts, params)
        encoded = stage(texts.mapInArrow(lexicon.encode, _Lexicon.ENCODED))
        model = _train(encoded.where("NOT held_out"), lexicon, params)
        return _compute_scores(encoded, counts, lexicon, model)

    return stage_result(docs.sparkSession, train_and_score)


def _assign_shared_symbols(
    vocabulary: pa.Array, params: LanguageModelParams
) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(vocabulary, -2).dictionary_encode()
    symbols = 1 + (hash_strings(suffixes.dictionary) % params.shared_symbols).astype(
        np.int32
    )
    return np.where(
        pc.binary_length(vocabulary), symbols[suffixes.indices.to_numpy()], END
    )


def _count_tokens(texts: DataFrame, params: LanguageModelParams) -> DataFrame:
    """Return the shared ``symbol`` and count ``n`` for each ``token`` (a 64-bit hash)."""

    def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        vocabulary, index, _ = TokenizedTexts.of(batch["text"]).with_ends()
        hashes = hash_strings(vocabulary).view(np.int64)
        return hashes, _assign_shared_symbols(vocabulary, params), np.bincount(index)

    def count_partition(batches: Batches) -> Batches:
        for batch_counts in batched(
            map(count_batch, split_batches(batches)), BATCHES_PER_COUNT
        ):
            tokens, symbols, counts = map(np.concatenate, zip(*batch_counts))
            order = np.argsort(tokens)
            starts = run_bounds(tokens[order])[:-1]
            totals = np.add.reduceat(counts[order], starts)
            rows = order[starts]
            yield pa.record_batch(
                {"token": tokens[rows], "symbol": symbols[rows], "n": totals}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token long, symbol int, n long"
    )
    return partial_counts.groupBy("token").agg(
        F.expr("min(symbol) symbol"), F.expr("sum(n) n")
    )


class _Lexicon:
    """Vocabulary statistics shipped to tasks: totals, per-symbol mass and frequent token counts."""

    ENCODED = (
        "doc_id long, held_out boolean, n_tokens long, n_carried long, log_counts double, "
        "rare array<long>, symbols binary"
    )

    def __init__(self, counts: DataFrame, params: LanguageModelParams):
        def collect_sorted(df: DataFrame) -> Iterator[np.ndarray]:
            return (column.to_numpy() for column in df.toArrow().sort_by(df.columns[0]))

        # Safe to collect: N tokens have at most sqrt(2 N) distinct counts.
        count_values, n_words = collect_sorted(counts.groupBy("n").count())
        self.shape = params
        self.total = int(count_values @ n_words)
        self.distinct = int(n_words.sum())
        self.rare_up_to = int(
            count_values[n_words[::-1].cumsum()[::-1] > CARRIED_WORDS].max(initial=0)
        )
        frequent = counts.where(F.col("n") > self.rare_up_to)
        self.carried, self.carried_counts = collect_sorted(
            frequent.select("token", "n")
        )

        ranked = counts.where(F.col("symbol") != END).orderBy(F.desc("n"), "token")
        n_eligible = ranked.where(F.col("n") >= params.min_count).count()
        top_k = np.clip(
            n_eligible, params.own_symbols, params.own_symbols + params.max_nested
        )
        self.own, suffix_classes, top_counts = collect_sorted(ranked.limit(int(top_k)))
        by_count = np.argsort(-top_counts, stable=True)
        self.own_symbols = 1 + params.shared_symbols + np.argsort(by_count)
        self.nested = suffix_classes[by_count[params.own_symbols :]]
        shared, n_tokens, n_words = collect_sorted(
            counts.groupBy("symbol").agg(F.sum("n"), F.count("*"))
        )
        masses = np.full(1 + params.shared_symbols, SMOOTHING)
        masses[shared] += n_tokens + SMOOTHING * n_words * (shared != END)
        np.subtract.at(masses, suffix_classes, top_counts + SMOOTHING)
        self.masses = np.concatenate([masses, top_counts[by_count] + SMOOTHING])

    def encode(self, batches: Batches) -> Batches:
        """Encode each text as symbols, summed frequent-token log counts, and ``rare`` tokens."""
        for batch in split_batches(batches):
            vocabulary, index, lengths = TokenizedTexts.of(batch["text"]).with_ends()
            hashes = hash_strings(vocabulary).view(np.int64)
            starts = run_offsets(lengths)
            symbols = _assign_shared_symbols(vocabulary, self.shape).astype(
                _SYMBOL_DTYPE
            )
            matched, positions = _lookup_sorted(hashes, self.own)
            symbols[matched] = self.own_symbols[positions]
            matched, positions = _lookup_sorted(hashes, self.carried)
            log_counts = np.zeros(len(hashes))
            log_counts[matched] = np.log10(
                self.carried_counts[positions] / SMOOTHING + 1
            )
            is_rare = log_counts[index] == 0
            n_rare = np.add.reduceat(is_rare, starts, dtype=int)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": lengths,
                    "n_carried": lengths - n_rare,
                    "log_counts": np.add.reduceat(log_counts[index], starts),
                    "rare": runs_to_list_array(hashes[index[is_rare]], n_rare),
                    "symbols": [
                        run.tobytes() for run in split_runs(symbols[index], lengths)
                    ],
                }
            )


def _lookup_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_keys``, and their positions in it."""
    order = np.argsort(values)
    positions = sorted_keys.searchsorted(values[order])
    order = order[positions < len(sorted_keys)]
    positions = positions[positions < len(sorted_keys)]
    is_match = sorted_keys[positions] == values[order]
    return order[is_match], positions[is_match]


def _build_examples(
    encoded: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the contexts, target symbols and per-text lengths of the encoded texts."""
    symbols = np.frombuffer(b"".join(encoded.to_pylist()), _SYMBOL_DTYPE)
    lengths = pc.binary_length(encoded).to_numpy() // _SYMBOL_DTYPE.itemsize
    return build_contexts(symbols, lengths, width), symbols, lengths


def _train(
    encoded: DataFrame, lexicon: _Lexicon, params: LanguageModelParams
) -> LogBilinear:
    """Train the model in rounds, starting every shard from the previous round's weights."""
    frequencies = lexicon.masses / lexicon.masses.sum()
    model = LogBilinear.untrained(
        frequencies, params.context, params.dims, params.seed, lexicon.nested
    )
    n_shards = math.ceil(lexicon.total / params.shard_tokens)
    for epoch in range(params.epochs):
        shard = F.pmod(F.xxhash64("doc_id", F.lit(epoch)), F.lit(n_shards)).alias(
            "shard"
        )
        waves = _partition_by_wave(
            encoded.select(shard, "doc_id", "symbols"), n_shards, params.round_shards
        )
        for start, end in _iter_round_ranges(n_shards, params.round_shards):
            wave = waves.where(F.col("wave") == start // params.round_shards).drop(
                "wave"
            )
            round_texts = wave.where(F.col("shard").between(start, end - 1))
            model = _train_round(round_texts, model, params, epoch)
    return model


def _iter_round_ranges(n_shards: int, wave_size: int) -> Iterator[tuple[int, int]]:
    """Yield shard ranges whose ends grow 8x up to ``wave_size``, then advance by ``wave_size``."""
    end = 0
    while end < n_shards:
        start = end
        end = min(8 * end or 1, (end // wave_size + 1) * wave_size, n_shards)
        yield start, end


def _partition_by_wave(texts: DataFrame, n_shards: int, wave_size: int) -> DataFrame:
    """Add a ``wave`` column that groups every ``wave_size`` shards.

    Multiple waves are written as separate partitions, so each round reads only one.
    """
    spark = texts.sparkSession
    waves = texts.withColumn("wave", F.expr(f"shard DIV {wave_size}"))
    if n_shards <= wave_size:
        return waves
    partitioned = waves.repartitionByRange("shard")
    path = write_partitioned(partitioned, create_scratch_folder(spark), "waves", "wave")
    return spark.read.schema(waves.schema).parquet(path)


def _train_round(
    texts: DataFrame, model: LogBilinear, params: LanguageModelParams, epoch: int
) -> LogBilinear:
    def train_partition(batches: Batches) -> Batches:
        updates, n_trained = np.zeros(len(model.weights), np.int64), 0
        for batch in rebatch_by_key(batches, "shard"):
            shard_ids = batch["shard"].to_numpy()
            for start, end in pairwise(run_bounds(shard_ids)):
                contexts, symbols, _ = _build_examples(
                    batch["symbols"][start:end], params.context
                )
                # A plain copy would keep the unpickled dtype, for which np.add.at is far slower.
                local_model = replace(model, weights=model.weights.astype(np.float32))
                rng = np.random.default_rng([params.seed, epoch, shard_ids[start]])
                local_model.learn(contexts, symbols, params.learning_rate, rng)
                if not np.isfinite(local_model.weights).all():
                    raise FloatingPointError(
                        "training diverged; lower the learning_rate"
                    )
                updates += ((local_model.weights - model.weights) / UPDATE_UNIT).astype(
                    int
                )
                n_trained += 1
        if n_trained:
            starts = np.arange(0, len(updates), WEIGHTS_PER_PART)
            parts = [
                updates[start : start + WEIGHTS_PER_PART].tobytes() for start in starts
            ]
            yield pa.record_batch(
                {"part": starts, "sums": parts, "n": [n_trained] * len(parts)}
            )

    def average_updates(batch: pa.RecordBatch) -> pa.RecordBatch:
        bounds = run_bounds(batch["part"].to_numpy())
        means = []
        for start, end in pairwise(bounds):
            sums = sum(
                np.frombuffer(blob.as_buffer(), np.int64)
                for blob in batch["sums"][start:end]
            )
            mean = sums * UPDATE_UNIT / batch["n"][start:end].to_numpy().sum()
            means.append(mean.astype(np.float32).tobytes())
        return pa.record_batch(
            {"part": batch["part"].take(bounds[:-1]), "means": means}
        )

    sorted_texts = texts.repartition("shard").sortWithinPartitions("shard", "doc_id")
    partial_sums = sorted_texts.mapInArrow(
        train_partition, "part long, sums binary, n long"
    )
    parts = map_groups(
        partial_sums, ["part"], average_updates, "part long, means binary"
    ).toArrow()
    if not len(parts):
        return model
    mean_update = np.frombuffer(
        b"".join(parts.sort_by("part")["means"].to_pylist()), np.float32
    )
    return replace(model, weights=model.weights + mean_update)


def _compute_scores(
    encoded: DataFrame, counts: DataFrame, lexicon: _Lexicon, model: LogBilinear
) -> DataFrame:
    log_masses = np.log(lexicon.masses)

    def predict(batches: Batches) -> Batches:
        for batch in split_batches(
            batches, "symbols", SCORED_TOKENS * _SYMBOL_DTYPE.itemsize
        ):
            contexts, symbols, lengths = _build_examples(batch["symbols"], model.width)
            token_scores = (
                model.log_probabilities(contexts, symbols) - log_masses[symbols]
            )
            totals = np.add.reduceat(token_scores, run_offsets(lengths)) / math.log(10)
            yield batch.drop_columns("symbols").append_column(
                "predicted", pa.array(totals)
            )

    inputs = encoded.drop("rare")
    predictions = inputs.mapInArrow(
        predict, inputs.drop("symbols").schema.add("predicted", "double")
    )
    # Cast to decimal so the sum does not depend on aggregation order.
    log_count = F.log10(F.col("n") / SMOOTHING + 1).cast("decimal(18, 15)")
    rare_stats = (
        encoded.select("doc_id", F.explode("rare").alias("token"))
        .join(counts.where(F.col("n") <= lexicon.rare_up_to).hint("merge"), "token")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(log_count).cast("double").alias("rare_counts"),
        )
    )
    n_tokens = F.col("n_tokens")
    numerators = (
        F.col("log_counts") + F.col("rare_counts") + n_tokens * math.log10(SMOOTHING)
    )
    denominator = math.log10(lexicon.total + SMOOTHING * (lexicon.distinct + 1))
    score = numerators + F.col("predicted")
    return (
        predictions.join(rare_stats, "doc_id", "left")
        .fillna(0, ["n_rare", "rare_counts"])
        .select(
            "doc_id",
            "held_out",
            n_tokens,
            (F.col("n_carried") + F.col("n_rare")).alias("n_known"),
            F.lit(lexicon.total).cast("long").alias("train_tokens"),
            (numerators - n_tokens * denominator).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )
    )
