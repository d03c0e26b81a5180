import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_words,
    run_sql,
    say,
    make_edge_case_documents_df,
)
from tests.support import assert_same_table, rows, parametrize_queries
from tierfold.llm import language_model, queries, queries_sql
from tierfold.llm.language_model import LanguageModelParams, score_texts
from tierfold.llm.log_bilinear import LogBilinear, build_contexts
from tierfold.sources.tables import stage


@parametrize_queries(queries.language_model_scores, on=("odd_corpus", "medium_dir"))
def test_unigram_scores_match_sql_and_model_outperforms_them_on_held_out_texts(
    outcome, data_dir
):
    expected = run_sql(queries_sql.UNIGRAM_SCORES, data_dir)
    assert_same_table(outcome.table.select(expected.schema.names), expected)
    scores = outcome.frame("doc_id")
    assert np.isfinite(scores.score).all() and (scores.score < 0).all()
    if len(held_out := scores[scores.held_out]) > 50:
        assert (held_out.score > held_out.base_score).mean() > 0.9
        assert (
            held_out.score - held_out.base_score
        ).sum() / held_out.n_tokens.sum() > 0.25


def test_noise_contrastive_training_learns_a_normalised_second_order_rule():
    rng = np.random.default_rng(0)
    symbols = (
        rng.integers(20, size=(4000, 1, 2)) + 7 * np.arange(15)[:, None]
    ).ravel() % 20 + 1
    contexts = build_contexts(symbols, np.full(4000, 30), 2)
    model = LogBilinear.untrained(np.full(21, 1 / 21), 2, 16, seed=0)
    assert model.log_probabilities(contexts, symbols) == pytest.approx(
        -math.log(21), abs=1e-5
    )
    model.learn(contexts[3000:], symbols[3000:], 0.2, rng)
    assert model.log_probabilities(contexts[:3000], symbols[:3000]).mean() > -0.7
    log_probs = model.log_probabilities(
        contexts[:40].repeat(21, 0), np.tile(np.arange(21), 40)
    )
    assert np.exp(log_probs).reshape(40, 21).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_hierarchical_softmax_matches_per_token_reference():
    rng = np.random.default_rng(0)
    class_ids = np.array([0, 1, 2, 3, 1, 3, 1, 1])
    frequencies = rng.dirichlet(np.ones(8))
    model = LogBilinear.untrained(frequencies, 2, 4, seed=0, nested=class_ids[4:])
    model.weights[:] = rng.normal(0, 0.5, len(model.weights))
    (class_in, class_out, class_bias), (symbol_in, symbol_out, symbol_bias) = (
        model.class_parts(),
        model.symbol_parts(),
    )
    for context in rng.integers(8, size=(20, 2)):
        predicted = class_in[class_ids[context]].ravel() @ model.mixing()
        class_scores = np.bincount(class_ids, frequencies) * np.exp(
            class_out @ predicted + class_bias
        )
        predicted += symbol_in[context].ravel() @ model.mixing()
        symbol_scores = frequencies * np.exp(symbol_out @ predicted + symbol_bias)
        expected = (
            class_scores / class_scores.sum() / np.bincount(class_ids, symbol_scores)
        )[class_ids] * symbol_scores
        actual = np.exp(model.log_probabilities(np.tile(context, (8, 1)), np.arange(8)))
        assert actual == pytest.approx(
            expected, rel=1e-4
        ) and actual.sum() == pytest.approx(1, 1e-5)


def test_distinguishes_frequent_words_with_same_suffix(spark):
    texts = ["cat sat rat ran", "rat sat cat ran", *["cat sat rat ran"] * 20_000]
    docs = make_documents_df(spark, texts)
    held_out = F.col("doc_id") < 2
    scores = collect_by_id(
        score_texts(docs, held_out, LanguageModelParams(own_symbols=0))
    )
    assert scores[0]["score"] > scores[1]["score"] + 1
    scores = collect_by_id(
        score_texts(
            docs, held_out, LanguageModelParams(own_symbols=0, min_count=20_001)
        )
    )
    assert scores[0]["score"] == pytest.approx(scores[1]["score"])


def test_scores_depend_on_word_order_but_not_partitioning(spark, monkeypatch):
    cycle = random_words(40, "cycle")
    rng = random.Random(0)
    texts = [
        say((cycle * 2)[n % 40 :][:30], random_words(2, n % 300)) for n in range(2000)
    ]
    docs = make_documents_df(spark, [say(cycle), say(rng.sample(cycle, 40)), *texts])
    params = LanguageModelParams(
        own_symbols=40, shared_symbols=8, shard_tokens=25_000, epochs=2
    )
    scores = collect_by_id(score_texts(docs, F.col("doc_id") < 2, params))
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[0]["perplexity"] < 10 < 40 < scores[1]["perplexity"]

    monkeypatch.setattr(language_model, "CARRIED_WORDS", 20)
    for doc_id, row in collect_by_id(
        score_texts(docs.repartition(5), F.col("doc_id") < 2, params)
    ).items():
        assert row == pytest.approx(scores[doc_id], rel=1e-5)


def test_symbol_probability_is_split_among_its_words_and_one_unseen_word(spark):
    train_texts = ["a a a b b c", "a d e e"]
    docs = make_documents_df(spark, ["", *"abcde", "unseen", *train_texts])
    params = LanguageModelParams(own_symbols=2, shared_symbols=1, epochs=0)
    scores = collect_by_id(score_texts(docs, F.col("doc_id") < 7, params))
    eos_prob, *word_eos_probs = (10 ** scores[doc_id]["score"] for doc_id in range(7))
    assert eos_prob + sum(word_eos_probs) / eos_prob == pytest.approx(1, abs=1e-5)
    assert word_eos_probs[0] / word_eos_probs[-1] == pytest.approx(
        Counter(say(train_texts))["a"] / 0.1 + 1, rel=1e-4
    )


def test_scores_edge_case_rows_without_training_data(spark):
    scores = score_texts(make_edge_case_documents_df(spark), F.lit(True)).where(
        "score < 0"
    )
    counts = scores.select("doc_id", "n_tokens", "n_known", "train_tokens")
    assert rows(counts) == [(1, 72, 0, 0), (2, 72, 0, 0), (3, 1, 0, 0), (4, 1, 0, 0)]


@pytest.mark.parametrize(
    ("shards", "most"), [(0, 4), (1, 1), (9, 1), (80, 4096), (10**5, 100)]
)
def test_rounds_cover_each_shard_once_without_crossing_shard_batches(shards, most):
    rounds = list(language_model._iter_round_ranges(shards, most))
    assert [shard for start, end in rounds for shard in range(start, end)] == list(
        range(shards)
    )
    assert all(start // most == (end - 1) // most for start, end in rounds)


def test_averaging_fewer_shards_per_round_lowers_perplexity(spark):
    cycle = random_words(40, "cycle")
    docs = make_documents_df(
        spark, [say(cycle), *(say((cycle * 2)[n % 40 :][:30]) for n in range(500))]
    )
    perplexities = []
    for max_shards in (1, 4):
        params = LanguageModelParams(
            own_symbols=40, shared_symbols=8, shard_tokens=4000, round_shards=max_shards
        )
        perplexities.append(
            collect_by_id(score_texts(docs, F.col("doc_id") < 1, params))[0][
                "perplexity"
            ]
        )
    assert perplexities[0] < 0.9 * perplexities[1]


def test_vocabulary_breaks_frequency_ties_by_smaller_hash(spark):
    params = LanguageModelParams(own_symbols=3, shared_symbols=1)
    counts = language_model._count_tokens(
        make_documents_df(spark, ["f f f a b c d e e d c b a"]), params
    )
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.encode()) for word in "fabcde"], np.uint64
    )
    most_frequent, *tied = hashes.view(np.int64)
    assert set(language_model._Lexicon(stage(counts), params).own) == {
        most_frequent,
        *sorted(tied)[:2],
    }
