import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    compute_fold,
    random_words,
    say,
    read_arrow_table,
    make_edge_case_documents_df,
)
from tests.support import frame, rows, parametrize_queries
from tierfold.llm import queries
from tierfold.llm.factorization import FactorizationMachine, SparseRows, TrainingParams
from tierfold.llm.toxicity import fit_toxicity


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


@parametrize_queries(queries.toxicity_scores, on=("large_dir",))
def test_holdout_has_high_recall_and_low_false_positive_rate(outcome, data_dir):
    scores = outcome.frame("doc_id")
    assert scores.held_out.tolist() == [
        compute_fold(doc_id, 4) == 2 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    holdout = scores[scores.held_out].merge(
        read_arrow_table(data_dir, "labels").to_pandas()
    )
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.85
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.01


@parametrize_queries(queries.toxicity_scores, on=("odd_corpus",))
def test_edge_case_texts_get_valid_probabilities(outcome, data_dir):
    scores = outcome.frame("doc_id").score
    assert len(scores) == len(read_arrow_table(data_dir)) and scores.between(0, 1).all()
    assert scores[0] == scores[1] == scores[2]


def test_learns_term_interactions_that_linear_model_misses(spark):
    # Synthetic vocabulary: a text is toxic if it insults a group or praises harm.
    rng = random.Random(0)
    filler = random_words(300, "filler")
    tone_topic_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1200)]
    signal_terms = [
        [("blorp", "yay")[tone], ("zorgs", "smog")[topic]]
        for tone, topic in tone_topic_pairs
    ]
    docs = make_documents_df(
        spark, [say(rng.choices(filler, k=30), terms) for terms in signal_terms]
    )
    true_labels = [int(tone == topic) for tone, topic in tone_topic_pairs]
    labels_df = make_labels_df(spark, list(enumerate(true_labels[:900])))

    def compute_accuracy(rank):
        scores = frame(
            fit_toxicity(docs, labels_df, TrainingParams(rank)).score(docs), "doc_id"
        ).score
        return ((scores > 0.5) == true_labels)[900:].mean()

    assert compute_accuracy(rank=4) > 0.95 and compute_accuracy(rank=0) < 0.65


def test_predictions_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    counts = np.array([0, 1, 2, 9, 30])
    model = FactorizationMachine(
        np.array([-0.4]), rng.normal(0, 0.4, (40, 5)).astype("f4")
    )
    samples = [rng.choice(40, count, replace=False) for count in counts]
    for feature_ids, probability in zip(
        samples, model.predict(SparseRows(np.concatenate(samples), counts))
    ):
        interaction_sum = sum(
            a @ b for a, b in combinations(model.table[feature_ids, 1:], 2)
        )
        log_odds = (
            -0.4
            + model.table[feature_ids, 0].sum()
            + interaction_sum / max(len(feature_ids), 1) ** 0.5
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


@pytest.mark.parametrize("count", [1, 129, 20_000, 100_000])
def test_training_batches_sample_every_row_equally(count):
    batches = [*TrainingParams().batches(count, np.random.default_rng(0))]
    sample_counts = np.bincount(np.concatenate(batches), minlength=count)
    assert sample_counts.min() == sample_counts.max() >= 3 and len(batches) >= 500


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [say(random_words(20, n % 50), ["blorp"] * (n % 2)) for n in range(400)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(400)])
    model, repartitioned_model = (
        fit_toxicity(df, labels_df, max_rows=60) for df in (docs, docs.repartition(5))
    )
    assert len(model.terms) and rows(model.score(docs)) == rows(
        repartitioned_model.score(docs)
    )
    assert not len(fit_toxicity(docs, labels_df, max_terms=70).terms)


def test_scores_default_to_one_half_without_usable_labels(spark):
    docs = make_edge_case_documents_df(spark)
    scored_df = fit_toxicity(
        docs, make_labels_df(spark, [(1, None), (None, 1), (99, 1)])
    ).score(docs)
    assert rows(scored_df.drop("score")) == rows(docs.drop("score"))
    assert rows(scored_df.select("score").distinct()) == [(0.5,)]
