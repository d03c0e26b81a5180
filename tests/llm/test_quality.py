import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_words,
    run_sql,
    say,
    read_arrow_table,
    make_edge_case_documents_df,
)
from tests.support import assert_same_table, rows, parametrize_queries
from tierfold.llm import quality, queries, queries_sql
from tierfold.llm.quality import BASE_POLICY, CURRENT_POLICY, RULE_BITS, QualityPolicy

CLEAN_WORDS = random_words(60, "clean")

# Synthetic texts that each fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": say(CLEAN_WORDS[:49]),
    "repeated_phrases": say(CLEAN_WORDS, CLEAN_WORDS[:21]),
    "symbols": say(CLEAN_WORDS, ["#|" * 4]),
    "repeated_lines": "\n".join([say(CLEAN_WORDS), *["menu"] * 4]),
    "short_words": say(chr(0x4E00 + offset) for offset in range(60)),
    "long_words": say(word * 4 for word in CLEAN_WORDS),
    "few_letters": say(word + "2024" for word in CLEAN_WORDS),
    "shouting": say(CLEAN_WORDS).upper(),
}


@parametrize_queries(queries.quality_ledger, on=("odd_corpus", "medium_dir"))
def test_quality_metrics_match_sql(outcome, data_dir):
    assert_same_table(outcome.table, run_sql(queries_sql.QUALITY_LEDGER, data_dir))


@parametrize_queries(queries.quality_ledger, on=("large_dir",))
def test_policy_keeps_high_quality_and_rejects_low_quality_documents(outcome, data_dir):
    labelled_df = outcome.frame("doc_id").merge(
        read_arrow_table(data_dir, "labels").to_pandas()
    )
    assert (
        labelled_df.kept[(labelled_df.quality == 1) & ~labelled_df.base_failed].mean()
        > 0.995
    )
    assert labelled_df.kept[labelled_df.quality == 0].mean() < 0.02


def test_each_rule_sets_its_own_bit(spark):
    texts = [
        *FAILING_TEXT_BY_RULE.values(),
        say(CLEAN_WORDS[:50]),
        say(CLEAN_WORDS, CLEAN_WORDS[:20]),
    ]
    metrics = collect_by_id(
        quality.compute_quality_metrics(make_documents_df(spark, texts))
    )
    assert [metrics[n]["failure_bits"] for n in range(len(texts))] == [
        *RULE_BITS.values(),
        0,
        0,
    ]


def test_repeated_word_count_is_exact_despite_hash_collisions(spark):
    rng = random.Random(0)
    texts = [rng.choices("abc", k=length % 25) for length in range(200)]
    texts.append([str(number) for number in range(300_000)])
    metrics = collect_by_id(
        quality.compute_quality_metrics(
            make_documents_df(spark, [say(words) for words in texts])
        )
    )
    for doc_id, words in enumerate(texts):
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        covered = {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
        assert metrics[doc_id]["n_repeat_words"] == len(covered)


def test_ablations_and_comparisons_match_applying_each_policy(spark):
    metrics_df = spark.range(700).selectExpr(
        "id % 256 AS failure_bits", "id AS n_words"
    )

    def get_kept_word_counts(policy):
        return {
            row.n_words
            for row in quality.apply_policy(metrics_df, policy).where("kept").collect()
        }

    current = get_kept_word_counts(CURRENT_POLICY)
    baseline = get_kept_word_counts(BASE_POLICY)
    assert {n % 256 for n in current} == {0, 16, 32, 64}
    for (
        rule,
        n_failing,
        documents_regained,
        words_regained,
    ) in quality.compute_rule_ablations(metrics_df).collect():
        fatal, minor = (
            {*rules} - {rule} for rules in (CURRENT_POLICY.fatal, CURRENT_POLICY.minor)
        )
        regained = (
            get_kept_word_counts(
                replace(CURRENT_POLICY, fatal=(*fatal,), minor=(*minor,))
            )
            - current
        )
        assert (documents_regained, words_regained) == (len(regained), sum(regained))
        assert n_failing == sum(bool(n & RULE_BITS[rule]) for n in range(700))
    comparison_df = quality.compare_policies(
        metrics_df, BASE_POLICY, CURRENT_POLICY
    ).where("kept_before")
    dropped = baseline - current
    assert rows(comparison_df) == [
        (True, False, len(dropped), sum(dropped)),
        (True, True, len(current), sum(current)),
    ]


@parametrize_queries(queries.quality_ablations, on=("odd_corpus", "medium_dir"))
def test_ablation_counts_match_failure_bits(spark, outcome, data_dir):
    bitmasks = [
        row.failure_bits for row in queries.quality_ledger(spark, data_dir).collect()
    ]
    expected = {
        rule: sum(bool(mask & bit) for mask in bitmasks)
        for rule, bit in RULE_BITS.items()
    }
    assert {
        row["rule"]: row["failing_docs"] for row in outcome.table.to_pylist()
    } == expected


def test_filter_leaves_passing_rows_unchanged(spark):
    docs = make_edge_case_documents_df(spark)
    assert rows(quality.filter_by_policy(docs)) == rows(docs.where("text != ''"))
    with pytest.raises(ValueError, match="unknown rules"):
        QualityPolicy(3, fatal=("no_such_rule",))
