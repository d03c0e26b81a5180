import json
import math
import struct
from hashlib import sha256
from itertools import count

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    read_arrow_table,
    make_edge_case_documents_df,
    split_words,
)
from tests.support import frame, rows, parametrize_queries
from tierfold.llm import queries
from tierfold.llm.mixing import MixParams, mix_sources


def entropy(weights):
    probs = np.asarray(weights) / np.sum(weights)
    return -(probs * np.log(probs)).sum()


@pytest.fixture
def skewed(spark):
    sources = ["hot"] * 2400 + ["warm"] * 450 + [None] * 150
    return make_documents_df(
        spark, ["w " * (5 + n % 13) for n in range(3000)], sources=sources
    )


@pytest.mark.parametrize("evenness", [0, 0.3, 0.9, 1])
def test_exponent_reaches_target_entropy(evenness):
    sizes = np.array([10.0, 300, 9000])
    source_counts = np.array([3, 2, 1])
    exponent = MixParams(evenness, max_epochs=1e9).exponent(sizes, source_counts)
    baseline, actual = (
        entropy(np.repeat(sizes, source_counts) ** power) for power in (1, exponent)
    )
    assert actual == pytest.approx(baseline + evenness * (np.log(6) - baseline))


def test_max_epochs_takes_precedence_over_target_entropy():
    sizes = np.array([10.0, 9000])
    weights = sizes ** MixParams(1, max_epochs=3, budget=0.5).exponent(
        sizes, np.ones(2)
    )
    assert weights[0] / weights.sum() * 0.5 * sizes.sum() == pytest.approx(3 * sizes[0])
    with pytest.raises(ValueError, match="budget"):
        MixParams(max_epochs=1, budget=2)


def test_budgets_are_filled_by_full_epochs_and_one_partial_epoch(
    spark, skewed, as_if_large
):
    params = MixParams(block_tokens=100)
    mix = mix_sources(skewed, params)
    plan = frame(mix.plan, "tokens").fillna("none").set_index("source")
    mixed = frame(mix.rows, "progress", "doc_id").fillna("none")
    assert (
        plan.weight.sum() == pytest.approx(1)
        and abs(plan.budget.sum() - plan.tokens.sum()) < 3
    )
    assert (plan.budget / plan.tokens).max() == pytest.approx(4, abs=0.01)
    for source, group in mixed.groupby("source"):
        tokens = plan.tokens[source]
        budget = plan.budget[source]
        assert (
            abs(group.n_tokens.sum() - budget) <= 9
            and group.epoch.is_monotonic_increasing
        )
        assert not group.duplicated(["doc_id", "epoch"]).any()
        assert (
            group.groupby("epoch").n_tokens.sum()[: budget // tokens] == tokens
        ).all()
    order_by_epoch = mixed[mixed.source == "none"].groupby("epoch").doc_id.agg(tuple)
    assert order_by_epoch.nunique() == 4
    prefix_tokens = mixed[:600].groupby("source").n_tokens.sum()
    assert ((prefix_tokens / prefix_tokens.sum() - plan.weight).abs() < 0.01).all()

    as_if_large()
    assert rows(mix_sources(skewed.repartition(7), params).rows) == rows(mix.rows)


def spark_xxhash64(*fields):
    """Compute Spark's ``xxhash64`` of packed fields, seeding each hash with the previous one."""
    hash_value = 42
    for field in fields:
        hash_value = xxhash.xxh64_intdigest(field, hash_value)
    return int.from_bytes(hash_value.to_bytes(8), signed=True)


def reference_resample(docs, budget, params):
    """Resample one source sequentially, yielding ``(doc_id, epoch, progress)`` tuples."""
    seed = struct.pack("<i", params.seed)
    doc_hashes = {}
    token_counts = {doc["doc_id"]: len(split_words(doc["text"])) + 1 for doc in docs}
    for doc in docs:
        digest = sha256(json.dumps(doc, separators=",:").encode()).digest()
        doc_hashes[doc["doc_id"]] = spark_xxhash64(seed, digest, struct.pack("<q", 0))
    n_blocks = math.ceil(sum(token_counts.values()) / params.block_tokens)
    used_tokens = 0
    for epoch in count():
        hash_prefix = seed, docs[0]["source"].encode(), struct.pack("<i", epoch)
        block_keys = [
            spark_xxhash64(*hash_prefix, struct.pack("<q", block))
            for block in range(n_blocks)
        ]
        for doc_id in sorted(
            doc_hashes,
            key=lambda i: (block_keys[doc_hashes[i] % n_blocks], doc_hashes[i]),
        ):
            if used_tokens + token_counts[doc_id] / 2 > budget:
                return
            yield doc_id, epoch, used_tokens / budget
            used_tokens += token_counts[doc_id]


def test_mix_matches_sequential_reference(spark):
    sources = ["hot"] * 300 + ["warm"] * 70 + ["cold"] * 30
    docs = make_documents_df(
        spark, ["w " * (n % 17) for n in range(400)], sources=sources
    )
    params = MixParams(block_tokens=60, seed=3)
    records = docs.toArrow().to_pylist()
    mix, expected = mix_sources(docs, params), []
    for source, budget in rows(mix.plan.select("source", "budget")):
        source_docs = [doc for doc in records if doc["source"] == source]
        expected += reference_resample(source_docs, budget, params)
    assert sorted(mix.rows.select("doc_id", "epoch", "progress").collect()) == sorted(
        expected
    )
    assert max(epoch for _, epoch, _ in expected) >= 2


def test_includes_document_exactly_half_within_budget(spark):
    mix = mix_sources(
        make_documents_df(spark, ["w w w"] * 4), MixParams(budget=10 / 16)
    )
    assert rows(mix.rows.select("progress")) == [(0.0,), (0.4,), (0.8,)]


def test_budget_cutoff_can_fall_between_duplicate_rows(spark, any_size):
    ids = [0] * 900 + list(range(1, 101))
    sources = ["hot"] * 900 + ["cold"] * 100
    docs = make_documents_df(spark, ["w w w"] * 1000, ids, sources)
    mix = mix_sources(docs, MixParams(evenness=1, block_tokens=50))
    used_tokens = dict(rows(mix.rows.groupBy("source").sum("n_tokens")))
    assert (
        used_tokens
        == dict(rows(mix.plan.select("source", "budget")))
        == {"cold": 1600, "hot": 2400}
    )
    assert mix.rows.select("source", "progress").distinct().count() == 1000


def test_proportional_weights_return_each_edge_case_row_once(spark):
    docs = make_edge_case_documents_df(spark)
    mixed = mix_sources(docs, MixParams(evenness=0), tokens=F.length("text")).rows
    added_cols = ["n_tokens", "weight", "epoch", "progress"]
    assert mixed.columns[-4:] == added_cols and rows(mixed.drop(*added_cols)) == rows(
        docs.drop(*added_cols)
    )
    assert rows(mixed.where("doc_id > 2").select("n_tokens", "epoch")) == [
        (1, 0),
        (1, 0),
    ]


@parametrize_queries(queries.temperature_mix, on=("odd_corpus",))
def test_small_sources_are_upsampled_to_max_epochs_when_one_document_dominates(
    outcome, data_dir
):
    mixed = outcome.frame("doc_id", "epoch")
    docs = read_arrow_table(data_dir).to_pandas()
    largest_source = docs.source[docs.text.str.len().idxmax()]
    assert set(mixed.doc_id) >= set(docs.doc_id[docs.source != largest_source])
    assert mixed.epoch.max() == 3 and sum(mixed.n_tokens == 60_001) == 1
    assert list(mixed.n_tokens) == [len(split_words(text)) + 1 for text in mixed.text]


@parametrize_queries(queries.temperature_mix, on=("medium_dir",))
def test_mix_reduces_source_skew(outcome, data_dir):
    docs = read_arrow_table(data_dir).to_pandas()
    mixed = outcome.frame("doc_id")
    docs["n_tokens"] = [len(split_words(text)) + 1 for text in docs.text]
    assert len(mixed.merge(docs)) == len(mixed)
    before, after = (table.groupby("source").n_tokens.sum() for table in (docs, mixed))
    assert (
        after.sum() == pytest.approx(before.sum(), rel=0.02)
        and after.std() < before.std() / 2
    )
