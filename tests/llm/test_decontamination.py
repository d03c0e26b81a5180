import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_words,
    say,
    read_arrow_table,
    read_texts,
    make_edge_case_documents_df,
)
from tests.support import rows, parametrize_queries
from tierfold.llm import decontamination, queries
from tierfold.llm.decontamination import LeakRule, drop_leaks, find_leaks


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


def build_index(items):
    batch = pa.record_batch({"item_id": list(range(len(items))), "text": items})
    windows = pa.Table.from_batches(
        decontamination._split_into_windows([batch], LeakRule())
    )
    numbered_windows = windows.append_column("window", pa.array(range(len(windows))))
    return decontamination._QGramIndex(numbered_windows, LeakRule())


def find_item_ids(index, text):
    matches = index.search([pa.record_batch({"key": [0], "text": [text]})])
    return {item_id for batch in matches for item_id in batch["item_id"].to_pylist()}


def letters(text):
    return "".join(char.lower()[0] for char in text or "" if char.isalnum())


def min_substring_edit_distance(pattern, text):
    """Return the minimum unbanded edit distance from ``pattern`` to any substring of ``text``."""
    chars = np.array([*text], "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros_like(positions)
    for row, char in enumerate(pattern, 1):
        partial_costs = np.append(
            row, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(partial_costs - positions) + positions
    return costs.min()


def test_qgram_filter_matches_full_alignment(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_CHARACTERS", 200)
    monkeypatch.setattr(decontamination, "STRAND", 25)
    monkeypatch.setattr(decontamination, "SEGMENT", 97)
    monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", 23)
    rng = random.Random(0)
    rule = LeakRule(window=30, stride=10, edits=4, shortest=12, q=4)
    items = [
        "".join(rng.choices("abcdé", k=length))
        for length in (11, 12, 19, 30, 31, 55, 70)
    ]
    texts = []
    for _ in range(250):
        leak = list(rng.choice(items)[rng.choice([0, 0, 9]) :])
        for _ in range(rng.randrange(9)):
            pos = rng.randrange(len(leak) + 1)
            leak[pos : pos + rng.randrange(2)] = rng.choices(
                "abcdé", k=rng.randrange(2)
            )
        prefix, suffix = (
            rng.choices("abcdé ", k=rng.choice([0, 40])) for _ in range(2)
        )
        texts.append("".join(prefix + leak + suffix))

    expected = {}
    for item_id, item in enumerate(items[1:], 1):
        last_start = max(0, len(item) - 30)
        windows = {
            item[start : start + 30]
            for start in (*range(0, last_start, 10), last_start)
        }
        for doc_id, text in enumerate(texts):
            distances = [
                min_substring_edit_distance(window, letters(text)) for window in windows
            ]
            if matches := [
                edits for edits in distances if edits <= min(len(item), 30) // 6 - 1
            ]:
                expected[doc_id, item_id] = len(matches), min(matches)
    benchmark = make_benchmark_df(spark, enumerate(items))
    results = collect_by_id(
        find_leaks(make_documents_df(spark, texts), benchmark, rule)
    )
    leaks = [(doc_id, leak) for doc_id, row in results.items() for leak in row["leaks"]]
    assert {
        (i, leak["item_id"]): (leak["windows"], leak["edits"]) for i, leak in leaks
    } == expected
    assert 80 < len(expected) < 200 and {edits for _, edits in expected.values()} == {
        0,
        1,
        2,
        3,
        4,
    }


def test_matching_ignores_case_and_punctuation_and_respects_document_boundaries(spark):
    item = random_words(30, "item")
    obfuscated = " | ".join(item).upper()
    texts = [
        None,
        f"😀 {say(random_words(9, 1))} {obfuscated}!",
        say(item[:7]),
        say(item[7:14]),
        "...",
    ]
    benchmark = make_benchmark_df(
        spark, [(8, say(item)), (5, say(item)), (1, None), (2, "")]
    )
    results = collect_by_id(
        find_leaks(make_documents_df(spark, texts).coalesce(1), benchmark)
    )
    assert [results[doc_id]["n_items"] for doc_id in range(5)] == [0, 2, 0, 0, 0]
    spans = [
        (leak["item_id"], texts[1][leak["start"] : leak["end"]])
        for leak in results[1]["leaks"]
    ]
    assert spans == [(5, obfuscated), (8, obfuscated)]


def test_short_items_match_exactly_and_count_as_leaks_only_if_configured(spark):
    rng = random.Random(1)
    items = ["".join(rng.choices("abcé", k=length)) for length in range(1, 24)]
    texts = [None, "", items[-1][:11] + "x" + items[-1][12:]]
    texts += [
        f"{''.join(rng.choices('abcé ', k=30))}{rng.choice(items)}?" for _ in range(60)
    ]
    docs = make_documents_df(spark, texts)
    benchmark = make_benchmark_df(spark, enumerate(items))
    results = collect_by_id(find_leaks(docs, benchmark))
    for doc_id, text in enumerate(texts):
        expected_ids = [
            item_id for item_id, item in enumerate(items) if item in letters(text)
        ]
        assert [
            leak["item_id"] for leak in results[doc_id]["short_items"]
        ] == expected_ids
        assert not results[doc_id]["contaminated"]
    clean_ids = {i for i, text in enumerate(texts) if items[17] not in letters(text)}
    clean_df = drop_leaks(docs, benchmark.where("item_id = 17"), LeakRule(shortest=1))
    assert {row.doc_id for row in clean_df.collect()} == clean_ids and len(
        clean_ids
    ) < len(texts)


def test_shared_windows_count_for_each_overlapping_item(spark, any_size):
    shared, first, second = ("".join(random_words(60, seed))[:122] for seed in range(3))
    benchmark = make_benchmark_df(spark, [(1, shared + first), (2, shared + second)])
    results = collect_by_id(
        find_leaks(make_documents_df(spark, [shared, shared + second]), benchmark)
    )
    windows = [
        {leak["item_id"]: leak["windows"] for leak in results[i]["leaks"]}
        for i in (0, 1)
    ]
    assert windows == [{1: 10, 2: 10}, {1: 10, 2: 26}]


def test_detects_window_length_excerpt_at_any_offset(spark):
    item = "".join(random_words(40, "item"))
    texts = [f"xyz {item[start : start + 50]} xyz" for start in range(len(item) - 49)]
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(0, item)])
    )
    assert leaks_df.where("contaminated").count() == len(texts) > 100


def test_text_padding_does_not_match_benchmark_items():
    items = [say(random_words(12, seed)) for seed in range(300)]
    indexes = [build_index([item]) for item in items]
    # The padding is all zeros, so it hashes to the first slot.
    assert any(index.is_used[0] for index in indexes)
    for item, index in zip(items, indexes):
        assert find_item_ids(index, item) == {0} and not find_item_ids(
            index, ""
        ) | find_item_ids(index, "other")


def test_search_memory_is_bounded_when_all_items_share_a_phrase():
    phrase = ["which of the following statements"]
    items = [
        say(random_words(3, seed), phrase, random_words(4, -1 - seed))
        for seed in range(1500)
    ]
    questions = [say(phrase, random_words(2, f"question {i}")) for i in range(60)]
    index = build_index(items)
    tracemalloc.start()
    try:
        assert find_item_ids(
            index, say(questions[:30], items[7:8], questions[30:])
        ) == {7}
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()


def test_index_deduplicates_characters_and_qgrams_of_overlapping_windows():
    items = ["".join(random_words(count, count)) for count in (6, 12, 40, 300)]
    index = build_index(items + items[:2])
    assert len(index.entries) == sum(len(item) - 8 for item in items)
    indexed_windows = {
        index.letters[begin:end].tobytes()
        for begin, end in zip(index.begins, index.ends)
    }
    last_starts = {item: max(0, len(item) - 50) for item in items}
    expected = {
        item[i : i + 50]
        for item, last in last_starts.items()
        for i in (*range(0, last, 8), last)
    }
    assert {window.decode("utf-32-le") for window in indexed_windows} == expected


def test_scans_once_when_benchmark_fits_in_one_index(spark, monkeypatch):
    items = ["".join(random_words(200, seed)) for seed in range(10)]
    block_counts = []
    count_blocks = decontamination._count_blocks

    def spy_count_blocks(windows):
        block_counts.append(count_blocks(windows))
        return block_counts[-1]

    monkeypatch.setattr(decontamination, "INDEX_CHARACTERS", sum(map(len, items)))
    monkeypatch.setattr(decontamination, "_count_blocks", spy_count_blocks)
    docs = make_documents_df(spark, ["clean", *(item[500:560] for item in items)])
    clean_df = drop_leaks(docs, make_benchmark_df(spark, enumerate(items * 2)))
    assert rows(clean_df.select("text")) == [("clean",)] and block_counts == [1]


def test_drops_rows_by_text_regardless_of_id(spark, any_size):
    docs = make_edge_case_documents_df(spark)
    items = [
        (1, say(random_words(70, "unruly 0"))),
        (None, say(random_words(70, "unruly 2"))),
    ]
    clean_df = drop_leaks(docs, make_benchmark_df(spark, items))
    assert clean_df.dtypes == docs.dtypes
    assert rows(clean_df.selectExpr("doc_id", "left(text, 1)")) == [
        (2, "b"),
        (3, None),
        (4, ""),
    ]


@parametrize_queries(queries.benchmark_leaks, on=("odd_corpus", "medium_dir"))
def test_flags_quoted_items_but_not_unrelated_texts(outcome, data_dir):
    items = [
        letters(text)
        for text in read_arrow_table(data_dir, "benchmark")["text"].to_pylist()
    ]
    results = collect_by_id(outcome.table)
    texts = read_texts(data_dir)
    assert results.keys() == texts.keys() and any(
        row["contaminated"] for row in results.values()
    )
    for doc_id, text in texts.items():
        text = letters(text)
        if results[doc_id]["contaminated"]:
            assert any(
                item[i : i + 30] in text
                for item in items
                for i in range(len(item) - 29)
            )
        else:
            assert not any(item in text for item in items if len(item) >= 24)


def test_rejects_rule_that_would_miss_matches():
    with pytest.raises(ValueError, match="q is too large"):
        LeakRule(edits=10)
