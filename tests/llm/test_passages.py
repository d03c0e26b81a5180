import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    replace_random_words,
    random_words,
    say,
    read_texts,
    make_edge_case_documents_df,
    split_words,
)
from tests.support import rows, parametrize_queries
from tierfold.llm import queries
from tierfold.llm.bands import extend_matches
from tierfold.llm.batches import PIECE_BYTES
from tierfold.llm.chaining import (
    GAP_COST,
    ExactMatch,
    _bounded_edit_distance,
    align_chain,
    chain_matches,
    passages_between,
)
from tierfold.llm.passages import (
    RepeatCriteria,
    _extract_excerpts,
    find_passages,
    remove_passages,
)
from tierfold.llm.screening import Tiles
from tierfold.llm.shared_seeds import find_shared_regions
from tierfold.llm.word_runs import WordRuns


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_word != right_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def gaps_between_matches(earlier, later):
    return [later[side] - earlier[side] - earlier.length for side in (0, 1)]


@settings(deadline=None)
@given(
    st.lists(
        st.builds(ExactMatch, *[st.integers(0, 150)] * 2, st.integers(1, 20)),
        min_size=1,
    )
)
def test_first_chain_score_matches_quadratic_reference(matches):
    best_scores = {}
    for match in sorted(matches):
        predecessors = [
            prev for prev in best_scores if min(gaps_between_matches(prev, match)) >= 0
        ]
        gains = [
            best_scores[prev] - GAP_COST * sum(gaps_between_matches(prev, match))
            for prev in predecessors
        ]
        best_scores[match] = match.length + max([0, *gains])
    chains = chain_matches(matches)
    chain_gaps = [
        [gaps_between_matches(*pair) for pair in zip(chain, chain[1:])]
        for chain in chains
    ]
    assert sorted(sum(chains, [])) == sorted(matches)
    assert all(min(gap) >= 0 for gaps in chain_gaps for gap in gaps)
    score = sum(match.length for match in chains[0]) - GAP_COST * sum(
        map(sum, chain_gaps[0])
    )
    assert score == pytest.approx(max(best_scores.values()))


def test_chain_spans_gap_that_single_match_cannot():
    source = random_words(100, "source")
    words = source[:50] + random_words(12, "aside") + source[50:]
    assert [*align_chain(words, source, [(5, 5)], 5)] == [(0, 50, 0, 50, 0)]
    assert [*align_chain(words, source, [(5, 5), (72, 60)], 5)] == [
        (0, 112, 0, 100, 12)
    ]


def test_removes_verbatim_and_edited_passages_from_later_documents(spark):
    passage = random_words(120, "passage")
    filler = [random_words(40, n) for n in range(9)]
    edited = (
        passage[:30]
        + ["new"]
        + passage[30:60]
        + passage[62:90]
        + ["other"]
        + passage[91:]
    )
    texts = [
        say(filler[0], passage, filler[1]),
        say(filler[2])
        + "\n😀 "
        + say(passage).replace("a", "A")
        + "\n\n"
        + say(filler[3]),
        say(filler[4], edited),
        say(filler[5], passage[:49], filler[6]),
        say(filler[7], filler[8], filler[7], filler[8]),
    ]
    docs = make_documents_df(spark, texts)
    passages = find_passages(docs)
    assert rows(passages) == [(1, 0, 41, 161, 40, 160, 0), (2, 0, 40, 159, 40, 160, 4)]
    assert edit_distance(edited, passage) == 4
    cleaned = collect_by_id(remove_passages(docs, passages))
    expected = [
        texts[0],
        say(filler[2]) + "\n😀 " + say(filler[3]),
        say(filler[4]) + " ",
        *texts[3:],
    ]
    assert [cleaned[i]["text"] for i in range(5)] == expected
    assert [cleaned[i]["n_shared_words"] for i in range(5)] == [120, 120, 119, 0, 0]
    assert cleaned[2]["removed"] == [{"start": len(expected[2]), "end": len(texts[2])}]


def test_earlier_fragments_do_not_mask_common_passage(spark, as_if_large):
    as_if_large()
    passage = random_words(50, "passage")
    texts = [say(passage[:49]), say(passage[1:]), say(["ha"] * 400), say(["ha"] * 300)]
    texts += [
        say(random_words(30, doc_id), passage, random_words(5, -doc_id))
        for doc_id in range(4, 200)
    ]
    actual = find_passages(make_documents_df(spark, texts))
    expected = [(doc_id, 4, 30, 80, 30, 80, 0) for doc_id in range(5, 200)]
    assert sorted(rows(actual.where("doc_id != 3"))) == expected
    covered = {
        i
        for row in actual.where("doc_id = 3").collect()
        for i in range(row.start, row.end)
    }
    assert len(covered) == 300


def test_covers_overlapping_quotations_without_false_positives(spark):
    rng = random.Random(0)
    book = random_words(1500, "book")
    spans_by_doc = [
        [(rng.randrange(1400), rng.randint(15, 90)) for _ in range(3)]
        for _ in range(150)
    ]
    texts = [
        [word for start, n in spans for word in book[start : start + n]]
        for spans in spans_by_doc
    ]
    actual = find_passages(
        make_documents_df(spark, [say(words) for words in texts])
    ).collect()
    for doc_id, source_id, start, end, source_start, source_end, edits in actual:
        pair = texts[doc_id][start:end], texts[source_id][source_start:source_end]
        assert source_id < doc_id and edit_distance(*pair) <= edits <= (end - start) / 5
    covered = {(row.doc_id, i) for row in actual for i in range(row.start, row.end)}
    seen = set()
    for doc_id, words in enumerate(texts):
        ngrams = list(zip(*(words[i:] for i in range(50))))
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        assert {
            (doc_id, start + i) for start in starts for i in range(16, 34)
        } <= covered
        seen.update(ngrams)


def test_high_recall_on_lightly_edited_passages(spark):
    passages = [random_words(100, n) for n in range(200)]
    copies = [
        say(random_words(9, -n - 1), replace_random_words(words, 5, n))
        for n, words in enumerate(passages)
    ]
    actual = find_passages(make_documents_df(spark, [*map(say, passages), *copies]))
    assert (
        actual.where("source_id = doc_id - 200").select("doc_id").distinct().count()
        >= 198
    )


def brute_force_repeated_words(words, source):
    """Return repeated word positions using full alignment between all pairs of shared 4-grams."""
    shared_seeds = {
        (i, j)
        for i in range(len(words) - 3)
        for j in range(len(source) - 3)
        if words[i : i + 4] == source[j : j + 4]
    }
    repeated_positions = set()
    for start, source_start in (
        pair for pair in shared_seeds if pair[0] + 50 <= len(words)
    ):
        costs = list(range(len(source) - source_start + 1))
        for end in range(start + 1, len(words) + 1):
            prev_costs, costs = costs, [end - start]
            for j, source_word in enumerate(source[source_start:]):
                substitution_cost = prev_costs[j] + (words[end - 1] != source_word)
                costs.append(
                    min(substitution_cost, prev_costs[j + 1] + 1, costs[j] + 1)
                )
                is_seed_end = (end - 4, source_start + j - 3) in shared_seeds
                if is_seed_end and end - start >= max(50, 5 * costs[-1]):
                    repeated_positions.update(range(start, end))
    return repeated_positions


def apply_random_edits(words, n_edits, rng):
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [["new"], [], ["new", words[position]]]
        )
    return words


def get_covered_positions(passages, doc_id):
    return {
        i for row in passages if row.doc_id == doc_id for i in range(row.start, row.end)
    }


def test_short_heavily_edited_passages_match_full_alignment(spark):
    rng = random.Random(0)
    sources = [random_words(rng.randint(50, 60), n) for n in range(200)]
    copies = [
        apply_random_edits(source, round(len(source) * rng.uniform(0.07, 0.2)), rng)
        for source in sources
    ]
    for step in (5, 10, 12, 15):
        sources.append(random_words(59, f"every {step}"))
        copies.append(
            [word if i % step else "new" for i, word in enumerate(sources[-1], 1)]
        )
    actual = find_passages(
        make_documents_df(spark, [say(words) for words in sources + copies])
    ).collect()
    expected = [brute_force_repeated_words(*pair) for pair in zip(copies, sources)]
    assert [
        get_covered_positions(actual, len(sources) + n) for n in range(len(copies))
    ] == expected
    assert all(expected[-4:]) and sum(map(bool, expected)) > 100


@pytest.mark.parametrize("gap", [45, 120, 200])
def test_long_gap_within_edit_rate_does_not_split_passage(gap):
    source = random_words(285, "source")
    words = source[:gap] + ["new"] * 40 + source[gap + 40 :]
    assert (0, 285, 0, 285, 40) in passages_between(words, source, RepeatCriteria())


def test_isolated_seed_extends_passage_only_without_stray_edit_limit():
    source = random_words(244, "source")
    words = source[:200] + ["new"] * 40 + source[240:]
    for stray_edits, expected_end in ((25, 200), (math.inf, 244)):
        actual = passages_between(
            words, source, RepeatCriteria(stray_edits=stray_edits)
        )
        assert max(passage.end for passage in actual) == expected_end


def random_word_runs(rng, n_runs):
    return [
        word for _ in range(n_runs) for word in [rng.choice("abc")] * rng.randint(1, 9)
    ]


def make_tile(sources, words, dtype):
    """Build a single tile that matches every seed in ``words`` against ``sources``."""
    vocab = {}
    encoded_docs = [
        np.array([vocab.setdefault(w, len(vocab)) for w in doc])
        for doc in (*sources, words)
    ]
    common_fields = {
        "tile": 0,
        "start": 0,
        "family_start": 0,
        "known_start": 0,
        "known_end": 0,
    }
    return pa.RecordBatch.from_pylist(
        [
            {
                "doc_id": n,
                "is_source": n < len(sources),
                "words": word_ids.astype(dtype).tobytes(),
            }
            | {**common_fields, "family_end": len(word_ids)}
            for n, word_ids in enumerate(encoded_docs)
        ]
    )


@pytest.mark.parametrize("seed", range(40))
def test_tile_passages_match_full_alignment(seed):
    rng = random.Random(seed)
    passage = (
        random_word_runs(rng, 13)
        if seed % 4 == 0
        else random_words(rng.randint(50, 75), seed)
    )
    words, *sources = (
        apply_random_edits(passage, rng.randint(2, 8), rng) for _ in range(4)
    )
    expected = [brute_force_repeated_words(words, source) for source in sources]
    candidates = Tiles(
        make_tile(sources, words, np.uint8), np.uint8, RepeatCriteria()
    ).with_passages()
    assert {n for n, positions in enumerate(expected) if positions} <= {
        *candidates["doc_id"].to_pylist()
    }
    actual = [
        *Tiles(
            make_tile(sources, words, np.uint32), np.uint32, RepeatCriteria()
        ).passages()
    ]
    assert {i for row in actual for i in range(*row[2:4])} == set().union(*expected)
    for _, source_id, start, end, source_start, source_end, edits in actual:
        pair = words[start:end], sources[source_id][source_start:source_end]
        assert edit_distance(*pair) <= edits <= (end - start) / 5


def test_skips_chaining_for_already_covered_word_runs(monkeypatch):
    calls = []

    def spy_passages_between(*args):
        calls.append(args)
        return passages_between(*args)

    monkeypatch.setattr("tierfold.llm.screening.passages_between", spy_passages_between)
    # Synthetic repetitive text: every source has the first two runs; only the last has the third.
    common = ["the"] * 80 + ["of"] * 80
    rare = ["zither"] * 80
    tile = make_tile([common] * 200 + [common + rare], common + rare, np.uint32)
    actual = [row[1:4] for row in Tiles(tile, np.uint32, RepeatCriteria()).passages()]
    assert actual == [(0, 0, 160), (200, 0, 240)] and len(calls) <= 4


@pytest.fixture
def extended(monkeypatch):
    """Record how many matches the tiles pass to each banded alignment call."""
    match_counts = []

    def spy_extend_matches(words, matches, *limits):
        match_counts.append(matches.shape[1])
        return extend_matches(words, matches, *limits)

    monkeypatch.setattr("tierfold.llm.screening.extend_matches", spy_extend_matches)
    return match_counts


def make_repetitive_text(words, n_repeats):
    """Return a synthetic word list with each word repeated ``n_repeats`` times in a row."""
    return [word for word in words for _ in range(n_repeats)]


@pytest.mark.parametrize(
    "source", [make_repetitive_text("xyaz", 31), make_repetitive_text("axyc", 25)]
)
def test_skips_alignment_for_word_runs_below_min_passage_length(extended, source):
    tile = make_tile([source] * 50, make_repetitive_text("abcd", 300), np.uint8)
    assert len(Tiles(tile, np.uint8, RepeatCriteria()).with_passages()) == 0
    assert sum(extended) == 0


def test_screening_stops_at_first_passage_per_pair(extended):
    tile = make_tile(
        [make_repetitive_text("abcdefgh", 10)],
        make_repetitive_text("abcdefgh", 11),
        np.uint8,
    )
    assert len(Tiles(tile, np.uint8, RepeatCriteria()).with_passages()) == 2
    assert sum(extended) == 1


def test_covered_words_are_not_realigned(extended):
    passage = random_words(60, "passage")
    tile = make_tile([passage] * 200, passage, np.uint32)
    assert [*Tiles(tile, np.uint32, RepeatCriteria()).passages()] == [
        (200, 0, 0, 60, 0, 60, 0)
    ]
    assert sum(extended) <= 3


@pytest.mark.parametrize("seed", range(20))
def test_word_count_filter_has_no_false_negatives(seed):
    rng = random.Random(seed)
    passage = random_word_runs(rng, 20)[:50] if seed % 2 else random_words(50, seed)
    min_overlap_copies = [
        passage[:20] + passage[30:],
        passage[:20] + ["new"] * 10 + passage[30:],
    ]
    texts = [
        passage,
        [],
        *min_overlap_copies,
        *(apply_random_edits(passage, rng.randint(1, 10), rng) for _ in range(3)),
    ]
    word_ids = np.unique(sum(texts, []), return_inverse=True)[1].astype(np.uint32)
    runs = WordRuns(
        word_ids, np.array([len(words) for words in texts]), RepeatCriteria()
    )
    pairs = np.indices([len(texts)] * 2).reshape(2, -1)
    candidates = runs.with_enough_matches(
        runs.with_enough_matches(pairs, True), False
    ).T.tolist()
    assert all(
        [a, b] in candidates
        for a, b in pairs.T.tolist()
        if brute_force_repeated_words(texts[a], texts[b])
    )
    assert [0, 2] in candidates and [0, 1] not in candidates


@given(st.text("abc", max_size=80), st.text("abcd", max_size=80), st.integers(0, 60))
def test_bounded_edit_distance_is_exact_within_limit(left, right, limit):
    edits = edit_distance(left, right)
    assert _bounded_edit_distance(left, right, limit) == (
        edits if edits <= limit else max(len(left), len(right))
    )


def test_shared_regions_are_independent_of_batching_and_exclude_isolated_seeds(
    spark, monkeypatch
):
    passage = random_words(60, "passage")
    line = random_words(8, "line")
    texts = [
        say(line, random_words(300, n), passage * (n % 3 == 1)) for n in range(30)
    ] + ["", "a b"]
    docs = make_documents_df(spark, texts).selectExpr(
        "doc_id * 999999999999 - 7 AS doc_id", "text"
    )
    baseline = (
        find_shared_regions(docs, RepeatCriteria())
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [(row["start"], row["end"]) for row in baseline] == [(308, 368)] * 10
    monkeypatch.setattr("tierfold.llm.shared_seeds.LOT_BYTES", 5_000)
    repartitioned = find_shared_regions(docs.repartition(3), RepeatCriteria())
    assert repartitioned.toArrow().sort_by("doc_id").to_pylist() == baseline


@pytest.mark.parametrize("tile_rows", [1000, 2])
def test_corpus_passages_match_all_pairs_alignment(spark, monkeypatch, tile_rows):
    monkeypatch.setattr("tierfold.llm.passages.TILE_ROWS", tile_rows)
    rng = random.Random(2)
    book = random_words(400, "book")
    spans = [(rng.randrange(330), rng.randint(45, 70)) for _ in range(40)]
    texts = [
        apply_random_edits(book[start : start + n], rng.randint(0, 5), rng)
        for start, n in spans
    ]
    actual = find_passages(
        make_documents_df(spark, [say(words) for words in texts])
    ).collect()
    expected = [
        set().union(
            *(brute_force_repeated_words(words, source) for source in texts[:doc_id])
        )
        for doc_id, words in enumerate(texts)
    ]
    assert [
        get_covered_positions(actual, doc_id) for doc_id in range(len(texts))
    ] == expected
    assert sum(map(bool, expected)) > 10


def test_rejects_seed_length_too_long_for_edit_rate():
    with pytest.raises(ValueError, match="no seed"):
        RepeatCriteria(seed_words=5)


def test_earlier_fragments_do_not_mask_edited_copy(spark):
    passage = random_words(60, "passage")
    texts = [passage[:49], passage[11:], passage, passage[:30] + ["new"] + passage[31:]]
    actual = find_passages(make_documents_df(spark, [say(words) for words in texts]))
    assert rows(actual) == [(3, 2, 0, 60, 0, 60, 1)]


def test_finds_source_despite_fragments_in_same_and_earlier_documents(spark):
    passage = random_words(60, "passage")
    texts = [passage[20:] + random_words(90, n) + passage[:40] for n in range(12)]
    texts += [
        passage[:40] + random_words(300, "aside") + passage,
        passage[:30] + ["new"] + passage[31:],
    ]
    actual = find_passages(make_documents_df(spark, [say(words) for words in texts]))
    assert rows(actual) == [(13, 12, 0, 60, 340, 400, 1)]


def test_long_edited_passage_is_fully_extended_in_both_directions(spark):
    passage = random_words(705, "passage")
    edited = [
        "new" if i % 10 == 9 and not 300 <= i < 400 else w
        for i, w in enumerate(passage)
    ]
    texts = [
        say(random_words(70, 0), passage, random_words(70, 1)),
        say(random_words(20, 2), edited, random_words(20, 3)),
    ]
    assert rows(find_passages(make_documents_df(spark, texts))) == [
        (1, 0, 20, 725, 70, 775, 60)
    ]


def test_source_ties_are_broken_by_smallest_id(spark):
    texts = [say(random_words(5, n), random_words(60, "quoted")) for n in range(3)]
    actual = find_passages(make_documents_df(spark, texts, [8, 3, 5]))
    spans = actual.select("doc_id", "source_id", "start", "end")
    assert rows(spans) == [(5, 3, 5, 65), (8, 3, 5, 65)]


def test_duplicate_rows_are_treated_as_one_document(spark):
    docs = make_edge_case_documents_df(spark)
    cleaned = remove_passages(docs, find_passages(docs))
    expected = [(1, "a", 0), (2, "b", 0), (3, "", 0), (4, "", 0)]
    assert (
        rows(cleaned.selectExpr("doc_id", "left(text, 1)", "n_shared_words"))
        == expected
    )


@parametrize_queries(queries.repeated_passages, on=("odd_corpus", "medium_dir"))
def test_removes_long_repeats_and_preserves_unique_texts(outcome, data_dir):
    cleaned = collect_by_id(outcome.table)
    texts = read_texts(data_dir)
    seen_by_width = {50: set(), 10: set()}
    assert cleaned.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        words, repeated_counts, row = split_words(text), {}, cleaned[doc_id]
        for width, seen in seen_by_width.items():
            ngram_hashes = [
                hash(ngram) for ngram in zip(*(words[i:] for i in range(width)))
            ]
            starts = [
                start
                for start, ngram_hash in enumerate(ngram_hashes)
                if ngram_hash in seen
            ]
            repeated_counts[width] = len(
                {start + i for start in starts for i in range(width)}
            )
            seen.update(ngram_hashes)
        assert row["n_removed_words"] >= repeated_counts[50]
        assert len(split_words(row["text"])) == len(words) - row["n_removed_words"]
        assert repeated_counts[10] >= 25 or row["text"] == (text or "")


def test_rejects_min_words_too_small_for_seeds():
    with pytest.raises(ValueError, match="no seed"):
        RepeatCriteria(min_words=20)


def test_excerpt_batch_size_is_bounded_for_long_text_with_many_copies():
    text_row = {
        "text": say(random_words(20_000, "long")),
        "owner": None,
        "start": None,
        "end": None,
    }
    requests = [{"owner": owner, "start": owner, "end": 30_000} for owner in range(500)]
    batches = list(
        _extract_excerpts([pa.RecordBatch.from_pylist([text_row, *requests])])
    )
    assert max(batch.nbytes for batch in batches) < 2 * PIECE_BYTES
    sizes = [
        (row["owner"], len(row["words"]) // 4)
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert sizes == [(owner, 20_000 - owner) for owner in range(500)]
