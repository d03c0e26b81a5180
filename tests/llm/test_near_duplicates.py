from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    replace_random_words,
    random_words,
    run_sql,
    say,
    make_edge_case_documents_df,
    split_words,
)
from tests.support import assert_same_table, rows, parametrize_queries
from tierfold.llm import near_duplicates, queries, queries_sql, setsketch
from tierfold.llm.near_duplicates import (
    SimilarityParams,
    drop_near_duplicates,
    find_duplicate_components,
)
from tierfold.llm.prefix_filter import find_families


def brute_force_components(texts, width, threshold_percent=80):
    tokenized = [split_words(text) for text in texts]
    shingles = [
        {*zip(*(words[i:] for i in range(min(width, len(words)))))}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return sorted(
        ((i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)),
        key=repr,
    )


@parametrize_queries(queries.near_duplicate_classes, on=("odd_corpus", "medium_dir"))
def test_components_match_sql(outcome, data_dir):
    assert_same_table(
        outcome.table, run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, data_dir)
    )


def test_oversized_buckets_preserve_components(spark, monkeypatch, as_if_large):
    as_if_large()
    monkeypatch.setattr(near_duplicates, "SLICE_DOCUMENTS", 6)
    original = random_words(120, "original")
    passage = random_words(90, "passage")
    texts = [
        say(replace_random_words(original, seed % 5, seed))
        for seed in range(150, 0, -1)
    ]
    texts += [say(passage, random_words(4 + seed % 25, seed)) for seed in range(90)]
    texts += [
        say(replace_random_words(split_words(text), 1, "again")) for text in texts[::7]
    ]
    expected = brute_force_components(texts, 5)
    assert 30 < len({component_id for _, _, component_id, _ in expected}) < 150
    assert rows(find_duplicate_components(make_documents_df(spark, texts))) == expected


def test_templated_pages_are_compared_only_with_near_duplicates_across_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SLICE_DOCUMENTS", 10)
    build_tiles = near_duplicates._tiles_across_classes
    tile_counts = []

    def spy_build_tiles(labelled_df):
        tile_counts.extend(build_tiles(labelled_df).groupBy("tile").count().collect())
        return build_tiles(labelled_df)

    monkeypatch.setattr(near_duplicates, "_tiles_across_classes", spy_build_tiles)
    pages = [
        say(random_words(100, "template"), [f"p{n}w{i}" for i in range(20)])
        for n in range(300)
    ]
    texts = pages + [f"{page} again" for page in pages[::3]]
    expected = brute_force_components(texts, 5)
    assert len({component_id for _, _, component_id, _ in expected}) == 300
    assert rows(find_duplicate_components(make_documents_df(spark, texts))) == expected
    assert (
        0
        < sum(n * (n - 1) // 2 for _, n in tile_counts)
        < SimilarityParams().bands * len(texts)
    )


def test_similar_sets_always_share_a_family(spark):
    rng, sets = np.random.default_rng(0), []
    for start in range(0, 6000, 40):
        pool = [
            *range(start, start + rng.integers(1, 30)),
            *range(-rng.integers(12), 0),
        ]
        sets += [{e for e in pool if rng.random() < 0.92} or {start} for _ in range(3)]
    records = [
        (doc_id, len(members), element)
        for doc_id, members in enumerate(sets)
        for element in members
    ]
    elements_df = spark.createDataFrame(records, "doc_id long, size long, element long")
    families = dict(find_families(elements_df, 80).collect())
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = [
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)
    ]
    assert len(similar_pairs) > 200 and all(
        families[i] == families[j] for i, j in similar_pairs
    )
    assert len({*families.values()}) > 100


def test_threshold_is_exact_and_components_are_transitive(spark):
    texts = []
    for seed in range(60):
        words = random_words(103, seed)
        texts += [say(words), say(words[:83]), say(words[:67]), say(words[:54])]
    components_df = find_duplicate_components(
        make_documents_df(spark, texts), SimilarityParams(shingle_words=4)
    )
    component_ids = [
        row["component_id"] for _, row in sorted(collect_by_id(components_df).items())
    ]
    assert component_ids == [
        base_id + offset for base_id in range(0, 240, 4) for offset in (0, 0, 0, 3)
    ]


def test_keeps_one_row_per_id_and_all_null_id_rows(spark):
    docs = make_edge_case_documents_df(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(1, "a"), (2, "b"), (3, None), (4, ""), (None, "c"), (None, "c")]
    assert rows(deduplicated_df.selectExpr("doc_id", "left(text, 1)")) == expected


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=150_000, dtype=np.uint64)
    sketches = setsketch.build_sketches(elements, np.array([100_000, 0, 50_000]), 64)
    union_sketch = setsketch.build_sketches(elements[::-1], np.array([150_000]), 64)
    assert (
        setsketch.merge(sketches[0], sketches[2]) == union_sketch
    ).all() and not sketches[1].any()


@pytest.mark.parametrize(
    "shared, left, right", [(800, 100, 100), (800, 0, 200), (30, 30, 40)]
)
def test_jaccard_estimate_is_accurate_and_prunes_only_dissimilar_pairs(
    shared, left, right
):
    union_size = shared + left + right
    sizes = np.repeat([[shared + left], [shared + right]], 300, 1)
    elements = np.random.default_rng(1).integers(
        2**64, size=(300, union_size), dtype=np.uint64
    )
    sides = elements[:, : shared + left], elements[:, left:]
    sketches = np.array(
        [setsketch.build_sketches(s.ravel(), n, 205) for s, n in zip(sides, sizes)]
    )
    comparison = setsketch.SketchComparison.of(sketches, sizes)
    jaccard = shared / union_size
    assert comparison.estimate().mean() == pytest.approx(jaccard, abs=0.01)
    assert comparison.estimate().std() < 1.15 * (jaccard * (1 - jaccard) / 205) ** 0.5
    assert (comparison.may_reach(0.8, 1e-7) == (jaccard >= 0.8)).all()


def test_band_count_meets_false_negative_bound():
    assert (1 - 0.8**5) ** SimilarityParams().bands <= 1e-7 and SimilarityParams(
        percent=100
    ).bands == 1
    with pytest.raises(ValueError, match="percent"):
        SimilarityParams(percent=0)
