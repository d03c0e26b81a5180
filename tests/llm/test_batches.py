import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import split_words
from tests.support import rows
from tierfold.llm import batches, shuffles

TEXT_LISTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x0c\r\x1f\xa0😀", max_size=30), max_size=8
)


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    hashes, counts = batches.TokenizedTexts.of(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).ngrams(width)
    ngrams_by_text = [
        [*zip(*(split_words(text)[i:] for i in range(width)))] for text in texts
    ]
    assert counts.tolist() == [len(ngrams) for ngrams in ngrams_by_text]
    all_ngrams = [ngram for ngrams in ngrams_by_text for ngram in ngrams]
    assert len({*zip(all_ngrams, hashes)}) == len({*all_ngrams}) == len({*hashes})


def test_groups_are_never_split_across_batches(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 40)
    keys = np.repeat(np.arange(9), [1, 1, 30, 2, 3, 1, 12, 1, 4])
    input_batches = (
        pa.record_batch({"key": part}) for part in np.split(keys, [0, 5, 5, 20, 32, 50])
    )
    rebatched = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_key(input_batches, "key")
    ]
    assert sum(rebatched, []) == keys.tolist()
    assert (
        sum(len({*batch_keys}) for batch_keys in rebatched) == 9 and len(rebatched) > 3
    )


def test_join_totals_salts_hot_keys(spark):
    df = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, -1, id) AS key")
    totals = shuffles.aggregate_with_salts(df, ["key"], F.count("*").alias("n"))
    assert rows(totals.selectExpr("n", "bit_count(salts)").distinct()) == [
        (1, 1),
        (1000, 64),
    ]
    joined = shuffles.join_totals(df, totals, ["key"])
    assert rows(joined.groupBy("n").count()) == [(1, 2000), (1000, 1000)]


def test_join_totals_adds_salts_for_oversized_groups(spark, as_if_large):
    df = spark.range(9000).selectExpr("id AS doc_id", "if(id % 3 = 0, -1, id) AS key")
    totals = shuffles.aggregate_with_salts(df, ["key"], F.count("*").alias("n")).where(
        "key < 300"
    )
    as_if_large()
    joined = shuffles.join_totals(df, totals, ["key"])
    assert sorted(joined.columns) == ["doc_id", "key", "n"]
    assert rows(joined.groupBy("n").count()) == [(1, 200), (3000, 3000)]
    # Spark can still resolve the join's dropped salt column in a filter.
    assert joined.where(F.col("_salt") >= shuffles.NUM_SALTS).count() > 1000


def test_offsets_match_sequential_running_total(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS side", "id % 7 AS size")
    offsets_df = shuffles.with_offset(
        df, "size", ["id"], F.expr("id DIV 16"), by=["side"]
    )
    expected = {i: sum(j % 7 for j in range(i % 2, i, 2)) for i in range(200)}
    assert dict(rows(offsets_df.select("id", "offset"))) == expected
