import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    read_texts,
    make_edge_case_documents_df,
)
from tests.support import frame, rows, parametrize_queries
from tierfold.llm import copies, queries, sharding
from tierfold.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = [(assignments.shard == shard).sum() for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_closed_form_matches_in_place_fisher_yates(spark):
    cases_df = spark.range(300).selectExpr(
        "id AS seed", "int(if(id = 0, 5000, 1 + id % 70)) AS n"
    )
    swaps_expr = F.expr(
        "transform(sequence(0, n - 1), t -> pmod(xxhash64(seed, t), t + 1))"
    )
    for swap_indices, positions in cases_df.select(
        swaps_expr, fisher_yates(F.col("n"), F.col("seed"))
    ).collect():
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(
            range(len(swap_indices))
        )


def test_all_permutations_are_equally_likely(spark):
    shuffled = spark.range(12_000).select(fisher_yates(F.lit(4), F.col("id"))).collect()
    counts = Counter(tuple(row[0]) for row in shuffled)
    assert len(counts) == 24 and all(410 < count < 590 for count in counts.values())


def test_multi_bucket_shuffle_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 40)
    docs = make_documents_df(
        spark, ["same" if n % 3 == 0 else f"text {n}" for n in range(1003)]
    )
    assignments = frame(shuffle_into_shards(docs, 7), "doc_id")
    assert_balanced_and_contiguous(assignments, 7)
    assert assignments[["shard", "slot"]].corrwith(assignments.doc_id).abs().max() < 0.1
    assert assignments.equals(
        frame(shuffle_into_shards(docs.repartition(5), 7), "doc_id")
    )
    reseeded = frame(shuffle_into_shards(docs, 7, seed=1), "doc_id")
    assert (reseeded.shard != assignments.shard).mean() > 0.7


def test_duplicate_rows_are_distributed_across_all_shards(spark, monkeypatch, any_size):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 40)
    monkeypatch.setattr(copies, "COPIES_AT_ONCE", 40)
    docs = make_documents_df(
        spark, ["text"] * 1200, ids=[max(0, n - 399) for n in range(1200)]
    )
    assignments = frame(shuffle_into_shards(docs, 4), "doc_id")
    assert_balanced_and_contiguous(assignments, 4)
    assert list(assignments.doc_id) == [0] * 400 + list(range(1, 801))
    assert assignments.shard[:400].value_counts().between(70, 130).all()


def test_rows_differing_by_a_microsecond_are_not_duplicates(spark):
    timestamp_exprs = (
        "timestamp_micros(id % 2) AS seen",
        "timestamp_micros(id DIV 2)::timestamp_ntz AS made",
    )
    docs = spark.range(4).selectExpr("1 AS doc_id", "'text' AS text", *timestamp_exprs)
    assert rows(shuffle_into_shards(docs, 2).drop("shard", "slot")) == rows(docs)


def test_write_assigns_slots_to_edge_case_rows_and_rejects_overwrite(spark, out):
    docs = make_edge_case_documents_df(spark)
    stored_df = write_shards(docs, out, 3)
    assert rows(stored_df.drop("shard", "slot")) == rows(docs.drop("shard", "slot"))
    assert_balanced_and_contiguous(frame(stored_df.select("shard", "slot"), "slot"), 3)
    with pytest.raises(Exception, match="already exists"):
        write_shards(docs, out, 3)


@parametrize_queries(queries.shuffled_shards, on=("odd_corpus", "medium_dir"))
def test_stored_shards_contain_all_documents_in_slot_order(outcome, data_dir):
    contents = {
        doc_id: (text or "").encode() for doc_id, text in read_texts(data_dir).items()
    }
    actual = {
        doc_id: (row["size"], row["text_crc32"])
        for doc_id, row in collect_by_id(outcome.table).items()
    }
    assert actual == {
        doc_id: (len(content) + 1, zlib.crc32(content))
        for doc_id, content in contents.items()
    }
    assert_balanced_and_contiguous(outcome.frame("doc_id"), 16)
    files = Path(outcome.folder).rglob("part-*")
    slots_per_file = [pq.read_table(path)["slot"].to_pylist() for path in files]
    assert sum(map(len, slots_per_file)) == len(contents) and all(
        slots == sorted(slots) for slots in slots_per_file
    )
