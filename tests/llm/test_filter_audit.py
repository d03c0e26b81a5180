import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    random_words,
    run_sql,
    say,
)
from tests.support import assert_same_table, rows
from tierfold.llm.filter_audit import FilterAudit
from tierfold.llm.queries import filter_interactions
from tierfold.llm.queries_sql import FILTER_INTERACTIONS
from tierfold.sources import files

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Each pair has one text on either side of a filter's threshold.
BORDERLINE_TEXTS = [
    *(say(random_words(count, "length")) for count in (200, 199)),
    *(
        say(random_words(100, "variety") * 2, random_words(100, "variety")[:extra])
        for extra in (0, 1)
    ),
    *("ABC" + "😀" * num_emoji for num_emoji in (97, 96)),
    *(say(random_words(200, "signs"), [symbol]) for symbol in ("<", "|")),
]


def table(schema, records):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def write_input_batch(folder, batch_no, records):
    docs = table(DOCUMENTS_SCHEMA, records)
    for name in (
        *CONFLICTING_COLUMNS,
        "mask",
        "words",
        "digest",
        "good",
        "toxic",
        "documents",
        "holds",
    ):
        docs = docs.append_column(name, pa.repeat("mine", len(docs)))
    (folder / "documents.parquet").mkdir(exist_ok=True)
    pq.write_table(docs, folder / "documents.parquet" / f"part-{batch_no}.parquet")


def label(folder, records=()):
    pq.write_table(table(LABELS_SCHEMA, records), folder / "labels.parquet")


def make_audit(spark, folder, **settings):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return FilterAudit(spark, f"{folder}/audit", labels, **settings)


def test_query_matches_sql(spark, medium_dir):
    result = filter_interactions(spark, medium_dir).toArrow()
    assert len(result) == 4 * 120 * 5
    assert_same_table(result, run_sql(FILTER_INTERACTIONS, medium_dir))


def test_shuffled_edge_case_rows_match_sql_across_micro_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tierfold.sources.upserts.COMPACT_EVERY", 2)
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *BORDERLINE_TEXTS]
    ids = [None, *range(-20, 60)]
    langs = [None, "", "en", "de"]
    records = [
        (rng.choice(ids), text, rng.choice(langs)) for text in texts * 4 + ["hot"] * 50
    ]
    records += records[:20] + [
        (-99, "hot", "en"),
        (-99, "hot", "de"),
        (-99, "hot", "de"),
    ]
    rng.shuffle(records)
    for batch_no in range(4):
        write_input_batch(tmp_path, batch_no, records[batch_no::4])
    label_values = [None, 0, 1]
    label(
        tmp_path,
        [
            (rng.choice(ids), rng.choice(label_values), rng.choice(label_values))
            for _ in range(120)
        ],
    )
    audit = make_audit(spark, tmp_path).catch_up(f"{tmp_path}/documents.parquet")
    assert (
        audit.state.count == 4
        and audit.changes().where("kind = 'retracted'").count() > 0
    )
    assert_same_table(audit.report().toArrow(), run_sql(FILTER_INTERACTIONS, tmp_path))


def test_smaller_id_retracts_canonical_document_after_crash_and_restart(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("made-up failure")

    clean_text = say(random_words(200, "clean"))
    path = f"{tmp_path}/documents.parquet"
    label(tmp_path, [(7, 1, 0)])
    write_input_batch(tmp_path, 0, [(7, clean_text, "en"), (9, clean_text, "en")])
    expected_before = [("en", 0, True, False, 1), ("en", 16, False, False, 1)]
    assert (
        rows(make_audit(spark, tmp_path).catch_up(path).counters()) == expected_before
    )

    write_input_batch(tmp_path, 1, [(3, clean_text, "de")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(files, "publish_text", crash)
        make_audit(spark, tmp_path).catch_up(path)
    audit = make_audit(spark, tmp_path).catch_up(path)
    audit.process(spark.read.parquet(path), epoch=1)
    assert rows(
        audit.changes().where("epoch = 1").select("kind", "part", "mask", "documents")
    ) == [
        ("added", "de", 0, 1),
        ("recounted", "en", 16, 1),
        ("retracted", "en", 0, -1),
    ]
    expected_after = [
        ("de", 0, False, False, 1),
        ("en", 16, False, False, 1),
        ("en", 16, True, False, 1),
    ]
    assert (
        rows(audit.counters()) == expected_after
        and audit.state.table("holders").count() == 1
    )


def test_empty_input_produces_empty_report(spark, tmp_path):
    write_input_batch(tmp_path, 0, [])
    label(tmp_path)
    result = filter_interactions(spark, str(tmp_path)).toArrow()
    assert len(result) == 0
    assert_same_table(result, run_sql(FILTER_INTERACTIONS, tmp_path))


def test_custom_filters_and_grouping_column(spark, tmp_path, as_if_large):
    as_if_large()
    label(tmp_path, [(doc_id, 1, 0) for doc_id in range(30)])
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "string(id % 20) AS text", "'web' AS source"
    )
    audit = make_audit(
        spark, tmp_path, by="source", text_filters={"L": "length(text) > 1"}
    )
    audit.process(docs, epoch=0)
    assert rows(audit.report()) == [
        ("web", "EL", 1, 20, 20, 0, 10, 10, 0, 30),
        ("web", "EL", 2, 10, 10, 10, 10, 10, 0, 30),
        ("web", "LE", 1, 20, 20, 0, 10, 10, 0, 30),
        ("web", "LE", 2, 10, 10, 10, 10, 10, 0, 30),
    ]
    with pytest.raises(ValueError, match="other filters"):
        make_audit(spark, tmp_path)
    with pytest.raises(ValueError, match="own letter"):
        make_audit(spark, tmp_path, text_filters={"E": "true"})
