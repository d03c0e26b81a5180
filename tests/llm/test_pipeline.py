import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    random_words,
    say,
    read_arrow_table,
    make_edge_case_documents_df,
)
from tests.support import rows, parametrize_queries
from tierfold.llm import queries
from tierfold.llm.stages import run_stages
from tierfold.sources.tables import stage


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    clean_texts = [say(random_words(100, seed)) for seed in range(60)]
    bad_texts = [
        "too short",
        say(random_words(100, "loud")).upper(),
        clean_texts[0],
        say(replace_random_words(clean_texts[1].split(), 1, "copy")),
        say(random_words(70, "host"), random_words(80, "twice")[:30]),
    ]
    docs = make_documents_df(
        spark, clean_texts + bad_texts, sources=["small"] * 10 + ["large"] * 55
    )
    ids_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "source"]
        docs = stage(transform(spark, docs, odd_corpus))
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
    assert ids_by_stage["quality_rules"] == [*range(60), 62, 63, 64]
    assert ids_by_stage["near_duplicates"] == [*range(60), 64]
    assert ids_by_stage["decontamination"] == [*range(60)]
    assert 22 <= sum(doc_id < 10 for doc_id in ids_by_stage["source_mixing"]) <= 26
    assert (
        ids_by_stage["sharding"] == ids_by_stage["source_mixing"]
        and len(ids_by_stage["sharding"]) == 60
    )
    assert len({*rows(docs.select("shard", "slot"))}) == 60


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, odd_corpus):
    input_df = docs = make_edge_case_documents_df(spark)
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, odd_corpus))
    assert (
        set()
        < {*rows(docs.drop("shard", "slot"))}
        <= {*rows(input_df.drop("shard", "slot"))}
    )


@parametrize_queries(corpus_pipeline.run, on=("odd_corpus", "medium_dir"))
def test_pipeline_does_not_modify_retained_documents(outcome, data_dir):
    result = outcome.frame("shard", "slot")
    docs = read_arrow_table(data_dir).to_pandas()
    assert 0 < len(result.merge(docs)) == len(result) < len(docs)
    assert result.text.nunique() == result.doc_id.nunique()


def test_interrupted_run_resumes_and_writes_shards(spark, odd_corpus, tmp_path):
    input_counts = []

    def drop_min_doc_id(spark, docs, data_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 3:
            raise InterruptedError
        return docs.where(docs.doc_id != min(row.doc_id for row in docs.collect()))

    stages = [
        ("first", drop_min_doc_id),
        ("second", drop_min_doc_id),
        ("third", drop_min_doc_id),
        corpus_pipeline.STAGES[-1],
    ]
    with pytest.raises(InterruptedError):
        run_stages(spark, stages, odd_corpus, str(tmp_path))
    result, rerun_result = (
        run_stages(spark, stages, odd_corpus, str(tmp_path)) for _ in range(2)
    )
    assert [input_counts[0] - count for count in input_counts] == [0, 1, 2, 2]
    assert result.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert rows(result) == rows(rerun_result) and result.count() == input_counts[0] - 3
    assert len(pq.read_table(tmp_path / "shards.parquet")) == input_counts[0] - 3
    assert len([*tmp_path.glob("stages/*/documents.parquet")]) == 1
    with pytest.raises(ValueError, match="other stages"):
        run_stages(spark, stages[1:], odd_corpus, str(tmp_path))


@parametrize_queries(
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.temperature_mix,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.shuffled_shards,
    queries.benchmark_leaks,
    queries.stored_token_ids,
    queries.quality_ledger,
    corpus_pipeline.run,
    on=("empty_corpus",),
)
def test_empty_input_returns_empty_result(outcome):
    assert len(outcome.table) == 0 and outcome.table.schema.names[0] == "doc_id"


@pytest.mark.parametrize(
    "apply, shuffles",
    [(corpus_pipeline.filter_by_quality, 0), (corpus_pipeline.shard, 2)],
)
def test_quality_rules_and_sharding_stay_in_the_jvm(spark, medium_dir, apply, shuffles):
    result = apply(
        spark, spark.read.parquet(f"{medium_dir}/documents.parquet"), medium_dir
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange") == shuffles and plan.count("regexp_extract_all") <= 1
