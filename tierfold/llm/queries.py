"""Corpus queries over a folder of ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.llm import quality
from tierfold.llm.corpus import id_fold, read_corpus_table, select_texts
from tierfold.llm.decontamination import find_leaks
from tierfold.llm.filter_audit import FilterAudit
from tierfold.llm.language_model import score_texts
from tierfold.llm.mixing import mix_sources
from tierfold.llm.near_duplicates import SimilarityParams, find_duplicate_components
from tierfold.llm.neighbours import find_neighbours
from tierfold.llm.passages import find_passages, remove_passages
from tierfold.llm.secret_scan import DETECTORS, find_secrets
from tierfold.llm.sharding import write_shards
from tierfold.llm.token_store import (
    EncodingConfig,
    compute_checksums,
    read_token_store,
    write_token_store,
)
from tierfold.llm.toxicity import fit_toxicity
from tierfold.llm.vectors import infer_embedding_dims, filter_valid_vectors
from tierfold.llm.whitening import fit_whitening
from tierfold.sources.files import resolve_output_folder
from tierfold.sources.tables import stage, table_path

NUM_SHARDS = 16
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
QUANTIZATION_STEPS = 256
NUM_COMPONENTS = 4
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of 4-word shingles and flag the ones to keep."""
    return find_duplicate_components(
        _read_documents(spark, data_dir), SimilarityParams(shingle_words=4, percent=80)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = _read_documents(spark, data_dir)
    return remove_passages(docs, find_passages(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a baseline and a language model trained on 90% of the corpus."""
    return score_texts(_read_documents(spark, data_dir), held_out=id_fold(10) == 0)


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to weight sources more evenly, keeping the same total token count."""
    return mix_sources(_read_documents(spark, data_dir)).rows


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 25% of the labels held out."""
    docs = select_texts(_read_documents(spark, data_dir))
    held_out = id_fold(4) == 2
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, plus the spans of all secrets."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    def count_plaintext(kind: str) -> Column:
        return F.size(F.filter(plaintext_findings, lambda x: x.kind == kind)).cast(
            "long"
        )

    plaintext_findings = F.filter("secrets", lambda x: F.size(x.via) == 0)
    return find_secrets(
        select_texts(_read_documents(spark, data_dir)), whole_matches=True
    ).select(
        "doc_id",
        *(count_plaintext(kind).alias(f"n_{kind}") for kind in DETECTORS),
        F.sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write the documents as 16 shuffled shards of equal row count and return their manifest."""
    path = table_path(resolve_output_folder(spark, output_dir), "shards")
    content = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(_read_documents(spark, data_dir), path, NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that share an exact or near-exact passage with each document."""
    return find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str = "", tokenizer_dir: str = ""
) -> DataFrame:
    """Write token ids to ORC, then read back each document's position, length and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = resolve_output_folder(spark, output_dir)
    encoding = EncodingConfig(tokenizer_path, end_id=1, by_word=True)
    write_token_store(_read_documents(spark, data_dir), folder, encoding)
    return compute_checksums(read_token_store(spark, folder))


def quality_ledger(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write each document's quality metrics and failure bits, then apply the current policy."""
    path = table_path(resolve_output_folder(spark, output_dir), "quality_ledger")
    quality.compute_quality_metrics(_read_documents(spark, data_dir)).write.parquet(
        path
    )
    base_failed = ~quality.BASE_POLICY.accepts(F.col("failure_bits"))
    evaluated = quality.apply_policy(spark.read.parquet(path)).withColumn(
        "base_failed", base_failed
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that fail each quality rule and those recovered by removing it."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(_read_documents(spark, data_dir))
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened coordinates of each embedding, with fit diagnostics.

    Vectors are quantized to steps of 1/256 and deduplicated before fitting, so duplicates do not
    bias the components. ``deviation`` is a row's exact squared distance from the mean, times the
    square of the distinct vector count ``n``; it is null if it overflows a long.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    dims = infer_embedding_dims(embeddings)
    quantized = filter_valid_vectors(embeddings, dims).selectExpr(
        "vec_id",
        f"transform(embedding, c -> floor({QUANTIZATION_STEPS} * double(c))) AS embedding",
    )
    distinct_vectors = stage(quantized.select("embedding").distinct())
    model = fit_whitening(distinct_vectors, dims).leading(NUM_COMPONENTS)

    sums = (
        distinct_vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
    )
    totals = F.lit([total for _, total in sorted(sums.collect())]).cast("array<bigint>")
    n = F.lit(model.rows).cast("long")
    diffs = F.zip_with(
        "embedding", totals, lambda x, s: F.try_subtract(F.try_multiply(n, x), s)
    )
    deviation = F.aggregate(
        diffs, F.expr("0L"), lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    whitened = model.apply(quantized.withColumn("deviation", deviation))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(model.identity_error(distinct_vectors)).alias("identity_error"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return find_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def filter_interactions(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Report, per language, what each of five filters removes under every filter ordering."""
    labels = read_corpus_table(spark, data_dir, "labels")
    audit = FilterAudit(spark, resolve_output_folder(spark, output_dir), labels)
    return audit.catch_up(table_path(data_dir, "documents")).report()
