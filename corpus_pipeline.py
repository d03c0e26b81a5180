"""Pipeline that turns raw documents into shuffled training shards, persisting each stage.

Each stage takes ``(spark, docs, data_dir)``. All but the last preserve the input columns, and
handle null, empty and duplicate rows as documented by their operators. Extra columns of any name
are passed through, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfold.llm.corpus import read_corpus_table
from tierfold.llm.decontamination import drop_leaks
from tierfold.llm.mixing import resample
from tierfold.llm.near_duplicates import SimilarityParams, drop_near_duplicates
from tierfold.llm.quality import filter_by_policy
from tierfold.llm.sharding import shuffle_into_shards
from tierfold.llm.stages import run_stages
from tierfold.sources.files import resolve_output_folder

NUM_SHARDS = 16


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group, and one row per id."""
    return drop_near_duplicates(docs, SimilarityParams(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table in ``data_dir``."""
    return drop_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, keeping the same token budget."""
    return resample(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Globally shuffle all rows, including duplicates, and assign each a ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Run all stages on ``documents`` in ``data_dir``, each reading the previous stage's output.

    Shards are written to ``output_dir``. Pass the same directory to resume an interrupted run.
    """
    return run_stages(spark, STAGES, data_dir, resolve_output_folder(spark, output_dir))
