"""Checkpointed corpus pipelines: an interrupted run resumes after its last completed stage."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierfold.llm.corpus import read_corpus_table
from tierfold.llm.sharding import write_assigned_shards
from tierfold.sources import files
from tierfold.sources.tables import SCRATCH_OPTIONS, table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run or resume the stages and write the result to the ``shards`` table in ``output_dir``.

    The last stage must return ``shard`` and ``slot`` columns. A stage's output is deleted once the
    next stage completes, unless an earlier run wrote it. Raises ``ValueError`` if ``output_dir``
    holds a run with different stages or a different ``data_dir``.
    """
    run_config = [data_dir, *(name for name, _ in stages)]
    shards_path = table_path(output_dir, "shards")
    checkpoint_paths = [
        f"{output_dir}/stages/{index}.json" for index in range(len(stages))
    ]
    num_completed = sum(files.exists(spark, path) for path in checkpoint_paths)
    if num_completed:
        checkpoint = json.loads(
            files.read_text(spark, checkpoint_paths[num_completed - 1])
        )
        if checkpoint["setup"] != run_config:
            raise ValueError(f"{output_dir} holds a run of other stages or documents")
    if num_completed < len(stages) and files.exists(spark, shards_path):
        raise FileExistsError(f"{shards_path} was written by another job")

    def read_stage_output(path: str) -> DataFrame:
        schema = StructType.fromJson(checkpoint["schema"])
        return spark.read.schema(schema).parquet(path).to(schema)

    cleanup_previous = None
    for index, (_, transform) in enumerate(stages[num_completed:], num_completed):
        docs = (
            read_stage_output(checkpoint["path"])
            if index
            else read_corpus_table(spark, data_dir, "documents")
        )
        staging_dir, cleanup = files.create_unique_folder(spark, f"{output_dir}/stages")
        with files.scratch_scope(spark):
            result, path = transform(spark, docs, data_dir), table_path(
                staging_dir, "documents"
            )
            if index + 1 < len(stages):
                result.write.options(**SCRATCH_OPTIONS).parquet(path)
            else:
                write_assigned_shards(result, path)
        checkpoint = {
            "setup": run_config,
            "path": path,
            "schema": result.schema.toNullable().jsonValue(),
        }
        files.publish_text(spark, checkpoint_paths[index], json.dumps(checkpoint))
        if cleanup_previous:
            cleanup_previous()
        cleanup_previous = cleanup
    if not files.exists(spark, shards_path):
        files.publish_folder(spark, checkpoint["path"], shards_path)
    return read_stage_output(shards_path)
