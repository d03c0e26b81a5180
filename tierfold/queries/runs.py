"""Queries that audit, clean up and finalize a stored run from its logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfold.operators import run_logs
from tierfold.plans import jobs
from tierfold.queries.inputs import DIMS
from tierfold.sources.files import resolve_output_folder
from tierfold.sources.tables import read_table, write_table
from tierfold.sources.text import read_lines


def _read_run_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, f"run_{name}") for name in names]


def round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-tier totals after each round from the membership and merge logs."""
    return run_logs.round_counts(
        *_read_run_tables(spark, data_dir, "members", "merges")
    )


def audit_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summaries that are stale, missing, invalid or inconsistent with the membership log."""
    return run_logs.audit_micro_clusters(
        *_read_run_tables(spark, data_dir, "clusters", "members", "merges"), DIMS
    )


def resolve_merge_chains(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write a direct mapping from each retired micro-cluster id to its current live id."""
    id_mapping = run_logs.resolve_live_ids(read_table(spark, data_dir, "run_merges"))
    return write_table(id_mapping, resolve_output_folder(spark, output_dir), "live_ids")


def drop_compressed_points(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write the retained set, excluding points that have since been assigned to a cluster."""
    unassigned = run_logs.get_unassigned_retained(
        *_read_run_tables(spark, data_dir, "retained", "members")
    )
    return write_table(
        unassigned, resolve_output_folder(spark, output_dir), "purged_retained"
    ).drop("features")


def final_labels(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Write each point's primary cluster id, assigned directly or by absorption, or -1 if unassigned."""
    labels = jobs.label_run(spark, data_dir, DIMS).select(
        "point_id", "tier", "cluster_id"
    )
    return write_table(labels, resolve_output_folder(spark, output_dir), "labels")


def finish_run_report(
    spark: SparkSession, data_dir: str, output_dir: str = "", single_file: bool = False
) -> DataFrame:
    """Finalize an interrupted run: absorb micro-clusters, label points and return the written report."""
    output_path = resolve_output_folder(spark, output_dir)
    report_path = jobs.finish_run(
        spark, data_dir, output_path, dims=DIMS, single_file=single_file
    )
    return read_lines(spark, report_path).withColumnRenamed("line_no", "ordinal")
