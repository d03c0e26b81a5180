"""Queries that pair, merge and absorb the micro-clusters of a stored run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfold.functions.scoring import Mahalanobis
from tierfold.operators.assign import match_micro_to_primary
from tierfold.operators.joins import lookup_join
from tierfold.operators.links import TightUnion, WithinDistance
from tierfold.operators.merge import (
    find_groups,
    find_linked_pairs,
    merge_until_converged,
)
from tierfold.operators.summaries import is_valid_summary, sums_by_dimension
from tierfold.plans.updates import consolidate
from tierfold.queries import inputs
from tierfold.queries.inputs import DIMS
from tierfold.sources.files import resolve_output_folder
from tierfold.sources.tables import read_table, write_table, write_tables
from tierfold.sources.versions import VersionStore


def merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster pairs within three sigmas of either cluster, flagging whose sigmas matched."""
    return find_linked_pairs(inputs.run_clusters(spark, data_dir), DIMS)


def approx_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate id pairs for callers that tolerate false negatives. The grid join is exact."""
    return merge_candidates(spark, data_dir).select("a", "b")


def pooled_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster pairs whose merged sigma would be at most 20 in every dimension."""
    return find_linked_pairs(
        inputs.run_clusters(spark, data_dir), DIMS, TightUnion(max_sigma=20)
    )


def mahalanobis_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster pairs within the Mahalanobis threshold, using either cluster's sigmas."""
    return find_linked_pairs(
        inputs.run_clusters(spark, data_dir), DIMS, WithinDistance()
    )


def merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and size of each cluster's connected component in the merge candidate graph."""
    clusters = inputs.run_clusters(spark, data_dir)
    grouped = find_groups(clusters, DIMS).attach_sizes(clusters.select("cluster_id"))
    return grouped.select("cluster_id", "group_id", "group_size")


def merge_summaries(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Run one merge pass, write the merged summaries and retired ids, and quarantine invalid rows."""
    clusters = inputs.run_clusters(spark, data_dir)
    groups = find_groups(clusters, DIMS)
    tables = write_tables(
        resolve_output_folder(spark, output_dir),
        merged_clusters=groups.merge(clusters, DIMS),
        retired_ids=groups.retirements(),
        quarantine=read_table(spark, data_dir, "run_clusters").where(
            ~is_valid_summary(DIMS)
        ),
    )
    return sums_by_dimension(tables["merged_clusters"], ["cluster_id"], "merged_from")


def merge_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Merge until no candidate pairs remain, and map each input cluster to its final cluster."""
    merged, id_mapping = merge_until_converged(
        inputs.run_clusters(spark, data_dir), DIMS
    )
    stored = write_table(
        merged, resolve_output_folder(spark, output_dir), "merged_clusters"
    )
    final_clusters = stored.selectExpr(
        "cluster_id AS final_id", "n AS final_n", "last_pass"
    )
    return lookup_join(id_mapping, final_clusters, "final_id").select(
        "cluster_id", *final_clusters.columns
    )


def absorb_micro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag micro-clusters within three sigmas of the primary cluster selected by voting."""
    matches = match_micro_to_primary(
        inputs.run_clusters(spark, data_dir), inputs.primary(spark, data_dir)
    )
    return matches.select("cluster_id", "n", "primary_id", "max_z", "absorbed")


def absorb_micro_mahalanobis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag micro-clusters within the Mahalanobis threshold of their nearest primary cluster."""
    clusters = inputs.run_clusters(spark, data_dir)
    primary = inputs.primary(spark, data_dir)
    matches = match_micro_to_primary(clusters, primary, Mahalanobis())
    return matches.select("cluster_id", "n", "primary_id", "distance", "absorbed")


def consolidate_into_primary(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Merge micro-clusters, absorb matches into the primary clusters, and publish a model version."""
    store = VersionStore(spark, resolve_output_folder(spark, output_dir))
    primary = inputs.primary(spark, data_dir)
    clusters = inputs.run_clusters(spark, data_dir)
    consolidated = store.table(
        "primary_clusters", consolidate(store, primary, clusters)
    )
    return sums_by_dimension(
        consolidated, ["cluster_id"], "absorbed_clusters", "absorbed_points"
    )
