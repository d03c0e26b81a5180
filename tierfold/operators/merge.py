"""Merge micro-clusters. All functions require valid summaries with unique ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.functions.arrays import label_components, iter_tiles
from tierfold.model import Clusters
from tierfold.operators.components import connected_components
from tierfold.operators.joins import lookup_join
from tierfold.operators.links import Link, WithinSigmas
from tierfold.operators.summaries import add_summaries
from tierfold.sources.tables import stage

MERGE_LINK = WithinSigmas()

# Models with more micro-clusters than this use the grid join instead of in-memory comparison.
MAX_DIRECT_CLUSTERS = 8_192


def find_linked_pairs(
    summaries: DataFrame, dims: int, link: Link = MERGE_LINK
) -> DataFrame:
    """Return each linked pair once, as ids ``a < b`` with the linkage criterion's measures."""
    forward_match = link.claims("a", "b", dims)
    reverse_match = link.claims_back(dims)
    candidates = link.grid(summaries, dims).candidates()
    pairs = candidates.where(
        f"(a_id < b_id OR NOT {reverse_match}) AND {forward_match}"
    )
    measures = [f"{sql} AS {name}" for name, sql in link.measures(dims).items()]
    return pairs.selectExpr(
        "least(a_id, b_id) AS a", "greatest(a_id, b_id) AS b", *measures
    )


@dataclass(frozen=True)
class MergeGroups:
    """Maps each linked ``cluster_id`` to ``group_id``, the smallest id in its connected component."""

    table: DataFrame
    at_most: int

    def attach(self, df: DataFrame, join_key: str = "cluster_id") -> DataFrame:
        """Add the ``group_id`` of the cluster in ``join_key``; unlinked clusters use their own id."""
        lookup = self.table.withColumnRenamed("cluster_id", join_key)
        joined = lookup_join(df, lookup, join_key, at_most=self.at_most)
        return joined.select(
            *df.columns, F.coalesce("group_id", join_key).alias("group_id")
        )

    def attach_sizes(self, summaries: DataFrame) -> DataFrame:
        """Add ``group_id`` and ``group_size``, the number of clusters in that group."""
        group_sizes = self.table.groupBy("group_id").count()
        joined = lookup_join(
            self.attach(summaries), group_sizes, "group_id", at_most=self.at_most
        )
        return joined.withColumn("group_size", F.coalesce("count", F.lit(1))).drop(
            "count"
        )

    def retirements(self) -> DataFrame:
        """Return ``cluster_id`` and ``merged_into`` for each id retired by the merge."""
        retired = self.table.where("group_id < cluster_id")
        return retired.withColumnRenamed("group_id", "merged_into")

    def merge(self, summaries: DataFrame, dims: int) -> DataFrame:
        """Aggregate summaries by group; ``merged_from`` is the number of source clusters."""
        cluster_count = F.count("*").alias("merged_from")
        merged = add_summaries(
            self.attach(summaries), ["group_id"], dims, cluster_count
        )
        return merged.withColumnRenamed("group_id", "cluster_id")


def find_groups(
    summaries: DataFrame,
    dims: int,
    link: Link = MERGE_LINK,
    after: MergeGroups | None = None,
) -> MergeGroups:
    """Group directly or transitively linked clusters into connected components.

    If ``after`` holds the merge that produced ``summaries``, only links involving a cluster that
    grew in that merge are searched.
    """
    grid = link.grid(summaries, dims)
    if after is not None:
        grid = grid.around(
            after.table.where("cluster_id = group_id")[["group_id"]], after.at_most
        )
    edges = grid.connecting_edges(link.claims("a", "b", dims))
    components, max_rows = connected_components(edges)
    return MergeGroups(components.toDF("cluster_id", "group_id"), max_rows)


def merge_until_converged(
    summaries: DataFrame, dims: int, link: Link = MERGE_LINK
) -> tuple[DataFrame, DataFrame]:
    """Merge until no links remain, since a merged cluster is wider and can form new links.

    Returns the final summaries, with the ``last_pass`` in which each grew (0 if never), and
    a mapping from every input ``cluster_id`` to its ``final_id``.
    """
    current = summaries.withColumn("last_pass", F.lit(0))
    passes, groups = [], None
    while (groups := find_groups(current, dims, link, after=groups)).at_most:
        passes.append(groups)
        last_pass = F.when(F.count("*") > 1, len(passes)).otherwise(F.max("last_pass"))
        merged = add_summaries(
            groups.attach(current), ["group_id"], dims, last_pass.alias("last_pass")
        )
        current = stage(merged.withColumnRenamed("group_id", "cluster_id"))

    # Compose the id mappings in reverse order, because later passes are smaller.
    id_mapping = passes.pop() if passes else groups
    for earlier_pass in reversed(passes):
        remapped = id_mapping.attach(earlier_pass.retirements(), "merged_into").drop(
            "merged_into"
        )
        table = stage(remapped.union(id_mapping.retirements()))
        id_mapping = MergeGroups(table, earlier_pass.at_most + id_mapping.at_most)
    return current, id_mapping.attach(summaries.select("cluster_id")).toDF(
        "cluster_id", "final_id"
    )


def model_group_ids(spark: SparkSession, micro: Clusters, link: Link) -> np.ndarray:
    """Return the group id of each micro-cluster, using the grid join only for large models."""
    if len(micro) <= MAX_DIRECT_CLUSTERS:
        return direct_group_ids(micro, link)
    summaries = stage(spark.createDataFrame(micro.to_arrow()))
    groups = find_groups(summaries, micro.dims, link).attach(
        summaries.select("cluster_id")
    )
    return groups.toArrow().sort_by("cluster_id")["group_id"].to_numpy()


def direct_group_ids(micro: Clusters, link: Link) -> np.ndarray:
    """Compute group ids in memory, which is cheaper than starting a Spark job for small models."""
    if len(micro) < 2:
        return micro.ids

    # A pair that fails on a subset of dimensions fails overall, so a few make a cheap prefilter.
    dims_by_range = np.argsort(-np.ptp(micro.centroids, axis=0))
    projected_1d, projected_top = (
        micro.projected(dims_by_range[:count]) for count in (1, 8)
    )
    roots = np.arange(len(micro))
    for tile in iter_tiles(len(micro), len(micro)):
        is_candidate = link.linked(
            projected_1d[tile, None], projected_1d[tile.start :], micro.dims
        )
        pairs = tile.start + np.argwhere(np.triu(is_candidate, 1))
        pairs = pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]
        if projected_top.dims < micro.dims:
            pairs = _filter_linked_pairs(pairs, projected_top, link, micro.dims)
        pairs = _filter_linked_pairs(pairs, micro, link, micro.dims)
        roots = label_components(len(micro), *roots[pairs].T)[roots]
    return micro.ids[roots]


def _filter_linked_pairs(
    pairs: np.ndarray, clusters: Clusters, link: Link, dims: int
) -> np.ndarray:
    is_linked = np.empty(len(pairs), bool)
    for tile in iter_tiles(len(pairs), clusters.dims):
        is_linked[tile] = link.linked(
            clusters[pairs[tile, 0]], clusters[pairs[tile, 1]], dims
        )
    return pairs[is_linked]
