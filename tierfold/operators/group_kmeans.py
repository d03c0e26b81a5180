"""Per-group k-means (for example, per source), fitted for all groups at once.

The centres are a table keyed by group. Each iteration joins them to the points, which are packed
into blocks of bounded size, and aggregates by group and cluster. Converged groups are excluded
from later iterations, and no per-group data is collected to the driver.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfold.functions.arrays import may_overflow, to_list_array
from tierfold.functions.centres import choose_centres
from tierfold.functions.scoring import nearest_centre
from tierfold.functions.vectors import (
    map_dims,
    sum_vectors,
    uniform_hash,
    normalise_signed_zeros,
)
from tierfold.model import PointBatch
from tierfold.operators.group_passes import Row, derive_columns, pack_into_blocks
from tierfold.operators.joins import semi_join_keys, lookup_join, choose_num_partitions
from tierfold.operators.kmeans import MAX_STEPS, ConvergenceError
from tierfold.sources.tables import stage

# Each group is initialised from the best of a few k-means++ trials on this many vectors per centre.
ROWS_PER_CENTRE = 50
NUM_INIT_TRIALS = 4

# Partial aggregates per block and cluster, with the farthest point's squared distance (``gap``)
# and ``features``.
_PARTIALS_SCHEMA = (
    "partials array<struct<number int, n bigint, moved bigint, sums array<double>, "
    "gap double, features array<double>>>"
)
_LABELS_SCHEMA = "labels array<struct<point_id bigint, cluster_id bigint>>"


class GroupKMeans(NamedTuple):
    """``labels`` has each point's ``cluster_id`` and group's ``k``; ``centres`` has the means."""

    labels: DataFrame
    centres: DataFrame


def kmeans_per_group(
    points: DataFrame,
    key: str,
    k: int,
    dims: int,
    tolerance: float = 0.005,
    seed: int = 0,
) -> GroupKMeans:
    """Fit ``k`` non-empty clusters per value of ``key``, or one per distinct vector if fewer.

    Null keys form their own group. A group has converged when at most a fraction ``tolerance`` of
    its points are closer to another cluster's mean than to their own.
    """
    if k < 1:
        raise ValueError(f"K must be at least 1, not {k}")
    # Wrap the key in a struct to make joins on it null-safe.
    vector = normalise_signed_zeros("features", dims).alias("features")
    grouped = points.select(F.struct(key).alias("group"), "point_id", vector)
    group_sizes = stage(grouped.groupBy("group").agg(F.count("*").alias("total")))
    num_groups = group_sizes.count()
    width = 2 * k * dims
    with_sizes = lookup_join(grouped, group_sizes, "group", at_most=num_groups)
    blocks = stage(pack_into_blocks(with_sizes, "total", dims).drop("blocks"))

    point_id = F.col("point_id").cast(grouped.schema["point_id"].dataType)
    by_vector = blocks.selectExpr("group", "inline(points)").groupBy(
        "group", "features"
    )
    vectors = by_vector.agg(
        F.min(point_id).alias("point_id"), F.count("*").alias("point_weight")
    )
    states = stage(_init_group_states(vectors, num_groups, k, dims, seed))
    num_active = num_groups
    converged = []
    active_blocks = blocks
    num_staged_groups = num_groups
    while num_active or not converged:
        if len(converged) == MAX_STEPS:
            raise ConvergenceError(
                f"{num_active} groups have not settled after {MAX_STEPS} steps"
            )
        if 2 * num_active < num_staged_groups:
            active_blocks = stage(
                semi_join_keys(active_blocks, states[["group"]], num_active)
            )
            num_staged_groups = num_active
        joined = lookup_join(
            active_blocks,
            states.drop("sizes"),
            "group",
            at_most=num_active,
            width=width,
        )
        step_result = stage(
            states.join(_step(joined.where("k IS NOT NULL"), dims), "group")
        )
        has_converged = F.expr(f"nvl(moved <= {tolerance}D * total, false)")
        converged.append(step_result.where(has_converged).select(*states.columns))
        states = _update_centres(step_result.where(~has_converged))
        num_active = states.count()

    fitted = stage(reduce(DataFrame.union, converged))
    joined = lookup_join(
        blocks, fitted["group", "k", "before"], "group", at_most=num_groups, width=width
    )
    labelled = derive_columns(joined, _assign_labels, _LABELS_SCHEMA, dims).selectExpr(
        "group", "k", "inline(labels)"
    )
    centres = fitted.selectExpr(
        "group", "sizes", "posexplode(centres) AS (number, centre)"
    )
    return GroupKMeans(
        labelled.select(point_id, "group.*", "k", "cluster_id"),
        centres.selectExpr(
            "group.*", "bigint(number) cluster_id", "sizes[number] AS n", "centre"
        ),
    )


def _init_group_states(
    vectors: DataFrame, num_groups: int, k: int, dims: int, seed: int
) -> DataFrame:
    """Build each group's initial state: its ``k`` and its ``centres``.

    ``before`` and ``sizes`` start as null. Once the centres are the means of a complete
    clustering, they hold the centres that produced that clustering and its cluster sizes.
    """

    def init_centres(sample: pa.Table) -> pa.Table:
        centres = choose_centres(
            PointBatch.from_arrow(sample, dims).in_id_order(), k, seed, NUM_INIT_TRIALS
        )
        centres_array = pa.ListArray.from_arrays(
            [0, len(centres)], to_list_array(centres)
        )
        return pa.table({"group": sample["group"].take([0]), "centres": centres_array})

    sampling_key = -F.log1p(-uniform_hash("point_id", seed)) / F.col("point_weight")
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(sampling_key, "point_id")
    )
    sample = vectors.withColumn("turn", rank).where(
        F.col("turn") <= ROWS_PER_CENTRE * k
    )
    repartitioned = sample.repartition(
        choose_num_partitions(vectors.sparkSession, num_groups // 50 + 4), "group"
    )
    schema = vectors.selectExpr(
        "group", "cast(NULL AS array<array<double>>) AS centres"
    ).schema
    return (
        repartitioned.groupBy("group")
        .applyInArrow(init_centres, schema.toNullable())
        .withColumns(
            {"k": F.size("centres"), "before": F.expr("if(false, centres, NULL)")}
        )
        .withColumn("sizes", F.lit(None).cast("array<bigint>"))
    )


def _assign_labels(block: Row) -> dict:
    cluster_ids = nearest_centre(block.points.vectors, block.before)
    return {
        "labels": pa.table({"point_id": block.points.ids, "cluster_id": cluster_ids})
    }


@may_overflow
def _compute_partials(block: Row) -> dict:
    labels = nearest_centre(block.points.vectors, block.centres)
    order = labels.argsort(kind="stable")
    labels = labels[order]
    vectors = block.points.vectors[order]
    cluster_ids, starts, counts = np.unique(
        labels, return_index=True, return_counts=True
    )
    reassigned = pa.nulls(len(cluster_ids), pa.int64())
    if block.before is not None:
        reassigned = np.add.reduceat(
            nearest_centre(vectors, block.before) != labels, starts, dtype=int
        )

    sq_distances = sum(np.square(vectors - block.centres[labels]).T)
    farthest_idx = np.flatnonzero(
        ~(sq_distances < np.maximum.reduceat(sq_distances, starts).repeat(counts))
    )
    farthest_idx = farthest_idx[
        np.lexsort([*vectors[farthest_idx].T[::-1], labels[farthest_idx]])
    ]
    farthest_idx = farthest_idx[
        labels[farthest_idx].searchsorted(cluster_ids, side="right") - 1
    ]
    totals = {
        "n": counts,
        "moved": reassigned,
        "sums": to_list_array(np.add.reduceat(vectors, starts)),
    }
    farthest = {
        "gap": sq_distances[farthest_idx],
        "features": to_list_array(vectors[farthest_idx]),
    }
    return {"partials": pa.table({"number": cluster_ids, **totals, **farthest})}


def _step(joined: DataFrame, dims: int) -> DataFrame:
    """Aggregate each group's non-empty ``clusters`` and count points ``moved`` since ``before``."""
    partials = derive_columns(
        joined, _compute_partials, _PARTIALS_SCHEMA, dims
    ).selectExpr("group", "inline(partials)")
    agg_exprs = (
        "sum(n) AS n",
        "sum(moved) AS moved",
        "max(struct(gap, features)) AS farthest",
    )
    totals = sum_vectors(
        partials, ["group", "number"], dims, *map(F.expr, agg_exprs), sums="sums[{j}]"
    )
    cluster_expr = (
        f"struct(number, n, {map_dims('sums[{j}] / n', dims)} AS mean, farthest)"
    )
    return totals.groupBy("group").agg(
        F.expr(f"sort_array(collect_list({cluster_expr})) AS clusters"),
        F.sum("moved").alias("moved"),
        F.sum("n").alias("total"),
    )


def _update_centres(step_result: DataFrame) -> DataFrame:
    """Set the centres to the cluster means, reseeding empty clusters with the farthest points."""
    farthest_points = (
        "slice(sort_array(clusters.farthest, false).features, 1, k - size(clusters))"
    )
    return step_result.selectExpr(
        "group",
        f"concat(clusters.mean, {farthest_points}) AS centres",
        "k",
        "if(size(clusters) = k, centres, NULL) AS before",
        "clusters.n AS sizes",
    )
