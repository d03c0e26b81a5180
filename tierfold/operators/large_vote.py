"""Cluster assignment by per-dimension voting when both points and clusters are large tables.

In each dimension, clusters are sorted by centroid and range-partitioned into strips. A bounded
index routes each feature value to the few strips that may contain its best-matching cluster.
The cost is that of a sort rather than a cross join of points and clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.arrays import to_matrix
from tierfold.functions.envelope import (
    LINE_DTYPE,
    RANGE_DTYPE,
    Envelope,
    build_leaf_ranges,
    z_of,
)
from tierfold.functions.scoring import Vote
from tierfold.functions.vectors import map_dims
from tierfold.model import Clusters
from tierfold.operators.assign import MICRO_RULE, nearest
from tierfold.operators.joins import lookup_join, probe_groups
from tierfold.operators.ordering import with_position
from tierfold.operators.summaries import explode_dimensions, with_moments
from tierfold.sources.tables import stage

# Clusters per strip. Strips grow beyond this size if the index would otherwise exceed MAX_STRIPS.
STRIP_ROWS = 1 << 15
MAX_STRIPS = 1 << 18


def vote_by_envelope(
    points: DataFrame, summaries: DataFrame, dims: int, rule: Vote = MICRO_RULE
) -> DataFrame:
    """Assign points to clusters by voting, for any number of clusters.

    The result is identical to :func:`tierfold.operators.assign.nearest` with a vote rule.
    Both points and summaries must be valid and have unique ids.
    """
    moments = with_moments(summaries, dims).selectExpr(
        "bigint(cluster_id)", "centroid", "sigma"
    )
    moments = stage(moments)
    if not (num_clusters := moments.count()):
        return nearest(points, Clusters.empty(dims), rule)

    points = stage(points.drop("cluster_id", "accepted", *rule.measures))
    strips = _build_strips(
        moments, max(STRIP_ROWS, -(-num_clusters * dims // MAX_STRIPS))
    )
    schema = "point_id bigint, dim int, z double, id bigint"
    candidates = probe_groups(
        _assign_values_to_strips(points, strips, dims),
        strips,
        "strip",
        _best_in_strip,
        schema,
    )

    # Repartition by point once so that all three aggregations share one shuffle.
    by_point_dim = candidates.repartition("point_id").groupBy("point_id", "dim")
    vote_counts = (
        by_point_dim.agg(F.expr("min(struct(z, id)).id AS id"))
        .groupBy("point_id", "id")
        .count()
    )
    winners = vote_counts.groupBy("point_id").agg(
        F.expr("min_by(id, struct(-count, id)) AS cluster_id"),
        F.expr("int(max(count)) AS votes"),
    )
    moments_lookup = moments.toDF("cluster_id", "_centroid", "_sigma")
    assigned = stage(points.join(winners, "point_id"))
    z_scores_sql = map_dims("abs(features[{j}] - _centroid[{j}]) / _sigma[{j}]", dims)
    return lookup_join(
        assigned, moments_lookup, "cluster_id", at_most=num_clusters, width=1 + 2 * dims
    ).select(
        *points.columns,
        "cluster_id",
        "votes",
        F.expr(f"array_max({z_scores_sql}) AS max_z"),
        F.expr(f"max_z <= {rule.limit}D AS accepted"),
    )


def _build_strips(moments: DataFrame, strip_size: int) -> DataFrame:
    """Return one row per cluster and dimension with its ``strip`` id. Strips never span dimensions."""
    renamed = moments.withColumnRenamed("cluster_id", "id")
    exploded = explode_dimensions(
        renamed, ["id"], [], centroid="centroid", sigma="sigma"
    )
    numbered, _ = with_position(exploded, "dim", *LINE_DTYPE.names)
    return stage(
        numbered.selectExpr(*exploded.columns, f"dim + pos DIV {strip_size} AS strip")
    )


def _assign_values_to_strips(
    points: DataFrame, strips: DataFrame, dims: int
) -> DataFrame:
    """Return one row per point, feature ``value`` and candidate ``strip`` to search."""
    line = F.struct(*LINE_DTYPE.names)
    strip_stats = strips.groupBy("strip", "dim").agg(
        F.min("centroid"),
        F.max("centroid"),
        F.max_by(line, "sigma"),
        F.min_by(line, "id"),
    )
    entries = sorted(
        (*row[:2], (*row[2:4], *map(tuple, row[4:]))) for row in strip_stats.collect()
    )
    strip_index = np.array(
        entries, [("strip", np.int64), ("dim", np.int64), ("range", RANGE_DTYPE)]
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strips_by_dim = [strip_index[strip_index["dim"] == dim] for dim in range(dims)]
        envelopes = [Envelope(dim_strips["range"]) for dim_strips in strips_by_dim]
        for batch in batches:
            point_ids = batch["point_id"].to_numpy()
            columns = to_matrix(batch["features"], dims).T
            for values, dim_strips, envelope in zip(
                columns.astype(float), strips_by_dim, envelopes
            ):
                rows, strip_positions = envelope.contenders(values)
                output_arrays = [
                    point_ids[rows],
                    dim_strips["strip"][strip_positions],
                    values[rows],
                ]
                yield pa.record_batch(output_arrays, ["point_id", "strip", "value"])

    point_features = points.selectExpr("bigint(point_id)", "features")
    return stage(
        point_features.mapInArrow(
            route_batches, "point_id bigint, strip bigint, value double"
        )
    )


def _best_in_strip(visits: pa.Table, strip: pa.Table) -> pa.Table:
    ranges = build_leaf_ranges(*(strip[name].to_numpy() for name in LINE_DTYPE.names))
    unique_values, inverse = np.unique(visits["value"].to_numpy(), return_inverse=True)
    winners = ranges["first"][Envelope(ranges).contenders(unique_values)[1]]
    return pa.table(
        {
            "point_id": visits["point_id"],
            "dim": pa.repeat(strip["dim"][0], len(visits)),
            "z": z_of(unique_values, winners)[inverse],
            "id": winners["id"][inverse],
        }
    )
