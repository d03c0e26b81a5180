"""Connected components by repeated contraction, in a logarithmic number of passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.arrays import label_components
from tierfold.operators.joins import lookup_join
from tierfold.sources.tables import stage

# Contract the graph until it has at most this many edges, then finish in a single task.
MAX_TASK_EDGES = 500_000


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Label each ``node`` of the edges ``a``-``b`` with the smallest id in its ``component``.

    Returns the staged table and an upper bound on its row count.
    """
    edges = stage(edges.select("a", "b").where("a != b"))
    edge_counts, leader_maps = [edges.count()], []
    while edge_counts[-1] > MAX_TASK_EDGES:
        leader_maps.append(stage(_elect_leaders(edges, seed=len(leader_maps))))
        edges = stage(_contract_edges(edges, leader_maps[-1], 2 * edge_counts[-1]))
        edge_counts.append(edges.count())

    components = stage(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
    )
    for leader_map, num_edges in reversed(list(zip(leader_maps, edge_counts[1:]))):
        leader_components = components.withColumnRenamed("node", "leader")
        joined = lookup_join(
            leader_map, leader_components, "leader", at_most=2 * num_edges
        )
        components = stage(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        )
    if leader_maps:
        min_nodes = stage(
            components.groupBy("component").agg(F.min("node").alias("smallest"))
        )
        with_min_node = lookup_join(components, min_nodes, "component")
        components = stage(with_min_node.selectExpr("node", "smallest AS component"))
    return components, 2 * edge_counts[0]


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest hash among itself and its neighbours.

    Ordering by id instead of hash would shrink a chain of ascending ids by only one node per pass
    (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    leader_expr = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS leader"
    candidates = edges.selectExpr(leader_expr, "explode(array(a, b)) AS node")
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(leader, xxhash64(leader, {seed})) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, max_nodes: int) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = lookup_join(
            edges,
            leaders.withColumnRenamed("node", endpoint),
            endpoint,
            at_most=max_nodes,
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, index = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = label_components(len(nodes), *index.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
