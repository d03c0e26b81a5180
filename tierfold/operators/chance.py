"""Adjusted mutual information (Vinh, Epps and Bailey, JMLR 2010)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.sources.tables import stage

# Tail cutoff for the overlap distribution. By Bernstein's inequality, the truncated overlaps have a
# total probability below exp(-_TAIL), which is negligible at double precision.
_TAIL = 100


def expected_cell_information(a: int, b: int, total: int) -> float:
    """Return one cell's expected mutual information term for groups of sizes ``a`` and ``b``.

    Over all permutations, the groups' overlap is hypergeometric. Its probabilities are computed
    from ratios of consecutive terms, which unlike factorials stay precise for any number of points.
    """
    mean = a * b / total
    radius = 2 * _TAIL / 3 + math.sqrt(2 * _TAIL * mean)
    low = max(0, a + b - total, math.floor(mean - radius))
    high = min(a, b, math.ceil(mean + radius))
    overlaps = np.arange(low, high + 1, dtype=float)
    k = overlaps[:-1]
    log_ratios = np.log((a - k) * (b - k) / ((k + 1) * (total - a - b + k + 1)))
    log_weights = np.append(0, log_ratios.cumsum())
    weights = np.exp(log_weights - log_weights.max())
    # Subtracting (overlaps - mean) preserves the expectation and makes every term non-negative.
    information = overlaps * np.log(np.maximum(overlaps, 1) / mean) - (overlaps - mean)
    return float(weights @ information / weights.sum() / total)


def adjusted_mutual_information(cells_df: DataFrame) -> DataFrame:
    """Compute the adjusted mutual information (AMI) of a contingency table.

    Returns one row with ``points``, ``mutual_info``, ``expected_info`` and ``ami``. ``ami`` is 1 if
    both labelings group the points identically, otherwise 0 if either is constant. It is about 0
    for independent labelings with any number of groups. All three metrics are null for empty input.

    The expectation depends only on the group sizes, and ``n`` points allow fewer than ``sqrt(2n)``
    distinct sizes. Cluster sizes are sent to every task; label sizes are partitioned across tasks.
    """
    cells_df = stage(cells_df.select("label", "cluster_id", "points"))

    def count_by_size(group_col: str) -> DataFrame:
        marginals_df = cells_df.groupBy(group_col).agg(F.sum("points").alias("size"))
        return marginals_df.groupBy("size").agg(F.count("*").alias("groups"))

    sizes, counts = (
        column.to_numpy() for column in count_by_size("cluster_id").toArrow().columns
    )
    total = int(sizes @ counts)
    num_clusters = int(counts.sum())

    def add_expected_info(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            per_label = [
                counts
                @ [
                    expected_cell_information(size, other, total)
                    for other in sizes.tolist()
                ]
                for size in batch["size"].to_pylist()
            ]
            yield batch.append_column("expected", pa.array(per_label, pa.float64()))

    def build_entropy_term(size_col: str) -> str:
        return f"{size_col} / {total}L * ln({total}L / {size_col})"

    num_partitions = cells_df.sparkSession.sparkContext.defaultParallelism
    label_sizes_df = count_by_size("label").repartition(num_partitions, "size")
    expected_df = label_sizes_df.mapInArrow(
        add_expected_info, "size bigint, groups bigint, expected double"
    )
    cluster_entropy = float((sizes * counts) @ np.log(total / sizes)) / max(1, total)
    totals_df = expected_df.unionByName(
        cells_df.select("points"), allowMissingColumns=True
    ).selectExpr(
        "sum(groups) AS labels",
        "count(points) AS cells",
        f"sum(groups * {build_entropy_term('size')}) + {cluster_entropy!r}D AS entropies",
        f"sum({build_entropy_term('points')}) AS joint",
        "sum(groups * expected) AS expected_info",
    )
    is_constant = f"least(labels, {num_clusters}L) = 1"
    return totals_df.selectExpr(
        f"{total}L AS points",
        f"if({is_constant} OR entropies < joint, 0D, entropies - joint) AS mutual_info",
        "expected_info",
        f"""CASE WHEN cells = labels AND cells = {num_clusters}L THEN 1D WHEN {is_constant} THEN 0D
            ELSE (mutual_info - expected_info) / (entropies / 2 - expected_info) END AS ami""",
    )
