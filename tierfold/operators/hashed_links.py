"""Pair high-dimensional micro-clusters with locality-sensitive hashing (Datar et al., SoCG 2004).

The grid join partitions clusters along a few axes, which cannot separate high-dimensional vectors.
A random projection reflects distance in every dimension. Clusters that share a bucket become
candidates and are verified with the exact link test, so there can be false negatives but no false
positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.arrays import may_overflow, to_list_array
from tierfold.functions.vectors import sum_dims
from tierfold.operators.assign import with_computed_columns
from tierfold.operators.joins import lookup_join, tiled_join
from tierfold.operators.links import WithinDistance, WithinSigmas
from tierfold.operators.merge import MERGE_LINK
from tierfold.operators.summaries import with_moments
from tierfold.sources.tables import stage

# Width of the bins that quantise a projection, as a multiple of the link radius.
BUCKET_WIDTH = 4.0

# Probability that two centroids one radius apart fall into the same bin.
_COLLISION_PROBABILITY = math.erf(BUCKET_WIDTH / 2**0.5) - (
    2 / math.pi
) ** 0.5 / BUCKET_WIDTH * (1 - math.exp(-(BUCKET_WIDTH**2) / 2))


@dataclass(frozen=True)
class LSHParams:
    """LSH parameters that find each linked pair with probability at least ``recall``.

    A bucket combines the bins of ``per_table`` projections. More projections give fewer false
    candidates but require more hash tables.
    """

    recall: float = 0.95
    per_table: int = 10
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.recall < 1 and self.per_table >= 1):
            raise ValueError(
                "recall must lie between 0 and 1, and a table needs a projection"
            )

    @property
    def tables(self) -> int:
        return math.ceil(
            math.log1p(-self.recall)
            / math.log1p(-(_COLLISION_PROBABILITY**self.per_table))
        )

    @may_overflow
    def buckets(self, vectors: np.ndarray, scales: np.ndarray) -> dict:
        """Hash each vector to one bucket per table, using a radius of ``2 ** scale``."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.per_table)
        directions = rng.standard_normal((vectors.shape[1], *shape))
        # Sum one dimension at a time so that identical centroids always hash to the same buckets.
        projected = sum(
            values[:, None, None] * weights
            for values, weights in zip(vectors.T, directions)
        )
        bins = np.floor(
            projected / np.ldexp(BUCKET_WIDTH, scales)[:, None, None]
            + rng.random(shape)
        )
        hash_multipliers = rng.integers(2**63, size=shape) | 1
        return {
            "buckets": to_list_array(
                (bins.astype(np.int64) * hash_multipliers).sum(axis=2)
            )
        }


def find_lsh_pairs(
    summaries_df: DataFrame,
    dims: int,
    link: WithinSigmas | WithinDistance = MERGE_LINK,
    lsh_params: LSHParams = LSHParams(),
) -> DataFrame:
    """Deterministically find nearly all linked pairs of valid summaries, once each as ``a < b``."""
    clusters_df = stage(
        with_moments(summaries_df, dims).selectExpr(
            "cluster_id AS id",
            "centroid",
            "sigma",
            f"{_link_scale_sql(link, dims)} AS scale",
        )
    )
    pairs_df = find_candidate_pairs(clusters_df, dims, lsh_params)
    num_clusters = clusters_df.count()
    for side in "ab":
        lookup_df = clusters_df.drop("scale").toDF(
            f"{side}_id", f"{side}_centre", f"{side}_sigma"
        )
        pairs_df = lookup_join(
            pairs_df, lookup_df, f"{side}_id", at_most=num_clusters, width=1 + 2 * dims
        )
    linked_df = pairs_df.where(
        f"{link.claims('a', 'b', dims)} OR {link.claims('b', 'a', dims)}"
    )
    return linked_df.selectExpr("a_id AS a", "b_id AS b")


def find_candidate_pairs(
    clusters_df: DataFrame, dims: int, lsh_params: LSHParams
) -> DataFrame:
    """Return pairs ``a_id < b_id`` whose centroids share a bucket at the pair's larger ``scale``."""
    # Safe to collect: there is at most one scale for each of the 2,100 exponents of a double.
    scales = F.lit(
        [row.scale for row in clusters_df.select("scale").distinct().collect()]
    )
    exploded_df = clusters_df.withColumn(
        "at", F.explode(scales.cast("array<int>"))
    ).where("at >= scale")
    schema = "buckets array<bigint>"
    hashed_df = with_computed_columns(
        exploded_df, lsh_params.buckets, schema, dims, "centroid", "at"
    )
    buckets_df = hashed_df.selectExpr(
        "id", "at", "at = scale AS own", "posexplode(buckets)"
    )
    buckets_df = stage(
        buckets_df.selectExpr("xxhash64(at, pos, col) AS bucket", "id", "own")
    )
    own_scale_df = buckets_df.where("own").selectExpr("bucket", "id AS host")
    collisions_df = tiled_join(own_scale_df, buckets_df, "bucket").where(
        "host < id OR NOT own"
    )
    return stage(
        collisions_df.selectExpr(
            "least(host, id) AS a_id", "greatest(host, id) AS b_id"
        ).distinct()
    )


def _link_scale_sql(link: WithinSigmas | WithinDistance, dims: int) -> str:
    """Return SQL for the base-2 exponent that bounds a cluster's link radius, given its sigmas."""
    if isinstance(link, WithinSigmas):
        radius = f"{link.limit}D * sqrt({sum_dims('sigma[{j}] * sigma[{j}]', dims)})"
    else:
        radius = f"{link.factor * math.sqrt(dims)}D * array_max(sigma)"
    return f"int(least(ceil(log2({radius})), 1024))"
