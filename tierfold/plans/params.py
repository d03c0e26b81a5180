"""Hyperparameters for fitting a model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tierfold.functions.scoring import Mahalanobis, Rule
from tierfold.model import Model
from tierfold.operators.assign import ABSORB_RULE, MICRO_RULE, PRIMARY_RULE, Router
from tierfold.operators.chunks import (
    Chunking,
    OrderedChunks,
    RandomChunks,
    floor_fraction,
)
from tierfold.operators.kmeans import KMeans, KMeansStrategy
from tierfold.operators.links import Link, WithinDistance
from tierfold.operators.merge import MERGE_LINK


@dataclass(frozen=True)
class FitParams:
    """Hyperparameters that, together with the input points, fully determine a fit's result.

    Attributes:
        k: Number of primary clusters.
        chunking: Strategy for splitting the points into the seed chunk and later chunks.
        overcluster: The seed chunk is first split into ``overcluster * k`` groups. Each later
            round forms at most that many groups of retained points.
        min_group_size: Seed points in groups smaller than this are treated as outliers.
        compress_ratio: Number of compression groups, as a fraction of the retained point count.
        primary_rule: Rule for assigning a point to a primary cluster.
        micro_rule: Rule for assigning a rejected point to a micro-cluster.
        merge_link: Linkage criterion for merging two micro-clusters.
        absorb_rule: Rule applied to each micro-cluster's centroid at the end of the fit to
            decide whether a primary cluster absorbs it.
        kmeans: The k-means strategy for seeding and compression.
        max_micro_clusters: A round fails if it ends with more micro-clusters than this.
    """

    k: int = 10
    chunking: Chunking = OrderedChunks(seed_fraction=0.3, chunk_fraction=0.01)
    overcluster: int = 10
    min_group_size: int = 30
    compress_ratio: float = 0.7
    primary_rule: Rule = PRIMARY_RULE
    micro_rule: Rule = MICRO_RULE
    merge_link: Link = MERGE_LINK
    absorb_rule: Rule = ABSORB_RULE
    kmeans: KMeansStrategy = KMeans(tolerance=0.04, min_gain=0.05, tries=1)
    max_micro_clusters: int = 100_000

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(f"K must be at least 1, not {self.k}")
        if self.overcluster < 1 or not 0 < self.compress_ratio < 1:
            raise ValueError(
                "overcluster must be at least 1, and compress_ratio between 0 and 1"
            )

    @classmethod
    def mahalanobis(cls, k: int = 10, factor: float = 2.0, seed: int = 0) -> FitParams:
        """Return a Mahalanobis preset with five random chunks and only singleton seed outliers."""
        rule = Mahalanobis(factor)
        return cls(
            k=k,
            chunking=RandomChunks(5, seed),
            min_group_size=2,
            primary_rule=rule,
            micro_rule=rule,
            merge_link=WithinDistance(factor),
            absorb_rule=rule,
        )

    @property
    def groups(self) -> int:
        return self.overcluster * self.k

    def sparse_groups(self, group_sizes: np.ndarray) -> np.ndarray:
        """Flag undersized seed groups, unless excluding them leaves fewer than ``k`` points."""
        is_sparse = group_sizes < self.min_group_size
        return is_sparse & (group_sizes[~is_sparse].sum() >= self.k)

    def pool_groups(self, pool_size: int, seeding: bool = False) -> int:
        """Return the number of groups to compress ``pool_size`` retained points into."""
        num_groups = max(1, floor_fraction(pool_size, self.compress_ratio))
        return num_groups if seeding else min(num_groups, self.groups)

    def router(self, model: Model) -> Router:
        return Router(model.primary, model.micro, self.primary_rule, self.micro_rule)
