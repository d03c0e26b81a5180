"""Cluster assignment. Every operator here is a narrow transformation: points are never shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.arrays import to_matrix, to_struct_array
from tierfold.functions.scoring import Rule, Vote, nearest_centre
from tierfold.functions.workers import freeze_imports
from tierfold.model import OUTLIER, TIERS, Clusters
from tierfold.operators.summaries import with_moments
from tierfold.operators.tally import REJECTED, Points

# Default thresholds, in standard deviations: point to primary cluster, point to micro-cluster, and
# micro-cluster to primary cluster.
PRIMARY_RULE = Vote(2.8)
MICRO_RULE = Vote(2.0)
ABSORB_RULE = Vote(3.0)

# Indices into TIERS, used to encode tiers in arrays.
IN_PRIMARY, IN_MICRO, IN_RETAINED = range(3)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., dict],
    schema: str,
    dims: int,
    vector_col: str = "features",
    *extra_cols: str,
) -> DataFrame:
    """Add the columns that ``compute`` returns for a matrix of vectors and any ``extra_cols``.

    Only those inputs are serialised to Python; the remaining columns stay in the JVM. A new column
    replaces any existing column of the same name.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        freeze_imports()
        for batch in batches:
            vectors, *columns = batch.flatten()
            arrays = (column.to_numpy(zero_copy_only=False) for column in columns)
            yield to_struct_array(**compute(to_matrix(vectors, dims), *arrays))

    computed = F.arrow_udf(process_batches, schema)(F.struct(vector_col, *extra_cols))
    output_names = {field.split()[0] for field in schema.split(",")}
    replaced_cols = [df[name] for name in df.columns if name in output_names]
    # The generator blocks predicate pushdown, which would evaluate the UDF a second time.
    result_df = df.select("*", F.inline(F.array(computed)))
    return result_df.drop(*replaced_cols) if replaced_cols else result_df


def tier_names(tiers: np.ndarray) -> pa.Array:
    return pa.array(TIERS).take(tiers)


def nearest(
    points: DataFrame,
    clusters: Clusters,
    rule: Rule = PRIMARY_RULE,
    vector_col: str = "features",
) -> DataFrame:
    """Add the best-matching ``cluster_id`` under ``rule``, the rule's metrics, and ``accepted``.

    If there are no clusters, ``accepted`` is false and the other new columns are null.
    """
    column_types = {"cluster_id": "bigint", **rule.measures}
    if not len(clusters):
        null_cols = {
            name: F.lit(None).cast(dtype) for name, dtype in column_types.items()
        }
        return points.withColumns({**null_cols, "accepted": F.lit(False)})

    def match(vectors: np.ndarray) -> dict:
        best = rule.match(vectors, clusters)
        return {
            "cluster_id": clusters.ids[best.index],
            **best.measures,
            "accepted": best.accepted,
        }

    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return with_computed_columns(
        points, match, f"{schema}, accepted boolean", clusters.dims, vector_col
    )


def predict(
    points: DataFrame, clusters: Clusters, rule: Rule = PRIMARY_RULE
) -> DataFrame:
    """Add ``cluster_id``: the cluster that accepts the point, or -1 for an outlier."""
    label = F.when(F.col("accepted"), F.col("cluster_id")).otherwise(OUTLIER)
    matched_df = nearest(points, clusters, rule)
    return matched_df.withColumn("cluster_id", label).drop(*rule.measures, "accepted")


def match_micro_to_primary(
    micro_df: DataFrame, primary: Clusters, rule: Rule = ABSORB_RULE
) -> DataFrame:
    """Match valid micro-cluster summaries to primary clusters by centroid.

    Adds ``primary_id``, the rule's metrics and ``absorbed``.
    """
    centroids_df = with_moments(micro_df, primary.dims).withColumnRenamed(
        "cluster_id", "micro_id"
    )
    return (
        nearest(centroids_df, primary, rule, "centroid")
        .withColumnsRenamed({"cluster_id": "primary_id", "accepted": "absorbed"})
        .withColumnRenamed("micro_id", "cluster_id")
        .drop("centroid", "sigma")
    )


def summarize_accepted(
    points: Points, clusters: Clusters, rule: Rule = PRIMARY_RULE
) -> Clusters:
    """Aggregate accepted points into per-cluster summaries, omitting clusters that accept none."""
    router = Router(clusters, Clusters.empty(clusters.dims), rule)
    return router.split(points.tally(router.slots).clusters)[0]


@dataclass(frozen=True)
class Router:
    """Assigns vectors to primary clusters, falling back to micro-clusters.

    A slot is a row index into the concatenation of the primary clusters and the micro-clusters.
    """

    primary: Clusters
    micro: Clusters
    primary_rule: Rule = PRIMARY_RULE
    micro_rule: Rule = MICRO_RULE

    def offer(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned slot and score, or ``REJECTED`` and NaN if unassigned."""
        slots = np.full(len(vectors), REJECTED)
        scores = np.full(len(vectors), np.nan)
        for clusters, rule, slot_offset in (
            (self.primary, self.primary_rule, 0),
            (self.micro, self.micro_rule, len(self.primary)),
        ):
            unassigned = np.flatnonzero(slots == REJECTED)
            if len(clusters) and len(unassigned):
                best = rule.match(vectors[unassigned], clusters)
                slots[unassigned[best.accepted]] = (
                    slot_offset + best.index[best.accepted]
                )
                scores[unassigned[best.accepted]] = best.measures[rule.score][
                    best.accepted
                ]
        return slots, scores

    def slots(self, vectors: np.ndarray) -> np.ndarray:
        return self.offer(vectors)[0]

    def describe(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tier and cluster id of each slot. ``REJECTED`` maps to cluster id -1."""
        sizes = [len(self.primary), len(self.micro), 1]
        tiers = np.repeat([IN_PRIMARY, IN_MICRO, IN_RETAINED], sizes)
        return (
            tiers[slots],
            np.concatenate([self.primary.ids, self.micro.ids, [OUTLIER]])[slots],
        )

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.describe(self.slots(vectors))

    def split(self, by_slot: Clusters) -> tuple[Clusters, Clusters]:
        """Split summaries keyed by slot into primary and micro-cluster updates keyed by id."""
        tiers, ids = self.describe(by_slot.ids)
        by_id = Clusters(ids, by_slot.n, by_slot.sums, by_slot.sumsqs)
        return by_id[tiers == IN_PRIMARY], by_id[tiers == IN_MICRO]


def route(points: DataFrame, router: Router) -> DataFrame:
    """Add ``tier``, plus the assigned ``cluster_id`` and ``score`` (null for retained points)."""

    def route_batch(vectors: np.ndarray) -> dict:
        slots, scores = router.offer(vectors)
        tiers, ids = router.describe(slots)
        return {
            "tier": tier_names(tiers),
            "cluster_id": pa.array(ids, mask=slots == REJECTED),
            "score": pa.array(scores, mask=slots == REJECTED),
        }

    schema = "tier string, cluster_id bigint, score double"
    return with_computed_columns(points, route_batch, schema, router.primary.dims)


def with_nearest_centre(
    points: DataFrame,
    centres: np.ndarray,
    id_col: str = "cluster_id",
    *,
    ids: np.ndarray | None = None,
    measure_to: np.ndarray | None = None,
) -> DataFrame:
    """Add the nearest centre's index (or its entry in ``ids``) and ``squared_distance``.

    The distance is measured to that centre, or to the corresponding row of ``measure_to`` if given.
    """
    ids = np.arange(len(centres)) if ids is None else ids
    targets = centres if measure_to is None else measure_to

    def find_nearest(vectors: np.ndarray) -> dict:
        index = nearest_centre(vectors, centres)
        return {
            id_col: ids[index],
            "squared_distance": np.square(vectors - targets[index]).sum(1),
        }

    schema = f"{id_col} bigint, squared_distance double"
    return with_computed_columns(points, find_nearest, schema, centres.shape[1])
