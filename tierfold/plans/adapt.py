"""Updating primary clusters from new data, without micro-clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierfold.functions.scoring import Rule
from tierfold.model import Clusters
from tierfold.operators.assign import PRIMARY_RULE, summarize_accepted
from tierfold.operators.chunks import OrderedChunks, StagedChunks
from tierfold.operators.tally import TablePoints, spread
from tierfold.sources.files import create_scratch_folder


def _build_step_snapshot(
    step_col: str, step_no: int, primary: Clusters, accepted: Clusters
) -> pa.Table:
    accepted_counts = np.zeros(len(primary), np.int64)
    accepted_counts[primary.ids.searchsorted(accepted.ids)] = accepted.n
    steps = np.full(len(primary), step_no, np.int32)
    return (
        primary.to_arrow()
        .add_column(0, step_col, [steps])
        .append_column("accepted", [accepted_counts])
    )


def update_clusters_incrementally(
    points: DataFrame,
    primary: Clusters,
    chunk_fraction: float = 0.01,
    rule: Rule = PRIMARY_RULE,
) -> tuple[Clusters, DataFrame]:
    """Process chunks in id order, adding each chunk's accepted points before scoring the next.

    Returns the final clusters, and their summaries after every ``chunk`` with the number of
    points ``accepted`` from it.
    """
    spark = points.sparkSession
    chunking = OrderedChunks(seed_fraction=0, chunk_fraction=chunk_fraction)
    points = points.select("point_id", "features")
    chunks = StagedChunks.write(points, chunking, create_scratch_folder(spark))
    snapshots = [_build_step_snapshot("chunk", 0, primary[:0], primary[:0])]
    for chunk_no, (chunk, rows) in enumerate(chunks.read(spark, start=1), start=1):
        accepted = summarize_accepted(
            TablePoints.of(chunk, primary.dims, rows), primary, rule
        )
        primary += accepted
        snapshots.append(_build_step_snapshot("chunk", chunk_no, primary, accepted))
    return primary, spark.createDataFrame(pa.concat_tables(snapshots).combine_chunks())


def reestimate(
    points: DataFrame, primary: Clusters, passes: int, rule: Rule = PRIMARY_RULE
) -> tuple[Clusters, DataFrame]:
    """In each pass, recompute every cluster's summary from its accepted points, if it has any.

    Returns the final clusters, and their summaries after every ``pass_no`` with the number of
    points ``accepted`` in it.
    """
    snapshots = [_build_step_snapshot("pass_no", 0, primary[:0], primary[:0])]
    with spread(points, primary.dims) as partitioned_points:
        for pass_no in range(1, passes + 1):
            accepted = summarize_accepted(partitioned_points, primary, rule)
            primary = primary[~np.isin(primary.ids, accepted.ids)] + accepted
            snapshots.append(
                _build_step_snapshot("pass_no", pass_no, primary, accepted)
            )
    return primary, points.sparkSession.createDataFrame(
        pa.concat_tables(snapshots).combine_chunks()
    )
