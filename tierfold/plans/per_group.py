"""Fit a separate model for each group of points, for example one per source.

Models for large groups are held in a table keyed by group and updated together. Each round joins
that table to one chunk's blocks, routes the points, and aggregates by group and cluster. It
persists the new models and routing decisions, so that one final join can label all points. A small
group's model is far larger than its chunks, so its points are instead shuffled once and all its
rounds run in a single task. Each group gets exactly the same result as if it were fitted on its
own, and the number of Spark jobs does not grow with the number of groups.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import lru_cache, partial
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.records import CLUSTERS_TYPE, MATRIX_TYPE, MODEL_TYPE
from tierfold.functions.scoring import nearest_centre
from tierfold.model import PRIMARY, TierCounts
from tierfold.operators import group_passes
from tierfold.operators.assign import IN_PRIMARY, IN_RETAINED, tier_names
from tierfold.operators.chunks import SEED_CHUNK, OrderedChunks
from tierfold.operators.group_passes import (
    GroupPoints,
    Row,
    GroupStates,
    derive_columns,
    pack_into_blocks,
    read_group_totals,
)
from tierfold.operators.group_steps import Start, cluster_pending_groups
from tierfold.operators.joins import lookup_join, choose_num_partitions
from tierfold.operators.merge import direct_group_ids
from tierfold.operators.ordering import with_position
from tierfold.operators.tally import REJECTED, Points
from tierfold.plans.fit import primary_or_outlier, build_round_log
from tierfold.plans.params import FitParams
from tierfold.plans.rounds import (
    Round,
    SeedRouter,
    run_round,
    finalize_round,
    finalize_seed_round,
    finalize_model,
    seed_round,
)
from tierfold.sources.files import create_scratch_folder, scratch_scope
from tierfold.sources.tables import (
    SCRATCH_OPTIONS,
    stage,
    write_partitioned,
    write_table,
)

# A group's rejected points are returned with its aggregates if there are at most this many.
FEW_REJECTED = 3_000

# A group is small if its points fit in this many blocks. The threshold does not affect results.
SMALL_BLOCKS = 3

_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in TierCounts._fields)

# Per-group round output. The seed round adds routing columns; later ones add the ``earlier`` model.
_ROUND_RESULT_SCHEMA = (
    f"model {MODEL_TYPE}, pool_centres {MATRIX_TYPE}, pool_ids array<bigint>, {_COUNTS_SCHEMA}, "
    "moves array<struct<chunk int, old bigint, new bigint>>"
)
_SEED_ROUTING_SCHEMA = (
    f"group_centres {MATRIX_TYPE}, sparse array<boolean>, primary_centres {MATRIX_TYPE}"
)
_ROUND_STATE_SCHEMA = f"chunk int, points_seen bigint, pending boolean, earlier {MODEL_TYPE}, {_ROUND_RESULT_SCHEMA}"
_PROGRESS_COLUMNS = ("total", "step", "chunk", "points_seen")
_SUMMARY_SCHEMA = (
    "tier string, cluster_id bigint, n bigint, sums array<double>, sumsqs array<double>"
)
_FIT_RESULT_SCHEMA = (
    "members array<struct<point_id bigint, round_no int, tier string, cluster_id bigint>>, "
    f"rounds array<struct<round_no int, points_seen bigint, {_COUNTS_SCHEMA}>>, "
    f"models array<struct<{_SUMMARY_SCHEMA}>>"
)

Store = Callable[[DataFrame], DataFrame]


class GroupFits(NamedTuple):
    members: DataFrame
    rounds: DataFrame
    models: DataFrame

    @property
    def labels(self) -> DataFrame:
        """Return ``members`` with ``cluster_id`` set to the primary cluster, or -1 for outliers."""
        return self.members.withColumn("cluster_id", primary_or_outlier())


def fit_per_group(
    points: DataFrame, key: str, params: FitParams, dims: int
) -> GroupFits:
    """Fit a model on ordered chunks for each value of ``key``, including null."""
    if type(params.chunking) is not OrderedChunks:
        raise ValueError("a fit per group takes its chunks in point_id order")
    # Wrap the key in a struct to make joins null-safe.
    keyed_df = points.select(F.struct(key).alias("group"), "point_id", "features")
    is_small = F.count("*") * dims <= SMALL_BLOCKS * group_passes.BLOCK_VALUES
    size_flags_df = stage(keyed_df.groupBy("group").agg(is_small.alias("is_small")))
    num_groups, num_small = size_flags_df.agg(
        F.count("*"), F.count_if("is_small")
    ).first()
    flagged_df = lookup_join(keyed_df, size_flags_df, "group", at_most=num_groups)
    small_fits = _fit_small_groups(
        flagged_df.where("is_small").drop("is_small"), num_small, params, dims
    )
    if num_small == num_groups:
        return small_fits
    large_fits = _fit_large_groups(
        flagged_df.where("NOT is_small").drop("is_small"), params, dims
    )
    return GroupFits(*map(DataFrame.unionByName, small_fits, large_fits))


def _fit_small_groups(
    keyed_df: DataFrame, num_groups: int, params: FitParams, dims: int
) -> GroupFits:
    num_partitions = choose_num_partitions(
        keyed_df.sparkSession, 1 + num_groups // group_passes.GROUPS_PER_CALL
    )
    collected_df = (
        keyed_df.repartition(num_partitions, "group")
        .groupBy("group")
        .agg(F.expr(group_passes.COLLECT_POINTS_EXPR))
    )
    fitted_df = stage(
        derive_columns(
            collected_df, partial(_fit_single_group, params), _FIT_RESULT_SCHEMA, dims
        )
    )
    members_df, *other_dfs = (
        fitted_df.selectExpr("group.*", f"inline({field})")
        for field in GroupFits._fields
    )
    return GroupFits(
        members_df.select(members_df[1], members_df[0], *members_df.columns[2:]),
        *other_dfs,
    )


def _fit_single_group(params: FitParams, row: Row) -> dict:
    points = row.points.in_id_order()[:: -1 if params.chunking.descending else 1]
    chunk_sizes = params.chunking.sizes(len(points))
    chunks = [
        points[start:end] for start, end in pairwise(accumulate(chunk_sizes, initial=0))
    ]
    # Cache the last result to skip pairwise comparisons when the micro-clusters are unchanged.
    rounds = [seed_round(Points.held(chunks[0]), params)]
    group_ids_fn = lru_cache(1)(direct_group_ids)
    for chunk in chunks[1:]:
        rounds.append(
            run_round(rounds[-1].model, Points.held(chunk), params, group_ids_fn)
        )
    finalized = finalize_model(
        rounds[-1].model, (result.moves for result in rounds), params.absorb_rule
    )

    assignments = (result.place(chunk.vectors) for result, chunk in zip(rounds, chunks))
    *_, tiers, holder_ids = map(np.concatenate, zip(*assignments))
    is_non_primary = tiers != IN_PRIMARY
    indices = finalized.holder_id.searchsorted(holder_ids[is_non_primary])
    tiers[is_non_primary], holder_ids[is_non_primary] = (
        finalized.tier[indices],
        finalized.cluster_id[indices],
    )
    members = {
        "point_id": np.ascontiguousarray(points.ids),
        "round_no": 1 + np.arange(len(chunk_sizes)).repeat(chunk_sizes),
        "tier": tier_names(tiers),
        "cluster_id": pa.array(holder_ids, mask=tiers == IN_RETAINED),
    }
    round_log = build_round_log(
        [result.model.counts for result in (*rounds[:-1], finalized)], chunk_sizes
    )
    return {
        "members": pa.table(members),
        "rounds": round_log,
        "models": finalized.model.to_arrow(),
    }


def _fit_large_groups(keyed_df: DataFrame, params: FitParams, dims: int) -> GroupFits:
    spark, (blocks_df, extents) = keyed_df.sparkSession, _partition_by_chunk(
        keyed_df, params.chunking, dims
    )
    scratch_dir = create_scratch_folder(spark)
    table_ids = count()

    def store(df: DataFrame) -> DataFrame:
        return write_table(df, scratch_dir, str(next(table_ids)), SCRATCH_OPTIONS)

    num_regular_chunks = params.chunking.regular_chunks
    last_chunk = blocks_df.agg(F.max("chunk")).first()[0]
    snapshots = [extents]
    for chunk in range(min(num_regular_chunks, last_chunk or SEED_CHUNK) + 1):
        chunk_points = GroupPoints(blocks_df.where(f"chunk = {chunk}").drop("chunk"))
        round_fn = _run_seed_round if chunk == SEED_CHUNK else _run_round
        with scratch_scope(spark):
            snapshots.append(round_fn(chunk_points, snapshots[-1], params, store))
    snapshots.append(
        _run_remainder_rounds(
            blocks_df.where(f"chunk > {num_regular_chunks}"),
            snapshots[-1],
            params,
            store,
        )
    )

    num_states = sum(s.groups for s in snapshots)
    num_values = sum(s.groups * s.width for s in snapshots)
    schema = f"{keyed_df.schema[:1].toDDL()}, total bigint, {_ROUND_STATE_SCHEMA}, {_SEED_ROUTING_SCHEMA}"
    states_df = spark.read.schema(schema).parquet(scratch_dir, recursiveFileLookup=True)
    history_df = states_df.where("NOT pending")
    return _build_group_fits(
        blocks_df,
        history_df,
        num_states,
        1 + num_values // max(1, num_states),
        params,
        dims,
    )


def _partition_by_chunk(
    keyed_df: DataFrame, chunking: OrderedChunks, dims: int
) -> tuple[DataFrame, GroupStates]:
    """Return blocks partitioned by ``chunk``, and each group's ``total``, ``seed`` and ``step``."""
    spark, (indexed_df, _) = keyed_df.sparkSession, with_position(
        keyed_df, "group", chunking.order()
    )
    seed_size, step_size = chunking.seed_and_step(F.col("total"))
    sizes_df = indexed_df.groupBy("group").agg(
        F.expr("count(*) total"), F.expr("min(pos) first")
    )
    sizes_df = sizes_df.withColumns(
        {"seed": seed_size, "step": step_size, "pending": F.lit(True)}
    )
    extents = GroupStates.of(
        sizes_df.withColumn("width", F.lit(len(sizes_df.columns))), dims
    )
    chunk_col = chunking.chunk_at(F.col("pos") - F.col("first"), F.col("total"))
    joined_df = lookup_join(indexed_df, extents.rows, "group", at_most=extents.groups)
    size_expr = f"if(chunk = {SEED_CHUNK}, seed, step)"
    blocks_df = pack_into_blocks(
        joined_df.withColumn("chunk", chunk_col), size_expr, dims, "chunk"
    )
    rebalanced_df = blocks_df.hint("rebalance", "chunk")
    scratch_dir = create_scratch_folder(spark)
    path = write_partitioned(
        rebalanced_df, scratch_dir, "blocks", "chunk", SCRATCH_OPTIONS
    )
    return spark.read.schema(blocks_df.schema).parquet(path), extents


def _run_seed_round(
    points: GroupPoints, extents: GroupStates, params: FitParams, store: Store
) -> GroupStates:
    """Over-cluster each seed chunk, then cluster its sparse and dense points separately."""
    kmeans = params.kmeans
    progress_exprs = (f"{SEED_CHUNK} AS chunk", "seed AS points_seen")

    def split_seed(row: Row) -> dict:
        seed_clusters = row.grouping.clusters
        sparse_mask = params.sparse_groups(seed_clusters.n)
        num_sparse_points = int(seed_clusters.n[sparse_mask].sum())
        return {
            "group_centres": row.grouping.centres,
            "sparse": sparse_mask,
            "primary_centres": kmeans.coarse_start(
                seed_clusters[~sparse_mask], params.k
            ),
            "size": num_sparse_points,
            "k": params.pool_groups(num_sparse_points, seeding=True),
        }

    def is_sparse(row: Row) -> np.ndarray:
        return row.sparse[nearest_centre(row.points.vectors, row.group_centres)]

    def complete_round(row: Row) -> dict:
        result = finalize_seed_round(
            row.group_centres, row.sparse, row.pool, row.grouping, params
        )
        return _record(result, row.chunk) | {"primary_centres": row.grouping.centres}

    kmeans_input = extents.select(
        "total", "step", *progress_exprs, "seed AS size", f"{params.groups}L AS k"
    )
    states = cluster_pending_groups(points, kmeans_input, kmeans, Start.OWN)
    states = states.update(split_seed, f"{_SEED_ROUTING_SCHEMA}, size bigint, k bigint")
    sparse_points = points.where(states, is_sparse)
    dense_points = points.where(states, lambda row: ~is_sparse(row))
    passthrough_cols = (*_PROGRESS_COLUMNS, "group_centres", "sparse")
    kmeans_input = states.select(*passthrough_cols, "primary_centres", "size", "k")
    kmeans_input = cluster_pending_groups(
        sparse_points, kmeans_input, kmeans, Start.FINE
    ).select(
        *passthrough_cols,
        "`grouping` AS pool",
        "primary_centres AS centres",
        "points_seen - size AS size",
        f"{params.k}L AS k",
    )
    states = cluster_pending_groups(dense_points, kmeans_input, kmeans, Start.GIVEN)
    return states.update(
        complete_round, f"{_ROUND_RESULT_SCHEMA}, {_SEED_ROUTING_SCHEMA}", store
    )


def _run_round(
    points: GroupPoints, states: GroupStates, params: FitParams, store: Store
) -> GroupStates:
    """Run one round for the groups that still have unprocessed points.

    The routing pass also returns a group's rejected points, if there are at most ``FEW_REJECTED``.
    Larger pools are staged and compressed in additional passes.
    """
    kmeans = params.kmeans

    def complete_round(row: Row) -> dict:
        result = finalize_round(
            row.earlier, row.accepted, row.grouping, params, direct_group_ids
        )
        return _record(result, row.chunk)

    def complete_or_defer_round(row: Row) -> dict:
        totals = read_group_totals(row)
        retained = row.earlier.retained
        num_rejected, row.accepted = row.size - int(totals.rows.sum()), totals.clusters
        k = params.pool_groups(pool_size := num_rejected + len(retained))
        if len(row.drawn) < num_rejected:
            return {"accepted": totals.clusters, "size": pool_size, "k": k}
        row.grouping = kmeans.group(Points.held(row.drawn).plus(retained), k)
        return complete_round(row)

    active_df = states.rows.where("points_seen < total")
    size_expr = "least(step, total - points_seen)"
    progress_exprs = (
        "total",
        "step",
        "chunk + 1 AS chunk",
        f"points_seen + {size_expr} AS points_seen",
    )
    active_states = replace(states, rows=active_df).select(
        *progress_exprs, "model AS earlier", f"{size_expr} AS size"
    )
    totals = points.tally(
        active_states, lambda row: params.router(row.earlier).slots, FEW_REJECTED
    )
    first_pass = totals.update(
        complete_or_defer_round,
        f"{_ROUND_RESULT_SCHEMA}, accepted {CLUSTERS_TYPE}, size bigint, k bigint",
        store,
    )
    if not first_pass.pending:
        return first_pass

    pending_states = replace(first_pass, rows=first_pass.rows.where("pending"))
    kmeans_input = pending_states.select(
        *_PROGRESS_COLUMNS, "earlier", "accepted", "size", "k"
    )
    rejected_points = points.where(
        kmeans_input,
        lambda row: params.router(row.earlier).slots(row.points.vectors) == REJECTED,
    )
    pool_states = cluster_pending_groups(
        rejected_points.plus(kmeans_input, "earlier.retained"),
        kmeans_input,
        kmeans,
        Start.OWN,
    )
    second_pass = pool_states.update(complete_round, _ROUND_RESULT_SCHEMA, store)
    state_cols = ["group", *_PROGRESS_COLUMNS, "model"]
    combined_df = first_pass.rows.where("NOT pending")[state_cols].union(
        second_pass.rows[state_cols]
    )
    return replace(
        first_pass,
        rows=combined_df,
        width=first_pass.width + second_pass.width,
        pending=0,
    )


def _run_remainder_rounds(
    blocks_df: DataFrame, states: GroupStates, params: FitParams, store: Store
) -> GroupStates:
    """Run the rounds for the few points per group left over from rounding the chunk sizes."""

    def run_group_rounds(row: Row) -> dict:
        remaining_points = row.points.in_id_order()[
            :: -1 if params.chunking.descending else 1
        ]
        round_states = [row]
        for start in range(0, len(remaining_points), row.step):
            previous = round_states[-1]
            chunk = Points.held(remaining_points[start : start + row.step])
            chunk_no = previous.chunk + 1
            points_seen = previous.points_seen + chunk.rows
            record = _record(
                run_round(previous.model, chunk, params, direct_group_ids), chunk_no
            )
            round_states.append(
                Row(
                    chunk=chunk_no,
                    points_seen=points_seen,
                    earlier=previous.model,
                    **record,
                )
            )
        return {"turns": round_states[1:]}

    remainder_df = blocks_df.groupBy("group").agg(
        F.expr("flatten(collect_list(points)) AS points")
    )
    active_df = states.rows.select("group", *_PROGRESS_COLUMNS, "model").join(
        remainder_df.hint("merge"), "group"
    )
    results_df = derive_columns(
        active_df,
        run_group_rounds,
        f"turns array<struct<{_ROUND_STATE_SCHEMA}>>",
        states.dims,
    )
    rounds_df = results_df.selectExpr(
        "group", "total", "ceil(width / size(turns)) width", "inline(turns)"
    )
    return GroupStates.of(rounds_df, states.dims, store)


def _record(result: Round, chunk: int) -> dict:
    old_ids, new_ids = (
        np.array([*result.moves.items()], np.int64).reshape(-1, 2).T.copy()
    )
    return result.model.counts._asdict() | {
        "model": result.model,
        "pool_centres": result.pool_centres,
        "pool_ids": result.pool_ids,
        "moves": pa.table(
            {"chunk": np.full(len(old_ids), chunk), "old": old_ids, "new": new_ids}
        ),
        "pending": False,
    }


def _build_group_fits(
    blocks_df: DataFrame,
    history_df: DataFrame,
    num_states: int,
    width: int,
    params: FitParams,
    dims: int,
) -> GroupFits:
    """Finalize each model and assign each point using the routing decisions from its round."""
    moves_df = history_df.groupBy("group").agg(
        F.expr("flatten(collect_list(moves)) AS moves")
    )
    latest_df = history_df.where("points_seen = total").select(
        "group", "chunk", "points_seen", "model"
    )
    mapping_schema = "holder_id bigint, tier string, cluster_id bigint"
    schema = f"{_COUNTS_SCHEMA}, ends array<struct<{mapping_schema}>>, summaries array<struct<{_SUMMARY_SCHEMA}>>"
    finalized_df = derive_columns(
        latest_df.join(moves_df, "group"),
        partial(_finalize_group, params),
        schema,
        dims,
    )
    finalized_df = stage(finalized_df.drop("model", "moves"))

    round_key = "struct(group, chunk) AS turn"
    routing_cols = ("earlier", "group_centres", "sparse", "primary_centres")
    routing_df = history_df.selectExpr(
        round_key, "model", "pool_centres", "pool_ids", *routing_cols
    )
    joined_df = lookup_join(
        blocks_df.selectExpr("*", round_key),
        routing_df,
        "turn",
        at_most=num_states,
        width=width,
    )
    schema = (
        "places array<struct<point_id bigint, cluster_id bigint, holder_id bigint>>"
    )
    assigned_df = derive_columns(
        joined_df.drop("turn"), partial(_assign_points, params), schema, dims
    )
    assigned_df = stage(
        assigned_df.selectExpr("group", "chunk + 1 AS round_no", "inline(places)")
    )

    holder_key = "struct(group, holder_id) AS holder"
    mapping_df = finalized_df.selectExpr("group", "inline(ends)")
    mapping_df = mapping_df.selectExpr(holder_key, "tier", "cluster_id AS end_id")
    members_df = lookup_join(
        assigned_df.selectExpr("*", holder_key), mapping_df, "holder"
    ).selectExpr(
        "point_id",
        "group.*",
        "round_no",
        f"coalesce(tier, '{PRIMARY}') AS tier",
        "coalesce(cluster_id, end_id) AS cluster_id",
    )
    log_exprs = ("group.*", "chunk + 1 AS round_no", "points_seen", *TierCounts._fields)
    log_df = history_df.where("points_seen < total").selectExpr(*log_exprs)
    models_df = finalized_df.selectExpr("group.*", "inline(summaries)")
    return GroupFits(
        members_df, log_df.union(finalized_df.selectExpr(*log_exprs)), models_df
    )


def _finalize_group(params: FitParams, row: Row) -> dict:
    moves_by_chunk: dict[int, dict[int, int]] = {}
    for move in row.moves.sort_by("chunk").to_pylist():
        moves_by_chunk.setdefault(move["chunk"], {})[move["old"]] = move["new"]
    finalized = finalize_model(row.model, moves_by_chunk.values(), params.absorb_rule)
    tables = {"ends": finalized.to_arrow(), "summaries": finalized.model.to_arrow()}
    return finalized.model.counts._asdict() | tables


def _assign_points(params: FitParams, row: Row) -> dict:
    if row.chunk == SEED_CHUNK:
        router = SeedRouter(row.group_centres, row.sparse, row.primary_centres)
    else:
        router = params.router(row.earlier)
    # Skip id remapping here; holder ids are resolved later by joining to the final id mapping.
    assignments = Round(row.model, router, row.pool_centres, row.pool_ids, {}).place(
        row.points.vectors
    )
    columns = {
        "point_id": row.points.ids,
        "cluster_id": pa.array(
            assignments.holder_id, mask=assignments.tier != IN_PRIMARY
        ),
        "holder_id": pa.array(
            assignments.holder_id, mask=assignments.tier == IN_PRIMARY
        ),
    }
    return {"places": pa.table(columns)}
