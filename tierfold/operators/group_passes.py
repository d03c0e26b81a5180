"""Passes over the points of all groups at once, using joins and aggregations keyed by group.

Points are stored in bounded-size blocks, and group state is stored in a table with one row per
group. Each pass joins that table to the blocks, using a broadcast join if its measured size allows
and a salted join otherwise. Blocks are pre-aggregated independently, so a skewed group only adds
blocks, and Spark merges the partial results by group. Only summary metrics, such as the number of
pending groups, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache
from types import SimpleNamespace as Row

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierfold.functions.records import POINTS_TYPE, from_arrow_column, to_arrow_column
from tierfold.functions.workers import freeze_imports
from tierfold.model import Clusters, Model, PointBatch
from tierfold.operators import tally
from tierfold.operators.joins import lookup_join, choose_num_partitions
from tierfold.operators.kmeans import Grouping
from tierfold.sources.tables import stage

# Target number of values per block (rows x dimensions). Does not affect results.
BLOCK_VALUES = 1 << 15

# Number of group updates that count as one expensive call when choosing a partition count.
GROUPS_PER_CALL = 32

_POINT_EXPR = (
    "struct(bigint(point_id) AS point_id, cast(features AS array<double>) AS features)"
)

# Aggregate expression that collects point rows into a single block.
COLLECT_POINTS_EXPR = f"collect_list({_POINT_EXPR}) AS points"

# Returns new values for some columns of a row.
Update = Callable[[Row], dict]

# Columns that a pass provides as input to an update and that are not passed through.
_TRANSIENT_COLUMNS = ("points", "digits", "drawn")


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(f"{schema}, width bigint")


def derive_columns(
    rows: DataFrame, update_fn: Update, schema: str, dims: int
) -> DataFrame:
    """Compute the ``schema`` columns row by row, plus ``width``, the mean value count per row.

    A column that ``update_fn`` does not return keeps its value, or is null if it is new.
    """
    derived_schema = _parse_schema(schema)
    passthrough_fields = [
        field
        for field in rows.schema
        if field.name not in (*derived_schema.names, *_TRANSIENT_COLUMNS)
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_fields = list(to_arrow_schema(derived_schema))[:-1]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for batch in filter(len, batches):
            input_cols = [name for name in batch.schema.names if name != "group"]
            columns = (
                from_arrow_column(batch[n], dims, (Clusters, Grouping, Model))
                for n in input_cols
            )
            input_rows = (dict(zip(input_cols, values)) for values in zip(*columns))
            updated_rows, result = [
                row | update_fn(Row(**row)) for row in input_rows
            ], batch.select(passthrough_cols)
            for field in arrow_fields:
                column = to_arrow_column(
                    [row.get(field.name) for row in updated_rows], field.type
                )
                result = result.append_column(field, column)
            width = result.nbytes // 8 // len(batch)
            yield result.append_column("width", pa.repeat(width, len(batch)))

    return rows.mapInArrow(
        process_partition,
        StructType([*passthrough_fields, *derived_schema]).toNullable(),
    )


@dataclass(frozen=True)
class GroupStates:
    """A materialised state table with one row per ``group``. Passes process its ``pending`` rows.

    It has at most ``groups`` rows, with ``width`` values per row on average.
    """

    rows: DataFrame
    dims: int
    groups: int
    width: int
    pending: int

    @classmethod
    def of(cls, rows: DataFrame, dims: int, store: Callable = stage) -> GroupStates:
        """Materialise the rows, collecting size metrics in the same pass."""
        observation = Observation()
        metric_exprs = (
            "count(*) AS groups",
            "sum(width) AS total",
            "count_if(pending) AS pending",
        )
        stored_df = store(rows.observe(observation, *map(F.expr, metric_exprs)))
        num_groups, total_width, num_pending = map(
            observation.get.get, ("groups", "total", "pending")
        )
        return cls(
            stored_df,
            dims,
            num_groups,
            2 + (total_width or 0) // max(1, num_groups),
            num_pending,
        )

    def update(
        self, update_fn: Update, schema: str, store: Callable = stage
    ) -> GroupStates:
        """Return a new state table with ``update_fn`` applied to the pending rows."""

        def update_if_pending(row: Row) -> dict:
            return update_fn(row) if row.pending else {}

        updated_df = derive_columns(
            self.rows, update_if_pending, f"{schema}, pending boolean", self.dims
        )
        return GroupStates.of(updated_df, self.dims, store)

    def select(self, *columns: str, pending: str = "true") -> GroupStates:
        """Select ``columns`` and recompute the ``pending`` flag, both from SQL expressions."""
        return replace(
            self, rows=self.rows.selectExpr("group", *columns, f"{pending} AS pending")
        )

    def wake(self, pending: str) -> GroupStates:
        return replace(self, rows=self.rows.withColumn("pending", F.expr(pending)))

    def with_totals(self, partials_df: DataFrame, **agg_exprs: str) -> GroupStates:
        """Add array-valued aggregates by group. Groups without partials get empty arrays."""
        num_partitions = choose_num_partitions(
            partials_df.sparkSession, 1 + self.groups // GROUPS_PER_CALL
        )
        aggregates = (F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        totals_df = (
            partials_df.repartition(num_partitions, "group")
            .groupBy("group")
            .agg(*aggregates)
        )
        joined_df = self.rows.repartition(num_partitions, "group").join(
            totals_df.hint("merge"), "group", "left"
        )
        coalesced_cols = {
            name: F.expr(f"coalesce({name}, array())") for name in agg_exprs
        }
        return replace(self, rows=joined_df.withColumns(coalesced_cols))


def pack_into_blocks(
    points_df: DataFrame, size_expr: str, dims: int, *keys: str
) -> DataFrame:
    """Pack points into blocks by group and ``keys``. ``size_expr`` gives each one's point count."""
    sized_df = points_df.withColumn(
        "blocks", F.expr(f"ceil({size_expr} * {dims} / {BLOCK_VALUES})")
    )
    block_col = F.expr("pmod(xxhash64(point_id), blocks) AS block")
    grouped = sized_df.groupBy("group", *keys, "blocks", block_col)
    return grouped.agg(F.expr(COLLECT_POINTS_EXPR)).drop("block")


@dataclass(frozen=True)
class GroupPoints:
    """Blocks of ``points``, each with its ``group`` and that group's number of ``blocks``."""

    blocks: DataFrame

    def tally(
        self,
        states: GroupStates,
        make_assigner: Callable[[Row], tally.Assign],
        max_rejected: int = 0,
    ) -> GroupStates:
        """Add each group's exact totals by slot as ``digits``, for :func:`read_group_totals`.

        ``drawn`` holds up to ``max_rejected`` rejected points. A block contributes its rejected
        points only if they fit within its equal share of that limit.
        """

        def aggregate_block(row: Row) -> dict:
            slots = make_assigner(row)(row.points.vectors).ravel()
            rejected = row.points[slots == tally.REJECTED]
            return {
                "digits": tally.partial_to_arrow(
                    tally.compute_digit_partial(row.points, slots)
                ),
                "drawn": (
                    rejected
                    if len(rejected) * row.blocks <= max_rejected
                    else rejected[:0]
                ),
            }

        schema = f"digits array<struct<{tally.DIGITS_SCHEMA}>>, drawn {POINTS_TYPE}"
        # Zip the partial totals with the rejected points so that one aggregation handles both.
        zipped_df = self._scan(states, aggregate_block, schema).selectExpr(
            "group", "inline(arrays_zip(digits, drawn)) AS (partial, point)"
        )
        partials_df = zipped_df.select("group", "partial.*", "point")
        return states.with_totals(
            tally.sum_digit_partials(partials_df, states.dims, "group", "point"),
            digits="collect_list(struct(slot, scale, point_id, digits)) FILTER (WHERE slot >= 0)",
            drawn="collect_list(point)",
        )

    def lowest(
        self, states: GroupStates, rank_fn: Callable[[Row, PointBatch], np.ndarray]
    ) -> GroupStates:
        """Add ``drawn``: each group's ``wanted`` points of lowest finite rank, ties broken by id."""

        def select_block_candidates(row: Row) -> dict:
            ranks = rank_fn(row, row.points)
            indices = np.lexsort([row.points.ids, ranks])[
                : min(row.wanted, (ranks < np.inf).sum())
            ]
            return {
                "ranked": row.points[indices]
                .to_arrow()
                .append_column("rank", [ranks[indices]])
            }

        schema = (
            "ranked array<struct<rank double, point_id bigint, features array<double>>>"
        )
        candidates_df = self._scan(states, select_block_candidates, schema)
        ranked_df = candidates_df.selectExpr("group", "wanted", "inline(ranked)")
        # Take the top N per salt first, to shrink skewed groups before the per-group window.
        for partition_key in ("group, pmod(xxhash64(point_id), 256)", "group"):
            row_number = F.expr(
                f"row_number() OVER (PARTITION BY {partition_key} ORDER BY rank, point_id)"
            )
            ranked_df = ranked_df.withColumn("turn", row_number).where("turn <= wanted")
        sorted_expr = "sort_array(collect_list(struct(turn, struct(point_id, features) AS point)))"
        return states.with_totals(ranked_df, drawn=f"{sorted_expr}.point")

    def where(
        self, states: GroupStates, predicate: Callable[[Row], np.ndarray]
    ) -> GroupPoints:
        """Filter the pending groups' points by ``predicate`` and stage the result."""
        filtered_df = self._scan(
            states,
            lambda row: {"points": row.points[predicate(row)]},
            f"points {POINTS_TYPE}",
        )
        return GroupPoints(
            stage(filtered_df["group", "blocks", "points"].where("size(points) > 0"))
        )

    def plus(self, states: GroupStates, points_col: str) -> GroupPoints:
        """Append one block per pending group from the state column ``points_col``, if non-empty."""
        pending_df = states.rows.where(f"pending AND size({points_col}) > 0")
        new_blocks_df = pending_df.selectExpr(
            "group", "1L AS blocks", f"{points_col} AS points"
        )
        return GroupPoints(self.blocks.unionByName(new_blocks_df))

    def _scan(self, states: GroupStates, block_fn: Update, schema: str) -> DataFrame:
        joined_df = lookup_join(
            self.blocks, states.rows, "group", at_most=states.groups, width=states.width
        )
        return derive_columns(joined_df.where("pending"), block_fn, schema, states.dims)


def read_group_totals(row: Row) -> tally.Tally:
    """Decode the totals that :meth:`GroupPoints.tally` computed for a group."""
    dims = row.drawn.vectors.shape[1]
    merged = tally.merge_partials([tally.partial_from_arrow(row.digits, dims)], None)
    return tally.tally_from_digits(merged, dims)
