"""Grid-based spatial join that finds which probes may lie inside which axis-aligned boxes.

Boxes differ in size by many orders of magnitude, so there is one grid layer per size class. A box
maps to the few cells it overlaps in its own layer, a probe maps to one cell in every layer in use,
and an equi-join on the cell replaces a cross join. There are no false negatives or duplicate
pairs; the caller applies its exact predicate to the candidates.

Boxes have the columns ``a_id``, ``a_centre``, ``reach`` (half widths) and ``band``; probes have
``b_id``, ``b_centre`` and ``band``. A box joins only to probes in the same band. Other ``a_`` and
``b_`` columns are passed through for the exact predicate. They are not packed into structs,
because Spark 4.1 can lose track of struct fields that pass through several generators.
"""

from __future__ import annotations

import copy
import math
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tierfold.functions.vectors import evaluate_once
from tierfold.operators import joins
from tierfold.operators.components import connected_components
from tierfold.operators.joins import lookup_join, tiled_join
from tierfold.operators.validation import first_per_key
from tierfold.sources.tables import stage

# The grid uses at most this many dimensions, so a box overlaps at most 2**MAX_AXES cells.
MAX_AXES = 8

# A cell is normally at least this many times as wide as its boxes, so few cross cell boundaries.
CELL_TO_BOX_RATIO = 4

# Wide boxes get smaller cells if uniformly distributed data would exceed this many rows per cell.
EVEN_LOAD = 2

# At this level the side length overflows to infinity, and one cell holds everything.
INFINITE_LEVEL = 1024

# Cell boundaries are offset by this fraction of a side to avoid common values such as 0.
ORIGIN = 0.381966

# A cell with more boxes than this is considered dense.
CROWDED = 256

# Per dense cell: the number of rows compared with all others, and of large components tracked.
DELEGATES = 16


class Grid:
    """A grid index of boxes and probes. ``width`` is the number of values per box row."""

    def __init__(self, boxes: DataFrame, probes: DataFrame, dims: int, width: int):
        axes = _select_axes(boxes, dims)
        self.units = {axis.dim: axis.unit for axis in axes} or {0: 1.0}
        self.coarsest = _coarsest_useful_level(axes)
        self.boxes = self._box_cells(boxes)
        self.probes = probes
        self.broadcast_rows = joins.MAX_BROADCAST_VALUES // width
        self.layers = _collect_layers(self.boxes)

    def around(self, ids: DataFrame, at_most: int) -> Grid:
        """Return a grid limited to cells with a box or probe in ``ids``, which must be unique."""

        def filter_by_keys(
            df: DataFrame, key: str, keys: DataFrame, max_keys: int | None
        ) -> DataFrame:
            flagged = keys.toDF(key).withColumn("is_listed", F.lit(True))
            return (
                lookup_join(df, flagged, key, at_most=max_keys)
                .where("is_listed")
                .drop("is_listed")
            )

        subgrid = copy.copy(self)
        subgrid.probes = filter_by_keys(self.probes, "b_id", ids, at_most)
        sides = filter_by_keys(self.boxes, "a_id", ids, at_most), subgrid._probes_in(
            self.layers
        )
        cells = stage(
            reduce(DataFrame.union, (side.select("cell") for side in sides)).distinct()
        )
        subgrid.boxes, subgrid.probes = (
            stage(filter_by_keys(self.boxes, "cell", cells, None)),
            self.probes,
        )
        subgrid.layers = _collect_layers(subgrid.boxes)
        return subgrid

    def candidates(self, excluded_cells: DataFrame | None = None) -> DataFrame:
        """Return the ``a_`` and ``b_`` columns of every box-probe pair that shares a cell.

        ``excluded_cells``, if given, must be the table of all dense cells, which are then skipped.
        """
        boxes = self.boxes
        budget = self.broadcast_rows
        broadcast_layers = []
        shuffle_layers = []
        if excluded_cells is not None:
            boxes = (
                lookup_join(boxes, excluded_cells, "cell")
                .where("count IS NULL")
                .drop("count")
            )
        for layer in self.layers:
            can_broadcast = layer.rows <= budget and (
                layer.fullest <= CROWDED or excluded_cells is not None
            )
            budget -= layer.rows if can_broadcast else 0
            (broadcast_layers if can_broadcast else shuffle_layers).append(layer)
        # Broadcast the layers with few boxes to avoid shuffling the probes for them.
        parts = [
            self._probes_in(broadcast_layers).join(
                F.broadcast(_filter_boxes_by_layers(boxes, broadcast_layers)), "cell"
            )
        ]
        if shuffle_layers:
            parts.append(
                tiled_join(
                    _filter_boxes_by_layers(boxes, shuffle_layers),
                    self._probes_in(shuffle_layers),
                    "cell",
                )
            )
        return reduce(DataFrame.unionByName, parts).drop("cell")

    def connecting_edges(self, predicate: str) -> DataFrame:
        """Return edges ``a``-``b`` with the same connectivity as all pairs matching ``predicate``.

        A dense cell may hold quadratically many edges, most of them redundant. Its rows are first
        compared with a few representatives, which merges most of them into components. Pairs
        within a large component are then skipped, and all other pairs are tested.
        """
        if all(layer.fullest <= CROWDED for layer in self.layers):
            return _build_edges(self.candidates(), predicate)

        dense_cells = stage(
            self.boxes.groupBy("cell").count().where(F.col("count") > CROWDED)
        )
        num_dense = dense_cells.count()
        boxes, probes = (
            stage(
                lookup_join(side, dense_cells, "cell", at_most=num_dense)
                .where("count > 0")
                .drop("count")
            )
            for side in (self.boxes.drop("band", "level"), self._probes_in(self.layers))
        )
        initial_pairs = _pair_with_representatives(
            boxes, probes, few=num_dense * DELEGATES <= self.broadcast_rows
        )
        components, max_nodes = connected_components(
            _build_edges(initial_pairs, predicate)
        )

        def with_component(df: DataFrame, side: str) -> DataFrame:
            keyed = df.withColumn("node", F.col(f"{side}_id"))
            joined = lookup_join(keyed, components, "node", at_most=max_nodes)
            return joined.selectExpr(
                *df.columns, f"coalesce(component, node) AS {side}_clump"
            )

        remaining_pairs = self._across_clumps(
            with_component(boxes, "a"), with_component(probes, "b")
        )
        cross_edges = (
            remaining_pairs.where("a_clump != b_clump")
            .where(predicate)
            .select("a_clump", "b_clump")
        )
        return (
            _build_edges(self.candidates(dense_cells), predicate)
            .union(components)
            .union(cross_edges.distinct())
        )

    def _across_clumps(self, boxes: DataFrame, probes: DataFrame) -> DataFrame:
        """Pair each box with the probes in its cell, pruning by component.

        Probes in a large component are skipped if the box belongs to it or does not overlap it.
        """
        low, high = (
            F.array(*(agg_fn(F.col("b_centre")[dim]) for dim in self.units))
            for agg_fn in (F.min, F.max)
        )
        extents = probes.groupBy("cell", "b_clump").agg(
            F.count("*").alias("size"), low.alias("low"), high.alias("high")
        )
        rank = F.row_number().over(
            Window.partitionBy("cell").orderBy(F.desc("size"), "b_clump")
        )
        large_components = stage(
            extents.where(F.col("size") > DELEGATES)
            .withColumn("rank", rank)
            .where(F.col("rank") <= DELEGATES)
            .groupBy("cell")
            .agg(F.expr("collect_list(struct(b_clump AS clump, low, high)) AS large"))
        )
        overlaps = " AND ".join(
            f"a_centre[{dim}] BETWEEN c.low[{i}] - reach[{i}] AND c.high[{i}] + reach[{i}]"
            for i, dim in enumerate(self.units)
        )
        other_components = f"transform(filter(large, c -> c.clump != a_clump AND {overlaps}), c -> c.clump)"
        box_subkeys = f"explode(array(NULL) || coalesce({other_components}, array()))"
        probe_subkey = "if(exists(large, c -> c.clump = b_clump), b_clump, NULL)"

        def with_join_key(df: DataFrame, side: str, subkey_expr: str) -> DataFrame:
            joined = lookup_join(
                df,
                large_components,
                "cell",
                width=DELEGATES * (1 + 2 * len(self.units)),
            )
            keyed = joined.selectExpr("*", f"{subkey_expr} AS part")
            return keyed.selectExpr(
                "xxhash64(cell, part) AS cell", *_side_columns(df, side)
            )

        return tiled_join(
            with_join_key(boxes, "a", box_subkeys),
            with_join_key(probes, "b", probe_subkey),
            "cell",
        )

    def _coordinate(self, value: str, dim: int) -> str:
        return f"floor(({value}) / {self.units[dim]!r}D / side + {ORIGIN}D)"

    def _box_cells(self, boxes: DataFrame) -> DataFrame:
        """Return one row per box and cell, with ``reach`` on the grid axes, padded for rounding."""
        axes = list(enumerate(self.units))
        box_cols = _side_columns(boxes, "a")
        padded = (
            f"1.000001D * reach[{d}] + 1e-12 * abs(a_centre[{d}]) + 1e-100"
            for _, d in axes
        )
        widths = ", ".join(f"2 * reach[{i}] / {self.units[d]!r}D" for i, d in axes)
        # A cell's side is 2**level units. Using only even levels halves the number of layers.
        preferred_level = (
            f"2 * ceil(least(log2({CELL_TO_BOX_RATIO} * width), {INFINITE_LEVEL}) / 2)"
        )
        level = f"least({preferred_level}, greatest({self.coarsest}, ceil(log2(1.001D * width))))"
        spans = (
            f"explode(sequence({self._coordinate(f'a_centre[{d}] - reach[{i}]', d)}, "
            f"{self._coordinate(f'a_centre[{d}] + reach[{i}]', d)})) AS at{i}"
            for i, d in axes
        )
        cell_key = f"xxhash64(band, level, {', '.join(f'at{i}' for i, _ in axes)})"
        return (
            boxes.selectExpr(*box_cols, "band", f"array({', '.join(padded)}) AS reach")
            .selectExpr("*", f"greatest({widths}, 0) AS width")
            .selectExpr("*", evaluate_once(level, "level"))
            .selectExpr("*", "pow(2, level) AS side")
            .selectExpr("*", *spans)
            .selectExpr(*box_cols, "reach", "band", "level", f"{cell_key} AS cell")
        )

    def _probes_in(self, layers: list[Row]) -> DataFrame:
        probe_cols = _side_columns(self.probes, "b")
        coordinates = ", ".join(
            self._coordinate(f"b_centre[{dim}]", dim) for dim in self.units
        )
        return (
            self.probes.selectExpr(
                *probe_cols, "band AS own_band", f"inline({_layers_to_sql(layers)})"
            )
            .where("band = own_band")
            .selectExpr("*", "pow(2, level) AS side")
            .selectExpr(f"xxhash64(band, level, {coordinates}) AS cell", *probe_cols)
        )


def as_probes(boxes: DataFrame, band: str = "0") -> DataFrame:
    """Select the ``a_`` columns as ``b_`` columns to form the probe side of a self-join."""
    renamed = (f"{name} AS b{name[1:]}" for name in _side_columns(boxes, "a"))
    return boxes.selectExpr(*renamed, f"{band} AS band")


def _side_columns(df: DataFrame, side: str) -> list[str]:
    return [name for name in df.columns if name.startswith(f"{side}_")]


def _collect_layers(boxes: DataFrame) -> list[Row]:
    """Collect box counts per band and level. A double's range limits this to a few thousand rows."""
    cell_counts = boxes.groupBy("band", "level", "cell").count()
    aggregates = F.sum("count").alias("rows"), F.max("count").alias("fullest")
    return sorted(
        cell_counts.groupBy("band", "level").agg(*aggregates).collect(),
        key=lambda row: row.rows,
    )


def _filter_boxes_by_layers(boxes: DataFrame, layers: list[Row]) -> DataFrame:
    in_layers = f"array_contains({_layers_to_sql(layers)}, named_struct('band', band, 'level', level))"
    return boxes.where(in_layers).drop("reach", "band", "level")


def _layers_to_sql(layers: list[Row]) -> str:
    entries = ", ".join(f"struct({layer.band}, {layer.level}L)" for layer in layers)
    return f"CAST(array({entries}) AS array<struct<band: int, level: bigint>>)"


def _select_axes(boxes: DataFrame, dims: int) -> list[Row]:
    """Select the dimensions that best separate the boxes.

    Each has a typical half width as its ``unit``, and the ``extent`` of the centres in that unit.
    """
    half_widths = boxes.selectExpr("a_centre", "posexplode(reach) AS (dim, half_width)")
    return sorted(
        half_widths.where("half_width BETWEEN 1e-100 AND 1e100")
        .groupBy("dim")
        .agg(
            F.count("*").alias("rows"),
            F.expr("percentile_approx(half_width, 0.9, 100) AS unit"),
            F.expr("percentile_approx(a_centre[dim], array(0.1, 0.9), 100) AS ends"),
        )
        .selectExpr(
            "dim", "rows", "unit", "(ends[1] - ends[0]) / 0.8D / unit AS extent"
        )
        .orderBy(F.desc("extent"), "dim")
        .take(min(dims, MAX_AXES))
    )


def _coarsest_useful_level(axes: list[Row]) -> int:
    """Return the highest level with enough cells to spread the rows. Level 2 fits a typical box."""
    for level in range(64, 2, -1):
        num_cells = math.prod(max(1.0, axis.extent / 2**level) for axis in axes)
        if all(axis.rows <= EVEN_LOAD * num_cells for axis in axes):
            return level
    return 2


def _pair_with_representatives(
    boxes: DataFrame, probes: DataFrame, few: bool
) -> DataFrame:
    """Per cell, pair some of the widest boxes with all probes, and sampled probes with all boxes."""

    def join_representatives(
        other_df: DataFrame, df: DataFrame, side: str, order_expr: str
    ) -> DataFrame:
        bucket_expr = f"xxhash64(cell, pmod(xxhash64({side}_id), {DELEGATES}))"
        bucketed = df.selectExpr(
            "*", f"{bucket_expr} AS seat", f"{order_expr} AS merit"
        )
        first_per_bucket = first_per_key(bucketed, "seat", ["merit", f"{side}_id"])
        representatives = first_per_bucket.select("cell", *_side_columns(df, side))
        if few:
            return other_df.join(F.broadcast(representatives), "cell")
        return tiled_join(other_df, stage(representatives), "cell")

    wide_box_pairs = join_representatives(probes, boxes, "a", "-array_min(reach)")
    return wide_box_pairs.unionByName(
        join_representatives(boxes.drop("reach"), probes, "b", "xxhash64(b_id)")
    )


def _build_edges(candidates: DataFrame, predicate: str) -> DataFrame:
    return candidates.where(f"a_id != b_id AND {predicate}").selectExpr(
        "a_id AS a", "b_id AS b"
    )
