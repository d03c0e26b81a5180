"""Expressions and aggregates over ``array<double>`` vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this length, per-dimension arithmetic is unrolled so that it benefits from codegen.
# Longer vectors use higher-order functions, which are interpreted but keep the plan small.
MAX_UNROLLED_DIMS = 32

# Longer vectors are also aggregated in blocks of this many dimensions.
BLOCK_DIMS = 8


def is_valid_vector(vector_col: str, dims: int | Column) -> Column:
    """Check that a vector has exactly ``dims`` finite, non-null elements. Never returns null."""
    # NaN sorts above infinity, and array_contains returns null if there is a null and no match.
    is_finite = (F.array_max(vector_col) < math.inf) & ~F.array_contains(
        vector_col, -math.inf
    )
    return F.coalesce((F.size(vector_col) == dims) & is_finite, F.lit(False))


def evaluate_once(sql: str, alias: str) -> str:
    """Build a select expression that evaluates an expensive column only once per row.

    The optimiser inlines a plain expression into every filter that uses it, but not a generator.
    """
    return f"explode(array({sql})) AS {alias}"


def _unroll_template(template: str, dims: int) -> list[str]:
    return [f"({template.format(j=j)})" for j in range(dims)]


def map_dims(template: str, dims: int) -> str:
    """Build SQL for an array of ``template`` evaluated at every dimension ``{j}``."""
    if dims <= MAX_UNROLLED_DIMS:
        return f"array({', '.join(_unroll_template(template, dims))})"
    return f"transform(sequence(0, {dims - 1}), j -> {template.format(j='j')})"


def normalise_signed_zeros(vector_col: str, dims: int) -> Column:
    """Replace -0.0 with 0.0 so that equal vectors have the same binary representation."""
    return F.expr(map_dims(f"{vector_col}[{{j}}] + 0D", dims))


def all_dims(template: str, dims: int) -> str:
    """Build a SQL predicate that is true when ``template`` holds at every dimension ``{j}``."""
    if dims <= MAX_UNROLLED_DIMS:
        return f"({' AND '.join(_unroll_template(template, dims))})"
    return f"forall(sequence(0, {dims - 1}), j -> {template.format(j='j')})"


def sum_dims(template: str, dims: int) -> str:
    """Build SQL that sums ``template`` over every dimension ``{j}``."""
    if dims <= MAX_UNROLLED_DIMS:
        return f"({' + '.join(_unroll_template(template, dims))})"
    return f"aggregate({map_dims(template, dims)}, 0D, (total, term) -> total + term)"


def sum_vectors(
    df: DataFrame,
    group_cols: Sequence[str],
    dims: int,
    *extra_aggs: Column,
    **templates: str,
) -> DataFrame:
    """Sum vectors element-wise per group. The sums follow any ``extra_aggs`` in the output.

    Each keyword maps an output array column to the SQL expression to sum at dimension ``{j}``.
    """

    def sum_elements(name: str, width: int, index_sql: str) -> Column:
        elements = _unroll_template(
            f"sum({templates[name].format(j=index_sql)})", width
        )
        return F.expr(f"array({', '.join(elements)}) AS {name}")

    def merge_blocks(name: str) -> Column:
        sorted_sql = f"sort_array(collect_list(struct(block, {name}))).{name}"
        sql = (
            f"slice(flatten({sorted_sql}), 1, {dims})"
            if name in templates
            else f"first({name})"
        )
        return F.expr(f"{sql} AS {name}")

    if dims <= MAX_UNROLLED_DIMS or df.isStreaming:
        return df.groupBy(*group_cols).agg(
            *extra_aggs, *(sum_elements(name, dims, "{j}") for name in templates)
        )

    blocks_df = df.selectExpr(
        "*", f"explode(sequence(0, {dims - 1}, {BLOCK_DIMS})) AS block"
    )
    index_sql = f"least(block + {{j}}, {dims - 1})"
    block_sums = (sum_elements(name, BLOCK_DIMS, index_sql) for name in templates)
    sums_df = blocks_df.groupBy(*group_cols, "block").agg(*extra_aggs, *block_sums)
    return sums_df.groupBy(*group_cols).agg(
        *map(merge_blocks, sums_df.columns[len(group_cols) + 1 :])
    )


def coordinates(vector_col: str, dims: int) -> list[Column]:
    """Expand a vector into one column per element, named ``x0``, ``x1`` and so on."""
    return [F.expr(f"{vector_col}[{j}] AS x{j}") for j in range(dims)]


def uniform_hash(column: str, seed: int) -> Column:
    """Hash a column to a uniform value in [0, 1), stable across retries and repartitioning."""
    return F.shiftrightunsigned(F.xxhash64(column, F.lit(seed)), 11) / float(2**53)
