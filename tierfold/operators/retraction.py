"""Summaries that support retracting points without accumulating floating-point error.

Each term is represented as an integer multiple of a power of two. A ledger sums these integers
exactly for each exponent, and converts them to doubles only when a summary is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.vectors import sum_vectors

# An exponent for which ``term / 2**power`` is an integer of at most 60 bits.
_POWER_SQL = "greatest(-1074, 4 * floor(log2(abs(term)) / 4) - 54)"

# A square that overflows is encoded as 1 * 2**1024, which converts back to infinity.
_UNITS_SQL = f"""
    if(term = double('inf'), named_struct('power', 1024L, 'units', 1L),
       named_struct('power', {_POWER_SQL}, 'units', bigint(term / pow(2, {_POWER_SQL}))))
"""


def apply_signed_updates(
    ledger: DataFrame | None, points: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ledger after adding points whose ``sign`` is 1 and retracting those with -1."""
    terms_sql = "concat(array(1D), features, transform(features, x -> x * x))"
    entries = (
        points.selectExpr(
            *group_cols, "sign", f"posexplode({terms_sql}) AS (place, term)"
        )
        .selectExpr(*group_cols, "sign", "place", f"{_UNITS_SQL} AS exact")
        .selectExpr(
            *group_cols,
            "place",
            "exact.power",
            "cast(sign * exact.units AS decimal(38)) AS units",
        )
    )
    entries = entries if ledger is None else entries.unionByName(ledger)
    totals = entries.groupBy(*group_cols, "place", "power").agg(
        F.sum("units").alias("units")
    )
    return totals.where("units != 0")


def summarize_ledger(
    ledger: DataFrame, group_cols: Sequence[str], dims: int
) -> DataFrame:
    """Aggregate the ledger into one summary per non-empty group."""
    amounts = ledger.withColumn("amount", F.expr("double(units) * pow(2, power)"))
    return sum_vectors(
        amounts,
        group_cols,
        dims,
        F.expr("bigint(sum(if(place = 0, amount, 0))) AS n"),
        sums="if(place = 1 + {j}, amount, 0)",
        sumsqs=f"if(place = {1 + dims} + {{j}}, amount, 0)",
    )
