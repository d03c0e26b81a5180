"""Exact prefix filtering for Jaccard similarity joins (Xiao et al., WWW 2008).

Elements are ordered by ascending frequency. If two sets have a similarity of at least t, their
first common element lies within the first 1 - t of the larger set (its long prefix) and within the
first (1 - t) / (1 + t) of the smaller set (its short prefix). Frequent elements sort last, so they
only link sets that have few rare elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.operators.components import connected_components
from tierfold.operators.joins import lookup_join
from tierfold.sources.tables import stage


def find_families(elements: DataFrame, percent: int) -> DataFrame:
    """Return ``doc_id`` and ``family``; sets at least ``percent`` similar always share a family.

    ``elements`` must be a staged table with one row per ``element`` of each set, plus the set's
    ``doc_id`` and ``size``. Sets with no candidate match are omitted. To avoid enumerating pairs,
    each set is linked to the smallest id sharing a prefix element. Hot elements are salted.
    """
    counts = stage(elements.groupBy("element").count().where("count > 1"))
    shared = lookup_join(elements, counts, "element").where("count > 1")
    # An element's rank by descending frequency bounds any overlap that starts at that element.
    max_overlap = F.expr(
        "row_number() OVER (PARTITION BY doc_id ORDER BY count DESC, element DESC)"
    )
    long_prefixes = shared.withColumn("reach", max_overlap).where(
        f"100L * reach >= {percent} * size"
    )
    is_short = f"{100 + percent}L * reach >= {2 * percent} * size AS is_short"
    prefixes = stage(long_prefixes.selectExpr("doc_id", "element", is_short))

    representatives = prefixes.groupBy("element").agg(
        F.expr("min(doc_id) a"), F.expr("any(is_short) ties")
    )
    linked = lookup_join(
        prefixes, stage(representatives.where("ties").drop("ties")), "element"
    )
    edges = stage(linked.where("a < doc_id").selectExpr("a", "doc_id AS b").distinct())
    return connected_components(edges)[0].selectExpr(
        "node AS doc_id", "component AS family"
    )
