"""Temperature mixing: flatten the sources' token shares, then sample each source's token budget.

A source's weight is proportional to its share raised to an exponent between 0 (uniform) and 1
(natural shares). Its documents are hashed into blocks, the blocks are reshuffled every epoch, and
sampling stops at the budget. As a result, a document repeats only after all others from its source
have been sampled, and a very large source is ordered via block totals, not in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfold.llm.copies import explode_copies, with_copy_numbers, with_record_digest
from tierfold.llm.corpus import WORD_PATTERN, pack_records, unpack_records
from tierfold.llm.shuffles import with_offset
from tierfold.operators.joins import lookup_join
from tierfold.sources.tables import stage

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixParams:
    """Parameters for temperature mixing.

    Attributes:
        evenness: Target entropy of the weights, scaled from 0 (natural shares) to 1 (uniform
            weights).
        max_epochs: Maximum passes over any source. Takes precedence over the target entropy.
        budget: Output token count, as a multiple of the input token count.
        block_tokens: Expected tokens per block.
    """

    evenness: float = 0.9
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.evenness <= 1 or self.block_tokens < 1:
            raise ValueError(
                f"evenness must be from 0 to 1, and block_tokens positive: {self}"
            )
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                f"the budget must be positive and at most max_epochs: {self}"
            )

    def exponent(self, sizes: np.ndarray, counts: np.ndarray) -> float:
        """Solve for the exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each."""

        def weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (counts @ sizes**exponent)

        def entropy(exponent: float) -> float:
            return -counts @ (weights(exponent) * np.log(weights(exponent)))

        def peak_epochs(exponent: float) -> float:
            return (weights(exponent) * self.budget * (counts @ sizes) / sizes).max(
                initial=0
            )

        target = entropy(1) + self.evenness * (entropy(0) - entropy(1))
        return _bisect_threshold(
            lambda x: entropy(x) <= target and peak_epochs(x) <= self.max_epochs
        )


class MixResult(NamedTuple):
    """The sampling plan and sampled rows of a mix.

    Attributes:
        plan: Per ``source``: its ``tokens``, ``share``, ``exponent``, ``weight`` and ``budget``.
        rows: One row for each time an input row is sampled. Adds ``n_tokens``, the source's
            ``weight``, the zero-based ``epoch``, and ``progress``, the fraction of the source's
            budget consumed before the row. Any contiguous range of rows ordered by ``progress``
            follows the planned weights.
    """

    plan: DataFrame
    rows: DataFrame


def mix_sources(
    docs: DataFrame, params: MixParams = MixParams(), tokens: Column | None = None
) -> MixResult:
    """Resample documents by their ``source``, meeting each budget to within half a document.

    ``tokens`` defaults to the word count plus one; counts that are null or below 1 become 1. A null
    source is treated as a separate source. Every row is a document, even with a null or duplicate
    id, and duplicate rows are sampled independently. Added columns overwrite input columns of the
    same name. A document whose midpoint falls exactly on the budget is included. Empty input
    produces an empty mix.
    """
    plan, samples = _build_mix(docs, params, tokens)
    return MixResult(
        plan, unpack_records(samples, "n_tokens", "weight", "epoch", "progress")
    )


def resample(docs: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """Return the rows of :func:`mix_sources` with only the input columns."""
    return unpack_records(_build_mix(docs, params, None)[1])


def _build_mix(
    docs: DataFrame, params: MixParams, tokens: Column | None
) -> tuple[DataFrame, DataFrame]:
    tokens = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) + 1 if tokens is None else tokens
    )
    size = F.greatest(tokens.cast("long"), F.lit(1)).alias("size")
    records = with_record_digest(
        pack_records(docs, F.struct("source").alias("origin"), size)
    )
    copy_counts = stage(
        records.groupBy("digest", "origin", "size").agg(F.count("*").alias("copies"))
    )
    totals = stage(
        copy_counts.groupBy("origin").agg(F.expr("sum(size * copies) AS tokens"))
    )
    plan = _plan_budgets(totals, params)
    samples = _sample_epochs(explode_copies(copy_counts), plan, params)
    numbered = with_copy_numbers(records.select("record", "digest"), copy_counts)
    rows = numbered.join(samples.hint("merge"), ["digest", "copy"])
    return plan.select("origin.source", *plan.columns[1:]), rows


def _plan_budgets(totals: DataFrame, params: MixParams) -> DataFrame:
    # Safe to collect: N tokens have at most sqrt(2 N) distinct totals, for any number of sources.
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = params.exponent(sizes, counts)
    total = float(counts @ sizes)
    weight = F.pow("tokens", exponent) / float(counts @ sizes**exponent)
    max_budget = F.floor(F.col("tokens") * params.max_epochs)
    return totals.withColumns(
        {
            "share": F.col("tokens") / total,
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.least(
                F.round(weight * params.budget * total).cast("long"), max_budget
            ),
        }
    )


def _sample_epochs(copies: DataFrame, plan: DataFrame, params: MixParams) -> DataFrame:
    """Return one row per copy and epoch where the copy's midpoint is within the source's budget."""
    hashed = copies.withColumn("draw", F.xxhash64(F.lit(params.seed), "digest", "copy"))
    block = F.pmod("draw", F.ceil(F.col("tokens") / params.block_tokens))
    block_window = Window.partitionBy("origin", "block").orderBy(
        "draw", "digest", "copy"
    )
    doc_offsets = stage(
        lookup_join(
            hashed, plan.select("origin", "tokens", "weight", "budget"), "origin"
        )
        .withColumn("block", block)
        .withColumn("before", F.sum("size").over(block_window) - F.col("size"))
    )

    epoch_blocks = (
        doc_offsets.groupBy("origin", "tokens", "budget", "block")
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", F.expr("explode(sequence(0, int(budget DIV tokens)))"))
        .withColumn("turn", F.xxhash64(F.lit(params.seed), "origin", "epoch", "block"))
    )
    n_buckets = F.ceil(F.sqrt(F.col("tokens") / params.block_tokens))
    bucket = F.floor(F.col("turn") / math.ldexp(1, 64) * n_buckets)
    schedule = with_offset(
        epoch_blocks, "size", ["turn", "block"], bucket, by=["origin", "epoch"]
    )
    block_starts = schedule.selectExpr(
        "origin", "block", "epoch", "epoch * tokens + offset AS start"
    )
    return (
        doc_offsets.join(block_starts, ["origin", "block"])
        .where("2 * (start + before) + size <= 2 * budget")
        .withColumn("progress", F.expr("(start + before) / budget"))
        .selectExpr("digest", "copy", "size AS n_tokens", "weight", "epoch", "progress")
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
