"""Quality filtering backed by a ledger of per-document metrics and a bitmask of failed rules.

Metrics are computed once. Applying, comparing and ablating policies only needs the bitmask, so
the text is never re-read. Everything here is implemented with Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfold.llm.corpus import WORD_PATTERN, pack_records, unpack_records, bind_once

# Failure condition per rule. Order sets the bit, so append new rules to keep stored ledgers valid.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}

PHRASE_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of quality rules.

    A document is rejected if it fails a ``fatal`` rule, or more than ``tolerated`` ``minor`` ones.
    """

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def __post_init__(self):
        if unknown := {*self.fatal, *self.minor} - RULES.keys():
            raise ValueError(
                f"unknown rules {sorted(unknown)}; there are {list(RULES)}"
            )

    def accepts(self, failure_bits: Column) -> Column:
        def count_failures(rules: tuple[str, ...]) -> Column:
            return F.bit_count(
                failure_bits.bitwiseAND(sum(RULE_BITS[rule] for rule in {*rules}))
            )

        return (count_failures(self.fatal) == 0) & (
            count_failures(self.minor) <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbols", "repeated_lines", "shouting"),
    minor=("short_words", "long_words", "few_letters"),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics and ``failure_bits`` for each input row.

    Rows are evaluated independently, so null and duplicate ids pass through. Null or empty text
    scores 0 on every metric and fails only ``too_few_words``. Other columns are ignored. Text is
    never truncated, and empty input returns no rows.
    """
    return _with_failure_bits(docs.select("doc_id", _text_metrics()))


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` and ``policy_version`` columns to a quality ledger."""
    is_accepted = policy.accepts(F.col("failure_bits"))
    return ledger.withColumns(
        {"kept": is_accepted, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the input rows that the policy accepts, unchanged and without a shuffle."""
    evaluated = apply_policy(
        _with_failure_bits(pack_records(docs, _text_metrics())), policy
    )
    return unpack_records(evaluated.where("kept"))


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count the documents that fail each ``rule`` and those recovered by removing only that rule."""
    rules = (
        F.struct(F.lit(name), F.lit(bit).cast("long"))
        for name, bit in RULE_BITS.items()
    )
    bits, bit = F.col("failure_bits"), F.col("bit")
    is_recovered = ~policy.accepts(bits) & policy.accepts(
        bits.bitwiseAND(F.bitwise_not(bit))
    )
    return (
        _aggregate_by_failure_bits(ledger)
        .select("*", F.inline(F.array(*rules)).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            _sum_if(bits.bitwiseAND(bit) != 0, "n_docs").alias("failing_docs"),
            _sum_if(is_recovered, "n_docs").alias("regained_docs"),
            _sum_if(is_recovered, "n_words").alias("regained_words"),
        )
    )


def compare_policies(
    ledger: DataFrame, before: QualityPolicy, after: QualityPolicy
) -> DataFrame:
    """Return ``n_docs`` and ``n_words`` totals grouped by ``kept_before`` and ``kept_after``."""
    bits = F.col("failure_bits")
    return (
        _aggregate_by_failure_bits(ledger)
        .groupBy(
            before.accepts(bits).alias("kept_before"),
            after.accepts(bits).alias("kept_after"),
        )
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def _aggregate_by_failure_bits(ledger: DataFrame) -> DataFrame:
    totals = F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return ledger.groupBy("failure_bits").agg(*totals)


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def _with_failure_bits(metrics: DataFrame) -> DataFrame:
    bits_sql = " | ".join(
        f"if({cond}, {RULE_BITS[name]}L, 0L)" for name, cond in RULES.items()
    )
    return metrics.withColumn("failure_bits", F.expr(bits_sql))


def _text_metrics() -> Column:
    """Build all metric columns in one generator, so predicate pushdown cannot recompute them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": F.size(lines),
            "n_letters": count_chars(r"[\p{L}\p{M}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = F.array(F.struct(words.alias("words"), lines.alias("lines")))
    return F.inline(
        F.transform(tokenized, lambda doc: build_metrics(doc["words"], doc["lines"]))
    )


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Candidates are found cheaply by sorting longs with the n-gram hash in the high bits and its
    position in the low bits. The few candidates are then sorted by text to rule out collisions.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(PHRASE_NGRAM_SIZE)]

    def pack_key(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(pos)).cast("long"), 32).bitwiseOR(pos)

    def resolve_key(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("phrase"), pos.alias("place")
        )

    keys = F.transform(F.slice(words, PHRASE_NGRAM_SIZE, F.size(words)), pack_key)
    candidates = _filter_duplicate_entries(keys, lambda key: F.shiftright(key, 32))
    positions = _filter_duplicate_entries(
        F.transform(candidates, resolve_key), lambda entry: entry["phrase"]
    )["place"]
    covered = F.transform(
        positions, lambda pos: F.sequence(pos, pos + PHRASE_NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the entries with a duplicate ``key``, which must be a prefix of their sort order."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return bind_once(F.sort_array(entries), keep_adjacent_duplicates)
