"""Incremental audit of filter interactions: what each filter removes under every ordering.

Each document is reduced to a bitmask of the filters it fails, and only counters per part and mask
are stored. The last bit marks a duplicate: a smaller ``doc_id`` has the same text. A later file can
make that true, so a table keyed by text tracks the original, the document with the smallest id.
When a smaller id arrives, the previous original is retracted and recounted with that bit set.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierfold.llm.corpus import WORD_PATTERN
from tierfold.operators.joins import lookup_join
from tierfold.sources import files
from tierfold.sources.tables import stage
from tierfold.sources.upserts import AppendLog
from tierfold.sources.versions import VersionStore
from tierfold.streaming.intake import start_stream

# Maps each filter's letter to a SQL predicate over ``text`` and ``words`` that is true on failure.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 3L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
DUPLICATE_FILTER = "E"

# The report has a row per step of every ordering, which for eight filters would be 322,560 rows.
MAX_FILTERS = 7

COUNTER_KEYS = ["part", "mask", "good", "toxic"]
COUNTERS_SCHEMA = "part string, mask int, good boolean, toxic boolean, documents bigint"


class FilterAudit:
    """A streaming audit that persists all its state under ``folder`` and survives restarts.

    Documents need ``doc_id``, ``text`` and the column named by ``by``; others are ignored. A null
    text or part is treated as empty, and texts are never truncated. Repeated rows are each counted.
    Rows tied on a text's smallest id are all originals, as are rows with a null id.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A document is good or toxic if any of its
    label rows has a 1 in that column. Labels are read once and apply to documents arriving later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        labels: DataFrame,
        by: str = "lang",
        text_filters: Mapping[str, str] = TEXT_FILTERS,
    ):
        self.letters = "".join(text_filters) + DUPLICATE_FILTER
        if (
            not len(text_filters) + 1
            == len({*self.letters})
            == len(self.letters)
            <= MAX_FILTERS
        ):
            raise ValueError(
                f"need at most {MAX_FILTERS} filters, each named by its own letter"
            )
        self.spark = spark
        self.folder = folder
        self.by = by
        self.tests = [*text_filters.values()]
        self.state = VersionStore(spark, f"{folder}/state")
        self.holders = AppendLog(
            self.state, "holders", f"digest binary, doc_id bigint, {COUNTERS_SCHEMA}"
        )
        self._setup = [by, self.letters, *self.tests]
        if self.state.latest and self.state.latest.notes["setup"] != self._setup:
            raise ValueError(f"{folder} holds an audit of other filters or parts")
        positive_labels = labels.where("quality = 1 OR toxic = 1")
        doc_labels = positive_labels.groupBy(
            F.col("doc_id").cast("long").alias("doc_id")
        ).agg(
            F.expr("bool_or(quality = 1) AS good"),
            F.expr("bool_or(toxic = 1) AS toxic"),
        )
        self.marks = stage(doc_labels)
        self.marked = self.marks.count()

    def catch_up(self, path: str, max_batches: int = 4) -> FilterAudit:
        """Process all new Parquet files at ``path`` in at most ``max_batches`` micro-batches."""
        source_df = self.spark.read.parquet(path)
        max_files = max(1, math.ceil(len(source_df.inputFiles()) / max_batches))
        reader = self.spark.readStream.schema(source_df.schema).option(
            "maxFilesPerTrigger", max_files
        )
        self.start(
            reader.parquet(files.to_stream_source_path(self.spark, path))
        ).awaitTermination()
        return self

    def start(self, documents: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or only on available data if unset."""
        writer = documents.writeStream.foreachBatch(self.process)
        return start_stream(writer, f"{self.folder}/checkpoint", every)

    def process(self, documents: DataFrame, epoch: int) -> None:
        """Apply one micro-batch idempotently: replaying an ``epoch`` is a no-op."""
        if self.state.latest and epoch <= self.state.latest.notes["epoch"]:
            return
        with files.scratch_scope(self.spark):
            incoming = stage(self._labelled(self._measured(documents)))
            resolved = stage(self._contest(incoming))
            new_originals = resolved.where("is_new")
            superseded = resolved.where("NOT is_new")
            duplicate_bit = 1 << len(self.tests)
            count = F.col("documents")

            def build_deltas(
                kind: str, df: DataFrame, bit: int, sign: int
            ) -> DataFrame:
                columns = {
                    "kind": F.lit(kind),
                    "mask": F.col("mask") + bit,
                    "n": sign * count,
                }
                return df.withColumns(columns).select(*COUNTER_KEYS, "kind", "n")

            # Count incoming rows as duplicates, then correct the few with a text's smallest id.
            deltas = (
                build_deltas("added", incoming.where("doc_id IS NULL"), 0, 1)
                .union(
                    build_deltas(
                        "added", incoming.where("doc_id IS NOT NULL"), duplicate_bit, 1
                    )
                )
                .union(build_deltas("added", new_originals, duplicate_bit, -1))
                .union(build_deltas("added", new_originals, 0, 1))
                .union(build_deltas("retracted", superseded, 0, -1))
                .union(build_deltas("recounted", superseded, duplicate_bit, 1))
            )
            net_deltas = deltas.groupBy(*COUNTER_KEYS, "kind").agg(
                F.sum("n").alias("documents")
            )
            changes = stage(net_deltas.where(count != 0))
            combined = self.counters().union(changes.drop("kind"))
            counters = (
                combined.groupBy(*COUNTER_KEYS)
                .agg(F.sum(count).alias("documents"))
                .where(count > 0)
            )
            self.holders.append(
                new_originals,
                {"epoch": epoch, "setup": self._setup},
                counters=counters,
                changes=changes.withColumn("epoch", F.lit(epoch).cast("long")),
            )

    def counters(self) -> DataFrame:
        """Return the running ``documents`` count per ``part``, ``mask``, ``good`` and ``toxic``."""
        if not self.state.latest:
            return self.spark.createDataFrame([], COUNTERS_SCHEMA).limit(0)
        return self.state.table("counters")

    def changes(self) -> DataFrame:
        """Return the changelog of counts added, retracted and recounted in each ``epoch``."""
        return self.state.log("changes")

    def report(self) -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and ``step``; empty until documents arrive.

        ``kept`` counts the part's documents left after the step, and ``removed`` those it drops,
        including ``good_lost`` and ``toxic_lost``. ``redundant`` counts those that fail its filter
        but were dropped earlier, and ``unique_fails`` those that fail only this filter.
        ``shapley`` sums the filter's ``removed`` over all orderings.
        """
        steps = F.explode(F.split(F.lit(" ".join(self._steps())), " ")).alias("plan")
        exploded = self.counters().select("*", steps)
        parsed_plan = F.from_csv(
            "plan", "filter_order string, step int, own int, earlier int"
        )
        exploded = exploded.withColumn("plan", parsed_plan).select("*", "plan.*")
        fails = "(mask & own) > 0"
        already_removed = "(mask & earlier) > 0"
        metrics = {
            "kept": f"NOT {fails} AND NOT {already_removed}",
            "removed": f"{fails} AND NOT {already_removed}",
            "redundant": f"{fails} AND {already_removed}",
            "unique_fails": "mask = own",
            "good_lost": f"{fails} AND NOT {already_removed} AND good",
            "toxic_lost": f"{fails} AND NOT {already_removed} AND toxic",
        }
        aggs = (
            F.expr(f"sum(if({sql}, documents, 0)) AS {name}")
            for name, sql in metrics.items()
        )
        totals = exploded.groupBy("part", "filter_order", "step", "own").agg(*aggs)
        shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
        return totals.withColumn("shapley", shapley).drop("own")

    def _steps(self) -> list[str]:
        """Return a CSV row per step of each ordering: order, step, filter bit and earlier bits."""
        bits = {letter: 1 << i for i, letter in enumerate(self.letters)}
        return [
            f"{''.join(order)},{step + 1},{bits[letter]},{sum(map(bits.get, order[:step]))}"
            for order in permutations(self.letters)
            for step, letter in enumerate(order)
        ]

    def _measured(self, documents: DataFrame) -> DataFrame:
        """Reduce each text to a digest and a filter bitmask. This is the only scan of the texts."""
        texts = documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col(self.by).cast("string"), F.lit("")).alias("part"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        ).withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        mask = " + ".join(
            f"if({predicate}, {1 << i}, 0)" for i, predicate in enumerate(self.tests)
        )
        digest = "unhex(sha2(text, 256)) AS digest"
        return texts.selectExpr(digest, "doc_id", "part", f"{mask or 0} AS mask")

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Join the labels and collapse repeated rows into one with a ``documents`` count."""
        labelled = lookup_join(df, self.marks, "doc_id", at_most=self.marked)
        grouped = labelled.fillna(False, ["good", "toxic"]).groupBy(
            "digest", "doc_id", *COUNTER_KEYS
        )
        return grouped.agg(F.count("*").alias("documents"))

    def _contest(self, incoming: DataFrame) -> DataFrame:
        """Return incoming rows with a text's new smallest id (``is_new``) and those they supersede.

        Each task first reduces a text's rows to its smallest id, so duplicates cause no hot key.
        """
        # Superseded originals stay in the log, where their larger ids never affect the result.
        existing = self.holders.matching(incoming, "digest").withColumn(
            "is_new", F.lit(False)
        )
        candidates = incoming.where("doc_id IS NOT NULL").withColumn(
            "is_new", F.lit(True)
        )
        rank = F.rank().over(Window.partitionBy("digest", "is_new").orderBy("doc_id"))
        top_ranked = (
            candidates.unionByName(existing).withColumn("rank", rank).where("rank = 1")
        )
        with_min_id = top_ranked.withColumn(
            "least", F.min("doc_id").over(Window.partitionBy("digest"))
        )
        return with_min_id.where("is_new = (doc_id = least)").drop("rank", "least")
