"""Telling equal rows apart, in the same way under any partitioning and after any retry.

A row is named by its ``digest`` and by ``copy``, its number among the rows with that digest. Hashes
of the two scatter a row that fills a third of a table as evenly as any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.llm.corpus import with_join_hint

# One task makes at most this many copies of a row at a time.
COPIES_AT_ONCE = 20_000

# By default JSON drops microseconds, which would make different rows equal.
_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def with_record_digest(records: DataFrame) -> DataFrame:
    """Add ``digest``, a hash of the whole ``record``."""
    digest = F.unhex(F.sha2(F.to_json("record", _LOSSLESS_JSON), 256))
    # A join would compute a nullable key twice, once only to test it for null.
    return records.withColumn("digest", F.coalesce(digest, F.lit(b"")))


def with_copy_numbers(records: DataFrame, census: DataFrame) -> DataFrame:
    """Add ``copy``, given a staged ``census`` with the ``copies`` of every ``digest``.

    Only repeated rows are shuffled for it, each once per task.
    """
    as_first = records.withColumn("copy", F.expr("0L"))
    repeated = census.where("copies > 1")
    if not (count := repeated.count()):
        return as_first
    # A digest is as wide as four values.
    digests = with_join_hint(repeated.select("digest"), 4 * count)
    equal = records.join(digests, "digest", "semi").groupBy("digest")
    once = equal.agg(F.first("record").alias("record"), F.count("*").alias("copies"))
    return as_first.join(digests, "digest", "anti").unionByName(explode_copies(once))


def explode_copies(census: DataFrame) -> DataFrame:
    """A row for each ``copy`` below ``copies``."""
    return (
        census.withColumn(
            "from", F.expr(f"explode(sequence(0, copies - 1, {COPIES_AT_ONCE}))")
        )
        .repartition("digest", "from")
        .withColumn("to", F.least("copies", F.col("from") + COPIES_AT_ONCE) - 1)
        .withColumn("copy", F.explode(F.sequence("from", "to")))
        .drop("copies", "from", "to")
    )
