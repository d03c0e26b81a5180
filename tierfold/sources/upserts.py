"""Merge-on-read keyed tables: upserts append rows, and readers merge them by key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.operators.joins import semi_join_keys
from tierfold.sources.tables import table_path
from tierfold.sources.versions import Version, VersionStore

# Tiered compaction fan-in: this many versions at one level are merged into one at the next.
COMPACT_EVERY = 16


def _get_live_versions(version_count: int) -> list[int]:
    """Return the version numbers up to ``version_count`` not yet superseded by compaction."""
    live_versions, span = [], 1
    while version_count > 0:
        while version_count % (span * COMPACT_EVERY) == 0:
            span *= COMPACT_EVERY
        live_versions.append(version_count)
        version_count -= span
    return live_versions


@dataclass(frozen=True)
class AppendLog:
    """A merge-on-read table that every commit of ``versions`` appends to.

    ``resolve`` reduces rows to one per key and must accept input that includes its own output.
    Read and write amplification both grow logarithmically with the number of appends.
    """

    versions: VersionStore
    name: str
    schema: str
    resolve: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def read(self) -> DataFrame:
        """Return the current rows, merged by ``resolve``."""
        return self.resolve(self._stored(_get_live_versions(self.versions.count)))

    def matching(self, lookup_keys: DataFrame, key_col: str) -> DataFrame:
        """Return the current rows whose key appears in the materialized table ``lookup_keys``.

        The key range is pushed down to the scan, and only matching rows are resolved.
        """
        key_count, min_key, max_key = lookup_keys.agg(
            F.count(key_col), F.min(key_col), F.max(key_col)
        ).first()
        in_range = self._stored(_get_live_versions(self.versions.count)).where(
            F.col(key_col).between(min_key, max_key)
        )
        return self.resolve(
            semi_join_keys(in_range, lookup_keys.select(key_col), at_most=key_count)
        )

    def append(self, rows: DataFrame, notes: dict, **tables: DataFrame) -> Version:
        """Append rows in the same commit as any other ``tables``, compacting when due."""
        count = self.versions.count
        to_compact = self._stored(
            sorted({*_get_live_versions(count)} - {*_get_live_versions(count + 1)})
        )
        tables[self.name] = self.resolve(
            to_compact.unionByName(rows.select(*to_compact.columns))
        )
        return self.versions.commit(notes, **tables)

    def obsolete(self, keep: int = 2) -> list[str]:
        """Return paths that the last ``keep`` versions do not read and that are safe to delete."""
        oldest_retained = self.versions.count - keep + 1
        return [
            self._path(n)
            for n in sorted(
                {*range(1, oldest_retained)} - {*_get_live_versions(oldest_retained)}
            )
        ]

    def _stored(self, version_nos: list[int]) -> DataFrame:
        if not version_nos:
            return self.versions.spark.createDataFrame([], self.schema).limit(0)
        return self.versions.spark.read.schema(self.schema).parquet(
            *map(self._path, version_nos)
        )

    def _path(self, version_no: int) -> str:
        return table_path(self.versions.folder(version_no), self.name)
