"""Versioned state storage with atomic commits."""

from __future__ import annotations

import copy
import hashlib
import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierfold.sources import files
from tierfold.sources.tables import table_path, write_tables

COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class Version:
    """A committed folder of tables and its commit metadata (``notes``)."""

    number: int
    folder: str
    notes: dict
    schemas: dict


class VersionStore:
    """A single-writer store of numbered version folders under ``root``.

    A version becomes visible once its commit file, which is written last, exists. Partial writes
    from a crash are therefore never read, and the next commit overwrites them. Commit files are
    loaded lazily, so opening the store and looking up a tag stay cheap as the history grows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._loaded = {}

        def is_uncommitted(version_no: int) -> bool:
            return not files.exists(spark, f"{self.folder(version_no)}/{COMMIT_FILE}")

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        self.count = bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def folder(self, version_no: int) -> str:
        return f"{self.root}/v{version_no:09d}"

    def version(self, version_no: int) -> Version:
        if version_no not in self._loaded:
            content = files.read_text(
                self.spark, f"{self.folder(version_no)}/{COMMIT_FILE}"
            )
            self._loaded[version_no] = Version(
                version_no, self.folder(version_no), **json.loads(content)
            )
        return self._loaded[version_no]

    @property
    def latest(self) -> Version | None:
        return self.version(self.count) if self.count else None

    @property
    def history(self) -> list[Version]:
        return [self.version(version_no) for version_no in range(1, self.count + 1)]

    def frozen(self) -> VersionStore:
        """Return a snapshot for reading that is unaffected by later commits."""
        return copy.copy(self)

    def find(self, tag: str) -> Version | None:
        """Return the version committed with ``tag``, the idempotency key of its input, if any."""
        candidates = map(
            int, filter(str.isdigit, files.list_names(self.spark, self._claims(tag)))
        )
        committed = (
            self.version(version_no)
            for version_no in candidates
            if version_no <= self.count
        )
        return next(
            (version for version in committed if version.notes.get("tag") == tag), None
        )

    def commit(self, notes: dict, **tables: DataFrame) -> Version:
        version_no = self.count + 1
        if tables:
            write_tables(self.folder(version_no), **tables)
        if "tag" in notes:
            marker_path = f"{self._claims(notes['tag'])}/{version_no}"
            if not files.exists(self.spark, marker_path):
                files.publish_text(self.spark, marker_path, "")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        content = json.dumps({"notes": notes, "schemas": schemas})
        files.publish_text(
            self.spark, f"{self.folder(version_no)}/{COMMIT_FILE}", content
        )
        self.count = version_no
        return self.latest

    def obsolete(self, *names: str, keep: int = 2) -> list[str]:
        """Return the paths of the named tables in all but the last ``keep`` versions.

        The paths are safe to delete only for tables that each version replaces. Do not pass logs.
        """
        expired = self.history[:-keep]
        return [
            table_path(v.folder, name)
            for v in expired
            for name in names
            if name in v.schemas
        ]

    def table(self, name: str, version: Version | None = None) -> DataFrame:
        """Read a table from the given version (default: latest)."""
        return self.log(name, [version or self.latest] if self.count else [])

    def log(self, name: str, versions: list[Version] | None = None) -> DataFrame:
        """Read the rows appended to table ``name`` by the given versions (default: all)."""
        versions = [
            version for version in versions or self.history if name in version.schemas
        ]
        if not versions:
            raise FileNotFoundError(
                f"no complete version under {self.root} holds {name}"
            )
        reader = self.spark.read.schema(StructType.fromJson(versions[-1].schemas[name]))
        return reader.parquet(
            *(table_path(version.folder, name) for version in versions)
        )

    def _claims(self, tag: str) -> str:
        """Return the folder with one marker file per version that attempted to commit ``tag``."""
        return f"{self.root}/tags/{hashlib.sha256(tag.encode()).hexdigest()}"


def compute_fingerprint(df: DataFrame) -> str:
    """Return a content-based tag that is independent of row order and storage location."""
    checksum_expr = F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    row_count, checksum = df.agg(F.count("*"), checksum_expr).first()
    return f"{row_count} rows, checksum {checksum}"
