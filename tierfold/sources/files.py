"""Helpers for folders and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _ScratchScope(threading.local):
    """Thread-local record of the folders created in the innermost :func:`scratch_scope`, if any."""

    folders: list[str] | None = None

    def __reduce__(self):
        # This package is pickled with its Spark tasks, but thread-local state is not picklable.
        return _ScratchScope, ()


_scope = _ScratchScope()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Return a file stream source path. Spark accepts a folder as is, but a single file needs a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return path
    return f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierfold-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new folder for intermediate tables, deleted when its scope or the application exits."""
    folder = f"{shared_folder(spark)}/tierfold-scratch/{uuid.uuid4().hex}"
    if _scope.folders is not None:
        _scope.folders.append(folder)
    else:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created within the block."""
    outer_folders, _scope.folders = _scope.folders, []
    try:
        yield
    finally:
        created_folders, _scope.folders = _scope.folders, outer_folders
        for folder in created_folders:
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def create_unique_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], object]]:
    """Create a uniquely named folder, and return its path and a callback that deletes it."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder, lambda: fs.delete(hadoop_path, True)


def publish_folder(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a completed staging folder to ``path``. Raise ``FileExistsError`` if ``path`` exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def resolve_output_folder(spark: SparkSession, chosen: str) -> str:
    """Return ``chosen`` if set, otherwise a unique output path under the shared folder."""
    return chosen or f"{shared_folder(spark)}/tierfold-output/{uuid.uuid4().hex}"
