"""Backfill a streaming job by replaying a stored table through its landing directory.

The table is written in chunks. Each chunk is processed by a new job instance that resumes from
persisted state only, as a periodically scheduled job would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.sources import files
from tierfold.sources.tables import SCRATCH_OPTIONS
from tierfold.sources.text import as_one_line
from tierfold.streaming.intake import ArrivalJob
from tierfold.streaming.text import TextSummaryStream

Job = TypeVar("Job", bound=ArrivalJob)


def split_into_ranges(
    df: DataFrame, order_col: str, num_ranges: int
) -> Iterator[DataFrame]:
    """Split ``df`` into ``num_ranges`` consecutive ranges of the integer column ``order_col``."""
    low, high = (
        bound or 0 for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    starts = [low + (high - low + 1) * i // num_ranges for i in range(num_ranges + 1)]
    for start, stop in zip(starts, starts[1:]):
        yield df.where(F.col(order_col).between(start, stop - 1))


def _write_landing_part(chunk_df: DataFrame, path: str, file_format: str) -> None:
    """Write a chunk unless a previous attempt at the same backfill already wrote it."""
    if not files.exists(chunk_df.sparkSession, f"{path}/_SUCCESS"):
        chunk_df.write.options(**SCRATCH_OPTIONS).format(file_format).mode(
            "overwrite"
        ).save(path)


def replay_arrivals(
    arrivals_df: DataFrame,
    landing_dir: str,
    job_factory: Callable[[], Job],
    runs: int = 2,
    after_run: Callable[[Job], object] | None = None,
) -> Job:
    """Replay arrivals in ``batch_no`` order over several runs and return the last job instance."""
    for run_index, chunk_df in enumerate(
        split_into_ranges(arrivals_df, "batch_no", runs)
    ):
        _write_landing_part(
            chunk_df, f"{landing_dir}/instalment-{run_index}", "parquet"
        )
        job = job_factory()
        job.start(landing_dir).awaitTermination()
        if run_index == runs - 1:
            job.close()
        if after_run:
            after_run(job)
    return job


def replay_lines(
    lines_df: DataFrame,
    landing_dir: str,
    job_factory: Callable[[], TextSummaryStream],
    runs: int = 2,
) -> TextSummaryStream:
    """Replay numbered lines as text files over several runs and return the last job instance."""
    for run_index, chunk_df in enumerate(split_into_ranges(lines_df, "line_no", runs)):
        _write_landing_part(
            chunk_df.select(as_one_line("line")),
            f"{landing_dir}/instalment-{run_index}",
            "text",
        )
        job = job_factory()
        for query in job.start(landing_dir):
            query.awaitTermination()
    return job
