"""The end-to-end chunked fit: stage the chunks, run one round per chunk, label every point."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.model import OUTLIER, PRIMARY, Model, TierCounts
from tierfold.operators import joins
from tierfold.operators.assign import IN_PRIMARY, with_computed_columns
from tierfold.operators.chunks import StagedChunks
from tierfold.operators.merge import model_group_ids
from tierfold.operators.tally import TablePoints, spread
from tierfold.operators.validation import infer_vector_length, valid_points
from tierfold.plans.params import FitParams
from tierfold.plans.rounds import (
    FinalizedModel,
    Round,
    run_round,
    finalize_model,
    seed_round,
)
from tierfold.plans.saved_rounds import serialize_round, deserialize_round
from tierfold.sources.files import create_scratch_folder, scratch_scope
from tierfold.sources.models import model_to_tables
from tierfold.sources.tables import write_tables
from tierfold.sources.versions import VersionStore, compute_fingerprint

logger = logging.getLogger(__name__)

# Input columns with these names are dropped; all others are passed through to the labels.
RESERVED_COLUMNS = ("chunk", "shelf", "point_weight", "round_no", "tier", "cluster_id")


class StateMismatchError(ValueError):
    """Raised when the saved state was created with different parameters or input points."""


def primary_or_outlier() -> Column:
    """Return a label column: ``cluster_id`` if ``tier`` is primary, otherwise -1."""
    return F.when(F.col("tier") == PRIMARY, F.col("cluster_id")).otherwise(OUTLIER)


def build_round_log(
    counts: Sequence[TierCounts], chunk_sizes: Sequence[int]
) -> pa.Table:
    """Build a table of 1-based ``round_no``, cumulative ``points_seen`` and tier counts."""
    columns = {
        "round_no": pa.array(range(1, len(counts) + 1), pa.int32()),
        "points_seen": list(accumulate(chunk_sizes)),
    }
    return pa.table({**columns, **dict(zip(TierCounts._fields, zip(*counts)))})


def run_seed_round(
    seed: DataFrame, params: FitParams, dims: int, rows: int | None = None
) -> Round:
    """Run the seed round on a DataFrame, warning if most points fall outside primary clusters."""
    with spread(seed, dims, rows) as points:
        first_round = seed_round(points, params)
    if (
        2 * (num_non_primary := points.rows - first_round.model.counts.ds_points)
        > points.rows
    ):
        logger.warning(
            "%d of %d seed points lie in groups under min_group_size=%d and are set aside; "
            "lower it for an input this small",
            num_non_primary,
            points.rows,
            params.min_group_size,
        )
    return first_round


@dataclass(frozen=True)
class FitResult:
    """The result of a fit, after the final absorption of micro-clusters.

    Attributes:
        members: The valid input rows with ``round_no``, the round that read them, and their
            final ``tier`` and ``cluster_id`` (null for a retained point).
        rounds: The totals after every round.
    """

    model: Model
    members: DataFrame
    rounds: DataFrame

    @property
    def labels(self) -> DataFrame:
        """``members`` with ``cluster_id`` set to the primary cluster, or -1 for an outlier."""
        return self.members.withColumn("cluster_id", primary_or_outlier())

    def save(
        self, folder: str, *extra_cols: str, **other_tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Write ``labels``, ``rounds``, the model and any other tables; return them as stored.

        In addition to ``cluster_id``, labels include the ``micro_id`` of any unabsorbed
        micro-cluster and the input columns named in ``extra_cols``.
        """
        labels = self.members.select(
            "point_id",
            "round_no",
            "tier",
            primary_or_outlier().alias("cluster_id"),
            F.when(F.col("tier") != PRIMARY, F.col("cluster_id")).alias("micro_id"),
            *extra_cols,
        )
        model_tables = model_to_tables(labels.sparkSession, self.model)
        return write_tables(
            folder, labels=labels, rounds=self.rounds, **model_tables, **other_tables
        )


class ChunkedFit:
    """A fit in progress. Given a state directory, it checkpoints every round and can be resumed."""

    def __init__(
        self,
        spark: SparkSession,
        chunks: StagedChunks,
        params: FitParams,
        dims: int,
        state: VersionStore | None,
    ):
        self.spark = spark
        self.chunks = chunks
        self.params = params
        self.dims = dims
        self.state = state
        self.rounds: list[Round] = []

    @classmethod
    def start(
        cls,
        points: DataFrame,
        params: FitParams,
        dims: int | None = None,
        state_dir: str | None = None,
    ) -> ChunkedFit:
        """Stage the valid points, or resume if ``state_dir`` has a checkpoint of the same fit."""
        spark = points.sparkSession
        dims = dims or infer_vector_length(points)
        points = valid_points(points, dims).drop(*RESERVED_COLUMNS)
        if state_dir is None:
            chunks = StagedChunks.write(
                points, params.chunking, create_scratch_folder(spark)
            )
            return cls(spark, chunks, params, dims, None)

        state = VersionStore(spark, f"{state_dir}/rounds")
        fingerprint = compute_fingerprint(points)
        if not state.latest:
            chunks = asdict(StagedChunks.write(points, params.chunking, state_dir))
            state.commit(
                {
                    "tag": fingerprint,
                    "params": repr(params),
                    "dims": dims,
                    "chunks": chunks,
                }
            )
        elif not state.find(fingerprint):
            raise StateMismatchError(f"{state_dir} holds a fit of other points")
        return cls.resume(spark, state_dir, params)

    @classmethod
    def resume(
        cls, spark: SparkSession, state_dir: str, params: FitParams
    ) -> ChunkedFit:
        """Resume after the last completed round, using only the state directory."""
        state = VersionStore(spark, f"{state_dir}/rounds")
        if not state.latest:
            raise FileNotFoundError(f"{state_dir} holds no saved fit")
        metadata, *checkpoints = (version.notes for version in state.history)
        if metadata["params"] != repr(params):
            raise StateMismatchError(f"{state_dir} was made with {metadata['params']}")
        chunks = StagedChunks(**{**metadata["chunks"], "folder": state_dir})
        run = cls(spark, chunks, params, metadata["dims"], state)
        for checkpoint in checkpoints:
            previous = run.rounds[-1] if run.rounds else None
            run.rounds.append(deserialize_round(checkpoint, previous, params, run.dims))
        return run

    @property
    def total_rounds(self) -> int:
        return len(self.chunks.sizes)

    def run_until(self, round_no: int) -> None:
        """Run the pending rounds up to and including ``round_no``. The seed is round 1."""
        for chunk, rows in self.chunks.read(self.spark, len(self.rounds), round_no):
            with scratch_scope(self.spark):
                round_result = self._take_round(chunk, rows)
            if self.state is not None:
                self.state.commit(serialize_round(round_result))
            self.rounds.append(round_result)
            progress = len(self.rounds), self.total_rounds, round_result.model.counts
            logger.info("finished round %d of %d: %s", *progress)

    def complete(self) -> FitResult:
        """Run the remaining rounds and absorb micro-clusters."""
        self.run_until(self.total_rounds)
        id_maps = (result.moves for result in self.rounds)
        finalized = finalize_model(
            self.rounds[-1].model, id_maps, self.params.absorb_rule
        )
        counts = [result.model.counts for result in self.rounds[:-1]] + [
            finalized.model.counts
        ]
        round_log = self.spark.createDataFrame(
            build_round_log(counts, self.chunks.sizes)
        ).coalesce(1)
        return FitResult(finalized.model, self._members(finalized), round_log)

    def _take_round(self, chunk: DataFrame, rows: int) -> Round:
        if not self.rounds:
            return run_seed_round(chunk, self.params, self.dims, rows)
        points = TablePoints.of(chunk, self.dims, rows)
        group_fn = partial(model_group_ids, self.spark)
        return run_round(self.rounds[-1].model, points, self.params, group_fn)

    def _members(self, finalized: FinalizedModel) -> DataFrame:
        """Replay every round's assignments in one parallel scan to avoid a write per round."""
        assigned_df = reduce(
            DataFrame.union, (self._placed(*batch) for batch in self._waves())
        )
        lookup = finalized.to_arrow().rename_columns(
            ["holder_id", "end_tier", "end_id"]
        )
        lookup_df = self.spark.createDataFrame(lookup)
        return joins.lookup_join(
            assigned_df, lookup_df, "holder_id", at_most=len(lookup)
        ).select(
            *assigned_df.drop("chunk", "primary_id", "holder_id").columns,
            (F.col("chunk") + 1).alias("round_no"),
            F.coalesce("end_tier", F.lit(PRIMARY)).alias("tier"),
            F.coalesce("primary_id", "end_id").alias("cluster_id"),
        )

    def _waves(self) -> Iterator[tuple[int, list[Round]]]:
        """Yield (first chunk, consecutive rounds) batches, with models sized for one broadcast."""
        first_chunk, num_values = 0, 0
        for chunk_no, result in enumerate(self.rounds):
            rows = (
                len(result.model.primary)
                + len(result.model.micro)
                + len(result.pool_ids)
            )
            num_values += 2 * rows * self.dims
            if (
                num_values > joins.MAX_BROADCAST_VALUES
                or chunk_no == len(self.rounds) - 1
            ):
                yield first_chunk, self.rounds[first_chunk : chunk_no + 1]
                first_chunk, num_values = chunk_no + 1, 0

    def _placed(self, first_chunk: int, rounds: list[Round]) -> DataFrame:
        def assign_points(vectors: np.ndarray, chunks: np.ndarray) -> dict:
            is_primary = np.empty(len(chunks), bool)
            ids = np.empty(len(chunks), np.int64)
            for chunk in np.unique(chunks):
                mask = chunks == chunk
                assignments = rounds[chunk - first_chunk].place(vectors[mask])
                is_primary[mask], ids[mask] = (
                    assignments.tier == IN_PRIMARY,
                    assignments.holder_id,
                )
            return {
                "primary_id": pa.array(ids, mask=~is_primary),
                "holder_id": pa.array(ids, mask=is_primary),
            }

        points = self.chunks.between(
            self.spark, first_chunk, first_chunk + len(rounds) - 1
        )
        schema = "primary_id bigint, holder_id bigint"
        return with_computed_columns(
            points, assign_points, schema, self.dims, "features", "chunk"
        )


def fit(
    points: DataFrame,
    params: FitParams = FitParams(),
    dims: int | None = None,
    state_dir: str | None = None,
) -> FitResult:
    """Cluster the valid rows of a DataFrame with ``features`` and a unique ``point_id``.

    ``dims`` defaults to the most common vector length. With ``state_dir``, a retry after a
    failure skips the completed rounds.
    """
    return ChunkedFit.start(points, params, dims, state_dir).complete()
