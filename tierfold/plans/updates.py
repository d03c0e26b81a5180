"""Idempotent updates of stored state.

Each update commits one new version, tagged with its input, and keeps the earlier versions. A rerun
on the same input finds the tag and returns the existing version. The folder of a version that
holds a model can be read with :func:`tierfold.sources.models.load_model`.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.scoring import Rule
from tierfold.model import MICRO, PRIMARY, RETAINED, Clusters, Model
from tierfold.operators.assign import ABSORB_RULE, match_micro_to_primary, route
from tierfold.operators.links import Link
from tierfold.operators.merge import MERGE_LINK, find_groups, model_group_ids
from tierfold.operators.summaries import add_points, add_summaries
from tierfold.operators.tally import TablePoints
from tierfold.operators.validation import last_per_key
from tierfold.plans.params import FitParams
from tierfold.plans.rounds import IdCollisionError, run_round
from tierfold.sources.files import scratch_scope
from tierfold.sources.models import load_model, load_primary, model_to_tables
from tierfold.sources.tables import stage
from tierfold.sources.text import select_invalid_lines, select_valid_lines, parse_lines
from tierfold.sources.upserts import AppendLog
from tierfold.sources.versions import Version, VersionStore, compute_fingerprint


class ModelStore:
    """A versioned model and its run logs, updated by one round per chunk.

    In addition to the model, every version appends to ``run_members``, ``run_merges`` and
    ``rounds``. The first two use the schema that :mod:`tierfold.operators.run_logs` reads.
    """

    def __init__(self, versions: VersionStore, initial: Model, params: FitParams):
        self.versions, self.params = versions, params
        latest = versions.latest
        self.model = (
            load_model(versions.spark, latest.folder, initial.dims)
            if latest
            else initial
        )

    def apply(
        self,
        chunk: DataFrame,
        tag: str | None = None,
        row_count: int | None = None,
        **metadata: int,
    ) -> Version:
        """Run one round on valid points, adding ``metadata`` as extra columns to its log rows.

        A point that would be stored under an id that the model already uses goes to ``quarantine``.
        """
        spark = self.versions.spark
        input_df = chunk = chunk.select("point_id", "features")
        tag = tag or compute_fingerprint(chunk)
        if existing_version := self.versions.find(tag):
            return existing_version

        prev_model = self.model
        latest = self.versions.latest
        colliding_ids = []
        while True:
            points = TablePoints.of(chunk, prev_model.dims, row_count)
            try:
                result = run_round(
                    prev_model, points, self.params, partial(model_group_ids, spark)
                )
                break
            except IdCollisionError as error:
                colliding_ids += error.ids
                chunk, row_count = (
                    input_df.where(~F.col("point_id").isin(colliding_ids)),
                    None,
                )
        round_no = latest.number + 1 if latest else 1
        points_seen = points.rows + (latest.notes["points_seen"] if latest else 0)

        promoted_ids = np.setdiff1d(prev_model.retained.ids, result.model.retained.ids)
        promoted = pa.table(
            {"point_id": promoted_ids, "cluster_id": result.follow(promoted_ids)}
        )
        members = result.placements(chunk).drop("features")
        members = members.unionByName(
            spark.createDataFrame(promoted)
            .coalesce(1)
            .withColumn("tier", F.lit(MICRO)),
            allowMissingColumns=True,
        )
        id_mapping = {
            "cluster_id": prev_model.micro.ids,
            "merged_into": result.follow(prev_model.micro.ids),
        }
        merges = spark.createDataFrame(pa.table(id_mapping)).where(
            "merged_into < cluster_id"
        )
        counts = [{"points_seen": points_seen, **result.model.counts._asdict()}]
        logs = {
            "run_members": members,
            "run_merges": merges.coalesce(1),
            "rounds": spark.createDataFrame(pa.Table.from_pylist(counts)).coalesce(1),
        }
        if colliding_ids:
            colliding_points = input_df.where(F.col("point_id").isin(colliding_ids))
            logs["quarantine"] = colliding_points.withColumn(
                "reason", F.lit("id_in_use")
            )
        columns = {
            name: F.lit(value)
            for name, value in {"round_no": round_no, **metadata}.items()
        }
        version = self.versions.commit(
            {"tag": tag, "points_seen": points_seen},
            **{name: log.withColumns(columns) for name, log in logs.items()},
            **model_to_tables(spark, result.model),
        )
        self.model = result.model
        return version


def add_accepted(
    versions: VersionStore,
    initial: Model,
    chunk: DataFrame,
    params: FitParams = FitParams(),
) -> Version:
    """Add a chunk's accepted points to the stored summaries and discard the rest.

    Both summary tables get the column ``added``, the number of points from this chunk.
    """
    spark, dims = versions.spark, initial.dims
    tag = compute_fingerprint(chunk.select("point_id", "features"))
    if existing_version := versions.find(tag):
        return existing_version
    model = (
        load_model(spark, versions.latest.folder, dims) if versions.latest else initial
    )
    tables = model_to_tables(spark, model)
    tiers = {PRIMARY: "primary_clusters", MICRO: "micro_clusters"}
    primary, micro = (
        tables[name].withColumn("tier", F.lit(tier)) for tier, name in tiers.items()
    )
    accepted = route(chunk, params.router(model)).where(F.col("tier") != RETAINED)
    updated = stage(
        add_points(primary.union(micro), accepted, ["tier", "cluster_id"], dims)
    )
    for tier, name in tiers.items():
        tables[name] = updated.where(F.col("tier") == tier)
    return versions.commit({"tag": tag}, **tables)


def consolidate(
    versions: VersionStore,
    initial: Clusters,
    micro: DataFrame,
    link: Link = MERGE_LINK,
    rule: Rule = ABSORB_RULE,
) -> Version:
    """Merge valid micro-clusters once, then add the absorbed ones to the primary clusters.

    ``primary_clusters`` gets the columns ``absorbed_clusters`` and ``absorbed_points``;
    ``micro_clusters`` holds the rest of this input.
    """
    spark, dims = versions.spark, initial.dims
    tag = compute_fingerprint(micro)
    if existing_version := versions.find(tag):
        return existing_version
    primary = (
        load_primary(spark, versions.latest.folder, dims)
        if versions.latest
        else initial
    )
    matches = stage(
        match_micro_to_primary(
            find_groups(micro, dims, link).merge(micro, dims), primary, rule
        )
    )
    absorbed = matches.where("absorbed").selectExpr(
        "primary_id", "n", "sums", "sumsqs", "n"
    )
    summaries = (
        spark.createDataFrame(primary.to_arrow())
        .withColumn("moved", F.lit(0))
        .union(absorbed)
    )
    updated_primary = add_summaries(
        summaries,
        ["cluster_id"],
        dims,
        F.count_if(F.col("moved") > 0).alias("absorbed_clusters"),
        F.sum("moved").alias("absorbed_points"),
    )
    remaining = matches.where("NOT absorbed").select(
        "cluster_id", "n", "sums", "sumsqs"
    )
    return versions.commit(
        {"tag": tag}, primary_clusters=updated_primary, micro_clusters=remaining
    )


def get_loaded_points_log(versions: VersionStore) -> AppendLog:
    """Return the append log of points that :func:`upsert_lines` maintains."""

    def get_latest_points(points: DataFrame) -> DataFrame:
        return last_per_key(points, "point_id", "line_no")

    schema = "line_no bigint, point_id bigint, label int, features array<double>"
    return AppendLog(versions, "points", schema, get_latest_points)


def upsert_lines(versions: VersionStore, lines: DataFrame, dims: int) -> Version:
    """Upsert numbered text lines into the loaded points, keeping the highest ``line_no`` per id.

    Lines that do not parse as points, or have no id, are appended to ``quarantine``.
    """
    lines = lines.select("line_no", "line")
    tag = compute_fingerprint(lines)
    if existing_version := versions.find(tag):
        return existing_version
    with scratch_scope(versions.spark):
        is_valid = F.col("is_point") & F.col("point_id").isNotNull()
        invalid_text = F.when(~is_valid, F.col("line"))
        parsed = stage(parse_lines(lines, dims).withColumn("line", invalid_text))
        missing_id_lines = parsed.where("is_point AND point_id IS NULL").select(
            *lines.columns
        )
        quarantine = select_invalid_lines(parsed, dims).unionByName(
            missing_id_lines.withColumn("reason", F.lit("no_id")),
            allowMissingColumns=True,
        )
        points = select_valid_lines(parsed.where(is_valid))
        return get_loaded_points_log(versions).append(
            points, {"tag": tag}, quarantine=quarantine
        )
