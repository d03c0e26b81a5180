"""Queries that load, score and cluster comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.functions.vectors import coordinates
from tierfold.operators.ordering import with_position
from tierfold.plans import jobs
from tierfold.plans.updates import get_loaded_points_log, upsert_lines
from tierfold.queries.inputs import DIMS, K
from tierfold.sources.files import resolve_output_folder
from tierfold.sources.tables import read_table, table_path, write_table
from tierfold.sources.text import (
    select_valid_lines,
    parse_lines,
    read_lines,
    write_lines,
)
from tierfold.sources.versions import VersionStore
from tierfold.streaming.replay import split_into_ranges


def parse_point_lines(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write each valid line as a typed point. A malformed id or label becomes null."""
    parsed = parse_lines(read_table(spark, data_dir, "point_lines"), DIMS)
    points = write_table(
        select_valid_lines(parsed),
        resolve_output_folder(spark, output_dir),
        "typed_points",
    )
    return points.select("line_no", "point_id", "label", *coordinates("features", DIMS))


def quarantine_point_lines(
    spark: SparkSession, data_dir: str, output_dir: str = "", strict: bool = False
) -> DataFrame:
    """Quarantine malformed lines with their rejection reasons. If ``strict``, fail on the first one."""
    parsed = parse_lines(read_table(spark, data_dir, "point_lines"), DIMS)
    quarantined = jobs.quarantine_lines(
        parsed, DIMS, resolve_output_folder(spark, output_dir), strict
    )
    return quarantined.drop("line")


def upsert_points_from_lines(
    spark: SparkSession, data_dir: str, output_dir: str = "", loads: int = 2
) -> DataFrame:
    """Upsert the lines into a table in batches, keeping the latest line for each point id."""
    store = VersionStore(spark, resolve_output_folder(spark, output_dir))
    for batch in split_into_ranges(
        read_table(spark, data_dir, "point_lines"), "line_no", loads
    ):
        upsert_lines(store, batch, DIMS)
    points = get_loaded_points_log(store).read()
    return points.select("point_id", "line_no", "label", *coordinates("features", DIMS))


def score_text_to_labels(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Label the text with the saved model, and return a status for every input line."""
    lines_path = table_path(data_dir, "point_lines")
    return jobs.score_text(
        spark, lines_path, data_dir, resolve_output_folder(spark, output_dir), dims=DIMS
    )


def cluster_text_to_report(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Export the lines as text files, cluster them, and return the written report."""
    output_path = resolve_output_folder(spark, output_dir)
    text_path = write_lines(
        read_table(spark, data_dir, "point_lines"), ["line_no"], output_path, "input"
    )
    report_path = jobs.cluster_text(spark, text_path, K, output_path, dims=DIMS)
    return read_lines(spark, report_path).withColumnRenamed("line_no", "ordinal")


def text_fit_nmi(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Cluster the text, then compute NMI against the ground-truth labels in its second field."""
    output_path = resolve_output_folder(spark, output_dir)
    jobs.cluster_text(
        spark,
        table_path(data_dir, "point_lines"),
        K,
        output_path,
        dims=DIMS,
        score=True,
    )
    return spark.read.parquet(table_path(output_path, "score"))


def evaluate_labelled_text(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Export the lines as text files, cluster them, and return each line's cluster and the overall NMI."""
    output_path = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "point_lines")
    text_path = write_lines(lines, ["line_no"], output_path, "input")
    jobs.cluster_text(spark, text_path, K, output_path, dims=DIMS, score=True)
    labels, score = (
        spark.read.parquet(table_path(output_path, name))
        for name in ("labels", "score")
    )
    indexed, _ = with_position(lines.select("line_no"), "line_no")
    nmi = F.lit(score.first().nmi).cast("double").alias("nmi")
    labelled_lines = labels.join(indexed, F.col("point_id") == F.col("pos"))
    return labelled_lines.select("line_no", "label", "round_no", "cluster_id", nmi)
