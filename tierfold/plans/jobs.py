"""End-to-end batch jobs. Each job overwrites its own tables in the output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.model import OUTLIER
from tierfold.operators.assign import predict
from tierfold.operators.density import outlier_factors
from tierfold.operators.metrics import build_contingency_table, mutual_information
from tierfold.operators.run_logs import label_members, round_counts, with_absorption
from tierfold.operators.validation import (
    infer_vector_length,
    invalid_points,
    valid_points,
)
from tierfold.plans.discovery import Discovery, discover
from tierfold.plans.fit import ChunkedFit, fit
from tierfold.plans.params import FitParams
from tierfold.sources import text
from tierfold.sources.files import scratch_scope
from tierfold.sources.models import load_primary
from tierfold.sources.report import format_label_lines, write_report
from tierfold.sources.tables import (
    SCHEMAS,
    read_table,
    stage,
    write_table,
    write_tables,
)


def _is_table(path: str) -> bool:
    """Return whether the path is a Parquet table of lines with ``line_no``, rather than text."""
    return path.rstrip("/").endswith(".parquet")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    if _is_table(path):
        return spark.read.schema(SCHEMAS["point_lines"]).parquet(path)
    return text.read_raw_lines(spark, path)


def _stage_parsed_lines(spark: SparkSession, path: str, dims: int) -> DataFrame:
    """Parse, number and stage the input lines, keeping the raw text only for invalid ones."""

    def parse(lines_df: DataFrame) -> DataFrame:
        invalid_line = F.when(~F.col("is_point"), F.col("line"))
        return text.parse_lines(lines_df, dims).withColumn("line", invalid_line)

    if _is_table(path):
        return stage(parse(_read_lines(spark, path)))
    return text.read_lines(spark, path, parse)


def quarantine_lines(
    parsed_df: DataFrame, dims: int, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write invalid lines to ``quarantine`` and return them. If ``strict``, raise if any exist."""
    invalid_df = write_table(
        text.select_invalid_lines(parsed_df, dims), output_dir, "quarantine"
    )
    if strict:
        text.require_no_invalid_lines(invalid_df)
    return invalid_df


def cluster_text(
    spark: SparkSession,
    input_path: str,
    k: int | FitParams,
    output: str,
    *,
    dims: int | None = None,
    strict: bool = False,
    single_file: bool = False,
    state_dir: str | None = None,
    score: bool = False,
) -> str:
    """Cluster text input in line order and return the report path.

    The line number is used as the point id, so the first two fields do not affect clustering.
    The quarantine table, labels, round log and model are also written to the output folder. If
    ``score`` is set, a ``score`` table is written too, with the normalised mutual information of
    the clusters and the second field, and the number of ``points`` where that field was parsable.
    """
    params = k if isinstance(k, FitParams) else FitParams(k)
    dims = dims or text.infer_dims(_read_lines(spark, input_path))
    extra_cols = ["label"] if score else []
    with scratch_scope(spark):
        parsed_df = _stage_parsed_lines(spark, input_path, dims)
        quarantine_lines(parsed_df, dims, output, strict)
        points = text.select_valid_lines(parsed_df).selectExpr(
            "line_no AS point_id", "features", *extra_cols
        )
        run = ChunkedFit.start(points, params, dims, state_dir)
        if params.k > run.chunks.sizes[0]:
            raise ValueError(
                f"K={params.k} exceeds the {run.chunks.sizes[0]} points of the seed"
            )
        tables = run.complete().save(output, *extra_cols)
    if score:
        write_table(
            mutual_information(build_contingency_table(tables["labels"])),
            output,
            "score",
        )
    return write_report(
        tables["rounds"], tables["labels"], "point_id", output, single_file
    )


def fit_table(
    points: DataFrame,
    k: int | FitParams,
    output: str,
    *,
    dims: int | None = None,
    state_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Cluster a table; write and return ``labels``, ``rounds``, ``quarantine`` and the model."""
    params = k if isinstance(k, FitParams) else FitParams(k)
    dims = dims or infer_vector_length(points)
    result = fit(points.select("point_id", "features"), params, dims, state_dir)
    return result.save(output, quarantine=invalid_points(points, dims))


def discover_table(
    points: DataFrame,
    params: FitParams,
    output: str,
    *,
    dims: int | None = None,
    rule: Discovery = Discovery(),
) -> dict[str, DataFrame]:
    """Like :func:`fit_table`, but also split and create clusters, logging both to ``events``."""
    dims = dims or infer_vector_length(points)
    result, events_df = discover(points, params, rule, dims)
    invalid_df = invalid_points(points, dims)
    return result.save(
        output, "born_round", events=events_df.coalesce(1), quarantine=invalid_df
    )


def score_outliers(
    points: DataFrame, neighbours: int, output: str, *, dims: int | None = None
) -> dict[str, DataFrame]:
    """Write and return local ``outlier_factors`` for valid points and the ``quarantine`` table."""
    dims = dims or infer_vector_length(points)
    with scratch_scope(points.sparkSession):
        valid_df = valid_points(points.select("point_id", "features"), dims)
        factors_df = outlier_factors(valid_df, neighbours, dims).drop("features")
        invalid_df = invalid_points(points, dims)
        return write_tables(output, outlier_factors=factors_df, quarantine=invalid_df)


def score_text(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output: str,
    *,
    dims: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Label text with a saved model, writing ``line_no,cluster_id`` lines to ``output/labels``.

    Returns a ``status`` for every line: ``accepted``, ``outlier`` or ``invalid``.
    """
    primary = load_primary(spark, model_path, dims)
    parsed_df = _stage_parsed_lines(spark, input_path, primary.dims)
    invalid_df = quarantine_lines(parsed_df, primary.dims, output, strict)
    labels_df = stage(
        predict(text.select_valid_lines(parsed_df), primary).select(
            "line_no", "cluster_id"
        )
    )
    text.write_lines(
        format_label_lines(labels_df, "line_no"), ["position"], output, "labels"
    )
    status = F.when(F.col("cluster_id") == OUTLIER, "outlier").otherwise("accepted")
    scored_df = labels_df.select("line_no", status.alias("status"), "cluster_id")
    return scored_df.union(invalid_df.selectExpr("line_no", "'invalid'", "NULL"))


def label_run(spark: SparkSession, run_path: str, dims: int | None = None) -> DataFrame:
    """Return the final label of every point in a saved run."""
    members_df, merges_df, clusters_df = (
        read_table(spark, run_path, name)
        for name in ("run_members", "run_merges", "run_clusters")
    )
    return label_members(
        members_df, merges_df, clusters_df, load_primary(spark, run_path, dims)
    )


def finish_run(
    spark: SparkSession,
    run_path: str,
    output: str,
    *,
    dims: int | None = None,
    single_file: bool = False,
) -> str:
    """Write the ``labels`` table and the report for a saved run, and return the report path."""
    log_dfs = (
        read_table(spark, run_path, name) for name in ("run_members", "run_merges")
    )
    tables = write_tables(
        output,
        labels=label_run(spark, run_path, dims),
        logged_rounds=round_counts(*log_dfs),
    )
    rounds_df = with_absorption(tables["logged_rounds"], tables["labels"])
    return write_report(rounds_df, tables["labels"], "point_id", output, single_file)
