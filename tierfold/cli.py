"""Command-line interface for the file-based jobs. Run with ``spark-submit`` or ``python -m``."""

from __future__ import annotations

import argparse
import dataclasses
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierfold.operators.chunks import OrderedChunks
from tierfold.operators.links import TightUnion
from tierfold.plans import jobs
from tierfold.plans.discovery import Discovery
from tierfold.plans.params import FitParams
from tierfold.sources.tables import table_path

ARGUMENT_HELP = {
    "text": "a file or folder of id,label,x0,x1,... lines",
    "table": "a Parquet table with point_id and features",
    "run": "the folder of a stored run's tables",
    "model": "the folder of a saved model",
    "k": "the number of primary clusters",
    "neighbours": "how many nearest points make up a point's surroundings",
    "output": "the folder for the results, which replace earlier ones",
}


def _build_parser() -> argparse.ArgumentParser:
    text_options = [argparse.ArgumentParser(add_help=False) for _ in range(5)]
    fit_options, resume_options, read_options, report_options, score_options = (
        text_options
    )
    for prefix in ("seed", "chunk"):
        fit_options.add_argument(
            f"--{prefix}-fraction",
            type=float,
            default=getattr(OrderedChunks(), f"{prefix}_fraction"),
            help=f"the share of the points in a {prefix} (default %(default)s)",
        )
    fit_options.add_argument(
        "--mahalanobis",
        action="store_true",
        help="use random fifths and Mahalanobis tests instead",
    )
    fit_options.add_argument(
        "--max-sigma", type=float, help="merge only into clusters this tight"
    )
    fit_options.add_argument(
        "--min-group-size", type=int, help="set aside the seed groups with fewer points"
    )
    resume_options.add_argument(
        "--state-dir", help="save every round here, and resume from it"
    )
    read_options.add_argument(
        "--strict", action="store_true", help="fail on an unreadable line"
    )
    report_options.add_argument(
        "--single-file", action="store_true", help="write one report file"
    )
    score_options.add_argument(
        "--score", action="store_true", help="rate the result by the label field"
    )
    discovery_options = argparse.ArgumentParser(add_help=False)
    discovery_options.add_argument(
        "--min-share",
        type=float,
        default=Discovery().min_share,
        help="the share of the points that earns a primary cluster (default %(default)s)",
    )

    parser = argparse.ArgumentParser(prog="tierfold")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, arg_names: list[str], *parent_parsers
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text, parents=parent_parsers)
        for arg_name in [*arg_names, "output"]:
            arg_type = int if arg_name in ("k", "neighbours") else str
            subparser.add_argument(
                arg_name, type=arg_type, help=ARGUMENT_HELP[arg_name]
            )
        subparser.add_argument(
            "--dims", type=int, help="vector length; by default the commonest"
        )

    add_command("cluster-text", "cluster text and report", ["text", "k"], *text_options)
    add_command("fit", "cluster a table", ["table", "k"], fit_options, resume_options)
    add_command(
        "discover",
        "cluster a table, adding clusters to k",
        ["table", "k"],
        fit_options,
        discovery_options,
    )
    add_command(
        "outliers",
        "rate the points of a table by local density",
        ["table", "neighbours"],
    )
    add_command(
        "score-text", "label text with a saved model", ["text", "model"], read_options
    )
    add_command(
        "finish-run", "label and report on a stored run", ["run"], report_options
    )
    return parser


def _build_fit_params(args: argparse.Namespace) -> FitParams:
    params = FitParams(args.k, OrderedChunks(args.seed_fraction, args.chunk_fraction))
    if args.mahalanobis:
        params = FitParams.mahalanobis(args.k)
    if args.max_sigma is not None:
        params = dataclasses.replace(params, merge_link=TightUnion(args.max_sigma))
    if args.min_group_size is not None:
        params = dataclasses.replace(params, min_group_size=args.min_group_size)
    return params


def run(spark: SparkSession | None, argv: Sequence[str]) -> None:
    """Run a command in the given Spark session, or in the default session if ``spark`` is None."""
    args = _build_parser().parse_args(argv)
    spark = (
        spark or SparkSession.builder.appName(f"tierfold {args.command}").getOrCreate()
    )
    option_names = ("dims", "strict", "single_file", "state_dir", "score")
    options = {
        name: value for name, value in vars(args).items() if name in option_names
    }
    if args.command == "cluster-text":
        jobs.cluster_text(
            spark, args.text, _build_fit_params(args), args.output, **options
        )
        if args.score:
            score = spark.read.parquet(table_path(args.output, "score")).first()
            print(
                f"normalised mutual information: {score.nmi} over {score.points} labelled lines"
            )
    elif args.command == "fit":
        jobs.fit_table(
            spark.read.parquet(args.table),
            _build_fit_params(args),
            args.output,
            **options,
        )
    elif args.command == "discover":
        points_df = spark.read.parquet(args.table)
        rule = Discovery(args.min_share)
        jobs.discover_table(
            points_df, _build_fit_params(args), args.output, rule=rule, **options
        )
    elif args.command == "outliers":
        jobs.score_outliers(
            spark.read.parquet(args.table), args.neighbours, args.output, **options
        )
    elif args.command == "score-text":
        jobs.score_text(spark, args.text, args.model, args.output, **options)
    else:
        jobs.finish_run(spark, args.run, args.output, **options)


def main() -> None:
    run(None, sys.argv[1:])
