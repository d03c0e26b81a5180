"""Text report for a model fit: per-round counts followed by one label per point."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.model import TierCounts
from tierfold.sources.text import write_lines

# Report headings and line formats.
ROUNDS_HEADING = "The intermediate results:"
ROUND_FORMAT = "Round %d: %d,%d,%d,%d"
LABELS_HEADING = "The clustering results:"
LABEL_SEPARATOR = ","


def format_label_lines(labels: DataFrame, index_col: str) -> DataFrame:
    """Format each label as an ``index,cluster_id`` string; return ``position`` and ``line``."""
    line = F.concat_ws(LABEL_SEPARATOR, index_col, "cluster_id")
    return labels.select(F.col(index_col).alias("position"), line.alias("line"))


def format_report_lines(
    rounds: DataFrame, labels: DataFrame, index_col: str
) -> DataFrame:
    """Return one row per report ``line``, with ``section`` and ``position`` as sort keys."""
    round_line = F.format_string(ROUND_FORMAT, "round_no", *TierCounts._fields)

    def build_literal_lines(*texts: str) -> DataFrame:
        return labels.sparkSession.range(0, 1, 1, 1).select(
            F.posexplode(F.lit(list(texts)))
        )

    sections = [
        build_literal_lines(ROUNDS_HEADING),
        rounds.select("round_no", round_line),
        build_literal_lines("", LABELS_HEADING),
        format_label_lines(labels, index_col),
    ]
    numbered = (
        lines.select(F.lit(section_no), "*")
        for section_no, lines in enumerate(sections)
    )
    return reduce(DataFrame.union, numbered).toDF("section", "position", "line")


def write_report(
    rounds: DataFrame,
    labels: DataFrame,
    index_col: str,
    folder: str,
    single_file: bool = False,
) -> str:
    """Write the report to ``folder/report`` in overwrite mode and return that path."""
    lines = format_report_lines(rounds, labels, index_col)
    return write_lines(lines, ["section", "position"], folder, "report", single_file)
