"""Text format for points: one ``id,label,x0,x1,...`` record per line, with no header or quoting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.functions.vectors import is_valid_vector
from tierfold.operators.ordering import number_rows_in_runs
from tierfold.operators.validation import infer_vector_length

# Field validation patterns. Only matching values are cast, so input is never evaluated.
PADDING = r"[ \t\r]*+"
INTEGER = rf"{PADDING}[+-]?[0-9]++{PADDING}"
NUMBER = (
    rf"{PADDING}[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{PADDING}"
)

# The id and the label come before the features.
LEADING_FIELDS = 2


class InvalidLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed as a point."""


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder into a ``line`` column, with no ordering guarantee."""
    return spark.read.schema("line string").text(path, lineSep="\n")


def read_lines(
    spark: SparkSession,
    path: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read a text file or folder as ``line`` and a zero-based ``line_no``, in file name order.

    Numbering stages the lines. ``prepare`` can add row-wise derived columns before staging.
    """

    def build_sort_key(split: Column) -> Column:
        # Spark pads part numbers to five digits only, so part 100000 would sort before 20000.
        padded_path = F.regexp_replace(
            split["file_path"], r"/part-(\d{5})-", "/part-0$1-"
        )
        return F.struct(padded_path, split["file_block_start"])

    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    prepared = prepare(read_raw_lines(spark, path).select("line", split))
    numbered, _ = number_rows_in_runs(
        prepared, F.col("split"), "line_no", build_sort_key
    )
    return numbered.select("line_no", *prepared.drop("split").columns)


def as_one_line(name: str) -> Column:
    """Sanitize a string column for single-line output: nulls become empty, newlines U+FFFD."""
    return F.replace(
        F.coalesce(name, F.lit("")), F.lit("\n"), F.lit("\N{REPLACEMENT CHARACTER}")
    )


def write_lines(
    df: DataFrame,
    sort_cols: list[str],
    folder: str,
    name: str,
    single_file: bool = False,
) -> str:
    """Write the ``line`` column as text files that are globally sorted when read in name order.

    Overwrites ``folder/name`` and returns that path. ``single_file`` writes from a single task,
    so use it only for small outputs.
    """
    partitioned = (
        df.repartition(1) if single_file else df.repartitionByRange(*sort_cols)
    )
    lines = partitioned.sortWithinPartitions(*sort_cols).select(as_one_line("line"))
    lines.write.mode("overwrite").text(f"{folder}/{name}", lineSep="\n")
    return f"{folder}/{name}"


def infer_dims(lines: DataFrame) -> int:
    """Infer the dimensionality from the most frequent number of features per line."""
    features = F.slice(F.split("line", ","), LEADING_FIELDS + 1, F.length("line"))
    return infer_vector_length(lines.select(features.alias("features")))


def parse_lines(lines: DataFrame, dims: int) -> DataFrame:
    """Add ``point_id``, ``label``, ``features`` and ``is_point``. Supports streaming DataFrames.

    An invalid id or label becomes null; ``is_point`` depends only on the features.
    """
    fields = F.col("fields")

    def parse_integer(position: int, data_type: str) -> Column:
        field = F.get(fields, position)
        return F.when(_is_full_match(field, INTEGER), field.try_cast(data_type))

    is_well_formed = _is_full_match(
        F.col("line"), rf"[^,]*+,[^,]*+(?:,{NUMBER}){{{dims}}}+"
    )
    features = F.slice(fields, LEADING_FIELDS + 1, dims).try_cast("array<double>")
    point = F.struct(
        parse_integer(0, "bigint").alias("point_id"),
        parse_integer(1, "int").alias("label"),
        F.when(is_well_formed, features).alias("features"),
    )
    # The generator blocks predicate pushdown, which would otherwise parse each line again.
    parsed = lines.withColumn("fields", F.split("line", ",")).select(
        "*", F.inline(F.array(point))
    )
    return parsed.drop("fields").withColumn(
        "is_point", is_valid_vector("features", dims)
    )


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed points, without the raw text."""
    return parsed.where("is_point").drop("line", "is_point")


def select_invalid_lines(parsed: DataFrame, dims: int) -> DataFrame:
    """Return the raw invalid lines with their ``reason``, ``field_count`` and ``bad_field``.

    The reason is ``blank``, ``field_count`` or ``bad_number``; ``bad_field`` is the zero-based
    position of the first feature that is not a finite number.
    """

    def is_finite_number(field: Column) -> Column:
        is_finite = F.abs(field.try_cast("double")) < float("inf")
        return F.when(_is_full_match(field, NUMBER), is_finite).otherwise(False)

    fields = F.split("line", ",")
    is_blank = F.isnull("line") | _is_full_match(F.col("line"), PADDING)
    field_count = F.when(is_blank, 0).otherwise(F.size(fields))
    count_matches = field_count == LEADING_FIELDS + dims
    valid_flags = F.transform(
        F.slice(fields, LEADING_FIELDS + 1, dims), is_finite_number
    )
    first_invalid_index = LEADING_FIELDS - 1 + F.array_position(valid_flags, False)
    invalid_lines = parsed.where("NOT is_point").drop(
        "point_id", "label", "features", "is_point"
    )
    return invalid_lines.withColumns(
        {
            "reason": F.when(is_blank, "blank")
            .when(~count_matches, "field_count")
            .otherwise("bad_number"),
            "field_count": field_count,
            "bad_field": F.when(count_matches, first_invalid_index).cast("int"),
        }
    )


def require_no_invalid_lines(invalid_lines: DataFrame) -> None:
    """Enforce strict mode: raise on the first line from :func:`select_invalid_lines`, if any."""
    first = invalid_lines.select("line_no", "reason").orderBy("line_no").first()
    if first:
        raise InvalidLineError(f"line {first.line_no} is not a point: {first.reason}")
