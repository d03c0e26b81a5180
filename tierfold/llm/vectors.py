"""Helpers for embedding tables with an integer ``vec_id`` and a numeric array ``embedding``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfold.functions.vectors import is_valid_vector


def infer_embedding_dims(df: DataFrame) -> int:
    """Return the most common length of finite, non-empty vectors (shortest on a tie, 1 if none)."""
    length = F.size("embedding")
    length_counts = (
        df.where(is_valid_vector("embedding", length))
        .groupBy(length.alias("dims"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "dims").first()
    return most_common.dims if most_common else 1


def filter_valid_vectors(df: DataFrame, dims: int) -> DataFrame:
    """Keep rows whose vector has exactly ``dims`` elements, none of them null, NaN or infinite."""
    return df.where(is_valid_vector("embedding", dims))
