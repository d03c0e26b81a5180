"""Helpers for document tables: standard columns, deduplication and joins on ``doc_id``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfold.operators import joins
from tierfold.sources.tables import stage, table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, the one whose text sorts last. Rows with null ids are all kept.

    Ids are counted first so that only the texts of duplicate ids are shuffled.
    """
    counts_df = (
        docs_df.where("doc_id IS NOT NULL").select("doc_id").groupBy("doc_id").count()
    )
    duplicate_ids_df = stage(counts_df.where("count > 1").select("doc_id"))
    if duplicate_ids_df.isEmpty():
        return docs_df
    records_df = pack_records(semi_join_ids(docs_df, duplicate_ids_df))
    sort_key = F.struct("record.text", F.col("record").cast("string"))
    deduplicated_df = records_df.groupBy("record.doc_id").agg(
        F.max_by("record", sort_key).alias("record")
    )
    return anti_join_ids(docs_df, duplicate_ids_df).union(
        unpack_records(deduplicated_df)
    )


def select_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and keep exactly one row per non-null ``doc_id``."""
    return deduplicate_by_id(select_texts(docs_df).where("doc_id IS NOT NULL"))


def semi_join_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the staged table ``ids_df``."""
    return _join_on_ids(docs_df, ids_df, "left_semi")


def anti_join_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in the staged table ``ids_df``."""
    return _join_on_ids(docs_df, ids_df, "left_anti")


def _join_on_ids(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    keys_df = with_join_hint(
        ids_df.selectExpr("doc_id AS listed_id").distinct(), ids_df.count()
    )
    return docs_df.join(keys_df, docs_df["doc_id"] == keys_df["listed_id"], how)


def join_texts(df: DataFrame, texts_df: DataFrame, max_values: int) -> DataFrame:
    """Join texts to ``df``, which holds at most ``max_values`` values.

    A small ``df`` is broadcast to avoid shuffling the texts.
    """
    if max_values <= joins.MAX_BROADCAST_VALUES:
        return texts_df.join(F.broadcast(df), "doc_id")
    return semi_join_ids(texts_df, df).join(df.hint("merge"), "doc_id")


def with_join_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``max_rows`` rows of scalars fit the limit, otherwise sort-merge."""
    can_broadcast = max_rows * len(df.columns) <= joins.MAX_BROADCAST_VALUES
    return df.hint("broadcast" if can_broadcast else "merge")


def pack_records(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``record`` struct to avoid name collisions with temporary columns."""
    return docs_df.select(F.struct("*").alias("record"), *extra_cols)


def unpack_records(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack ``record`` and append ``extra_cols``, which replace any fields of the same name."""
    names = [
        name
        for name in df.schema["record"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("record")[name].alias(name) for name in names), *extra_cols
    )


def id_fold(num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
