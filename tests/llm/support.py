"""Helpers for small test corpora. All texts are synthetic."""

import random
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "record",
        "key",
        "salt",
        "bucket",
        "draw",
        "n",
        "count",
        "offset",
        "origin",
        "listed_id",
    ),
    *(
        "kept",
        "n_words",
        "failure_bits",
        "component_id",
        "leaks",
        "held_out",
        "part",
        "a.b",
    ),
    *("n_tokens", "weight", "epoch", "progress", "Shard", "slot", "score", "secrets"),
)


def random_words(count, seed):
    """Generate a deterministic sequence of ``count`` random words, distinct for each seed."""
    rng = random.Random(f"prose {seed}")
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def replace_random_words(words, count, seed):
    """Return a copy of ``words`` with ``count`` randomly chosen words replaced."""
    rng = random.Random(f"edits {seed}")
    words = list(words)
    for position, word in zip(
        rng.sample(range(len(words)), count), random_words(count, f"new {seed}")
    ):
        words[position] = word
    return words


def say(*parts):
    return " ".join(word for part in parts for word in part)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " one\n",
    "Éa éa \u00a0 \x1f \x85 \u2003x \x00 😀 İ ſ",
    "a a a a a a a a",
    "x y z\nx y z\n\n\n x y z\r\nx y z\n",
    "<|endoftext|> #1 *$%&|<> it's 3.14, ok!, e\u0301.",
    "w" * 30_000,
    say(random_words(60_000, "long")),
    say(random_words(80, "twice")),
    say(random_words(80, "twice")),
    None,
]


def make_documents_df(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        [list(ids), list(texts), sources or ["web"] * len(texts)], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def make_embeddings_table(vectors, ids=None, kind=pa.float64()):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    embeddings = [None if vector is None else list(vector) for vector in vectors]
    return pa.table({"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(kind))})


def make_embeddings_df(spark, vectors, ids=None):
    return spark.createDataFrame(make_embeddings_table(vectors, ids)).coalesce(3)


def make_edge_case_documents_df(spark):
    """Build documents with nulls, duplicate ids and rows, and conflicting extra column names."""
    first, second, third = (
        say(["abc"[n]], random_words(70, f"unruly {n}")) for n in range(3)
    )
    docs = make_documents_df(
        spark,
        [first, first, first, second, third, third, None, ""],
        [1, 1, 2, 2, None, None, 3, 4],
        ["a", "a", None, "b", None, None, None, "b"],
    )
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows_by_id = {row["doc_id"]: row for row in table.to_pylist()}
    assert len(rows_by_id) == len(table)
    return rows_by_id


def read_arrow_table(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_texts(data_dir):
    return {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(read_arrow_table(data_dir)).items()
    }


def compute_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_sql(sql, data_dir):
    docs = read_arrow_table(data_dir)
    held_out = [compute_fold(doc_id, 10) == 0 for doc_id in docs["doc_id"].to_pylist()]
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        connection.register("labels", read_arrow_table(data_dir, "labels"))
        connection.register(
            "folds", pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
        )
        return connection.sql(sql).to_arrow_table()
