import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, random_words, say


def _write_corpus(folder, texts, benchmark_texts):
    ids = [7 * i - 20 for i in range(len(texts))]
    sources = [(None, "a", "b")[i % 3] for i in range(len(texts))]
    toxic = pa.array([(None, 0, 1)[i % 3] for i in range(len(texts))], pa.int32())
    tables = {
        "documents": pa.table([ids, texts, sources], DOCUMENTS_SCHEMA),
        "labels": pa.table({"doc_id": pa.array(ids, pa.int64()), "toxic": toxic}),
        "benchmark": pa.table(
            [list(range(len(benchmark_texts))), benchmark_texts],
            pa.schema({"item_id": "int64", "text": "string"}),
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    benchmark_texts = [None, "", "one", say(random_words(80, "twice")[:30])]
    return _write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_TEXTS, benchmark_texts
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])
