import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_texts,
    make_edge_case_documents_df,
)
from tests.support import rows, parametrize_queries
from tierfold.llm import queries, token_store
from tierfold.llm.token_store import EncodingConfig, read_token_store, write_token_store


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_tokenize(texts, tokenizer_path, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in sorted(texts.items()):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        yield doc_id, offset, len(token_ids), token_ids
        offset += len(token_ids)


@parametrize_queries(queries.stored_token_ids, on=("odd_corpus", "medium_dir"))
def test_stored_token_ids_match_full_text_encoding(outcome, data_dir):
    expected = reference_tokenize(read_texts(data_dir), tokenizer_file(), 1)
    digests = [
        (*row, zlib.crc32(np.array(token_ids, "<u4"))) for *row, token_ids in expected
    ]
    assert sorted(outcome.rows()) == digests


@pytest.fixture(scope="module")
def encoder():
    return token_store._Encoder(Path(tokenizer_file()).read_text("utf-8"), end_id=1)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"aS.,'! \n\x1c\xa0Σ1\u0301", "'s", "<|endoftext|>"])
        | st.text()
    )
)
def test_per_word_encoding_preserves_token_ids(encoder, fragments):
    assert encoder.can_go_by_word("".join(fragments))


def test_per_word_encoding_supports_latin_letters(encoder):
    words = (
        f"{letter} a{letter}{letter}B, {letter}'s" for letter in map(chr, range(0x400))
    )
    assert encoder.can_go_by_word(" ".join(words))


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark, out):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    docs = make_documents_df(spark, EDGE_CASE_TEXTS[:10])
    with pytest.raises(ValueError, match="independently"):
        write_token_store(
            docs, out, EncodingConfig(tokenizer_path, 50256, by_word=True)
        )
    write_token_store(docs, out, EncodingConfig(tokenizer_path, 50256))
    expected = reference_tokenize(
        dict(enumerate(EDGE_CASE_TEXTS[:10])), tokenizer_path, 50256
    )
    assert rows(read_token_store(spark, out)) == [*expected]


def test_orc_files_are_sorted_striped_indexed_and_support_pushdown(
    spark, out, monkeypatch
):
    monkeypatch.setattr(token_store, "MAX_PART_BYTES", 200_000)
    docs = spark.range(70_000).selectExpr(
        "2 * (id * 7919 % 70000) AS doc_id", "'a b c' AS text"
    )
    write_token_store(docs, out, EncodingConfig(tokenizer_file(), 1, by_word=True))
    paths = sorted(Path(out, "tokens").glob("*.orc"))
    doc_ids = np.concatenate(
        [orc.read_table(path, ["doc_id"])["doc_id"] for path in paths]
    )
    assert len(paths) == 3 and (doc_ids == np.arange(0, 140_000, 2)).all()
    assert sum(orc.ORCFile(path).nstripes for path in paths) > 6

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(paths[0])), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0))
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList().toArray()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert footer.getColumns(6).getKind().name() == "DIRECT_V2"

    filtered_df = read_token_store(spark, out).where("doc_id = 100000")
    assert (
        "EqualTo(doc_id,100000)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(filtered_df.drop("ids")) == [(100_000, 200_000, 4)]


def test_deduplicates_by_doc_id(spark, out):
    write_token_store(
        make_edge_case_documents_df(spark), out, EncodingConfig(tokenizer_file(), 1)
    )
    stored = dict(rows(read_token_store(spark, out).select("doc_id", "ids")))
    assert (
        [*stored] == [1, 2, 3, 4]
        and stored[3] == stored[4] == [1]
        and stored[1] != stored[2]
    )
