"""Token ids in ORC files, in ascending ``doc_id`` order.

ORC stores the ids run-length encoded and bit-packed, in stripes that separate tasks can read. Each
stripe has a row index and a Bloom filter on ``doc_id``, so predicate pushdown skips files, stripes
and row groups using metadata alone. A store is a folder with two ORC tables: ``tokens``, with one
file per ``doc_id`` range, and ``parts``, with the global token offset of each of those files.
"""

from __future__ import annotations

import math
import string
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from tierfold.llm.batches import (
    Batches,
    TokenizedTexts,
    runs_to_list_array,
    split_batches,
    split_runs,
    run_offsets,
)
from tierfold.llm.corpus import select_texts_by_id
from tierfold.llm.shuffles import with_offset
from tierfold.operators.joins import lookup_join

# Bounds on the input text size per file. Within them, there is one file per core.
MIN_PART_BYTES = 1 << 20
MAX_PART_BYTES = 256 << 20

# Text size per encoding batch. Each distinct word is looked up once per batch.
ENCODE_BATCH_BYTES = 4 << 20

# Limits on entry count and word length for each of a task's two caches (plain and other words).
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 40

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.stripe.size": str(16 << 20),
    "orc.stripe.row.count": "10000",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

TOKEN_ID_DTYPE = np.dtype("<i4")
_TOKENS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
_LATIN_CODE_POINTS = range(0x250)
_PROBE_TEXT = "Don't  split,\tor join.\r\nÉtés 12, x-ray!, e.g. <|endoftext|>. "


@dataclass(frozen=True)
class EncodingConfig:
    """Settings for encoding texts as token ids.

    Attributes:
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only the driver needs it.
        end_id: Token id appended to every document. No other special token is added.
        by_word: Encode each distinct word once per task, which is several times faster. Requires a
            tokenizer that folds case, drops whitespace and treats each run of letters as one
            pre-token. Other tokenizers are rejected.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False


def write_token_store(docs: DataFrame, folder: str, encoding: EncodingConfig) -> None:
    """Tokenize texts without truncation and write them to a new token store.

    A null or empty text encodes to just the end id. Rows with a null ``doc_id`` are dropped, and
    duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = Path(encoding.tokenizer_file).read_text("utf-8")
    if encoding.by_word and not _Encoder(definition, encoding.end_id).can_go_by_word():
        raise ValueError(
            f"{encoding.tokenizer_file} does not encode words independently"
        )
    texts = select_texts_by_id(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_cores = spark.sparkContext.defaultParallelism
    num_parts = max(
        math.ceil(total_bytes / MAX_PART_BYTES),
        min(num_cores, math.ceil(total_bytes / MIN_PART_BYTES)),
    )

    ordered = texts.repartitionByRange(num_parts, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    encode = partial(_encode_part, definition=definition, encoding=encoding)
    encoded = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode, _TOKENS_SCHEMA
    )
    encoded.write.options(**ORC_OPTIONS).orc(f"{folder}/tokens")

    part_sizes = (
        _read_tokens(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    range_id = F.expr(f"part DIV {math.isqrt(num_parts)}")
    with_offset(part_sizes, "n_tokens", ["part"], range_id).write.orc(f"{folder}/parts")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
    part_offsets = spark.read.schema("part int, offset long").orc(f"{folder}/parts")
    joined = lookup_join(_read_tokens(spark, folder), part_offsets, "part")
    return joined.selectExpr(
        "doc_id", "offset + start_in_part AS start", "n_tokens", "ids"
    )


def compute_checksums(tokens: DataFrame) -> DataFrame:
    """Replace each row's ``ids`` with ``ids_crc32``, their CRC-32 as little-endian int32 values."""

    def checksum_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["ids"].value_lengths().to_numpy().astype(np.int64)
            ids = batch["ids"].flatten().to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
            checksums = np.fromiter(map(zlib.crc32, split_runs(ids, lengths)), np.int64)
            columns = [batch["doc_id"], batch["start"], lengths, checksums]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(
        checksum_batches, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")


class _WordCache(dict):
    """Memoizes a word encoding function, storing the token ids as bytes."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, or empty bytes for a null."""
        distinct = words.cast(pa.binary()).dictionary_encode()
        encoded = map(
            self.__getitem__, distinct.dictionary.to_numpy(zero_copy_only=False)
        )
        return pa.array([b"", *encoded]).take(pc.add(distinct.indices.fill_null(-1), 1))

    def __missing__(self, word: bytes) -> bytes:
        ids = array("i", self.encode(word.decode())).tobytes()
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


class _Encoder:
    """Encodes texts as a flat array of token ids and a token count per text."""

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_token_chars = "".join(
            map(str, self.tokenizer.get_added_tokens_decoder().values())
        )
        spellings = dict(_pretokenize_latin_chars(self.tokenizer))
        self.punctuation = "".join({*string.punctuation} - {*added_token_chars})
        self.letters = "".join(map(chr, spellings))
        self.of_letters = _WordCache(
            partial(_encode_letters, self.tokenizer.model, spellings)
        )
        self.of_others = _WordCache(partial(_encode_text, self.tokenizer))

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            [*_encode_text(self.tokenizer, text), self.end_id]
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded, dtype=np.int32), np.array(
            [len(ids) for ids in encoded]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word using the caches.

        Most words are Latin letters plus trailing punctuation, so the two are looked up separately.
        """
        vocabulary, index, counts = TokenizedTexts.as_written(texts).with_ends()
        stems = pc.ascii_rtrim(vocabulary, self.punctuation)
        is_plain = pc.equal(pc.utf8_ltrim(stems, self.letters), "")
        stem_ids = self.of_letters(pc.if_else(is_plain, pc.ascii_lower(stems), None))
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(vocabulary, self.letters), vocabulary
        )
        encoded_vocabulary = pc.binary_join_element_wise(
            stem_ids, self.of_others(remainders), b""
        )
        end_token = pa.array([np.int32(self.end_id).tobytes()])
        encoded = pa.concat_arrays([encoded_vocabulary[:-1], end_token]).take(index)
        byte_lengths = np.add.reduceat(
            pc.binary_length(encoded).to_numpy(), run_offsets(counts)
        )
        ids = np.frombuffer(encoded.buffers()[-1][: byte_lengths.sum()], np.int32)
        return ids, byte_lengths // ids.itemsize

    def can_go_by_word(self, text: str = _PROBE_TEXT) -> bool:
        texts = pa.array([text])
        return np.array_equal(self.by_word(texts)[0], self.whole(texts)[0])


def _pretokenize_latin_chars(tokenizer: Tokenizer) -> Iterator[tuple[int, str]]:
    """Yield the code point and normalized form of each Latin letter that maps to one pre-token."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    for letter in (
        filter(str.isalpha, map(chr, _LATIN_CODE_POINTS))
        if normalizer and pre_tokenizer
        else ()
    ):
        if (
            len(
                pre_tokens := pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(letter)
                )
            )
            == 1
        ):
            yield ord(letter), pre_tokens[0][0]


def _encode_letters(model: Model, spellings: dict[int, str], letters: str) -> list[int]:
    return [token.id for token in model.tokenize(letters.translate(spellings))]


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_part(
    batches: Batches, definition: str, encoding: EncodingConfig
) -> Batches:
    encoder = _Encoder(definition, encoding.end_id)
    encode = encoder.by_word if encoding.by_word else encoder.whole
    token_offset = 0
    for batch in split_batches(batches, size=ENCODE_BATCH_BYTES):
        ids, lengths = encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "start_in_part": token_offset + run_offsets(lengths),
                "n_tokens": lengths,
                "ids": runs_to_list_array(ids, lengths),
            }
        )
        token_offset += lengths.sum()
