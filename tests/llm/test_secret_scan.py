"""All credentials in this file are fake test data."""

import base64
import bz2
import gzip
import hashlib
import lzma
import math
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_words,
    say,
    read_texts,
    make_edge_case_documents_df,
)
from tests.support import rows, parametrize_queries
from tierfold.llm import decoding, queries
from tierfold.llm.secret_scan import find_secrets, redact, scan_text

PASSWORD_ASSIGNMENT = "password = 'made-up-value'"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3

ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escape": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entity": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "wide": lambda text: re.sub("[!-~]", lambda m: chr(ord(m[0]) + 0xFEE0), text),
    "hex": lambda text: text.encode().hex().upper(),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "unpadded": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "mime": lambda text: base64.encodebytes(text.encode()).decode().strip(),
    **{
        module.__name__: lambda text, compress=module.compress: base64.b64encode(
            compress(text.encode())
        ).decode()
        for module in (gzip, zlib, bz2, lzma)
    },
}


def reference_secret_spans(text, whole_matches=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (f"(?ai){assignment_pattern}", 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    ]
    spans = sorted(
        (match.start(0 if whole_matches else group), rule_index, match.end(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        (start, end, ("assign", "access", "hex")[rule_index])
        for start, rule_index, end in spans
    ]


@parametrize_queries(queries.secret_spans, on=("odd_corpus", "medium_dir"))
def test_plaintext_secret_counts_and_digests_match_reference(outcome, data_dir):
    actual = collect_by_id(outcome.table)
    texts = read_texts(data_dir)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        spans = reference_secret_spans(texts[doc_id], whole_matches=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [serialized.count(kind) for kind in ("assign", "access", "hex")]
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert [*row.values()] == [doc_id, *counts, digest, serialized]


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f"😀 Token = '{'0123abcd' * 4}' secret=short", "pass%77ord=made-up-value"]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.secret_spans(spark, str(tmp_path)).toArrow())
    assert (actual[0]["spans"], actual[1]["spans"]) == (
        "assign:2:43,hex:11:43",
        "assign:0:24",
    )
    assert (
        actual[0]["base_sha256"] == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()
    )
    assert (actual[0]["n_assign"], actual[1]["n_assign"]) == (1, 0)


TEXT_FRAGMENTS = [
    "Token",
    "API_key",
    "ſecret",
    "=",
    ": ",
    "'",
    " ",
    "😀",
    "short",
    "0123abcd" * 2,
    "%41",
]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, "token=", FAKE_ACCESS_KEY, "\\", "&amp;", "\u200b"]
        )
    ).map("".join)
)
def test_decoding_preserves_plaintext_findings(text):
    findings = scan_text(text)
    assert [
        finding[:3] for finding in findings if not finding.via
    ] == reference_secret_spans(text)
    assert all(0 <= finding.start < finding.end <= len(text) for finding in findings)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_detects_secret_in_nested_encodings(encodings):
    encoded = PASSWORD_ASSIGNMENT
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    findings = [
        finding
        for finding in scan_text(f"é😀 see {encoded} there")
        if finding.kind == "assign"
    ]
    assert findings and all(
        7 <= finding.start < finding.end <= 7 + len(encoded) for finding in findings
    )


def test_spans_map_to_source_offsets():
    text = "😀?token%253Dmade%252Dup%252Dvalue&next=1"
    assert scan_text(text) == [(12, text.index("&"), "assign", ["url", "url"])]
    encoded = ENCODERS["base64"](f"id is {FAKE_ACCESS_KEY}   and so on")
    assert scan_text(f"at v1/{encoded}") == [(14, 44, "access", ["base64"])]
    assert scan_text("x " + FAKE_ACCESS_KEY.replace("K", "K\u200b")) == [
        (2, 25, "access", ["unicode"])
    ]


def test_unrelated_escapes_in_long_page_do_not_exhaust_decoding_budget():
    escapes = [
        "/go?to=a%2520b",
        r"\\\"hi",
        "&amp;amp;",
        "soft\u00adhyphen",
        "Q" * 64 + "\nQQQQ",
    ]
    page = say(*([escape, *random_words(500, escape)] for escape in escapes * 3))
    assert scan_text(page, allowance=0) == []
    (finding,) = scan_text(
        f"{page} pass%77ord  &#61;  made-up-value {page}", allowance=0
    )
    assert finding == (len(page) + 20, len(page) + 33, "assign", ["url", "entity"])


def test_decodes_line_wrapped_base64_containing_an_escape():
    payload = base64.encodebytes(
        zlib.compress(say(random_words(200, 0), [PASSWORD_ASSIGNMENT]).encode())
    ).decode()
    escaped = payload[:110] + ENCODERS["entity"](payload[110]) + payload[111:]
    assert {finding.kind for finding in scan_text(f"see {escaped}")} == {"assign"}


def test_decoding_depth_is_unlimited():
    assert len(scan_text("token&" + "amp;" * 1500 + "#61;made-up-value")[0].via) == 1501


def test_decoder_cycle_terminates(monkeypatch):
    def reverse_text(text, _):
        yield text[::-1], lambda start, end: (len(text) - end, len(text) - start)

    monkeypatch.setattr(decoding, "DECODERS", (("mirror", reverse_text),))
    assert [layer.text for layer, _ in decoding.decode_layers("abc", 10**9)] == [
        "abc",
        "cba",
    ]


def test_reports_decompression_bomb_and_tolerates_corrupt_streams():
    bomb = ENCODERS["gzip"](" " * 2_000_000)
    truncated = ENCODERS["gzip"](PASSWORD_ASSIGNMENT)[:-8]
    findings = scan_text(
        f"{bomb} {truncated} \x1f\x8b\x08 BZh91AY junk", allowance=10_000
    )
    assert [finding[::2] for finding in findings] == [
        (0, "opaque"),
        (len(bomb) + 1, "assign"),
    ]


def test_detects_secrets_at_both_ends_of_20_mb_layer():
    payload = ENCODERS["gzip"](
        f"{PASSWORD_ASSIGNMENT}{' ' * 20_000_000}{FAKE_ACCESS_KEY}"
    )
    assert [finding[:3] for finding in scan_text(payload)] == [
        (0, len(payload), "assign"),
        (0, len(payload), "access"),
    ]
    assert [finding.kind for finding in scan_text(payload, allowance=0)] == [
        "assign",
        "opaque",
    ]


@pytest.mark.parametrize("wrapper", ["gzip", "zlib", "bz2", "lzma"])
def test_detects_secret_across_chunk_boundary_with_unlimited_budget(
    wrapper, monkeypatch
):
    monkeypatch.setattr(decoding, "PIECE", 20_000)
    monkeypatch.setattr(decoding, "OVERLAP", 100)
    for offset in range(39_940, 40_010, 7):
        payload = ENCODERS[wrapper](
            f"{' ' * offset}{ENCODERS['base64'](PASSWORD_ASSIGNMENT)}{' ' * 500}"
        )
        assert [finding.kind for finding in scan_text(payload, math.inf)] == ["assign"]
    assert (
        max(len(layer.text) for layer, _ in decoding.decode_layers(payload, math.inf))
        == 20_100
    )


def test_reports_nested_stream_truncated_at_chunk_boundary(monkeypatch):
    monkeypatch.setattr(decoding, "PIECE", 20_000)
    monkeypatch.setattr(decoding, "OVERLAP", 100)
    payload = ENCODERS["gzip"](
        ENCODERS["gzip"](f"{say(random_words(20_000, 'log'))} {PASSWORD_ASSIGNMENT}")
    )
    assert "opaque" in [finding.kind for finding in scan_text(payload, math.inf)]


def test_multiple_decompression_bombs_share_one_budget(monkeypatch):
    decompressed_sizes = []
    original_read = decoding._Stream.read

    def read_and_record_size(stream, size):
        decompressed_sizes.append(len(content := original_read(stream, size)))
        return content

    monkeypatch.setattr(decoding._Stream, "read", read_and_record_size)
    text = " ".join([ENCODERS["bz2"](" " * 3_000_000)] * 40)
    assert [finding.kind for finding in scan_text(text, 1_000_000)] == ["opaque"] * 40
    assert sum(decompressed_sizes) <= 1_000_000 + 32 * len(text)


def test_redaction_masks_all_secrets(spark):
    payload = ENCODERS["zlib"](PASSWORD_ASSIGNMENT)
    texts = [
        f"é token={'0123abcd' * 4}, {FAKE_ACCESS_KEY}!",
        f"a {payload} b",
        "ok",
        None,
    ]
    redacted_df = redact(find_secrets(make_documents_df(spark, texts)), "#").select(
        "doc_id", "text"
    )
    assert rows(redacted_df) == [
        (0, "é token=#, #!"),
        (1, "a # b"),
        (2, "ok"),
        (3, None),
    ]


def test_edge_case_rows_pass_through(spark):
    docs = make_edge_case_documents_df(spark)
    scanned_df = find_secrets(docs).where("size(secrets) = 0")
    assert rows(scanned_df.drop("secrets")) == rows(docs.drop("secrets"))
