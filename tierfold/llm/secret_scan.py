"""Detect credentials in text, including nested URL, Unicode, base64, hex and compression layers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tierfold.llm.corpus import pack_records, unpack_records
from tierfold.llm.decoding import decode_layers

# Maps each secret kind to a regex that captures the secret and the capture's minimum length.
DETECTORS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}

# Finding kind for an encoded span that could not be fully scanned, such as a decompression bomb.
OPAQUE = "opaque"
KINDS = (*DETECTORS, OPAQUE)

# Limit on decoded characters per text: a base budget plus an amount per input character.
BASE_SCAN_BUDGET = 32 << 20
SCAN_BUDGET_PER_CHAR = 32

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "via": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A secret's code point span in the original text and the decoders applied to it, in order."""

    start: int
    end: int
    kind: str
    via: list[str]


def find_secrets(
    docs: DataFrame, allowance: float = BASE_SCAN_BUDGET, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` array of :class:`Finding` sorted by start, kind and end, without a shuffle.

    Rows are scanned independently, so null and duplicate ids pass through, and null text has no
    findings. An existing ``secrets`` column is replaced. Text is never truncated, and empty input
    returns no rows.

    Decoded layers are scanned up to a budget of ``allowance`` characters plus 32 per input
    character. ``math.inf`` scans them all in bounded memory. A span that exceeds the budget is also
    reported as ``opaque``, as is one whose inner stream crosses two 16 MB chunks of an outer one.

    For assignments, the span covers only the value, which is what :func:`redact` should mask. With
    ``whole_matches`` it starts at the keyword instead.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            findings = [
                scan_text(text.as_py() or "", allowance, whole_matches)
                for text in texts
            ]
            yield pa.array(findings, _FINDINGS_TYPE)

    secrets = F.arrow_udf(scan_batches, from_arrow_type(_FINDINGS_TYPE))(
        F.col("text").cast("string")
    )
    # The generator blocks predicate pushdown, which would scan the text a second time.
    return unpack_records(
        pack_records(docs, F.explode(F.array(secrets)).alias("secrets")), "secrets"
    )


def redact(scanned_docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Redact ``text`` in :func:`find_secrets` output, using one ``mask`` for overlapping findings."""
    text = F.col("text")

    def mask_finding(acc: Column, finding: Column) -> Column:
        prefix = F.substring(text, acc["end"] + 1, finding["start"] - acc["end"])
        chunk = F.when(
            finding["start"] >= acc["end"], F.concat(prefix, F.lit(mask))
        ).otherwise("")
        end = F.greatest(acc["end"], finding["end"])
        return F.struct(F.concat(acc["text"], chunk).alias("text"), end.alias("end"))

    def append_tail(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return scanned_docs.withColumn(
        "text", F.aggregate("secrets", initial, mask_finding, append_tail)
    )


def scan_text(
    text: str, allowance: float = BASE_SCAN_BUDGET, whole_matches: bool = False
) -> list[Finding]:
    """Return findings from all layers, attributing duplicates to the first layer decoded."""
    layers, group = {}, 0 if whole_matches else 1
    for layer, encoded_span in decode_layers(
        text, allowance + SCAN_BUDGET_PER_CHAR * len(text)
    ):
        if layer.text is None:
            layers.setdefault((*encoded_span, OPAQUE), layer)
            continue
        for kind, (pattern, min_length) in DETECTORS.items():
            for match in pattern.finditer(layer.text):
                if len(match[1]) >= min_length:
                    layers.setdefault(
                        (*layer.original_span(*match.span(group)), kind), layer
                    )
    findings = (
        Finding(*finding_key, [ancestor.decoder for ancestor in layer.lineage()][::-1])
        for finding_key, layer in layers.items()
    )
    return sorted(findings, key=lambda x: (x.start, KINDS.index(x.kind), x.end))
