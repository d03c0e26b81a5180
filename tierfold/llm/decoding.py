"""Decode the nested encodings in a text and map spans in each layer back to the original.

Decoded bytes are stored as Latin-1 strings, one character per byte, so any decoder can run on the
output of any other.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import xxhash

Span = tuple[int, int]

# Maps a span of a decoded text to the span of the text that it was decoded from.
Locate = Callable[[int, int], Span]

# Takes a text and the maximum number of characters to decompress at once. Yields decoded text,
# a callable that opens a larger stream, or None for the missing remainder of a truncated stream.
Decoder = Callable[
    [str, int], Iterator[tuple[str | Callable[[], "_Stream"] | None, Locate]]
]

# Streams that decompress to more than this are deferred until all smaller layers are processed.
SMALL_STREAM_BYTES = 1 << 14

# Deferred streams are read in chunks of this length, each overlapping the previous chunk.
PIECE = 16 << 20
OVERLAP = 1 << 16

_PERCENT_ESCAPE = re.compile(r"%(?:u[0-9A-Fa-f]{4}|[0-9A-Fa-f]{2})")
_BACKSLASH_ESCAPE = re.compile(
    r"""\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\}|["'/\\])"""
)
_HTML_ENTITY = re.compile(r"&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});")
# Invisible characters and full-width ASCII.
_OBFUSCATED_CHAR = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]")
# UTF-8 byte sequences for the Unicode blocks that contain those characters.
_OBFUSCATED_UTF8 = re.compile("[\xe2\xef][\x80-\xbf]{2}")
_WRAPPED_LINE = re.compile(r"\n(?<=[A-Za-z0-9+/]{60}\n)|\r\n(?<=[A-Za-z0-9+/]{60}\r\n)")
# Shorter runs cannot encode 14 bytes, the minimum length of a secret assignment.
_BASE64_RUN = re.compile(r"([A-Za-z0-9+/_-]{19,})={0,2}")
_HEX_RUN = re.compile(r"[0-9A-Fa-f]{28,}")

# Matches a word. Line breaks within line-wrapped encoded data do not count as whitespace.
_WORD = re.compile(r"(?:\S{60,}+\r?\n)*\S+", re.ASCII)
# A secret assignment spans up to three words, so it lies within this many of any escape in it.
_CONTEXT_WORDS = 2

# The magic bytes of gzip and zlib, bzip2 and xz streams.
_COMPRESSION_MAGIC = re.compile(
    "(\x1f\x8b\x08|x[\x01\x5e\x9c\xda])|(BZh[1-9]1AY)|(\xfd7zXZ\x00)"
)
_DECOMPRESSORS = (
    partial(zlib.decompressobj, wbits=47),
    bz2.BZ2Decompressor,
    lzma.LZMADecompressor,
)
_DECOMPRESS_CHUNK_SIZE = 1 << 12


class Layer(NamedTuple):
    """A text and the ``decoder`` that produced it from its ``parent`` layer.

    ``text`` is None if the layer could not be read. ``goes_on`` marks a non-final stream chunk.
    """

    text: str | None
    decoder: str = ""
    locate: Locate | None = None
    parent: Layer | None = None
    goes_on: bool = False

    def lineage(self) -> Iterator[Layer]:
        """Yield this layer and its ancestors, excluding the original text."""
        layer = self
        while layer.parent is not None:
            yield layer
            layer = layer.parent

    @property
    def is_in_piece(self) -> bool:
        return any(layer.goes_on for layer in self.lineage())

    def original_span(self, start: int, end: int) -> Span:
        for layer in self.lineage():
            start, end = layer.locate(start, end)
        return start, end


def decode_layers(text: str, allowance: float) -> Iterator[tuple[Layer, Span]]:
    """Yield every distinct layer of a text with its span in the original.

    Traversal is breadth-first, but large streams are read last and in chunks, so a decompression
    bomb cannot exhaust memory or starve other layers. Content already seen for the same span is
    skipped to break cycles. Every decoded character counts against the ``allowance`` budget, and
    layers that exceed it are yielded with ``text=None``.
    """
    full_span = 0, len(text)
    worklist, seen, deferred = (
        deque([(Layer(text), full_span)]),
        {(full_span, _digest(text))},
        deque(),
    )

    def enqueue(layer: Layer) -> None:
        nonlocal allowance
        size = len(layer.text or "")
        span, within_budget = layer.original_span(0, size), size <= allowance
        allowance = max(allowance - size, 0)
        if (dedup_key := (span, layer.text and _digest(layer.text))) not in seen:
            seen.add(dedup_key)
            worklist.append(
                (layer if within_budget else layer._replace(text=None), span)
            )

    def iter_chunks(
        placeholder: Layer, open_stream: Callable[[], _Stream]
    ) -> Iterator[Layer]:
        stream, overlap = open_stream(), ""
        while (size := min(PIECE, allowance - len(overlap))) > 0:
            content = stream.read(size)
            yield placeholder._replace(
                text=overlap + content, goes_on=len(content) == size
            )
            if stream.breaks_off and placeholder.is_in_piece:
                break
            if len(content) < size:
                return
            overlap = content[-OVERLAP:]
        yield placeholder

    while worklist or deferred:
        if not worklist:
            if chunk := next(deferred[0], None):
                enqueue(chunk)
            else:
                deferred.popleft()
            continue
        layer, _ = entry = worklist.popleft()
        yield entry
        for name, decode in DECODERS if layer.text else ():
            for decoded, locate in decode(
                layer.text, min(SMALL_STREAM_BYTES, allowance + 1)
            ):
                if callable(decoded):
                    allowance = max(allowance - SMALL_STREAM_BYTES, 0)
                    deferred.append(
                        iter_chunks(Layer(None, name, locate, layer), decoded)
                    )
                elif decoded is not None or layer.is_in_piece:
                    enqueue(Layer(decoded, name, locate, layer))


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode(errors="surrogatepass"))


def _decode_matches(
    pattern: re.Pattern, replace: Callable[[str], str], text: str, _: int
) -> Iterator[tuple[str, Locate]]:
    """Yield the context windows around the matches, with every match replaced.

    Decoding the whole text would create a layer for every combination of unrelated escapes.
    """
    for start, end in _find_context_spans(pattern, text):
        decoded, locate = _replace_matches(pattern, replace, text[start:end], start)
        if decoded and decoded != text[start:end]:
            yield decoded, locate


def _find_context_spans(pattern: re.Pattern, text: str) -> list[Span]:
    """Return the merged spans of words within ``_CONTEXT_WORDS`` of a match."""
    if not (match_starts := [match.start() for match in pattern.finditer(text)]):
        return []
    bounds = [0, *(word.start() for word in _WORD.finditer(text)), len(text)]
    spans = []
    for pos in match_starts:
        word_idx = bisect_right(bounds, pos) - 1
        start = bounds[max(word_idx - _CONTEXT_WORDS, 0)]
        end = bounds[min(word_idx + _CONTEXT_WORDS + 1, len(bounds) - 1)]
        if spans and start <= spans[-1][1]:
            start, _ = spans.pop()
        spans.append((start, end))
    return spans


def _replace_matches(
    pattern: re.Pattern, replace: Callable[[str], str], segment: str, offset: int
) -> tuple[str, Locate]:
    """Replace every match in a segment starting at ``offset``; return it with its span mapping."""
    starts, edits = [0], [(0, offset, offset)]

    def replace_and_record(match: re.Match) -> str:
        replacement, (new_end, _, old_end) = replace(match[0]), edits[-1]
        start = offset + match.start()
        end = offset + match.end()
        starts.append(new_end + start - old_end)
        edits.append((starts[-1] + len(replacement), start, end))
        return replacement

    def get_source_span(pos: int) -> Span:
        new_end, old_start, old_end = edits[bisect_right(starts, pos) - 1]
        source_pos = pos - new_end + old_end
        return (old_start, old_end) if pos < new_end else (source_pos, source_pos + 1)

    def locate(start: int, end: int) -> Span:
        return get_source_span(start)[0], get_source_span(end - 1)[1]

    return pattern.sub(replace_and_record, segment), locate


def _unescape(escape: str) -> str:
    return chr(int(escape.strip("%\\xuU{}"), 16)) if len(escape) > 2 else escape[1]


def _deobfuscate(character: str) -> str:
    normalised = unicodedata.normalize("NFKC", character)
    return normalised if normalised.isascii() else ""


def _from_utf8(sequence: str) -> str:
    return sequence.encode("latin-1").decode()


def _locate_in_run(run: Span, bits: int, size: int, start: int, end: int) -> Span:
    """Map a span of a run's ``size`` decoded bytes to encoded characters of ``bits`` bits each."""
    return run[0] + 8 * start // bits, (
        run[1] if end == size else run[0] - (-8 * end // bits)
    )


def _decode_base64_runs(text: str, _: int) -> Iterator[tuple[str, Locate]]:
    """Decode each base64 run at all four alignments, as a path or name may precede the payload."""
    for run in _BASE64_RUN.finditer(text):
        for offset in range(4):
            encoded = run[1][offset:]
            content = base64.urlsafe_b64decode(
                encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
            )
            span = run.start() + offset, run.end()
            yield content.decode("latin-1"), partial(
                _locate_in_run, span, 6, len(content)
            )


def _decode_hex_runs(text: str, _: int) -> Iterator[tuple[str, Locate]]:
    for run in _HEX_RUN.finditer(text):
        for start in (run.start(), run.start() + 1):
            size = (run.end() - start) // 2
            span = start, start + 2 * size
            content = bytes.fromhex(text[slice(*span)])
            yield content.decode("latin-1"), partial(_locate_in_run, span, 4, size)


class _Stream:
    """A reader that decompresses a stream from its magic bytes and stops at any corrupt data."""

    def __init__(self, magic: re.Match):
        self.text, self.end = magic.string, magic.start()
        self.inflater = _DECOMPRESSORS[magic.lastindex - 1]()
        self.needs_input, self.breaks_off = True, False

    def read(self, size: int) -> str:
        """Read ``size`` decompressed characters, or fewer only at the end of the stream."""
        content, decompressor = bytearray(), self.inflater
        while len(content) < size and not decompressor.eof:
            chunk = self.text[
                self.end : self.end + _DECOMPRESS_CHUNK_SIZE * self.needs_input
            ]
            if self.needs_input and not chunk:
                self.breaks_off = True
                break
            compressed = getattr(decompressor, "unconsumed_tail", b"") + chunk.encode(
                "latin-1", "replace"
            )
            try:
                content += decompressor.decompress(compressed, size - len(content))
            except (zlib.error, OSError, lzma.LZMAError):
                break
            self.end += len(chunk) - len(decompressor.unused_data)
            self.needs_input = len(content) < size
        return content.decode("latin-1")


def _decompress_streams(text: str, most: int) -> Iterator[tuple]:
    """Decompress each embedded stream. Any span of the output maps back to the whole stream."""
    for magic in _COMPRESSION_MAGIC.finditer(text):
        stream = _Stream(magic)
        content = stream.read(most)
        span = magic.start(), stream.end if len(content) < most else len(text)
        locate = partial(_locate_whole, span)
        if len(content) == most:
            # Reopen the stream lazily, because an idle decompressor holds megabytes of memory.
            yield partial(_Stream, magic), locate
        elif content:
            yield content, locate
        if stream.breaks_off:
            yield None, locate


def _locate_whole(span: Span, *_: int) -> Span:
    return span


DECODERS: tuple[tuple[str, Decoder], ...] = (
    ("url", partial(_decode_matches, _PERCENT_ESCAPE, _unescape)),
    ("escape", partial(_decode_matches, _BACKSLASH_ESCAPE, _unescape)),
    ("entity", partial(_decode_matches, _HTML_ENTITY, html.unescape)),
    ("unicode", partial(_decode_matches, _OBFUSCATED_CHAR, _deobfuscate)),
    ("utf8", partial(_decode_matches, _OBFUSCATED_UTF8, _from_utf8)),
    ("lines", partial(_decode_matches, _WRAPPED_LINE, str.strip)),
    ("base64", _decode_base64_runs),
    ("hex", _decode_hex_runs),
    ("compressed", _decompress_streams),
)
