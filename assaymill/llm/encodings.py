"""Single-step decoders for encoded or compressed content embedded in text.

Each decoder takes a layer and yields its direct child layers. Every layer can map a
span of its content back to byte offsets in the original text.
"""

import bz2
import lzma
import re
import zlib
from base64 import urlsafe_b64decode
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import Optional

import zstandard

Span = tuple[int, int]

PERCENT_ESCAPE = r"%([0-9A-Fa-f]{2})"
# Code point escapes used in programming languages, JSON, legacy URLs and HTML, plus
# backslash escapes for line breaks, quotes, slashes and backslashes.
UNICODE_ESCAPE = (
    r"(?:\\u|%u)([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|\\U([0-9A-Fa-f]{8})"
    r"|\\u\{([0-9A-Fa-f]{1,6})\}|&#[xX]([0-9A-Fa-f]{1,8});"
    r"|&#(?P<decimal>[0-9]{1,8});|&(?P<name>quot|apos|amp);"
    r"""|\\(?P<line_end>[nr])|\\(?P<plain>["'/\\])"""
)
# Standard or URL-safe base64. The shortest secret encodes to 16 characters.
BASE64_RUN = r"[A-Za-z0-9+/_-]{16,}"
# Twelve or more ASCII characters encoded as UTF-16 or UTF-32, in either byte order.
WIDE_RUN = r"[\t-~](?:(?:\x00|\x00{3})[\t-~]){11,}"

_ANY_ESCAPE = re.compile(f"{PERCENT_ESCAPE}|{UNICODE_ESCAPE}".encode())
# The rest of a word plus up to two more. Secrets never span newlines or non-ASCII bytes.
_CONTEXT = re.compile(rb"(?P<word>[^ \n\x80-\xff]*)(?: ++[^ \n\x80-\xff]+){0,2}")
# Form encoding uses "+" for a space. Unless next to a separator, it may be base64.
_FORM_SPACES = r"(?<!\+)\++(?=%3[AaDd])|(?<=%3[AaDd])\++"
_NAMED_CHARACTERS = {b"quot": b'"', b"apos": b"'", b"amp": b"&"}
_LINE_ENDS = {b"n": b"\n", b"r": b"\r"}
# A line break in wrapped base64, as found in MIME messages and PEM files.
_BASE64_WRAP = r"(?<=[A-Za-z0-9+/]{60})\r?\n(?=[A-Za-z0-9+/])"
# A ZIP local file header, which ends with the file name and extra field lengths.
_ZIP_HEADER = re.compile(rb"PK\x03\x04.{22}(..)(..)", re.DOTALL)
_INFLATE_STEP = 256
_MAX_WINDOW_BYTES = 256 << 20


@dataclass(frozen=True)
class Layer:
    """Decoded content, with its source encoding and an offset mapping to ``parent``."""

    content: bytes
    parent: Optional["Layer"] = None
    encoding: str = ""
    to_parent: Callable[[int, int], Span] | None = None

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Map a span to the original text and list its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]

    @property
    def origin(self) -> Span:
        """The span of the original text that this whole layer was decoded from."""
        return self.trace(0, len(self.content))[0]


class DecompressionLimitError(Exception):
    """Raised when decompressed output exceeds the scan's size limit."""


def _replace_matches(
    layer: Layer,
    span: Span,
    encoding: str,
    pattern: re.Pattern,
    replace: Callable[[re.Match], bytes],
) -> Layer:
    """Return a child layer for ``span`` with every match of ``pattern`` replaced."""
    content, cursor = bytearray(), span[0]
    edits = [(0, 0, cursor, cursor)]
    for match in pattern.finditer(layer.content, *span):
        content += layer.content[cursor : match.start()]
        start, cursor = len(content), match.end()
        content += replace(match)
        edits.append((start, len(content), match.start(), cursor))
    content += layer.content[cursor : span[1]]

    def get_source_span(offset: int) -> Span:
        edit_index = bisect_right(edits, offset, key=lambda edit: edit[0]) - 1
        _, end, source_start, source_end = edits[edit_index]
        source_offset = source_end + offset - end
        return (
            (source_start, source_end)
            if offset < end
            else (source_offset, source_offset + 1)
        )

    def to_parent(start: int, end: int) -> Span:
        return get_source_span(start)[0], get_source_span(end - 1)[1]

    return Layer(bytes(content), layer, encoding, to_parent)


def _find_escape_spans(content: bytes) -> list[Span]:
    """Return the spans of words containing any escape, plus two words on either side.

    This keeps a value together with its key and separator, without copying a long line
    into every layer because of a few deeply nested escapes.
    """
    spans, word_end = [], 0
    while escape := _ANY_ESCAPE.search(content, word_end):
        reversed_prefix = content[word_end : escape.start()][::-1]
        start = escape.start() - _CONTEXT.match(reversed_prefix).end()
        if spans and start <= spans[-1][1]:
            start, _ = spans.pop()
        right_context = _CONTEXT.match(content, escape.end())
        spans.append((start, right_context.end()))
        word_end = right_context.end("word")
    return spans


def _decode_escapes(
    layer: Layer, encoding: str, escape: str, replace: Callable[[re.Match], bytes]
) -> Iterator[Layer]:
    pattern = re.compile(escape.encode())
    for span in _find_escape_spans(layer.content):
        if pattern.search(layer.content, *span):
            yield _replace_matches(layer, span, encoding, pattern, replace)


def _decode_percent_match(escape: re.Match) -> bytes:
    return bytes([int(escape[1], 16)]) if escape[1] else b" " * len(escape[0])


def decode_percent(layer: Layer) -> Iterator[Layer]:
    """Decode URL percent-encoding and form encoding."""
    if b"%" in layer.content:
        yield from _decode_escapes(
            layer, "url", f"{PERCENT_ESCAPE}|{_FORM_SPACES}", _decode_percent_match
        )


def _decode_unicode_match(escape: re.Match) -> bytes:
    named_char = _NAMED_CHARACTERS.get(escape["name"]) or _LINE_ENDS.get(
        escape["line_end"]
    )
    if literal := escape["plain"] or named_char:
        return literal
    code_point = int(escape[escape.lastindex], 10 if escape["decimal"] else 16)
    return chr(min(code_point, 0x10FFFF)).encode(errors="replace")


def decode_unicode_escapes(layer: Layer) -> Iterator[Layer]:
    """Decode escape sequences and HTML character references."""
    return _decode_escapes(layer, "unicode", UNICODE_ESCAPE, _decode_unicode_match)


def decode_wide_characters(layer: Layer) -> Iterator[Layer]:
    """Decode UTF-16/32 ASCII text, as in encoded shell commands and registry dumps."""
    if b"\0" in layer.content:
        padding = re.compile(rb"\x00+")
        for match in re.finditer(WIDE_RUN.encode(), layer.content):
            yield _replace_matches(layer, match.span(), "wide", padding, lambda _: b"")


def _decode_base64_span(layer: Layer, span_start: int, span_end: int) -> Layer:
    def to_parent(start: int, end: int) -> Span:
        return span_start + start * 4 // 3, span_start + (end * 4 + 2) // 3

    encoded = layer.content[span_start : span_end - ((span_end - span_start) % 4 == 1)]
    return Layer(urlsafe_b64decode(encoded + b"=="), layer, "base64", to_parent)


def decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode base64 at all four alignments, as a path or word may directly precede it."""
    max_run_length = 0
    for match in re.finditer(BASE64_RUN.encode(), layer.content):
        max_run_length = max(max_run_length, len(match[0]))
        yield from (
            _decode_base64_span(layer, match.start() + n, match.end()) for n in range(4)
        )
    wrap_pattern = re.compile(_BASE64_WRAP.encode())
    if max_run_length >= 60 and wrap_pattern.search(layer.content):
        yield _replace_matches(
            layer, (0, len(layer.content)), "lines", wrap_pattern, lambda _: b""
        )


def _slice_layer(layer: Layer, encoding: str, span_start: int, span_end: int) -> Layer:
    content = layer.content[span_start:span_end]
    return Layer(
        content, layer, encoding, lambda a, b: (span_start + a, span_start + b)
    )


def split_zip_members(layer: Layer) -> Iterator[Layer]:
    """Split a ZIP archive into its members, even if it is truncated."""
    if _ZIP_HEADER.match(layer.content):
        headers = list(_ZIP_HEADER.finditer(layer.content))
        ends = [*(header.start() for header in headers[1:]), len(layer.content)]
        for header, end in zip(headers, ends):
            metadata_length = sum(int.from_bytes(n, "little") for n in header.groups())
            yield _slice_layer(
                layer, "zip", min(header.end() + metadata_length, end), end
            )


class _ZstdDecompressor:
    """Zstandard adapter for the stdlib decompressor interface, with no output limit.

    One input chunk holds at most 64 blocks of 128 KB, which bounds the overshoot.
    """

    def __init__(self):
        decoder = zstandard.ZstdDecompressor(max_window_size=_MAX_WINDOW_BYTES)
        self._frame = decoder.decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, chunk: bytes, _max_length: int) -> bytes:
        decompressed = self._frame.decompress(chunk)
        self.eof, self.unused_data = self._frame.eof, self._frame.unused_data
        return decompressed


def _is_raw_deflate(layer: Layer) -> bool:
    """Check if a base64 layer is, or a ZIP member starts with, a whole DEFLATE stream.

    Raw DEFLATE has no magic bytes, so this tries to decompress and discards the output.
    """
    if layer.encoding not in ("base64", "zip"):
        return False
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    consumed = 0
    with suppress(zlib.error):
        while consumed < len(layer.content) and not decompressor.eof:
            decompressor.decompress(layer.content[consumed : consumed + _INFLATE_STEP])
            consumed += _INFLATE_STEP
    is_fully_consumed = consumed >= len(layer.content) and not decompressor.unused_data
    return decompressor.eof and (is_fully_consumed or layer.encoding == "zip")


def _detect_decompressor(layer: Layer):
    """Return the layer's compression format and a decompressor, or ``(None, None)``."""
    content = layer.content
    if content.startswith(b"\x1f\x8b"):
        return "gzip", zlib.decompressobj(zlib.MAX_WBITS | 16)
    if content.startswith((b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")):
        return "zlib", zlib.decompressobj()
    if content.startswith(b"BZh"):
        return "bzip2", bz2.BZ2Decompressor()
    if content.startswith(b"\xfd7zXZ\x00"):
        return "xz", lzma.LZMADecompressor(memlimit=_MAX_WINDOW_BYTES)
    if content.startswith(zstandard.FRAME_HEADER):
        return "zstd", _ZstdDecompressor()
    if _is_raw_deflate(layer):
        return "deflate", zlib.decompressobj(-zlib.MAX_WBITS)
    return None, None


def from_compressed(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Decompress a stream up to any error, and yield its trailing bytes if complete.

    Any span of the output maps back to the whole compressed stream. Raises
    ``DecompressionLimitError`` if the output exceeds ``max_bytes``.
    """
    encoding, decompressor = _detect_decompressor(layer)
    if not encoding:
        return
    decompressed, consumed = bytearray(), 0
    while consumed < len(layer.content) and not decompressor.eof:
        chunk = layer.content[consumed : consumed + _INFLATE_STEP]
        consumed += len(chunk)
        try:
            decompressed += decompressor.decompress(
                chunk, max_bytes - len(decompressed) + 1
            )
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            break
        if len(decompressed) > max_bytes:
            raise DecompressionLimitError
    consumed -= len(decompressor.unused_data)
    yield Layer(bytes(decompressed), layer, encoding, lambda *_: (0, consumed))
    if decompressor.eof:
        yield _slice_layer(layer, "rest", consumed, len(layer.content))
