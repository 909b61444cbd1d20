"""Recursively decode nested encodings in a text, tracking the source offsets of each decoded byte."""

import base64
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
import zstandard

from creditloom.llm.arrays import lengths_to_bounds, segment_ids, concat_ranges

# Form encoding uses "+" for a space. Only decode it next to an escaped ":" or "=", since base64 also uses "+".
_PERCENT = re.compile(rb"(\+{0,4}%3[ADad]\+{0,4}|%[0-9A-Fa-f]{2})")
# String escape sequences and HTML entities, followed by UTF-8 invisible characters and full-width ASCII forms.
_UNICODE = re.compile(
    rb"([\\%]u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\[\\\"'/nr]"
    rb"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);"
    rb"|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2\xad|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e])"
)
# Standard or URL-safe base64, on one line or wrapped as in MIME and PEM. Shorter runs cannot hold a secret.
_BASE64 = re.compile(
    rb"(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]+={0,2}|[A-Za-z0-9+/_-]{20,}={0,2}"
)
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
_LINE_ENDS = bytes.maketrans(b"nr", b"\n\r")
# ASCII text encoded as UTF-16 in either byte order, as found in encoded shell commands and registry exports.
_UTF16 = re.compile(rb"(?:[\t-~]\x00){15,}[\t-~]")


class _ZstdDecompressor:
    """Zstandard adapter that supports the ``max_length`` output limit of the standard library's decompressors."""

    unused_data = b""

    def decompress(self, data: memoryview, max_length: int) -> bytes:
        decoded = zstandard.ZstdDecompressor().stream_reader(data).read(max_length)
        if len(decoded) < max_length:
            decompressor = zstandard.ZstdDecompressor().decompressobj()
            decompressor.decompress(data)
            self.unused_data = decompressor.unused_data
        return decoded


# Magic byte pattern and decompressor factory for each compression format.
_COMPRESSIONS = {
    "gzip": (rb"\x1f\x8b\x08", partial(zlib.decompressobj, 31)),
    "zlib": (rb"\x78[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": (rb"BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": (rb"\xfd7zXZ\x00", partial(lzma.LZMADecompressor, memlimit=2**27)),
    "zstd": (rb"\x28\xb5\x2f\xfd", _ZstdDecompressor),
}
_DECOMPRESSION_ERRORS = (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError)

# Matches any text that contains decodable content.
ENCODED_PATTERN = b"|".join(
    [
        *(regex.pattern for regex in (_PERCENT, _UNICODE, _BASE64, _UTF16)),
        *(magic for magic, _ in _COMPRESSIONS.values()),
    ]
)


class Layer(NamedTuple):
    """Decoded bytes with source offsets. Byte ``i`` maps to code points ``starts[i]:ends[i]`` of the original text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...] = ()

    @classmethod
    def of(cls, utf8: bytes) -> "Layer":
        """Create the root layer from the original UTF-8 text."""
        ends = np.cumsum(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80, dtype=np.int32)
        return cls(utf8, ends - 1, ends)

    def origin(self, start: int, stop: int) -> tuple[int, int]:
        """Map ``data[start:stop]`` to its code point span in the original text."""
        return int(self.starts[start]), int(self.ends[stop - 1])

    def decoded(
        self, encoding: str, data: bytes, first: np.ndarray, last: np.ndarray
    ) -> "Layer":
        """Create a child layer whose byte ``i`` was decoded from this layer's bytes ``first[i]`` to ``last[i]``."""
        starts, ends = (
            np.broadcast_to(bounds, len(data))
            for bounds in (self.starts[first], self.ends[last])
        )
        return Layer(data, starts, ends, (*self.encodings, encoding))


def decode_layers(utf8: bytes, budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield ``(layer, is_complete)`` for the text and every nested layer decoded from it, outermost first.

    Decoding stops when no decoder finds anything new. Layers are deduplicated by content and source span to break
    cycles. Once ``budget`` decoded bytes are exceeded, new layers are yielded as incomplete and not decoded further.
    """
    seen, queue = set(), deque([Layer.of(utf8)])
    while queue:
        layer = queue.popleft()
        yield layer, True
        for child in _apply_decoders(layer, lambda: max(budget, 0) + 1):
            dedup_key = child.data and (
                hashlib.blake2b(child.data).digest(),
                child.origin(0, len(child.data)),
            )
            if dedup_key and dedup_key not in seen:
                seen.add(dedup_key)
                budget -= len(child.data)
                if budget >= 0:
                    queue.append(child)
                else:
                    yield child, False


def _apply_decoders(layer: Layer, get_max_bytes: Callable[[], int]) -> Iterator[Layer]:
    yield from _decode_escapes(
        layer,
        "url",
        _PERCENT,
        lambda escape: unquote_to_bytes(escape.replace(b"+", b" ")),
    )
    yield from _decode_escapes(layer, "unicode", _UNICODE, _unescape_character)
    yield from _decode_utf16(layer)
    yield from _decode_base64(layer)
    yield from _decode_raw_deflate(layer, get_max_bytes())
    for encoding, (magic, create_decompressor) in _COMPRESSIONS.items():
        for match in re.finditer(magic, layer.data):
            decompressor = create_decompressor()
            try:
                data = decompressor.decompress(
                    memoryview(layer.data)[match.start() :], get_max_bytes()
                )
            except _DECOMPRESSION_ERRORS:
                continue
            last = len(layer.data) - len(decompressor.unused_data) - 1
            yield layer.decoded(
                encoding, data, np.array([match.start()]), np.array([last])
            )


def _decode_escapes(
    layer: Layer, encoding: str, pattern: re.Pattern, unescape: Callable[[bytes], bytes]
) -> Iterator[Layer]:
    """Yield each line that contains escapes, unescaped in place so that a partially escaped secret is reassembled."""
    data, stop = layer.data, 0
    while match := pattern.search(data, stop):
        start = data.rfind(b"\n", 0, match.start()) + 1
        stop = data.find(b"\n", match.end()) + 1 or len(data)
        # Even-indexed segments are literal text; odd-indexed segments are escapes.
        segments = pattern.split(data[start:stop])
        bounds = start + lengths_to_bounds(list(map(len, segments)))
        segments[1::2] = map(unescape, segments[1::2])
        lengths = np.fromiter(map(len, segments), np.int64)
        segment_idx, literal_offsets = segment_ids(lengths), concat_ranges(
            bounds[:-1], lengths
        )
        first, last = (
            np.where(segment_idx % 2, escape_offsets, literal_offsets)
            for escape_offsets in (bounds[segment_idx], bounds[segment_idx + 1] - 1)
        )
        yield layer.decoded(encoding, b"".join(segments), first, last)


def _unescape_character(escape: bytes) -> bytes:
    if not escape.isascii():
        return unicodedata.normalize("NFKC", escape.decode()).encode("ascii", "ignore")
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if len(escape) == 2:
        return escape[1:].translate(_LINE_ENDS)
    code_point = int(escape[2:].strip(b"{}"), 16)
    return (
        bytes([code_point])
        if escape.startswith(rb"\x")
        else chr(min(code_point, 0x10FFFF)).encode(errors="replace")
    )


def _decode_utf16(layer: Layer) -> Iterator[Layer]:
    for match in _UTF16.finditer(layer.data) if b"\0" in layer.data else ():
        offsets = np.arange(*match.span(), 2)
        yield layer.decoded("utf16", match[0][::2], offsets, offsets)


def _decode_raw_deflate(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Decode raw DEFLATE, as used in SSO URLs. It has no magic bytes, so it must span an entire base64 payload."""
    if layer.encodings[-1:] != ("base64",):
        return
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        data = decompressor.decompress(layer.data, max_bytes)
    except zlib.error:
        return
    if (decompressor.eof and not decompressor.unused_data) or len(data) == max_bytes:
        yield layer.decoded(
            "deflate", data, np.array([0]), np.array([len(layer.data) - 1])
        )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 match at all four alignments, since a prefix such as a path can look like part of it."""
    for match in _BASE64.finditer(layer.data):
        encoded = match[0].translate(_URL_SAFE, b"\r\n=")
        offsets = match.start() + np.flatnonzero(
            np.frombuffer(match[0], np.uint8) > ord(" ")
        )
        for alignment in range(4):
            stop = len(encoded) - ((len(encoded) - alignment) % 4 == 1)
            data = base64.b64decode(encoded[alignment:stop] + b"==")
            first = alignment + np.arange(len(data)) * 4 // 3
            last = np.append(offsets[first[:-1] + 1], match.end() - 1)
            yield layer.decoded("base64", data, offsets[first], last)
