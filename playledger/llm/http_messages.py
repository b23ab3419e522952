"""Parse HTTP messages from WARC records in stages of increasing cost: headers, payload, then decoded text."""

import codecs
import io
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

from playledger.llm.warc_records import Block, read_header_fields

# Guard against decompression bombs: a few kilobytes can expand to gigabytes and crash an executor.
MAX_DECOMPRESSED_BYTES = 64 << 20

_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets as their superset, and pages rely on that.
_ENCODING_OVERRIDES = {"ascii": "cp1252", "iso8859-1": "cp1252"}
_CHARSET_PATTERN = rb"""charset\s*=\s*["']?([\w.:-]+)"""
# HTML requires a page to declare its charset within this many bytes.
_CHARSET_PRESCAN_BYTES = 1024


class HttpHead(NamedTuple):
    status: int | None
    headers: dict[str, str]


def read_http_head(block: Block) -> HttpHead:
    """Read the start line and headers of a message. The status is None for requests."""
    status_match = re.match(rb"HTTP/\S+ +(\d{3})", block.readline())
    return HttpHead(status_match and int(status_match[1]), read_header_fields(block))


def mime_type(head: HttpHead) -> str | None:
    """Return the body's MIME type, lowercased and without parameters."""
    return (
        head.headers.get("content-type", "").partition(";")[0].strip().lower() or None
    )


def read_payload(head: HttpHead, block: Block) -> bytes:
    """Read the rest of the block, decoding chunked transfer encoding but not decompressing the content."""
    body = block.read()
    return (
        _decode_chunked(body)
        if "chunked" in head.headers.get("transfer-encoding", "").lower()
        else body
    )


def decode_payload(head: HttpHead, payload: bytes) -> bytes | None:
    """Decompress a payload and transcode it to valid UTF-8; return None if it expands past ``MAX_DECOMPRESSED_BYTES``.

    Uses the first usable charset from the byte order mark, Content-Type header or meta tag, falling back to UTF-8.
    """
    content = _inflate(payload, head.headers.get("content-encoding", "").lower())
    if len(content) > max(MAX_DECOMPRESSED_BYTES, len(payload)):
        return None
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = re.findall(
        _CHARSET_PATTERN, head.headers.get("content-type", "").encode(), re.IGNORECASE
    )
    declared_charsets += re.findall(
        rb"<meta[^>]*?" + _CHARSET_PATTERN,
        content[:_CHARSET_PRESCAN_BYTES],
        re.IGNORECASE,
    )
    for charset in (*bom_charsets, *map(bytes.decode, declared_charsets)):
        with suppress(LookupError, UnicodeError):
            codec_name = codecs.lookup(charset).name
            return content.decode(
                _ENCODING_OVERRIDES.get(codec_name, codec_name), "replace"
            ).encode(errors="replace")
    return content.decode(errors="replace").encode()


def _inflate(payload: bytes, encoding: str) -> bytes:
    """Decompress a payload, or return it unchanged on failure: crawlers often decompress but keep the header."""
    with suppress(zlib.error, OSError):
        if encoding in ("gzip", "x-gzip", "deflate"):
            return zlib.decompressobj(32 + zlib.MAX_WBITS).decompress(
                payload, MAX_DECOMPRESSED_BYTES + 1
            )
        if encoding in _ARROW_CODECS:
            with pa.CompressedInputStream(
                pa.BufferReader(payload), _ARROW_CODECS[encoding]
            ) as stream:
                return stream.read(MAX_DECOMPRESSED_BYTES + 1)
    return payload


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged on failure: crawlers often de-chunk but keep the header."""
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})(;.*)?\s+", stream.readline()
    ):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(chunk_size))
        stream.readline()
    return body
