"""Tests for HTTP message parsing. All messages are synthetic, and some are deliberately mislabelled or truncated."""

import gzip
import io
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm.http_messages import (
    MAX_DECOMPRESSED_BYTES,
    HttpHead,
    decode_payload,
    read_http_head,
    read_payload,
)
from playledger.llm.warc_records import Block
from tests.llm.corpus import generate_text

PAGE = f"<p>Grüße, {generate_text(0, 5000)}</p>".encode()
COMPRESSORS = {
    "identity": bytes,
    "GZIP": gzip.compress,
    "deflate": zlib.compress,
    "br": lambda content: pa.compress(content, "brotli", asbytes=True),
    "zstd": lambda content: pa.compress(content, "zstd", asbytes=True),
}


def text(payload, encoding="", content_type="text/html"):
    return decode_payload(
        HttpHead(200, {"content-encoding": encoding, "content-type": content_type}),
        payload,
    )


def parts(message):
    block = Block(io.BytesIO(message + b"the next record\r\n"), len(message))
    head = read_http_head(block)
    return *head, read_payload(head, block)


def test_parsing_stops_at_block_boundary():
    assert parts(b"HTTP/2 301\r\nLocation: /a") == (301, {"location": "/a"}, b"")
    assert parts(b"GET / HTTP/1.1\n\nbody") == (None, {}, b"body")
    assert parts(b"") == (None, {}, b"")


def test_body_mislabelled_as_chunked_is_preserved():
    assert (
        parts(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n<p>\r\n")[-1]
        == b"<p>\r\n"
    )


@pytest.mark.parametrize("encoding", COMPRESSORS)
def test_decodes_compressed_and_already_decompressed_payloads(encoding):
    assert text(COMPRESSORS[encoding](PAGE), encoding) == text(PAGE, encoding) == PAGE
    assert text(b"", encoding) == b""


def test_truncated_gzip_payload_returns_prefix():
    prefix = text(gzip.compress(PAGE)[:-1000], "gzip")
    assert len(prefix) > len(PAGE) / 2 and PAGE.startswith(prefix)


def test_size_limit_applies_only_to_decompression():
    oversized = bytes(MAX_DECOMPRESSED_BYTES + 1)
    assert (
        text(gzip.compress(oversized, 1), "gzip") is None
        and text(COMPRESSORS["zstd"](oversized), "zstd") is None
    )
    assert len(text(oversized)) == len(oversized)


@pytest.mark.parametrize(
    ("page", "charset", "content_type"),
    [
        ("дано", "koi8-r", 'text/html; Charset="KOI8-R"'),
        (
            "<meta charset=shift_jis>日本語",
            "shift_jis",
            "text/html; charset=no-such-set",
        ),
        ("<meta charset=koi8-r>é", "utf-8", "text/html; charset=utf-8"),
        ("“€”", "cp1252", "text/html; charset=ISO-8859-1"),
        ("🎲", "utf-16", "text/html; charset=koi8-r"),
        ("é", "utf-8-sig", ""),
        ("é", "utf-8", "text/html; charset=zlib"),
    ],
)
def test_charset_detection(page, charset, content_type):
    assert text(page.encode(charset), content_type=content_type).decode() == page


@settings(deadline=None, database=None)
@given(
    st.binary(),
    st.sampled_from(list(COMPRESSORS)),
    st.sampled_from(["", "utf-7", "utf-16", "idna", "gbk"]),
)
def test_arbitrary_bytes_decode_to_valid_utf8(payload, encoding, charset):
    pa.array(
        [text(payload, encoding, f"text/html; charset={charset}")], pa.string()
    ).validate(full=True)
