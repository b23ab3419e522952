"""Read and write WARC records (ISO 28500). Headers are parsed first so that unneeded blocks can be skipped.

Archives may be uncompressed or gzipped, with or without one gzip member per record. A member that stores its
length in the conventional ``sl`` extra field, as those written here do, can be skipped without decompression.
"""

import base64
import hashlib
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b"
MAX_HEADER_BYTES = 1 << 20

# Gzip header with no timestamp and one extra field, ``sl``, holding the member's compressed and uncompressed sizes.
_GZIP_MEMBER_HEADER = GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")
_RECORD_END = b"\r\n\r\n"
_FILE_BUFFER_BYTES = 1 << 18
_HEADER_BUFFER_BYTES = 1 << 10
_COMPRESSED_CHUNK_BYTES = 1 << 13


class Block:
    """Lazy reader for a record's content block. Valid only until the next record is read."""

    def __init__(self, stream: BinaryIO, length: int) -> None:
        self._stream, self._left = stream, length

    def read(self) -> bytes:
        return self._used(self._stream.read(self._left))

    def readline(self) -> bytes:
        return self._used(self._stream.readline(self._left))

    def _used(self, content: bytes) -> bytes:
        self._left -= len(content)
        return content


class Record(NamedTuple):
    # Keyed by lowercase field name. Values of a repeated field are joined with commas.
    headers: dict[str, str]
    length: int
    block: Block


def read_records(file: BinaryIO, size: int) -> Iterator[Record]:
    """Yield the records of an archive of ``size`` bytes. Raise ``ValueError`` if it is corrupt or truncated."""
    stream = io.BufferedReader(file, _FILE_BUFFER_BYTES)
    if stream.peek(2)[:2] == GZIP_MAGIC:
        stream = io.BufferedReader(
            _GzipMemberReader(stream, size), _HEADER_BUFFER_BYTES
        )
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        headers = read_header_fields(stream)
        if (
            not line.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"no record with a length begins at {line[:40]!r}")
        length = int(headers["content-length"])
        end_offset = stream.tell() + length + len(_RECORD_END)
        yield Record(headers, length, Block(stream, length))
        if stream.seek(end_offset) < end_offset or (
            stream.raw is file and end_offset > size
        ):
            raise ValueError("the last record is cut short")


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_bytes(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize one record. Line breaks in fields are percent-encoded to prevent header injection."""
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
    )
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + _RECORD_END
    )


def compress_gzip_member(content: bytes, level: int) -> bytes:
    compressed = zlib.compress(content, level, wbits=-zlib.MAX_WBITS)
    sizes = _UINT32_PAIR.pack(
        len(_GZIP_MEMBER_HEADER) + len(compressed) + 2 * _UINT32_PAIR.size, len(content)
    )
    return (
        _GZIP_MEMBER_HEADER
        + sizes
        + compressed
        + _UINT32_PAIR.pack(zlib.crc32(content), len(content))
    )


def read_header_fields(stream: BinaryIO | Block) -> dict[str, str]:
    """Parse ``name: value`` lines up to a blank line. A line starting with whitespace continues the previous one."""
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


class _GzipMemberReader(io.RawIOBase):
    """Forward-only reader for multi-member gzip. Seeking to a member's end skips decompression if its size is stored."""

    def __init__(self, file: io.BufferedReader, size: int) -> None:
        self._file, self._size = file, size
        self._position = 0
        self._inflater = None
        # Compressed and uncompressed end offsets of the current member, if its header stores its sizes.
        self._member_end: tuple[int, int] | None = None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        content = self._inflate(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def seek(self, target: int, whence: int = io.SEEK_SET) -> int:
        while self._position < target:
            if self._inflater and self._member_end and self._member_end[1] == target:
                self._file.seek(self._member_end[0])
                self._position, self._inflater = target, None
            elif not self._inflate(min(target - self._position, _FILE_BUFFER_BYTES)):
                break
        return self._position

    def _inflate(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _COMPRESSED_CHUNK_BYTES
            )
            try:
                content = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise ValueError(f"a gzip member is damaged: {error}") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            elif not compressed and not content:
                raise ValueError("the last gzip member is cut short")
            if content:
                self._position += len(content)
                return content
        return b""

    def _open_member(self) -> bool:
        start_offset = self._file.tell()
        header = self._file.read(len(_GZIP_MEMBER_HEADER) + _UINT32_PAIR.size)
        self._file.seek(start_offset)
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        self._member_end = None
        if header[12 : -_UINT32_PAIR.size] == _GZIP_MEMBER_HEADER[12:]:
            compressed_size, uncompressed_size = _UINT32_PAIR.unpack(
                header[-_UINT32_PAIR.size :]
            )
            if start_offset + compressed_size <= self._size:
                self._member_end = (
                    start_offset + compressed_size,
                    self._position + uncompressed_size,
                )
        return bool(header)
