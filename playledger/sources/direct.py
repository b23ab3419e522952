"""File access through Arrow for Python tasks, which cannot use Hadoop's file systems."""

import re
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class UnsupportedFileSystemError(OSError):
    """Raised when a file system is accessible only through Hadoop, so Python tasks cannot open it."""


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for ``uri`` and the path within that file system."""
    arrow_uri = re.sub(
        r"^\w+(?=://)", lambda match: _ARROW_SCHEMES.get(match[0], match[0]), uri
    )
    try:
        return fs.FileSystem.from_uri(
            quote(arrow_uri, safe=punctuation) if ":/" in uri else uri
        )
    except (OSError, pa.ArrowException) as error:
        raise UnsupportedFileSystemError(
            f"Python tasks cannot open {uri}; use a folder on S3, GCS, Azure, a shared mount, or HDFS with libhdfs"
        ) from error


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


def can_open(uri: str) -> bool:
    """Return whether Arrow has the driver and credentials to open a file listed by Hadoop."""
    try:
        open_file(uri).close()
    except OSError:
        return False
    return True
