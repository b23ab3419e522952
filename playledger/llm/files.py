"""Helpers for writing files directly from tasks, by URI, on any file system that Arrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from playledger.sources.direct import resolve_file_system


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` on success, so that task retries are safe."""
    file_system, path = resolve_file_system(uri)
    directory, name = posixpath.split(path)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(directory)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def exists(uri: str) -> bool:
    file_system, path = resolve_file_system(uri)
    return file_system.get_file_info(path).type != fs.FileType.NotFound


def contains_files(uri: str) -> bool:
    file_system, path = resolve_file_system(uri)
    return bool(file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)))
