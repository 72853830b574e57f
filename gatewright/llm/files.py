"""Files that tasks read and write themselves, on any file system that Arrow knows by URI."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from gatewright.sources.storage import StoragePath

_BUFFER_BYTES = 2**20


def ensure_empty_folder(folder: StoragePath) -> str:
    """Make sure that ``folder`` exists and holds nothing, and return its URI."""
    if any(folder.children()):
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = _resolve(folder.absolute())
    file_system.create_dir(path)
    return folder.absolute()


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a lost task can simply run again."""
    file_system, path = _resolve(uri)
    unfinished = posixpath.join(
        posixpath.dirname(path), f"_{uuid.uuid4().hex}.unfinished"
    )
    with file_system.open_output_stream(
        unfinished, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(unfinished, path)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    # Hadoop prints URIs without escapes.
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))
