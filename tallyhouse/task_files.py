"""Access to the cluster's file system from inside Python tasks, which have no Hadoop client."""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

# SQL expression for the URL-decoded path of a scanned row's source file.
FILE_LOCATION = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
_READ_AHEAD_BYTES = 256 << 10


class StorageError(Exception):
    """A file system failure. Not an ``OSError``, so decoders don't mistake it for a corrupt file."""


def open_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", location
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    file_system, bucket = FileSystem.from_uri(f"{arrow_scheme}://{authority}")
    return file_system, bucket + path


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = open_file_system(location)
    return file_system.open_input_file(path)


class _RandomAccessReader(io.RawIOBase):
    def __init__(self, location: str):
        self._location = location
        self._file = open_file(location)
        self._size, self._offset = self._file.size(), 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        offset += (0, self._offset, self._size)[whence]
        if offset < 0:
            raise OSError("an offset lies before the start of the file")
        self._offset = offset
        return offset

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._size - self._offset)
        try:
            data = self._file.read_at(n_bytes, self._offset) if n_bytes > 0 else b""
        except OSError as error:
            raise StorageError(f"Could not read {self._location}") from error
        buffer[: len(data)] = data
        self._offset += len(data)
        return len(data)

    def close(self) -> None:
        if hasattr(self, "_file"):
            self._file.close()
        super().close()


def open_stream(location: str) -> io.BufferedReader:
    """Open a file as a seekable Python stream that fetches byte ranges on demand."""
    return io.BufferedReader(_RandomAccessReader(location), _READ_AHEAD_BYTES)


@contextmanager
def publish_file(location: str, drafts: str | None = None) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task retries never expose partial output.

    A failed task leaves only a hidden temporary file, next to the target or in ``drafts`` if given.
    """
    file_system, path = open_file_system(location)
    parent_dir = posixpath.dirname(path)
    temp_dir = open_file_system(drafts)[1] if drafts else parent_dir
    temp_path = f"{temp_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)
