"""Executor-side access to individual files on shared storage, using paths from `folders.qualify_path`.

Spark cannot read ZIP archives or write raw files, so those steps open their files through
Arrow's filesystems (local or mounted disks, HDFS, S3, GCS and Azure).
"""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

BLOCK_BYTES = 1024 * 1024

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*|)",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to its filesystem and the path within it."""
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _connections[base_uri]
    return filesystem, root.rstrip("/") + path


def children(uri: str) -> list[fs.FileInfo]:
    """List a directory's entries. As in Spark, names that start with a dot or underscore are skipped."""
    filesystem, path = resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path))
    return [entry for entry in entries if not entry.base_name.startswith((".", "_"))]


class StorageReadError(Exception):
    """Raised when a storage read fails. Not an OSError, so decoders do not mistake it for corrupt data."""


class _Reader(io.BufferedReader):
    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Seek, raising OSError for negative positions like a regular file. `zipfile` probes short archives this way."""
        try:
            return super().seek(offset, whence)
        except ValueError as error:
            raise OSError(str(error)) from error

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageReadError(str(error)) from error


def open_to_read(uri: str) -> BinaryIO:
    """Open a file as a seekable binary stream."""
    filesystem, path = resolve_filesystem(uri)
    return _Reader(filesystem.open_input_file(path), buffer_size=64 * 1024)


@contextmanager
def open_to_replace(uri: str, staging: str) -> Iterator[BinaryIO]:
    """Open an output stream that replaces the target file only if the `with` block exits without error.

    Data is first written to a uniquely named file in `staging`, so task attempts never share a file.
    """
    filesystem, path = resolve_filesystem(uri)
    _, staging_path = resolve_filesystem(f"{staging}/{uuid.uuid4().hex}")
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        yield stream
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(staging_path, path)
