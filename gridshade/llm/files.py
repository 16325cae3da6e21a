"""Direct file I/O from Spark tasks, on storage shared by all executors."""

import os
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@contextmanager
def atomic_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a stream for an atomic write, so a failed task never leaves a partial file at `path`.

    Data is written to a temporary file with a leading underscore, which Spark's readers skip.
    """
    filesystem, target = _resolve_filesystem(path)
    folder, name = posixpath.split(target)
    temp_path = f"{folder}/_{name}.{uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access: memory-mapped if local, otherwise read from remote storage."""
    filesystem, source = _resolve_filesystem(path)
    return filesystem.open_input_file(source)


def require_empty_dir(folder: str) -> None:
    """Raise if the output directory is not empty, to avoid mixing stale files with new output."""
    filesystem, path = _resolve_filesystem(folder)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(parts.path)
    scheme = _ARROW_SCHEMES.get(parts.scheme, parts.scheme)
    return fs.FileSystem.from_uri(parts._replace(scheme=scheme).geturl())
