"""Files on the storage that the cluster shares, opened from inside tasks."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path on it."""
    if re.match(r"file:/|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^(file:)?/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def create(uri: str) -> pa.NativeFile:
    """A new file for writing; folders above it are made as needed."""
    files, path = locate(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return files.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """An existing file for reading at any position."""
    files, path = locate(uri)
    return files.open_input_file(path)
