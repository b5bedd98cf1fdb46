"""Streaming file I/O from within tasks, for formats that Spark cannot read or write.

Paths must point to storage shared by all executors: a mounted directory, HDFS or an object store.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^file:(//)?", "", path)
    if "://" not in path:
        return fs.LocalFileSystem(), posixpath.abspath(path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def open_stream(path: str) -> io.BufferedReader:
    """Open a file for sequential reads, decompressing it based on its extension."""
    filesystem, fs_path = _locate(path)
    return io.BufferedReader(filesystem.open_input_stream(fs_path), 1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    A failed task leaves no visible partial file, and running a task twice is safe.
    """
    filesystem, fs_path = _locate(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
