"""File and folder operations on any Hadoop-compatible file system: local, HDFS or object store."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

_HEADER_READER_THREADS = 16


class HadoopFileSystem:
    """A minimal wrapper around the Hadoop FileSystem API. Not used to transfer table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark's readers report it."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/")

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def listing(self, path: str) -> list[tuple[str, int, int]]:
        """List files recursively as (path, size in bytes, modification time in milliseconds)."""
        fs, hadoop_path = self._locate(path)
        files = []
        for status in fs.listStatus(hadoop_path):
            entry_path = status.getPath().toString()
            if status.isDirectory():
                files += self.listing(entry_path)
            else:
                files.append(
                    (entry_path, status.getLen(), status.getModificationTime())
                )
        return sorted(files)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or below a path."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def signature(self, path: str) -> list:
        """Return a fingerprint of a path that changes when any file is added, removed or modified."""
        return [path, hashlib.sha256(repr(self.listing(path)).encode()).hexdigest()]

    def first_line(self, path: str) -> str | None:
        """Read a UTF-8 file up to its first LF, decompressing if needed. Return ``None`` if empty."""
        fs, hadoop_path = self._locate(path)
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._conf).getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            scanner = getattr(self._jvm, "java.util.Scanner")(
                stream, "UTF-8"
            ).useDelimiter("\n")
            return scanner.next() if scanner.hasNext() else None
        finally:
            stream.close()

    def parquet_has(self, path: str, columns: Iterable[str]) -> bool:
        """Check whether the first Parquet file at or below a path has all columns in its footer."""
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        while status is not None and status.isDirectory():
            children = fs.listStatus(status.getPath())
            status = next(
                (c for c in children if c.getPath().getName()[0] not in "._"), None
            )
        if status is None:
            return False
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        schema = reader.readFooter(self._conf, status).getFileMetaData().getSchema()
        return all(schema.containsField(column) for column in columns)

    def parquet_rows(self, uris: Iterable[str]) -> int:
        """Sum the footer row counts of Parquet files, given their URIs from ``inputFiles``."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")

        def read_row_count(uri: str) -> int:
            with closing(reader.open(self._conf, self._path(unquote(uri)))) as file:
                return file.getRecordCount()

        with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
            return sum(pool.map(read_row_count, uris))

    def create(self, path: str, content: str | bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Use only on folders created by the current run."""
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")


def group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the text files at or below a path by header line, skipping empty files."""
    if not HadoopFileSystem(spark).exists(path):
        return {}
    uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    paths = sorted(unquote(uri) for uri in uris)
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        for file, header in zip(
            paths, pool.map(HadoopFileSystem(spark).first_line, paths)
        ):
            if header is not None:
                files_by_header[header.removeprefix("\ufeff")].append(file)
    return dict(files_by_header)
