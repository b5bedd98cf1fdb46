"""Serialize WARC 1.1 records and read directories of WARC archives into a DataFrame."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.llm.storage import open_stream
from cohortloom.llm.tasks import Batches, batch_rows, map_tasks

_RECORD_SCHEMA = (
    "path string, headers map<string, string>, http_headers map<string, string>, payload binary, "
    "intact boolean"
)
_NAMED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_BLANK_LINE = re.compile(rb"\n\r?\n")
_GZIP_WBITS = 31


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into header section and payload. Other content is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        separator.end() if (separator := _BLANK_LINE.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, keeping the last value of duplicates."""
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def serialize_record(
    headers: Mapping[str, str | None], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, adding its block digest and content length and omitting empty headers.

    The record is compressed as a single gzip member unless ``gzip_level`` is None.
    """
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    record = b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), b"\r\n", block, b"\r\n\r\n"]
    )
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in an uncompressed stream."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record should begin here: {line[:40]!r}")
        headers = parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        yield headers, stream.read(int(headers["content-length"]))


def list_archive_files(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Recursively list each plain or gzipped archive's ``path``, bin-packed into tasks by size."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(directory, pathGlobFilter=f"*.{{{suffix},{suffix}.gz}}").select(
        "path"
    )


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a directory, one row per record.

    Returns ``path``, the ``headers`` and ``http_headers`` maps keyed by lowercase name, ``payload``
    and ``intact`` (whether the length and SHA-1 digests are valid). Common headers are also
    extracted as ``record_id``, ``record_type``, ``url``, ``date``, ``payload_digest`` and
    ``refers_to``.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        return batch_rows(chain.from_iterable(map(_read_record_rows, paths)), schema)

    records = map_tasks(
        list_archive_files(spark, directory, "warc"), read_partition, _RECORD_SCHEMA
    )
    return records.withColumns(
        {name: F.col("headers")[key] for name, key in _NAMED_HEADERS.items()}
    )


def _read_record_rows(path: str) -> Iterator[tuple[tuple, int]]:
    with open_stream(path) as stream:
        for headers, block in iter_records(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, payload = split_http(block) if is_http else (b"", block)
            intact = _is_intact(headers, block, payload)
            row = (
                path,
                headers,
                parse_headers(http_head.splitlines()[1:]),
                payload,
                intact,
            )
            yield row, len(block) + sum(map(len, headers.values()))


def _is_intact(headers: dict[str, str], block: bytes, payload: bytes) -> bool:
    checks = [(headers.get("warc-block-digest", ""), block)]
    if headers.get("warc-type") != "revisit":
        checks.append((headers.get("warc-payload-digest", ""), payload))
    return len(block) == int(headers["content-length"]) and all(
        expected == digest(content)
        for expected, content in checks
        if expected.startswith("sha1:")
    )
