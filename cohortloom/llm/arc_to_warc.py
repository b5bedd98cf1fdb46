"""Convert a collection of ARC files to WARC, deduplicating payloads.

The files are streamed twice. The first pass builds a record index, which Spark uses to select the
original of each payload. The second converts each file, writing duplicates as revisit records.
Payloads are never shuffled, and each task holds one record in memory at a time.

ARC lacks most of the fields that WARC requires, so they are derived:

- the record ID from the file name and the record's offset, date and URL, so it is deterministic;
- the type from the content: ``warcinfo`` for a version block, ``response`` for HTTP and DNS
  responses, ``revisit`` for an HTTP response with a duplicate payload, otherwise ``resource``;
- the date as UTC, and SHA-1 digests of the block and payload.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.llm import warc
from cohortloom.llm.arc import ArcReader, ArcRecord
from cohortloom.llm.storage import create_file, open_stream
from cohortloom.llm.tasks import Batches, batch_rows, map_tasks, repartition_by_work
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import join_lookup
from cohortloom.scratch import materialize
from cohortloom.sources.files import HadoopFileSystem

_INDEX_SCHEMA = (
    "name string, offset bigint, record_id string, url string, date string, "
    "http_headers map<string, string>, payload_bytes bigint, payload_digest string"
)
_RECORD_TYPES = ("warcinfo", "response", "revisit", "resource")
_COUNTER_NAMES = (*_RECORD_TYPES, "truncated", "skipped_bytes")
_REPORT_SCHEMA = "source string, target string, " + ", ".join(
    f"{name} bigint" for name in _COUNTER_NAMES
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"


@dataclass(frozen=True)
class ConversionConfig:
    """Options for ARC to WARC conversion.

    Payloads of at least ``min_repeat_bytes`` are deduplicated; ``None`` disables deduplication.
    """

    min_repeat_bytes: int | None = 0
    gzip_level: int = 1


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    conversion: ConversionConfig = ConversionConfig(),
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file under ``source`` to a WARC file under ``target``.

    Among HTTP responses with the same payload, the one with the lowest ``precedence`` keeps it.
    ``precedence`` is an expression over ``url``, ``date`` and ``http_headers`` and defaults to the
    date. Nulls sort last, and ties are broken by file name and offset. Truncated records are
    excluded from deduplication.

    ``target`` must be new or empty. Each output file is named after its source, with ``.warc``
    replacing ``.arc``, and is compressed if the source was. Returns one row per file with counts
    of each record type, truncated records and skipped bytes.
    """
    fs = HadoopFileSystem(spark)
    if fs.names(target):
        raise FileExistsError(f"{target} is not empty")
    fs.make_folder(target)
    source = fs.qualified(source)
    name = F.substr("path", F.lit(len(source) + 2)).alias("name")
    file_names = warc.list_archive_files(spark, source, "arc").select(name)
    inputs = [file_names]
    if conversion.min_repeat_bytes is not None:
        index = _build_payload_index(file_names, source).where(
            F.col("payload_bytes") >= conversion.min_repeat_bytes
        )
        inputs.append(
            _find_duplicates(index, F.col("date") if precedence is None else precedence)
        )

    def convert_group(group: pa.Table) -> pa.Table:
        duplicates = {row.get("offset"): row for row in group.to_pylist()}
        report = _convert_file(
            source, target, group["name"][0].as_py(), duplicates, conversion.gzip_level
        )
        return pa.Table.from_pylist([report])

    by_file = repartition_by_work(
        union_all(inputs), file_names.count(), "name"
    ).groupBy("name")
    return materialize(
        by_file.applyInArrow(convert_group, _REPORT_SCHEMA), "conversion"
    )


def _build_payload_index(file_names: DataFrame, source: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def index_file(name: str) -> Iterator[tuple[tuple, int]]:
        with open_stream(f"{source}/{name}") as stream:
            for record in ArcReader(stream):
                if _is_http(record) and not record.is_truncated:
                    http_head, payload = warc.split_http(record.content)
                    identifiers = (
                        name,
                        record.offset,
                        _record_id(name, record),
                        record.url,
                    )
                    headers = warc.parse_headers(http_head.splitlines()[1:])
                    entry = (
                        *identifiers,
                        _format_warc_date(record),
                        headers,
                        len(payload),
                        warc.digest(payload),
                    )
                    yield entry, len(http_head) + len(record.url) + len(name)

    def index_partition(batches: Batches) -> Batches:
        names = chain.from_iterable(batch["name"].to_pylist() for batch in batches)
        return batch_rows(chain.from_iterable(map(index_file, names)), schema)

    return map_tasks(file_names, index_partition, _INDEX_SCHEMA)


def _find_duplicates(index: DataFrame, precedence: Column) -> DataFrame:
    """Return each duplicate's ``name`` and ``offset``, with its original's ID, URL and date."""
    index = materialize(
        index.withColumn("rank", precedence).drop("http_headers"), "arc-index"
    )
    sort_key = F.struct(F.isnull("rank"), "rank", "name", "offset")
    originals = index.groupBy("payload_digest").agg(
        F.min_by(F.struct("record_id", "url", "date"), sort_key).alias("original"),
        F.count("*").alias("copies"),
    )
    originals = materialize(originals.where("copies > 1"), "originals")
    return (
        join_lookup(index, originals, ["payload_digest"])
        .where(F.col("record_id") != F.col("original.record_id"))
        .select("name", "offset", "original.*")
    )


def _convert_file(
    source: str, target: str, name: str, duplicates: dict, gzip_level: int
) -> dict:
    warc_name = re.sub(r"\.arc(?=(\.gz)?\Z)", ".warc", name)
    level = gzip_level if name.endswith(".gz") else None
    counts, warcinfo_id = Counter(), None
    with open_stream(f"{source}/{name}") as stream, create_file(
        f"{target}/{warc_name}"
    ) as file:
        for record in (reader := ArcReader(stream)):
            headers, block = _to_warc_record(record, duplicates.get(record.offset))
            headers["WARC-Record-ID"] = _record_id(name, record)
            if record.is_version_block:
                warcinfo_id = headers["WARC-Record-ID"]
                headers["WARC-Filename"] = warc_name.rpartition("/")[2]
            else:
                headers["WARC-Warcinfo-ID"] = warcinfo_id
            file.write(warc.serialize_record(headers, block, level))
            counts.update(
                {headers["WARC-Type"]: 1, "truncated": int(record.is_truncated)}
            )
    counts["skipped_bytes"] = reader.skipped_bytes
    return {
        "source": name,
        "target": warc_name,
        **{key: counts[key] for key in _COUNTER_NAMES},
    }


def _to_warc_record(
    record: ArcRecord, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Build a record's file-independent WARC headers and its content block."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Date": _format_warc_date(record),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            record.content_type
            if "/" in record.content_type
            else "application/octet-stream"
        ),
    }
    if record.is_version_block:
        return headers, record.content
    http_head, payload = (
        warc.split_http(record.content) if _is_http(record) else (b"", record.content)
    )
    headers |= {
        "WARC-Type": (
            "response" if http_head or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": warc.digest(payload),
        "Content-Type": _HTTP_RESPONSE if http_head else headers["Content-Type"],
        **{f"ARC-{field.title()}": value for field, value in record.details.items()},
    }
    if original is None:
        return headers, record.content
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        },
        http_head,
    )


def _is_http(record: ArcRecord) -> bool:
    return record.content.startswith(b"HTTP/") and not record.is_version_block


def _format_warc_date(record: ArcRecord) -> str:
    return f"{record.date.isoformat()}Z"


def _record_id(name: str, record: ArcRecord) -> str:
    record_key = f"{name} {record.offset} {_format_warc_date(record)} {record.url}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
