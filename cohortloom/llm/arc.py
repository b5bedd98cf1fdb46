"""Reader for the ARC format used by early web crawls, versions 1 and 2.

A file consists of a version block followed by records. Each has a header line, content and a
trailing newline. The last header field declares the content length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Header fields for each version. Crawlers left spaces in URLs and content types, so the patterns
# anchor on the IP address and the date.
_COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{8,17}) (?P<type>.*?)"
)
_V2_FIELDS = rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) (?:\S+)"
_LENGTH_FIELD = rb"(?P<length>\d{1,15})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(b" ".join([_COMMON_FIELDS, _LENGTH_FIELD])),
    2: re.compile(b" ".join([_COMMON_FIELDS, _V2_FIELDS, _LENGTH_FIELD])),
}
_VERSION_BLOCK = "filedesc:"
_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 24
_DEFAULT_DATE = datetime(1970, 1, 1)


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record.

    ``offset`` is in uncompressed bytes. ``details`` holds the version 2 fields, where present.
    """

    offset: int
    url: str
    ip: str | None
    date: datetime
    content_type: str
    details: dict[str, str]
    content: bytes
    is_truncated: bool

    @property
    def is_version_block(self) -> bool:
        return self.url.startswith(_VERSION_BLOCK)


class ArcReader:
    """Reads records from a stream of one or more concatenated ARC files of either version.

    Corrupt input is tolerated. Truncated content is kept and flagged. Lines that do not parse
    where a header is expected are skipped and counted in ``skipped_bytes``. An invalid date falls
    back to the previous record's date.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version, date, offset = 1, _DEFAULT_DATE, 0
        while line := self._stream.readline(_MAX_LINE_BYTES):
            start, offset = offset, offset + len(line)
            if line.startswith(_VERSION_BLOCK.encode()):
                version = 2 if _HEADER_PATTERNS[2].fullmatch(line) else 1
            if not (header := _HEADER_PATTERNS[version].fullmatch(line)):
                self.skipped_bytes += len(line) if line.strip() else 0
                continue
            fields = {
                name: _decode_field(value) for name, value in header.groupdict().items()
            }
            length = int(fields.pop("length"))
            content = self._read(length)
            offset += len(content)
            date = _parse_date(fields.pop("date")) or date
            url = fields.pop("url")
            ip = fields.pop("ip")
            content_type = fields.pop("type")
            yield ArcRecord(
                offset=start,
                url=url.replace(" ", "%20"),
                ip=None if ip in ("-", "0.0.0.0") else ip,
                date=date,
                content_type=content_type,
                details={name: value for name, value in fields.items() if value != "-"},
                content=content,
                is_truncated=len(content) < length,
            )

    def _read(self, length: int) -> bytes:
        """Read in chunks, since a corrupt header may declare far more bytes than remain."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, _READ_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)


def _decode_field(field: bytes) -> str:
    """Percent-encode bytes outside printable ASCII, since ARC specifies no encoding."""
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], field).decode()


def _parse_date(digits: str) -> datetime | None:
    digits = digits.ljust(14, "0")
    try:
        return datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return None
