"""Tests for ARC to WARC conversion. All archives are synthetic; some are deliberately corrupt."""

import gzip
import io

import pytest
from pyspark.sql import functions as F

from cohortloom.llm.arc import ArcReader
from cohortloom.llm.arc_to_warc import ConversionConfig, convert_archives
from cohortloom.llm.warc import read_warc
from tests.support import assert_rows

ARC_V1_HEADER = (
    b"filedesc://old.arc 0.0.0.0 19960923142103 text/plain 69\n"
    b"1 0 Test Crawl\nURL IP-address Archive-date Content-type Archive-lengt\n"
)
ARC_V2_HEADER = b"filedesc://new.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 new.arc 7\n2 0 Me\n\n"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\nX-Order: %d\r\n\r\n"
)
HELLO_SHA1 = "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"


def make_arc_record(header: str, content: bytes) -> bytes:
    return f"{header} {len(content)}\n".encode() + content + b"\n"


def make_response_record(
    url: str, date: str, payload: bytes, order: int = 0, header_suffix: str = ""
) -> bytes:
    return make_arc_record(
        f"{url} 192.0.2.7 {date} text/html{header_suffix}",
        HTTP_HEADER_TEMPLATE % order + payload,
    )


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    folder = tmp_path_factory.mktemp("old crawl")
    (folder / "old.arc").write_bytes(
        ARC_V1_HEADER
        + make_response_record(
            "http://a.example/with space", "19961104142103", b"hello", 3
        )
        + make_response_record(
            "http://a.example/inner",
            "19961104142104",
            make_response_record("http://x/", "19990101", b""),
        )
        + make_arc_record(
            "dns:a.example 192.0.2.53 19961104142100 text/dns",
            b"a.example. A 192.0.2.7",
        )
        + make_arc_record(
            "ftp://a.example/f 192.0.2.7 199611041421 no-type", b"\x00\xff\n\n"
        )
    )
    (folder / "later").mkdir()
    members = [
        ARC_V2_HEADER,
        make_response_record(
            "http://b.example/", "20010101000001", b"hello", 1, " 200 abc - 87 new.arc"
        ),
        make_response_record(
            "http://c.example/",
            "20010101000002",
            b"hello",
            2,
            "; charset=x 302 - /to 9 f",
        ),
    ]
    (folder / "later" / "new.arc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    return str(folder)


def test_conversion_sets_record_types_dates_digests_and_references(
    spark, crawl, tmp_path
):
    report = convert_archives(spark, crawl, str(tmp_path))
    assert_rows(
        report,
        [
            ("old.arc", "old.warc", 1, 3, 0, 1, 0, 0),
            ("later/new.arc.gz", "later/new.warc.gz", 1, 0, 2, 0, 0, 0),
        ],
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    by_url = {row.url: row for row in rows}
    original = by_url["http://a.example/with%20space"]
    revisit = by_url["http://c.example/"]
    assert all(row.intact for row in rows) and len({row.record_id for row in rows}) == 8
    assert (original.record_type, original.date) == ("response", "1996-11-04T14:21:03Z")
    assert (original.payload, original.payload_digest) == (b"hello", HELLO_SHA1)
    assert (revisit.payload, revisit.payload_digest) == (b"", HELLO_SHA1)
    assert (revisit.refers_to, revisit.http_headers["x-order"]) == (
        original.record_id,
        "2",
    )
    assert (revisit.headers["arc-status"], revisit.headers["arc-location"]) == (
        "302",
        "/to",
    )
    assert by_url["http://a.example/inner"].payload == make_response_record(
        "http://x/", "19990101", b""
    )
    assert by_url["ftp://a.example/f"].payload == b"\x00\xff\n\n"
    assert by_url["ftp://a.example/f"].date == "1996-11-04T14:21:00Z"
    assert (
        gzip.decompress((tmp_path / "later/new.warc.gz").read_bytes())[:10]
        == b"WARC/1.1\r\n"
    )


def test_precedence_selects_original_and_output_is_deterministic(
    spark, crawl, tmp_path
):
    for run in ("one", "two"):
        convert_archives(
            spark, crawl, str(tmp_path / run), F.col("http_headers")["x-order"]
        )
    originals_df = read_warc(spark, str(tmp_path / "one")).filter(
        F.col("payload") == b"hello"
    )
    assert_rows(originals_df.select("url"), [("http://b.example/",)])
    assert (tmp_path / "one/old.warc").read_bytes() == (
        tmp_path / "two/old.warc"
    ).read_bytes()
    with pytest.raises(FileExistsError):
        convert_archives(spark, crawl, str(tmp_path / "one"))


@pytest.mark.parametrize("least", [None, 6])
def test_deduplication_can_be_skipped_for_small_payloads(spark, crawl, tmp_path, least):
    report = convert_archives(
        spark, crawl, str(tmp_path), conversion=ConversionConfig(least)
    )
    assert [row.revisit for row in report.collect()] == [0, 0]


def test_reader_skips_and_reports_corrupt_data():
    content = (
        ARC_V1_HEADER
        + b"not a header\n"
        + make_response_record("http://a.example/\xe9", "20011399000000", b"bad date")
        + b"http://a.example/cut 192.0.2.7 20010101000000 text/html 999999999999\nshort"
    )
    reader = ArcReader(io.BytesIO(content))
    version_block, bad_date_record, truncated = reader
    assert (bad_date_record.url, bad_date_record.date) == (
        "http://a.example/%C3%A9",
        version_block.date,
    )
    assert (truncated.content, truncated.is_truncated, reader.skipped_bytes) == (
        b"short",
        True,
        13,
    )


def test_read_warc_detects_corrupted_byte(spark, crawl, tmp_path):
    convert_archives(spark, crawl, str(tmp_path))
    path = tmp_path / "old.warc"
    path.write_bytes(path.read_bytes().replace(b"hello", b"jello"))
    assert read_warc(spark, str(tmp_path)).filter("NOT intact").count() == 1


def test_handles_empty_input_directory(spark, tmp_path):
    (tmp_path / "none").mkdir()
    assert (
        convert_archives(spark, str(tmp_path / "none"), str(tmp_path / "out")).count()
        == 0
    )
    assert read_warc(spark, str(tmp_path / "out")).count() == 0
