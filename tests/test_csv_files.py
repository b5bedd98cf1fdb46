"""Tests for hospital CSV ingestion. The lab comments and malformed values below are synthetic."""

import gzip

import pyarrow.parquet as pq
import pytest

from cohortloom import TableStore, open_tables
from cohortloom.operators.sizing import SMALL_INPUT_BYTES
from cohortloom.plans import hospital, jobs
from cohortloom.sources.csv_files import read_csv_table, write_csv_table
from cohortloom.sources.schemas import HOSPITAL_SCHEMAS
from cohortloom.sources.tables import MissingInputError
from tests.examples import HOSPITAL_EXAMPLE_TABLES, make_timestamp
from tests.support import assert_rows, settings

COMMENTS = [
    "NULL",
    " outer spaces ",
    " ",
    'say "twice", please',
    '"',
    '""',
    "ends with a backslash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "\n",
    "#hash",
    "ends in a return\r",
    "\ufeffmarked \u2028\x85",
    "nul\0, inside",
    "\0",
    "≥ 5 µL 𝄞",
    "long " * 3000,
]


def test_reads_csv_files_with_different_column_orders(spark, tmp_path):
    folder = tmp_path / "a delivery"
    folder.mkdir()
    (folder / "1.csv.gz").write_bytes(
        gzip.compress(b"icd_code,icd_version,long_title\n0389,9,A\n")
    )
    reordered_csv = '\ufeffLONG_TITLE,extra,icd_version,icd_code\r\n"B, ""b""",x,10,007\r\n"",x,9,1\r\n'
    (folder / "2.csv").write_bytes(reordered_csv.encode())
    (folder / "3.csv").write_bytes(b"")
    assert_rows(
        read_csv_table(spark, str(folder), HOSPITAL_SCHEMAS["d_icd_diagnoses"]),
        [("0389", 9, "A"), ("007", 10, 'B, "b"'), ("1", 9, None)],
    )


def test_ingest_preserves_values_and_fails_atomically_on_invalid_input(
    spark, folder_of, tmp_path
):
    dst_gap_time = make_timestamp("03-08 02:30:00.000123")
    edge_cases = [
        (100 + n, 5, 1, dst_gap_time, 1e-7 * n, text) for n, text in enumerate(COMMENTS)
    ]
    source_tables = open_tables(
        spark,
        folder_of(
            **HOSPITAL_EXAMPLE_TABLES
            | {"labevents": HOSPITAL_EXAMPLE_TABLES["labevents"] + edge_cases}
        ),
    )
    delivery_dir = tmp_path / "delivery"
    store_root = str(tmp_path / "store")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for name in HOSPITAL_SCHEMAS:
            write_csv_table(source_tables[name], f"{delivery_dir}/{name}.csv.gz")
        report = jobs.hospital_extract_ingest(spark, delivery_dir, store_root).collect()
    profile = {row[:2]: row[2:] for row in report}
    snapshot = TableStore(spark, store_root).snapshot()
    for name in HOSPITAL_SCHEMAS:
        assert_rows(snapshot.read(name), source_tables[name], tolerance=0)
    assert len(profile) == sum(len(schema) for schema in HOSPITAL_SCHEMAS.values())
    assert profile["labevents", "comment_text"] == (32, 13, 19, sum(map(len, COMMENTS)))
    assert profile["labevents", "valueuom"] == (32, 32, 0, 0)
    assert profile["patients", "anchor_age"] == (4, 1, 3, None)
    assert_rows(hospital.diagnosis_labels(spark, store_root), [(1, 1), (2, 0), (3, 0)])

    invalid_age_csv = "subject_id,gender,anchor_age,anchor_year\n1,F,1.5,2150\n"
    (tmp_path / "patients.csv").write_text(invalid_age_csv)
    with pytest.raises(Exception, match="patients.csv"):
        jobs.hospital_extract_ingest(spark, [tmp_path, delivery_dir], store_root)
    assert TableStore(spark, store_root).snapshot().folders(
        "admissions"
    ) == snapshot.folders("admissions")


def test_ingest_sorts_large_file_within_each_arrow_batch(spark, folder_of, tmp_path):
    lab_rows = [(n, 1, 30 - n, make_timestamp("01-01")) for n in range(30)]
    folder = folder_of(**HOSPITAL_EXAMPLE_TABLES | {"labevents": lab_rows})
    small_batch_conf = {
        SMALL_INPUT_BYTES: "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    with settings(spark, small_batch_conf):
        jobs.hospital_extract_ingest(spark, folder, str(tmp_path))
    item_ids = pq.read_table(tmp_path / "labevents")["itemid"].to_pylist()
    assert item_ids == [*range(21, 31), *range(11, 21), *range(1, 11)]


def test_ingest_repartitions_large_file_without_sorting(spark, example, tmp_path):
    codes = [(f"{n // 2:04}", 9, "title" if n // 2 % 3 else None) for n in range(600)]
    lines = [f"{code},{version},{title or ''}\n" for code, version, title in codes]
    header = "icd_code,icd_version,long_title\n"
    (tmp_path / "d_icd_diagnoses.csv").write_text("".join([header, *lines]))
    store = TableStore(spark, tmp_path / "store")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        jobs.hospital_extract_ingest(spark, [tmp_path, example], store.root)
    files = (tmp_path / "store" / "d_icd_diagnoses").rglob("*.parquet")
    partitions = [pq.read_table(file)["icd_code"].to_pylist() for file in files]
    assert len(partitions) > 1 and all(
        partition == sorted(partition) for partition in partitions
    )
    assert_rows(store.read("d_icd_diagnoses"), codes)


def test_failed_ingest_restores_session_config(spark, example, tmp_path):
    (tmp_path / "d_icd_diagnoses.csv").write_text(
        "icd_code,icd_version,long_title\n1,nine,\n"
    )
    with pytest.raises(Exception, match="icd_version"):
        jobs.hospital_extract_ingest(spark, [tmp_path, example])
    assert spark.conf.get("spark.sql.execution.sortBeforeRepartition") == "true"


def test_ingest_reports_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "patients.csv").write_text("subject_id,gender,anchor_year\n1,F,2150\n")
    with pytest.raises(MissingInputError, match="patients.anchor_age, admissions"):
        jobs.hospital_extract_ingest(spark, tmp_path)


LAB_HEADER = b"labevent_id,subject_id,charttime,comment_text,valuenum"


def read_labs(spark, folder, content):
    (folder / "labevents.csv").write_bytes(content)
    return read_csv_table(
        spark, str(folder / "labevents.csv"), HOSPITAL_SCHEMAS["labevents"]
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        *[
            (f"1,2,,,{value}", f"valuenum needs a double, not '{value}'")
            for value in ("98.6F", "12d", "0x1p3", "NaN", "1e999")
        ],
        ("1,2,2150,,", "charttime needs a timestamp_ntz, not '2150'"),
        ("1,2,2150-01-01 08:00:00+02,,", "charttime needs a timestamp_ntz"),
        ("1,,,,", "subject_id needs a bigint, not ''"),
        ("1,2,,,,surplus", "ragged row"),
        ("1,2", "ragged row"),
    ],
)
def test_malformed_row_raises_descriptive_error(spark, tmp_path, line, complaint):
    with pytest.raises(Exception, match=f"labevents.csv: {complaint}"):
        read_labs(spark, tmp_path, b"%s\n%s\n" % (LAB_HEADER, line.encode())).collect()


def test_preserves_quoted_line_breaks_in_crlf_file(spark, tmp_path):
    lines = [
        LAB_HEADER,
        b'1,2,2150-01-01 08:00,"a\r\nb\nc\r",1.5',
        b"3,4,,,",
        b'5,6,,x,"7"',
    ]
    assert_rows(
        read_labs(spark, tmp_path, b"\r\n".join([*lines, b"", b""])),
        [
            (1, 2, make_timestamp("01-01 08:00"), 1.5, "a\r\nb\nc\r"),
            (3, 4, None, None, None),
            (5, 6, None, 7.0, "x"),
        ],
    )


def test_large_file_is_cast_across_multiple_partitions(spark, tmp_path):
    content = b"\n".join(
        [LAB_HEADER, *(b"%d,2,,,0.5" % event_id for event_id in range(400))]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        labs_df = read_labs(spark, tmp_path, content)
        assert labs_df.rdd.getNumPartitions() > 8 and labs_df.count() == 400
        assert labs_df.filter("valuenum = 0.5").count() == 400
