"""Small hand-written test inputs. All patients, codes and values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortloom.sources.release_files import file_name
from cohortloom.sources.schemas import (
    HOSPITAL_SCHEMAS,
    OMOP_SCHEMAS,
    SCHEMAS,
    VOCABULARY_SCHEMAS,
)
from cohortloom.study import ATRIAL_FIBRILLATION, LAB_PANEL

ROOT_CONCEPT_ID = ATRIAL_FIBRILLATION.root_concept_id
MCHC, RDW, UREA, WBC = (lab.itemid for lab in LAB_PANEL)

INPUT_TABLES = [
    *OMOP_SCHEMAS,
    *HOSPITAL_SCHEMAS,
    "concept",
    "concept_ancestor",
    "vocabulary_lines",
]

# Column order for fixture row tuples; trailing columns may be omitted.
FIXTURE_COLUMNS = {
    "concept": "concept_id concept_name standard_concept invalid_reason",
    "concept_ancestor": "ancestor_concept_id descendant_concept_id",
    "person": "person_id year_of_birth gender_concept_id",
    "visit_occurrence": "person_id visit_start_date",
    "condition_occurrence": "person_id condition_concept_id condition_start_date",
    "measurement": (
        "person_id measurement_concept_id measurement_date value_as_number unit_concept_id"
    ),
    "patients": "subject_id gender anchor_age",
    "admissions": "subject_id hadm_id admittime",
    "d_icd_diagnoses": "icd_code icd_version long_title",
    "diagnoses_icd": "subject_id hadm_id icd_code icd_version",
    "labevents": "labevent_id subject_id itemid charttime valuenum comment_text",
    "vocabulary_lines": "file_id line_no release_date file_name line_text",
}
_ROW_ID_COLUMNS = ("visit_occurrence_id", "condition_occurrence_id", "measurement_id")
_DEFAULTS_BY_TYPE = {"long": 0, "integer": 0, "string": "x", "date": date(2000, 1, 1)}
_next_id = count(1)


def day(month_day: str) -> date:
    return date.fromisoformat(f"2020-{month_day}")


def make_timestamp(month_day_time: str) -> datetime:
    return datetime.fromisoformat(f"2150-{month_day_time}")


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with its declared schema, filling in omitted non-nullable columns."""
    schema = SCHEMAS[name]
    defaults = {
        f.name: _DEFAULTS_BY_TYPE.get(f.dataType.typeName())
        for f in schema
        if not f.nullable
    }
    records = [
        defaults
        | dict.fromkeys(_ROW_ID_COLUMNS, next(_next_id))
        | dict(zip(FIXTURE_COLUMNS[name].split(), row))
        for row in rows
    ]
    null_cols = {
        column
        for record in records
        for column, value in record.items()
        if value is None
    }
    fields = [
        f.with_nullable(f.nullable or f.name in null_cols)
        for f in to_arrow_schema(schema)
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_header_line(table: str) -> str:
    return "\t".join(VOCABULARY_SCHEMAS[table].names)


def make_file_lines(release: date, table: str, *lines: str) -> list[tuple]:
    """Build the ``vocabulary_lines`` rows for one file; the first of ``lines`` is the header."""
    file_id = next(_next_id)
    return [
        (file_id, line_no, release, file_name(table), text)
        for line_no, text in enumerate(lines, 1)
    ]


def make_concept_line(
    concept_id, name, invalid="", system="x", code="x", start="20000101"
) -> str:
    return (
        f"{concept_id}\t{name}\tx\t{system}\tx\t\t{code}\t{start}\t20000101\t{invalid}"
    )


def make_relationship_line(
    source: int, target: int, relationship: str, invalid: str = ""
) -> str:
    return f"{source}\t{target}\t{relationship}\t20000101\t20991231\t{invalid}"


OMOP_EXAMPLE_TABLES = {
    "concept": [
        (ROOT_CONCEPT_ID, "Target root", "S"),
        (11, "Target child", "S"),
        (12, "Target retired", None, "D"),
        (20, "Hypertension", "S"),
        (30, "Hb", "S"),
        (31, "Hb", "S"),
        (32, "Old lab", None, "U"),
        (40, "g/dL", "S"),
        (50, "Female", "S"),
        (51, "FEMALE", "S"),
        (52, "MALE", "S"),
        (53, "UNKNOWN", None, "D"),
    ],
    "concept_ancestor": [
        (ROOT_CONCEPT_ID, ROOT_CONCEPT_ID),
        (ROOT_CONCEPT_ID, 11),
        (ROOT_CONCEPT_ID, 11),
        (ROOT_CONCEPT_ID, 12),
        (ROOT_CONCEPT_ID, 13),
        (99, 11),
        (99, 20),
        (20, 20),
    ],
    "person": [(1, 1950, 51), (2, 1960, 52), (3, 1970, 51), (4, 1980, 53)],
    "visit_occurrence": [
        (1, day("01-01")),
        (1, day("06-01")),
        (2, day("01-10")),
        (2, day("05-01")),
        (3, day("04-01")),
        (8, day("04-01")),
    ],
    "condition_occurrence": [
        (1, 11, day("03-01")),
        (1, ROOT_CONCEPT_ID, day("04-01")),
        (1, 20, day("01-01")),
        (1, 20, day("03-01")),
        (2, 20, day("05-02")),
        (3, 12, day("02-01")),
        (4, 20, day("01-01")),
        (9, 11, day("02-02")),
    ],
    "measurement": [
        (1, 30, day("01-03"), 10.0, 40),
        (1, 30, day("01-04"), 10.5, 40),
        (1, 30, day("03-01"), 12.0, 40),
        (1, 30, day("03-01"), 11.0, 40),
        (1, 30, day("03-02"), 99.0, 40),
        (2, 30, day("04-01"), 13.0, 40),
        (2, 30, day("05-01"), None, 40),
        (2, 31, day("01-10"), 14.0, None),
        (3, 32, day("04-01"), 5.0, 40),
        (4, 30, day("01-01"), 9.0, 40),
    ],
}

HOSPITAL_EXAMPLE_TABLES = {
    "patients": [(1, "F", 70), (2, "M", 17), (3, "F", None), (4, "M", 50)],
    "admissions": [
        (1, 101, make_timestamp("01-01 08:00")),
        (1, 102, make_timestamp("07-01 08:00")),
        (2, 202, make_timestamp("07-01 08:00")),
        (2, 201, make_timestamp("07-01 08:00")),
        (3, 301, make_timestamp("03-01")),
        (7, 701, make_timestamp("03-01")),
    ],
    "d_icd_diagnoses": [
        ("0427", 9, "Atrial Fibrillation"),
        ("0427", 10, "Unrelated"),
        ("I480", 10, "Paroxysmal atrial fibrillation"),
        ("I481", 10, "Atrial  fibrillation"),
        ("I482", 10, None),
    ],
    "diagnoses_icd": [
        (1, 101, "0427", 9),
        (1, 102, "I480", 10),
        (1, 102, "I480", 10),
        (2, 201, "0427", 10),
        (2, 201, "I480 ", 10),
        (2, 201, None, None),
        (3, 999, "I480", 10),
    ],
    "labevents": [
        (1, 1, RDW, make_timestamp("01-02 08:00"), 13.0),
        (2, 1, MCHC, make_timestamp("01-02 07:59"), 33.0),
        (3, 1, WBC, make_timestamp("06-01"), 8.0),
        (4, 1, WBC, make_timestamp("07-01 08:00"), 7.0),
        (4, 1, WBC, make_timestamp("07-01 08:00"), 7.0),
        (5, 1, WBC, make_timestamp("07-01 08:00"), 6.0),
        (6, 1, WBC, make_timestamp("07-01 08:01"), 99.0),
        (7, 2, UREA, make_timestamp("06-01"), 20.0),
        (8, 2, UREA, make_timestamp("06-15"), None),
        (9, 2, RDW, make_timestamp("06-01"), 15.0),
        (10, 2, MCHC, make_timestamp("06-01"), 32.0),
        (11, 2, 50000, make_timestamp("06-01"), 1.0),
        (12, 2, WBC, None, 5.0),
    ],
}

ALL_EXAMPLE_TABLES = OMOP_EXAMPLE_TABLES | HOSPITAL_EXAMPLE_TABLES
