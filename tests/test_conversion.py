"""Tests for converting a hospital extract to OMOP. All patients and lab results are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from cohortloom import TableStore, open_tables
from cohortloom.operators.sizing import BROADCAST_BYTES
from cohortloom.plans.conversion import QUARANTINE_TABLE, extract_to_omop
from tests.examples import (
    HOSPITAL_EXAMPLE_TABLES,
    make_concept_line,
    day,
    make_file_lines,
    make_header_line,
    make_relationship_line,
    make_timestamp,
)
from tests.support import LARGE_INPUT_CONF, assert_rows, settings

CONF_BY_INPUT_SIZE = {
    "small": {},
    "too many patients to broadcast": LARGE_INPUT_CONF | {BROADCAST_BYTES: "2000"},
    "as if huge": LARGE_INPUT_CONF,
}


def test_lab_results_are_converted_and_quarantined_in_single_scan(spark, example):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean", useArrow=False)
    def count_row(_):
        rows_read.add(1)
        return True

    tables = open_tables(spark, example)
    labevents_df = tables["labevents"].filter(count_row("labevent_id"))
    extract_to_omop(spark, tables.replacing(labevents=labevents_df))
    assert rows_read.value == len(HOSPITAL_EXAMPLE_TABLES["labevents"])


@pytest.mark.parametrize("size", CONF_BY_INPUT_SIZE)
def test_edge_case_rows_are_converted_or_quarantined(spark, folder_of, tmp_path, size):
    event_time = make_timestamp("01-01 08:00")
    event_date = make_timestamp("01-01").date()
    icd_concept_line = make_concept_line(70, "Billed", system="ICD10", code="I48.0")
    relationship_lines = [
        make_header_line("concept_relationship"),
        *(make_relationship_line(70, target_id, "Maps to") for target_id in (11, 20)),
    ]
    lines = make_file_lines(
        day("01-01"), "concept", make_header_line("concept"), icd_concept_line
    )
    lines += make_file_lines(day("01-01"), "concept_relationship", *relationship_lines)
    extra_patients = [(subject_id, "F", 30) for subject_id in range(100, 150)]
    input_dir = folder_of(
        vocabulary_lines=lines,
        patients=[
            (1, "F", 70),
            *[(2, "M", 9)] * 2,
            (3, "F", None),
            (None, "M", 5),
            *extra_patients,
        ],
        admissions=[(1, 11, event_time), (1, 12, None), (None, 13, event_time)],
        diagnoses_icd=[(1, 11, "I480", 10), (3, 11, "I480", 10), (1, None, "I480", 10)]
        * 2,
        labevents=[
            (1, 1, 5, event_time),
            (2, 2, 5, event_time),
            (3, 3, 5, event_time),
            (4, 4, 5, event_time),
            (5, None, 5, event_time),
        ]
        * 2
        + [(1, 1, 6, event_time), (6, 1, 5, None)],
    )
    with settings(spark, CONF_BY_INPUT_SIZE[size]):
        converted_df = extract_to_omop(spark, input_dir, str(tmp_path))
    events_df = converted_df.filter("table_name != 'person'")
    assert_rows(
        events_df.select(
            "table_name", "person_id", "event_date", "source_value", "concept_id"
        ),
        [
            ("visit_occurrence", 1, event_date, None, 0),
            *[
                ("condition_occurrence", 1, event_date, "I480", concept_id)
                for concept_id in (11, 20)
            ],
            *[("measurement", 1, event_date, item_id, 0) for item_id in "56"],
            *[("measurement", 2, event_date, "5", 0)] * 2,
        ],
    )
    snapshot = TableStore(spark, tmp_path).snapshot()
    quarantined_rows = snapshot.read(QUARANTINE_TABLE).collect()
    assert_rows(
        [
            (*row[:3], json.loads(row.row).get("labevent_id"))
            for row in quarantined_rows
        ],
        [
            ("patients", 3, "no usable age", None),
            ("admissions", 1, "no admission time", None),
            ("admissions", None, "unknown patient", None),
            ("diagnoses_icd", 3, "patient without a usable age", None),
            ("diagnoses_icd", 1, "unknown admission", None),
            ("labevents", 3, "patient without a usable age", 3),
            ("labevents", 4, "unknown patient", 4),
            ("labevents", None, "unknown patient", 5),
            ("labevents", 1, "no chart time", 6),
        ],
    )
    assert not {"reason", "row"} & set(snapshot.read("measurement").columns)


def test_empty_extract_overwrites_previous_conversion(
    spark, example, folder_of, tmp_path
):
    extract_to_omop(spark, example, str(tmp_path))
    assert_rows(extract_to_omop(spark, folder_of(), str(tmp_path)), [])
    assert_rows(TableStore(spark, tmp_path).read(QUARANTINE_TABLE), [])
