"""Tests for stored studies: failure recovery, parameter changes and incremental merges."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortloom import Criteria, Study, Tables, TableStore, open_tables
from cohortloom.plans import (
    conversion,
    exports,
    hospital,
    jobs,
    omop,
    runs,
    stages,
    updates,
)
from cohortloom.reports import summaries
from cohortloom.sources.files import HadoopFileSystem
from cohortloom.sources.store import Transaction
from cohortloom.sources.tables import MissingInputError
from tests.examples import (
    ALL_EXAMPLE_TABLES,
    HOSPITAL_EXAMPLE_TABLES,
    MCHC,
    OMOP_EXAMPLE_TABLES,
    make_arrow_table,
    make_concept_line,
    day,
    make_file_lines,
    make_header_line,
    make_relationship_line,
    make_timestamp,
)
from tests.support import assert_matches_sql, assert_rows


def fail_after_writing(monkeypatch, method_name, table_name):
    """Patch a Transaction method to raise after writing the table's files, before the commit."""
    original = getattr(Transaction, method_name)

    def write_then_fail(self, name, *args):
        result = original(self, name, *args)
        if name == table_name:
            raise ConnectionError("cluster lost")
        return result

    monkeypatch.setattr(Transaction, method_name, write_then_fail)


def test_run_rebuilds_only_incomplete_or_stale_stages(spark, folder_of, tmp_path):
    folder = folder_of(**ALL_EXAMPLE_TABLES)
    store_root = str(tmp_path)

    def build_stages(**study_kwargs):
        return sorted(
            runs.run_studies(spark, folder, store_root, Study(**study_kwargs)).built
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        fail_after_writing(patch, "replace", stages.LAB_FEATURES)
        build_stages()
    lab_stages = sorted(
        [stages.LAB_FEATURES, stages.LAB_MATRIX, stages.FILTERED_MATRIX]
    )
    assert build_stages() == lab_stages
    summary_df = runs.summarize_study_tables(TableStore(spark, store_root).snapshot())
    assert_matches_sql(summary_df, folder, "FROM $study_run_with_restart")

    assert build_stages() == []
    assert build_stages(criteria=Criteria(min_age=18)) == [stages.FILTERED_MATRIX]
    pq.write_table(
        make_arrow_table("measurement", []), Path(folder) / "measurement.parquet"
    )
    measurement_stages = [stages.TALL_FEATURES, stages.WIDE_MATRIX]
    assert build_stages(lookback_days=30) == sorted(measurement_stages + lab_stages)


def test_run_fails_fast_on_missing_required_column(spark, folder_of, tmp_path):
    folder = folder_of(**ALL_EXAMPLE_TABLES)
    pq.write_table(
        make_arrow_table("labevents", []).drop(["valuenum"]),
        f"{folder}/labevents.parquet",
    )
    with pytest.raises(MissingInputError, match="labevents.valuenum"):
        runs.run_studies(spark, folder, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_input_change_with_same_file_size_triggers_rebuild(spark, folder_of, tmp_path):
    part_file = tmp_path / "patients.csv" / "part.csv"
    part_file.parent.mkdir()
    source = [tmp_path, folder_of(**HOSPITAL_EXAMPLE_TABLES)]
    for age in (17, 71):
        part_file.write_text(
            f"subject_id,gender,anchor_age,anchor_year\n2,M,{age},2150\n"
        )
        os.utime(part_file.parent, (0, 0))
        results = runs.run_studies(
            spark, source, str(tmp_path / "store"), which=[runs.HOSPITAL]
        )
        assert_rows(results.stored.read(stages.FILTERED_MATRIX).select("age"), [(age,)])


@pytest.mark.parametrize(
    ("which", "plan", "genders"), [(runs.OMOP, omop, 4), (runs.HOSPITAL, hospital, 1)]
)
def test_study_runs_independently_and_summarizes_stored_output(
    spark, example, tmp_path, which, plan, genders
):
    source_tables = open_tables(spark, example)
    inputs = Tables(**{name: source_tables[name] for name in plan.INPUT_COLUMNS})
    inputs = inputs.replacing(
        patients=source_tables["patients"].filter("subject_id < 3")
    )
    study = Study(sample_size=1)
    summary_df = runs.run_studies(
        spark, inputs, str(tmp_path), study, True, which=[which]
    ).summary(which)
    counts = (
        summary_df.filter("variable_name = 'Gender'")
        .select("metric_mean_or_count")
        .collect()
    )
    assert sum(int(count) for (count,) in counts) == genders


def test_reconciliation_detects_case_missing_from_stored_matrix(
    spark, example, tmp_path
):
    store = TableStore(spark, tmp_path)
    assert_rows(jobs.case_count_reconciliation(spark, example, store.root), [(2, 2, 1)])
    with store.update() as txn:
        case_df = txn.read(stages.WIDE_MATRIX).filter("person_id = 1")
        txn.upsert(
            stages.WIDE_MATRIX,
            case_df.selectExpr("*", "true AS _deleted"),
            ["person_id"],
        )
    assert_rows(jobs.case_count_reconciliation(spark, example, store.root), [(2, 2, 0)])
    summary_df = summaries.omop_cohort_summary(spark, example, out_dir=store.root)
    assert (
        summary_df.filter("category_value = '0'").first().metric_sd_or_proportion
        == "100.0"
    )


def test_export_writes_only_current_rows_to_stable_path(spark, tmp_path, monkeypatch):
    store = TableStore(spark, tmp_path / "store")
    export_path = tmp_path / "out" / "t.parquet"

    def export_and_read_ids():
        exports.export_tables(store.snapshot(), ["t"], str(export_path.parent))
        return sorted(pq.read_table(export_path)["id"].to_pylist())

    store.replace("t", spark.range(3).selectExpr("id", "0 AS value"))
    assert export_and_read_ids() == [0, 1, 2]
    with store.update() as txn:
        changes_df = spark.range(2, 4).selectExpr(
            "id", "1 AS value", "id = 2 AS _deleted"
        )
        txn.upsert("t", changes_df, ["id"])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(HadoopFileSystem, "rename", None)
        export_and_read_ids()
    assert len(pq.read_table(export_path)) == 3
    assert export_and_read_ids() == [0, 1, 3]


def test_export_profile_uses_original_feature_names(spark, folder_of, tmp_path):
    concepts = [
        (31, "hb", "S") if row[0] == 31 else row
        for row in OMOP_EXAMPLE_TABLES["concept"]
    ]
    folder = folder_of(**ALL_EXAMPLE_TABLES | {"concept": concepts})
    study = Study(criteria=Criteria(min_age=99))
    report = {
        r[:2]: r[2:]
        for r in exports.study_export(spark, folder, tmp_path, study).collect()
    }
    assert report[stages.WIDE_MATRIX, "measurement_Hb"] == (4, 2, 12.0, 13.0, 12.5)
    assert report[stages.WIDE_MATRIX, "measurement_hb"] == (4, 3, 14.0, 14.0, 14.0)
    assert report[stages.WIDE_MATRIX, "index_date"] == (4, 1, None, None, None)
    assert report[stages.LAB_MATRIX, "RDW"] == (3, 1, 13.0, 15.0, 14.0)
    assert report[stages.FILTERED_MATRIX, "age"] == (0, 0, None, None, None)
    mapping_path = (
        tmp_path / "exports" / f"{stages.WIDE_MATRIX}.parquet" / "_feature_names.json"
    )
    assert json.loads(mapping_path.read_text())["measurement_hb#2"] == "measurement_hb"


def test_omop_study_runs_on_converted_extract(spark, folder_of, tmp_path):
    icd_concept_line = make_concept_line(70, "Billed", system="ICD10", code="I48.0")
    relationship_lines = [
        make_header_line("concept_relationship"),
        *(make_relationship_line(70, target_id, "Maps to") for target_id in (11, 20)),
    ]
    lines = make_file_lines(
        day("01-01"), "concept", make_header_line("concept"), icd_concept_line
    )
    lines += make_file_lines(day("01-01"), "concept_relationship", *relationship_lines)
    concepts = [*OMOP_EXAMPLE_TABLES["concept"], (60, "RDW")]
    folder = folder_of(
        **ALL_EXAMPLE_TABLES | {"concept": concepts, "vocabulary_lines": lines}
    )
    conversion.extract_to_omop(spark, folder, str(tmp_path))
    assert_rows(
        TableStore(spark, tmp_path).read(conversion.QUARANTINE_TABLE).drop("row"),
        [
            ("patients", 3, "no usable age"),
            ("admissions", 3, "patient without a usable age"),
            ("admissions", 7, "unknown patient"),
            ("diagnoses_icd", 3, "patient without a usable age"),
            ("labevents", 2, "no chart time"),
        ],
    )
    assert_rows(
        jobs.omop_matrix_build(spark, [tmp_path, folder]).drop(
            "index_date", "year_of_birth"
        ),
        [
            (1, "FEMALE", 1, "condition_Hypertension", 1.0),
            (1, "FEMALE", 1, "measurement_RDW", 13.0),
            (2, "MALE", 0, "measurement_RDW", 15.0),
            (4, "MALE", 0, None, None),
        ],
    )


def test_stages_share_one_sample_and_filters_reuse_stored_matrix(
    spark, example, tmp_path
):
    store = TableStore(spark, tmp_path)
    matrix_df = jobs.lab_matrix_build(spark, example, store.root, Study(sample_size=2))
    sampled_ids = matrix_df.select("subject_id").collect()
    snapshot = store.snapshot()
    assert 1 <= len(sampled_ids) <= 2
    for table in (stages.ADMISSION_INDEX, stages.DIAGNOSIS_LABELS):
        assert_rows(snapshot.read(table).select("subject_id"), sampled_ids)
    lab_columns = snapshot.read(stages.LAB_MATRIX).columns[3:]
    assert lab_columns == ["MCHC", "RDW", "Urea Nitrogen", "White Blood Cells"]

    for criteria, expected in (
        (Criteria(min_age=None), sampled_ids),
        (Criteria(min_age=99), []),
    ):
        filtered_df = jobs.demographic_filter(
            spark, example, store.root, Study(criteria=criteria)
        )
        assert_rows(filtered_df.select("subject_id"), expected)
        summary_df = summaries.lab_cohort_summary(spark, [], out_dir=store.root)
        assert_rows(summary_df, summaries.summarize_lab_matrix(filtered_df, Study()))
    assert store.snapshot().folders(stages.LAB_MATRIX) == snapshot.folders(
        stages.LAB_MATRIX
    )


@pytest.fixture
def delivered(spark, folder_of):
    """Return a factory that builds incremental merge inputs from existing and new rows.

    The factory returns the existing tables, the full-history directory and the new delivery.
    """

    def make_inputs(existing_rows, new_rows):
        history_dir = folder_of(
            **{
                name: rows + new_rows.get(name, [])
                for name, rows in existing_rows.items()
            }
        )
        new_tables = open_tables(spark, folder_of(**new_rows))
        delivery = Tables(**{name: new_tables[name] for name in new_rows})
        return open_tables(spark, folder_of(**existing_rows)), history_dir, delivery

    return make_inputs


def test_merged_lab_matrix_matches_full_rebuild(spark, delivered, tmp_path):
    # Patient 1's new admission shifts the lookback window past their labs, and patient 2 gets a
    # late-arriving result. Patient 4 is new, and their admission supplies the timestamp for a
    # diagnosis billed under patient 3.
    existing_tables, history_dir, delivery = delivered(
        HOSPITAL_EXAMPLE_TABLES,
        {
            "admissions": [
                (1, 103, make_timestamp("12-31")),
                (4, 999, make_timestamp("02-01")),
            ],
            "labevents": [(50, 2, MCHC, make_timestamp("06-20"), 31.0)],
        },
    )
    store = TableStore(spark, tmp_path)
    updates.store_lab_matrix(store, existing_tables)
    for _ in range(2):
        updates.merge_hospital_delivery(
            store, open_tables(spark, history_dir), delivery
        )
        merged_df = stages.with_lab_columns(store.read(stages.LAB_MATRIX), Study())
        assert_matches_sql(merged_df, history_dir, "FROM $lab_feature_matrix")


def test_late_diagnoses_update_index_and_features_atomically(
    spark, delivered, tmp_path
):
    late_diagnoses = [(1, 11, day("01-03")), (2, 11, day("01-05"))]
    existing_tables, history_dir, delivery = delivered(
        OMOP_EXAMPLE_TABLES,
        {
            "condition_occurrence": late_diagnoses,
            "visit_occurrence": [(4, day("09-09"))],
        },
    )
    store = TableStore(spark, tmp_path)
    history = open_tables(spark, history_dir)
    updates.store_omop_features(store, existing_tables)
    initial_snapshot = store.snapshot()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        fail_after_writing(patch, "upsert", updates.FEATURE_CELLS)
        updates.merge_omop_delivery(store, history, delivery)
    assert store.snapshot().folders(stages.PATIENT_INDEX) == initial_snapshot.folders(
        stages.PATIENT_INDEX
    )

    for _ in range(2):
        updates.merge_omop_delivery(store, history, delivery)
        assert_matches_sql(
            store.read(stages.PATIENT_INDEX), history_dir, "FROM $patient_index"
        )
        assert_rows(
            store.read(updates.FEATURE_CELLS),
            [
                (1, "condition_Hypertension", 1.0),
                (1, "measurement_Hb", 10.0),
                (4, "condition_Hypertension", 1.0),
                (4, "measurement_Hb", 9.0),
            ],
        )
