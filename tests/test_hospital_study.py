"""Test the hospital study on handcrafted data against manually computed results."""

import pytest

from cohortloom import Criteria, Lab, Study, Tables
from cohortloom.operators import sampling
from cohortloom.plans import hospital
from cohortloom.reports import exploration, summaries
from tests.examples import HOSPITAL_EXAMPLE_TABLES, WBC, make_timestamp
from tests.support import assert_rows, get_query_plan, settings

INDEX_TIME = make_timestamp("07-01 08:00")
EXPECTED_MATRIX = [
    (1, INDEX_TIME, 1, None, 13.0, None, 7.0),
    (2, INDEX_TIME, 0, 32.0, 15.0, 20.0, None),
    (3, make_timestamp("03-01"), 0, None, None, None, None),
]


def test_latest_admission_breaks_ties_by_highest_id(spark, example):
    assert_rows(
        hospital.latest_admission_index(spark, example),
        [(1, 102, INDEX_TIME), (2, 202, INDEX_TIME), (3, 301, make_timestamp("03-01"))],
    )


def test_title_matching_ignores_case_but_not_whitespace(spark, example):
    codes_df = hospital.codes_matching_text(spark, example).select(
        "icd_code", "icd_version"
    )
    assert_rows(codes_df, [("0427", 9), ("I480", 10)])


def test_matrix_respects_lookback_window_boundaries(spark, example, either_size):
    assert_rows(hospital.lab_feature_matrix(spark, example), EXPECTED_MATRIX)


def test_matrix_is_independent_of_session_time_zone_and_ansi_mode(spark, example):
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, conf):
        assert_rows(hospital.lab_feature_matrix(spark, example), EXPECTED_MATRIX)


def test_lab_scan_uses_predicate_pushdown_and_column_pruning(spark, example):
    plan = get_query_plan(hospital.lab_feature_matrix(spark, example))
    assert "In(itemid, [" in plan
    assert (
        "struct<subject_id:bigint,itemid:int,charttime:timestamp_ntz,valuenum:double>"
        in plan
    )


def test_lab_without_results_produces_null_column(spark, example):
    study = Study(labs=(Lab(1, "Rare Test"), Lab(WBC, "WBC")), lookback_days=0)
    matrix_df = hospital.lab_feature_matrix(spark, example, study)
    assert_rows(
        matrix_df.select("subject_id", "rare_test", "wbc"),
        [(1, None, 7.0), (2, None, None), (3, None, None)],
    )


def test_diagnosis_time_comes_from_referenced_admission(spark, folder_of):
    mismatched_diagnoses = [(2, 301, "I480", 10), (3, 102, "I480", 10)]
    folder = folder_of(
        **HOSPITAL_EXAMPLE_TABLES | {"diagnoses_icd": mismatched_diagnoses}
    )
    assert_rows(hospital.diagnosis_labels(spark, folder), [(1, 0), (2, 1), (3, 0)])
    incident_df = hospital.incident_lab_matrix(spark, folder).select(
        "subject_id", "target_ecg_afib"
    )
    assert_rows(incident_df, [(1, 0), (2, 0), (3, 0)])


def test_incident_matrix_excludes_labs_after_first_outcome_admission(
    spark, example, either_size
):
    expected_case = (1, make_timestamp("01-01 08:00"), 1, None, None, None, None)
    assert_rows(
        hospital.incident_lab_matrix(spark, example),
        [expected_case, *EXPECTED_MATRIX[1:]],
    )


def test_admission_matrix_has_one_row_per_admission_of_known_patients(
    spark, example, either_size
):
    assert_rows(
        hospital.admission_lab_matrix(spark, example),
        [
            (101, 1, make_timestamp("01-01 08:00"), 1, None, None, None, None),
            (102, *EXPECTED_MATRIX[0]),
            (201, *EXPECTED_MATRIX[1]),
            (202, *EXPECTED_MATRIX[1]),
            (301, *EXPECTED_MATRIX[2]),
        ],
    )


@pytest.mark.parametrize(
    "criteria, kept",
    [
        (Criteria(), [1, 2]),
        (Criteria(min_age=18), [1]),
        (Criteria(min_age=17, max_age=17), [2]),
        (Criteria(min_age=None, gender="F"), [1, 3]),
    ],
)
def test_inclusion_criteria(spark, example, criteria, kept):
    included_df = hospital.included_patients(spark, example, Study(criteria=criteria))
    assert_rows(included_df.select("subject_id"), zip(kept))


def test_summary_text_and_order(spark, example):
    assert summaries.lab_cohort_summary(spark, example).collect() == [
        ("Demographics", "Anchor Age", "Continuous", "N/A", "43.5", "37.48"),
        ("Lab Feature", "MCHC", "Continuous", "N/A", "32.0", None),
        ("Lab Feature", "RDW", "Continuous", "N/A", "14.0", "1.41"),
        ("Lab Feature", "Urea Nitrogen", "Continuous", "N/A", "20.0", None),
        ("Lab Feature", "White Blood Cells", "Continuous", "N/A", "7.0", None),
        ("Demographics", "Gender", "Categorical", "F", "1", "50.0"),
        ("Demographics", "Gender", "Categorical", "M", "1", "50.0"),
        ("Target / Outcome", "ecg_afib", "Categorical", "0", "1", "50.0"),
        ("Target / Outcome", "ecg_afib", "Categorical", "1", "1", "50.0"),
    ]


def test_coverage_includes_label_with_no_patients(spark, folder_of):
    folder = folder_of(**HOSPITAL_EXAMPLE_TABLES | {"diagnoses_icd": []})
    coverage = exploration.lookback_window_coverage(spark, folder).collect()
    assert len(coverage) == 40
    assert {row[3:] for row in coverage if row.target_ecg_afib == 1} == {(0, 0, None)}


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(
    spark, monkeypatch
):
    patients_df = spark.range(40_000).toDF("subject_id")

    def sample_ids(df, **study_kwargs):
        sample_df = hospital.sample_subjects(
            spark, Tables(patients=df), Study(**study_kwargs)
        )
        return sorted(row.subject_id for row in sample_df.collect())

    baseline_ids = sample_ids(patients_df)
    assert len(set(baseline_ids)) == 10_000
    assert (
        baseline_ids
        == sample_ids(patients_df.repartition(3))
        != sample_ids(patients_df, seed=7)
    )
    for decile in range(10):
        assert sum(
            subject_id // 4000 == decile for subject_id in baseline_ids
        ) == pytest.approx(1000, abs=120)
    assert sample_ids(patients_df.limit(5)) == list(range(5))
    monkeypatch.setattr(sampling, "MAX_MERGED_SAMPLE", 0)
    assert sample_ids(patients_df) == baseline_ids
