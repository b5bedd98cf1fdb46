"""Tests that compare reports on the example tables with hand-calculated results."""

from math import sqrt

from cohortloom.reports import audits, estimates, portability, screening, summaries
from tests.examples import (
    ALL_EXAMPLE_TABLES,
    HOSPITAL_EXAMPLE_TABLES,
    OMOP_EXAMPLE_TABLES,
    day,
)
from tests.support import assert_rows

LABS = ["MCHC", "RDW", "Urea Nitrogen", "White Blood Cells"]


def test_condition_screening(spark, example):
    # Only the single case has hypertension within the feature window; outcome codes are excluded from features.
    assert_rows(
        screening.condition_screening(spark, example),
        [("condition_Hypertension", 1, 0, 0, 3, (1.5 * 3.5) / (0.5 * 0.5))],
    )


def test_ancestor_condition_prevalence(spark, folder_of):
    conditions = [*OMOP_EXAMPLE_TABLES["condition_occurrence"], (2, 20, day("05-01"))]
    folder = folder_of(**OMOP_EXAMPLE_TABLES | {"condition_occurrence": conditions})
    assert_rows(
        screening.ancestor_condition_prevalence(spark, folder),
        [(20, "Hypertension", 1, 1), (99, None, 1, 1)],
    )


def test_observation_window_balance(spark, example):
    # The case has 60 days of history before onset; the controls have 112 days, 0 days and no visits.
    assert_rows(
        audits.observation_window_balance(spark, example),
        [(1, 1, 1, 60.0, None, 60.0, 1.0), (0, 3, 2, 56.0, 56 * sqrt(2), 56.0, 1.0)],
    )


def test_stratified_lab_summary(spark, example):
    strata = {
        ("F", 70, 1): [None, 13.0, None, 7.0],
        ("M", 10, 0): [32.0, 15.0, 20.0, None],
    }
    assert_rows(
        summaries.stratified_lab_summary(spark, example),
        [
            (*stratum, lab, 1, int(value is not None), value, None)
            for stratum, values in strata.items()
            for lab, value in zip(LABS, values)
        ],
    )


def test_lab_missingness_patterns(spark, example):
    assert_rows(
        summaries.lab_missingness_patterns(spark, example),
        [
            (1, False, True, False, True, 1, 100.0),
            (0, True, True, True, False, 1, 50.0),
            (0, False, False, False, False, 1, 50.0),
        ],
    )


def test_multi_target_summary(spark, folder_of):
    icd_titles = [
        *HOSPITAL_EXAMPLE_TABLES["d_icd_diagnoses"],
        ("I13", 10, "HEART FAILURE and kidney disease"),
    ]
    diagnoses = [
        *HOSPITAL_EXAMPLE_TABLES["diagnoses_icd"],
        (1, 101, "I13", 10),
        (3, 301, "I13", 10),
    ]
    folder = folder_of(
        **HOSPITAL_EXAMPLE_TABLES
        | {"d_icd_diagnoses": icd_titles, "diagnoses_icd": diagnoses}
    )
    case_counts = {"ecg_afib": 1, "heart_failure": 2, "kidney_disease": 2}
    assert_rows(
        summaries.multi_target_summary(spark, folder),
        [
            (name, label, count, 100 * count / 3)
            for name, case_count in case_counts.items()
            for label, count in enumerate([3 - case_count, case_count])
        ],
    )


def test_sampled_cohort_estimates(spark, example):
    assert_rows(
        estimates.sampled_cohort_estimates(spark, example),
        [
            ("target_ecg_afib", 3, 1 / 3, 1 / 3),
            ("MCHC", 1, 32.0, None),
            ("RDW", 2, 14.0, 1.0),
            ("Urea Nitrogen", 1, 20.0, None),
            ("White Blood Cells", 1, 7.0, None),
        ],
    )


def test_lookahead_audit(spark, example):
    assert_rows(
        audits.lookahead_audit(spark, example),
        [
            ("condition_occurrence", 1, "before", 1, 1),
            ("condition_occurrence", 1, "at", 3, 2),
            ("condition_occurrence", 1, "after", 1, 1),
            ("condition_occurrence", 0, "before", 1, 1),
            ("condition_occurrence", 0, "after", 1, 1),
            ("condition_occurrence", 0, "unknown", 1, 1),
            ("measurement", 1, "before", 2, 1),
            ("measurement", 1, "at", 2, 1),
            ("measurement", 1, "after", 1, 1),
            ("measurement", 0, "before", 2, 1),
            ("measurement", 0, "at", 2, 2),
            ("measurement", 0, "unknown", 1, 1),
            ("labevents", 1, "before", 3, 1),
            ("labevents", 1, "at", 2, 1),
            ("labevents", 1, "after", 1, 1),
            ("labevents", 0, "before", 5, 1),
            ("labevents", 0, "unknown", 1, 1),
        ],
    )


def test_measurement_unit_audit(spark, example):
    assert_rows(
        audits.measurement_unit_audit(spark, example),
        [("measurement_Hb", 8, 2, 2, 40, 1)],
    )


def test_reference_integrity_audit(spark, example):
    assert_rows(
        audits.reference_integrity_audit(spark, example),
        [
            ("visit_occurrence.person_id", 6, 0, 1, 0),
            ("condition_occurrence.person_id", 8, 0, 1, 0),
            ("measurement.person_id", 10, 0, 0, 0),
            ("person.gender_concept_id", 4, 0, 0, 1),
            ("condition_occurrence.condition_concept_id", 8, 0, 0, 1),
            ("measurement.measurement_concept_id", 10, 0, 0, 1),
            ("measurement.unit_concept_id", 10, 1, 0, 0),
            ("admissions.subject_id", 6, 0, 1, 0),
            ("diagnoses_icd.subject_id", 7, 0, 0, 0),
            ("labevents.subject_id", 13, 0, 0, 0),
            ("diagnoses_icd.hadm_id", 7, 0, 1, 0),
            ("diagnoses_icd.icd_code", 7, 1, 1, 0),
        ],
    )


def test_cohort_size_stability(spark, folder_of):
    # After the split into two cohorts, the case is compared only with person 3, who has the lower value.
    measurements = [
        *OMOP_EXAMPLE_TABLES["measurement"],
        (3, 30, day("01-01"), 11.0, 40),
    ]
    folder = folder_of(**ALL_EXAMPLE_TABLES | {"measurement": measurements})
    report_df = portability.cohort_size_stability(spark, folder, sizes=[2])
    assert_rows(
        report_df.filter("whole_auc IS NOT NULL OR feature_name = 'MCHC'"),
        [
            ("omop", 2, "measurement_Hb", 2, 1, 1, 0, 1.0, None, 0.5),
            ("extract", 2, "RDW", 1, 1, 0, 1, 0.0, None, 0.0),
            ("extract", 2, "MCHC", 1, 0, 0, 0, None, None, None),
        ],
    )
