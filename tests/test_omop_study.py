"""Test the OMOP study on handcrafted data against manually computed results."""

from cohortloom import Outcome, Study
from cohortloom.plans import designs, omop
from cohortloom.reports import exploration, summaries
from tests.examples import ROOT_CONCEPT_ID, day
from tests.support import assert_rows


def test_code_set_flags_deprecated_and_unknown_codes(spark, example):
    assert_rows(
        omop.descendant_concepts(spark, example),
        [
            (ROOT_CONCEPT_ID, "Target root", True),
            (11, "Target child", True),
            (12, "Target retired", False),
            (13, None, False),
        ],
    )


def test_index_date_is_onset_for_cases_and_last_visit_for_controls(
    spark, example, either_size
):
    assert_rows(
        omop.patient_index(spark, example),
        [
            (1, day("03-01"), 1),
            (2, day("05-01"), 0),
            (3, day("04-01"), 0),
            (4, None, 0),
            (9, day("02-02"), 1),
        ],
    )


def test_tall_features_preserve_duplicates_and_same_named_concepts(
    spark, example, either_size
):
    assert_rows(
        omop.tall_features(spark, example),
        [
            (1, "condition_Hypertension", 1.0),
            (1, "condition_Hypertension", 1.0),
            (1, "measurement_Hb", 12.0),
            (2, "measurement_Hb", 13.0),
            (2, "measurement_Hb", 14.0),
        ],
    )


def test_wide_matrix_includes_all_persons_and_preserves_nulls(
    spark, example, either_size
):
    matrix_df = omop.omop_wide_matrix(spark, example)
    assert matrix_df.columns[4:] == [
        "target_ecg_afib",
        "condition_Hypertension",
        "measurement_Hb",
    ]
    assert_rows(
        matrix_df,
        [
            (1, day("03-01"), 1950, "FEMALE", 1, 1.0, 12.0),
            (2, day("05-01"), 1960, "MALE", 0, None, 14.0),
            (3, day("04-01"), 1970, "FEMALE", 0, None, None),
            (4, None, 1980, None, 0, None, None),
        ],
    )


def test_wide_matrix_accepts_explicit_feature_list(spark, example):
    matrix_df = omop.omop_wide_matrix(
        spark, example, feature_names=["measurement_Hb", "absent"]
    )
    assert_rows(
        matrix_df.select("person_id", *matrix_df.columns[5:]),
        [(1, None, 12.0), (2, None, 14.0), (3, None, None), (4, None, None)],
    )


def test_custom_outcome_changes_labels_and_excluded_codes(spark, example):
    study = Study(outcome=Outcome("target_hypertension", "hypertension", 20))
    labels_df = omop.target_labels(spark, example, study)
    assert labels_df.columns == ["subject_id", "target_hypertension"]
    assert_rows(labels_df, [(1, 1), (2, 1), (3, 0), (4, 1)])
    assert omop.condition_features(spark, example, study).isEmpty()


def test_case_index_treats_each_ancestor_concept_as_outcome(
    spark, example, either_size
):
    assert_rows(
        designs.multi_outcome_case_index(spark, example).filter("person_id = 1"),
        [
            (ROOT_CONCEPT_ID, 1, day("03-01"), 2),
            (99, 1, day("01-01"), 3),
            (20, 1, day("01-01"), 2),
        ],
    )


def test_summary_text_and_order(spark, example):
    outcome = (
        "Target / Outcome",
        "Atrial Fibrillation (Target)",
        ROOT_CONCEPT_ID,
        "Categorical",
    )
    assert summaries.omop_cohort_summary(spark, example).collect() == [
        ("Demographics", "Year of Birth", None, "Continuous", "N/A", "1965.0", "12.91"),
        ("Demographics", "Gender", 50, "Categorical", "FEMALE", "2", "50.0"),
        ("Demographics", "Gender", 52, "Categorical", "MALE", "1", "25.0"),
        ("Demographics", "Gender", None, "Categorical", None, "1", "25.0"),
        (*outcome, "0", "3", "75.0"),
        (*outcome, "1", "1", "25.0"),
    ]


def test_first_visit_window_spans_three_calendar_days(spark, example, either_size):
    assert exploration.first_admission_measurements(spark, example).collect() == [
        (1, "Hb", day("01-03"), 10.0, "g/dL", day("01-01")),
        (2, "Hb", day("01-10"), 14.0, None, day("01-10")),
        (3, "Old lab", day("04-01"), 5.0, "g/dL", day("04-01")),
    ]
