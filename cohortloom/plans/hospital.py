"""Stages of the hospital study, as lazy DataFrames.

The study runs on a raw extract without a vocabulary. Each admitted patient is anchored at their
latest admission and labelled from their billing code titles, with recent lab results as features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.text import contains_phrase
from cohortloom.operators import codesets, cohorts, features
from cohortloom.operators.joins import semi_join
from cohortloom.operators.sampling import fixed_size_sample
from cohortloom.operators.sizing import materialize_if_costly
from cohortloom.operators.temporal import INDEX_DATE, asof_join
from cohortloom.sources.tables import Source, Tables, open_tables
from cohortloom.study import DEFAULT_STUDY, Outcome, Study

# The columns that the study reads, by table.
INPUT_COLUMNS = {
    "patients": ["subject_id", "gender", "anchor_age"],
    "admissions": ["hadm_id", "subject_id", "admittime"],
    "d_icd_diagnoses": ["icd_code", "icd_version", "long_title"],
    "diagnoses_icd": ["subject_id", "hadm_id", "icd_code", "icd_version"],
    "labevents": ["subject_id", "itemid", "charttime", "valuenum"],
}


def filter_to_patients(tables: Tables, subject_ids: DataFrame) -> Tables:
    """Filter patients and diagnoses to the given ``subject_id`` values.

    Admissions are not filtered, because a diagnosis can reference another patient's admission.
    Lab results need no filter, since they are only ever joined to an index.
    """
    filtered_tables = {
        name: semi_join(tables[name], subject_ids)
        for name in ("patients", "diagnoses_icd")
    }
    return tables.replacing(**filtered_tables)


def build_admission_index(tables: Tables) -> DataFrame:
    """Return ``subject_id`` and ``index_date`` for each admitted patient, materialized if costly."""
    index = cohorts.get_latest_admissions(tables["admissions"], tables["patients"])
    return materialize_if_costly(index.select("subject_id", INDEX_DATE), "index")


def billed(tables: Tables, outcomes: Sequence[Outcome]) -> DataFrame:
    """Return the diagnoses whose billing code title mentions one of the outcomes."""
    codes = codesets.find_billing_codes(tables["d_icd_diagnoses"], outcomes)
    return cohorts.get_billed_outcomes(tables["diagnoses_icd"], codes)


def labelled(
    tables: Tables, index: DataFrame, outcomes: Sequence[Outcome]
) -> DataFrame:
    """Add a 0/1 label for each outcome to ``index``, in one pass over the diagnoses."""
    return cohorts.with_labels(index, billed(tables, outcomes), tables["admissions"])


def with_labs(
    labevents: DataFrame, cohort: DataFrame, index: DataFrame, study: Study
) -> DataFrame:
    """Left join lab values as of ``index`` to ``cohort``; patients without labs get nulls."""
    labs = features.get_lookback_labs(labevents, index, study.labs, study.lookback_days)
    return cohort.join(labs, "subject_id", "left")


def sample_subjects(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a deterministic uniform sample of patients, whether admitted or not."""
    subject_ids = open_tables(spark, source)["patients"].select("subject_id")
    return fixed_size_sample(subject_ids, "subject_id", study.sample_size, study.seed)


def latest_admission_index(spark: SparkSession, source: Source) -> DataFrame:
    """Anchor every admitted patient at their most recent admission."""
    tables = open_tables(spark, source)
    return cohorts.get_latest_admissions(tables["admissions"], tables["patients"])


def codes_matching_text(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the billing codes, of either ICD version, whose title mentions the outcome."""
    icd_codes = open_tables(spark, source)["d_icd_diagnoses"]
    matching_codes = icd_codes.filter(
        contains_phrase("long_title", study.outcome.phrase)
    )
    return matching_codes.select(*codesets.BILLING_CODE_KEY, "long_title")


def diagnosis_labels(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Label each admitted patient by whether an outcome code was billed by their last admission."""
    tables = open_tables(spark, source)
    return labelled(tables, build_admission_index(tables), [study.outcome]).drop(
        INDEX_DATE
    )


def lookback_lab_features(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each patient's latest value per lab in the lookback window of their last admission."""
    tables = open_tables(spark, source)
    index = build_admission_index(tables)
    lab_results = tables["labevents"]
    labs = features.get_lookback_labs(
        lab_results, index, study.labs, study.lookback_days
    )
    return features.labs_to_tall(labs, study.labs)


def lab_feature_matrix(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per admitted patient, with index time, outcome label and a column per lab."""
    tables = open_tables(spark, source)
    index = build_admission_index(tables)
    return with_labs(
        tables["labevents"], labelled(tables, index, [study.outcome]), index, study
    )


def included_patients(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """The rows of ``lab_feature_matrix`` that meet the criteria, with gender and age."""
    tables = open_tables(spark, source)
    matrix = lab_feature_matrix(spark, tables, study)
    return cohorts.apply_criteria(matrix, tables["patients"], study.criteria)


def admission_lab_matrix(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the labelled lab matrix with every admission as an anchor, not only the latest."""
    tables = open_tables(spark, source)
    admissions = tables["admissions"].selectExpr(
        "hadm_id", "subject_id", f"admittime AS {INDEX_DATE}"
    )
    admissions = semi_join(admissions, tables["patients"].select("subject_id"))
    admissions = labelled(tables, admissions, [study.outcome])
    return asof_join(
        admissions.select("hadm_id", "subject_id", INDEX_DATE, study.label),
        features.filter_panel_results(tables["labevents"], study.labs),
        "subject_id",
        "charttime",
        features.result_value_exprs(study.labs),
        study.lookback_days,
    )


def incident_lab_matrix(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the lab matrix with cases anchored at their first outcome admission.

    Anchoring every patient at their latest admission can leak post-diagnosis labs into a case's
    features. This variant prevents that leakage, as the OMOP study does.
    """
    tables = open_tables(spark, source)
    admissions = tables["admissions"]
    patients = tables["patients"]
    cases = billed(tables, [study.outcome])
    index = materialize_if_costly(
        cohorts.get_incident_admissions(admissions, patients, cases, study.label),
        "index",
    )
    return with_labs(tables["labevents"], index, index, study)
