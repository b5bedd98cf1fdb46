"""The stages of the OMOP study, as lazy DataFrames.

Cases are identified through the concept hierarchy and use their first diagnosis as the index date.
All other persons are controls and use their last visit. All conditions and measurements up to the
index date become features.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators import codesets, cohorts, features
from cohortloom.operators.frames import union_all
from cohortloom.operators.reshape import FEATURE_NAME, FEATURE_VALUE, pivot_features
from cohortloom.operators.sizing import materialize_if_costly
from cohortloom.operators.temporal import INDEX_DATE, get_latest_values
from cohortloom.scratch import materialize
from cohortloom.session import run_concurrently
from cohortloom.sources.tables import Source, Tables, open_tables
from cohortloom.study import DEFAULT_STUDY, Study

# The columns that the study reads, by table.
INPUT_COLUMNS = {
    "person": ["person_id", "gender_concept_id", "year_of_birth"],
    "visit_occurrence": ["person_id", "visit_start_date"],
    "condition_occurrence": [
        "person_id",
        "condition_concept_id",
        "condition_start_date",
    ],
    "measurement": [
        "person_id",
        "measurement_concept_id",
        "measurement_date",
        "value_as_number",
    ],
    "concept": ["concept_id", "concept_name", "standard_concept", "invalid_reason"],
    "concept_ancestor": ["ancestor_concept_id", "descendant_concept_id"],
}


def get_case_codes(tables: Tables, study: Study) -> DataFrame:
    """Return the valid outcome codes used to identify cases."""
    root_id = study.outcome.root_concept_id
    return codesets.get_valid_descendants(
        tables["concept"], tables["concept_ancestor"], root_id
    )


def get_excluded_codes(tables: Tables, study: Study) -> DataFrame:
    """Return all outcome codes, including deprecated ones, to exclude from the features."""
    return codesets.get_descendants(
        tables["concept_ancestor"], study.outcome.root_concept_id
    )


def get_milestones(tables: Tables, codes: DataFrame) -> DataFrame:
    """Return the dates of each person's first diagnosis in ``codes`` and last visit."""
    diagnoses = cohorts.get_outcome_diagnoses(tables["condition_occurrence"], codes)
    return cohorts.aggregate_person_milestones(
        tables["visit_occurrence"], diagnoses, tables["person"]
    )


def build_listed_index(tables: Tables, study: Study) -> DataFrame:
    """Build ``patient_index`` for persons in the person table, materializing it if costly."""
    milestones = get_milestones(tables, get_case_codes(tables, study)).filter("listed")
    return materialize_if_costly(cohorts.assign_index_dates(milestones), "index")


def build_all_features(tables: Tables, index: DataFrame, study: Study) -> DataFrame:
    """Build and union the condition and measurement features for the persons in ``index``."""
    conditions = features.build_condition_features(
        tables["condition_occurrence"],
        tables["concept"],
        index,
        get_excluded_codes(tables, study),
    )
    measurements = features.build_measurement_features(
        tables["measurement"], tables["concept"], index
    )
    return union_all([conditions, measurements])


def build_measurement_cells(tables: Tables, index: DataFrame) -> DataFrame:
    """Build the measurement cells of the matrix, with one value per person and feature name."""
    latest_values = features.build_measurement_features(
        tables["measurement"], tables["concept"], index
    )
    return features.aggregate_feature_cells(latest_values)


def get_person_columns(study: Study) -> list[str]:
    """Return the names of the matrix columns that precede the feature columns."""
    return ["person_id", INDEX_DATE, "year_of_birth", "gender", study.label]


def build_person_attributes(
    tables: Tables, index: DataFrame, study: Study
) -> DataFrame:
    """Join persons to ``index`` for the non-feature columns. Unknown or deprecated gender is null."""
    genders = codesets.filter_valid_concepts(tables["concept"])
    persons = codesets.with_concept_name(
        tables["person"], genders, "gender_concept_id", "gender", "left"
    )
    labelled_index = index.withColumnRenamed("is_target", study.label)
    return persons.join(labelled_index, "person_id").select(get_person_columns(study))


def rename_to_subject_id(tall_df: DataFrame) -> DataFrame:
    """Rename the feature key to ``subject_id``, which derived tables of both studies share."""
    return tall_df.select(
        F.col("person_id").alias("subject_id"), FEATURE_NAME, FEATURE_VALUE
    )


def descendant_concepts(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the outcome code set with concept names and an ``is_valid`` flag."""
    tables = open_tables(spark, source)
    concepts = tables["concept"].select(
        "concept_id", "concept_name", F.col("invalid_reason").isNull().alias("is_valid")
    )
    codes = get_excluded_codes(tables, study).distinct()
    return codes.join(concepts, "concept_id", "left").fillna({"is_valid": False})


def patient_index(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Assign index dates: the first outcome diagnosis for cases, the last visit for controls."""
    tables = open_tables(spark, source)
    return cohorts.assign_index_dates(
        get_milestones(tables, get_case_codes(tables, study))
    )


def case_index(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return only the cases in ``patient_index``, without reading the person or visit tables."""
    tables = open_tables(spark, source)
    diagnoses = cohorts.get_outcome_diagnoses(
        tables["condition_occurrence"], get_case_codes(tables, study)
    )
    first_diagnoses = diagnoses.groupBy("person_id").agg(
        F.min("onset").alias(INDEX_DATE)
    )
    return first_diagnoses.withColumn("is_target", F.lit(1))


def control_index(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return only the controls in ``patient_index``."""
    return patient_index(spark, source, study).filter(F.col("is_target") == 0)


def target_labels(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the 0/1 outcome label for each person in ``patient_index``."""
    return cohorts.get_index_labels(patient_index(spark, source, study), study.label)


def _build_anchors(spark: SparkSession, tables: Tables, study: Study) -> DataFrame:
    return materialize_if_costly(
        patient_index(spark, tables, study).drop("is_target"), "index"
    )


def condition_features(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one feature row per diagnosis up to the index date, excluding outcome codes."""
    tables = open_tables(spark, source)
    anchors = _build_anchors(spark, tables, study)
    excluded_codes = get_excluded_codes(tables, study)
    conditions = tables["condition_occurrence"]
    return rename_to_subject_id(
        features.build_condition_features(
            conditions, tables["concept"], anchors, excluded_codes
        )
    )


def latest_measurements(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each person's most recent value of every measurement as of the index date."""
    tables = open_tables(spark, source)
    anchors = _build_anchors(spark, tables, study)
    measurements = tables["measurement"]
    return rename_to_subject_id(
        features.build_measurement_features(measurements, tables["concept"], anchors)
    )


def tall_features(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return all features in tall format, which has no limit on the number of features."""
    tables = open_tables(spark, source)
    return rename_to_subject_id(
        build_all_features(tables, _build_anchors(spark, tables, study), study)
    )


def omop_wide_matrix(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    feature_names: Iterable[str] | None = None,
) -> DataFrame:
    """Return one row per person with index date, demographics, label and a column per feature.

    Missing features are null, never 0. Pass ``feature_names`` to fix the feature columns, e.g. to
    match a model's training schema. By default, every feature in the data gets a column.
    """
    tables = open_tables(spark, source)
    index = materialize_if_costly(patient_index(spark, tables, study), "index")
    tall_df = build_all_features(tables, index.drop("is_target"), study)
    persons = build_person_attributes(tables, index, study)
    if feature_names is None:
        write_tasks = [
            partial(materialize, persons, "persons"),
            partial(materialize, tall_df, "features"),
        ]
        persons, tall_df = run_concurrently(spark, write_tasks)
    return pivot_features(persons, tall_df, "person_id", feature_names)


def omop_lookback_lab_matrix(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Apply the hospital study's labs and lookback window to OMOP data for comparable features."""
    tables = open_tables(spark, source)
    index = build_listed_index(tables, study)
    panel = features.filter_panel_measurements(
        tables["measurement"], tables["concept"], study.labs
    )
    value_exprs = features.measurement_value_exprs(study.labs)
    labs = get_latest_values(
        panel, index, "person_id", "measurement_date", value_exprs, study.lookback_days
    )
    return index.withColumnRenamed("is_target", study.label).join(
        labs, "person_id", "left"
    )
