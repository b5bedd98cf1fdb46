"""Summary statistics and comparisons for the OMOP and hospital cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.demographics import (
    HOSPITAL_GENDERS,
    OMOP_GENDERS,
    age_at_index,
    decade,
    female,
)
from cohortloom.functions.statistics import moments, percent
from cohortloom.operators import cohorts, summary
from cohortloom.operators.codesets import get_standard_ids_by_name
from cohortloom.operators.features import MEASUREMENT_PREFIX, build_measurement_features
from cohortloom.operators.frames import explode_rows
from cohortloom.operators.reshape import FEATURE_NAME, FEATURE_VALUE
from cohortloom.operators.summary import (
    CATEGORICAL,
    CONTINUOUS,
    DEMOGRAPHICS,
    LAB_FEATURE,
    TARGET,
    Variable,
)
from cohortloom.operators.temporal import INDEX_DATE
from cohortloom.plans import hospital, omop, stages
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Source, open_tables
from cohortloom.study import (
    ATRIAL_FIBRILLATION,
    DEFAULT_STUDY,
    Criteria,
    Outcome,
    Study,
)

OUTCOME_LABELS = "outcome_labels"

GENDER = Variable(DEMOGRAPHICS, "Gender", CATEGORICAL, "gender")

RELATED_OUTCOMES = (
    ATRIAL_FIBRILLATION,
    Outcome("target_heart_failure", "heart failure"),
    Outcome("target_kidney_disease", "kidney disease"),
)

# Attrition steps are cumulative: each keeps the patients who pass it and all previous steps.
ATTRITION_STEPS = (
    ("age_known", Criteria(min_age=0)),
    ("female", Criteria(gender="F")),
    ("adult", Criteria(min_age=18)),
    ("age_up_to_89", Criteria(max_age=89)),
)


def summarize_omop_matrix(
    matrix: DataFrame, concept: DataFrame, study: Study
) -> DataFrame:
    """Summarise birth year, gender and outcome of an OMOP matrix, annotated with concept ids.

    Gender concept ids are looked up by name, so they may differ from those in the person records.
    """
    report = summary.summarize(
        matrix,
        [
            Variable(DEMOGRAPHICS, "Year of Birth", CONTINUOUS, "year_of_birth"),
            GENDER,
            Variable(
                TARGET, f"{study.outcome.title} (Target)", CATEGORICAL, study.label
            ),
        ],
    )
    gender = F.when(F.col("variable_name") == GENDER.name, F.lower("category_value"))
    root_concept_id = F.when(
        F.col("variable_role") == TARGET, study.outcome.root_concept_id
    )
    concept_id = F.coalesce(root_concept_id, "matched_concept_id").alias(
        "omop_concept_id"
    )
    role_col, name_col, *other_cols = report.columns
    annotated = report.join(
        get_standard_ids_by_name(concept), gender == F.col("match_name"), "left"
    )
    return summary.sort_report(
        annotated.select(role_col, name_col, concept_id, *other_cols)
    )


def summarize_lab_matrix(matrix: DataFrame, study: Study) -> DataFrame:
    """Summarise age, gender, labels and labs of a filtered hospital matrix."""
    variables = [
        Variable(DEMOGRAPHICS, "Anchor Age", CONTINUOUS, "age"),
        GENDER,
        *summary.get_target_variables(matrix),
        *[
            Variable(LAB_FEATURE, lab.name, CONTINUOUS, lab.column)
            for lab in study.labs
        ],
    ]
    return summary.sort_report(summary.summarize(matrix, variables))


def standard_concept_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Map each lower-cased standard concept name to one concept id, for annotating reports."""
    return get_standard_ids_by_name(open_tables(spark, source)["concept"])


def omop_cohort_summary(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarise the OMOP cohort, the reference against which other cohorts are matched.

    Uses the stored wide matrix if the table store at ``out_dir`` has one.
    """
    tables = open_tables(spark, source)
    if (persons := _stored(spark, out_dir, stages.WIDE_MATRIX)) is None:
        persons = omop.build_person_attributes(
            tables, omop.build_listed_index(tables, study), study
        )
    persons = persons.select(omop.get_person_columns(study))
    return summarize_omop_matrix(persons, tables["concept"], study)


def lab_cohort_summary(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarise the hospital patients who meet the inclusion criteria.

    Uses the stored filtered matrix, sampled or not, if the table store at ``out_dir`` has one.
    """
    if (matrix := _stored(spark, out_dir, stages.FILTERED_MATRIX)) is None:
        matrix = hospital.included_patients(spark, source, study)
    return summarize_lab_matrix(stages.with_lab_columns(matrix, study), study)


def _stored(spark: SparkSession, out_dir: str | None, name: str) -> DataFrame | None:
    if out_dir and name in (snapshot := TableStore(spark, out_dir).snapshot()):
        return snapshot.read(name)
    return None


def multi_target_summary(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    outcomes: Sequence[Outcome] = RELATED_OUTCOMES,
) -> DataFrame:
    """Store a label per outcome for every admitted patient, and count each label's values."""
    tables = open_tables(spark, source)
    labels = hospital.labelled(
        tables, hospital.build_admission_index(tables), outcomes
    ).drop(INDEX_DATE)
    stored_labels = TableStore(spark, out_dir).replace(OUTCOME_LABELS, labels)
    return summary.compute_summary_stats(
        stored_labels, summary.get_target_variables(stored_labels)
    ).selectExpr(
        "variable_name",
        "int(category_value) AS label",
        "patient_count",
        "percent_of_cohort",
    )


def cohort_comparison(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare age, gender, outcome and labs of the two cohorts using standardised differences."""
    tables = open_tables(spark, source)
    index = omop.build_listed_index(tables, study)
    panel_concepts = tables["concept"].filter(
        F.col("concept_name").isin(*study.lab_columns)
    )
    labs = (
        build_measurement_features(
            tables["measurement"], panel_concepts, index.drop("is_target")
        )
        .groupBy("person_id")
        .pivot(FEATURE_NAME, [MEASUREMENT_PREFIX + name for name in study.lab_columns])
        .agg(F.max(FEATURE_VALUE))
        .toDF("person_id", *study.lab_columns.values())
    )
    persons = omop.build_person_attributes(tables, index, study).join(
        labs, "person_id", "left"
    )
    persons = persons.withColumns(
        {"age": age_at_index(), "female": female(OMOP_GENDERS)}
    )
    patients = hospital.included_patients(spark, tables, study)
    patients = patients.withColumn("female", female(HOSPITAL_GENDERS))
    variables = {
        name: name for name in ("age", "female", study.label)
    } | study.lab_columns
    return summary.compare_cohort_variables(persons, patients, variables)


def inclusion_attrition(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    steps: Sequence[tuple[str, Criteria]] = ATTRITION_STEPS,
) -> DataFrame:
    """Count the patients and cases remaining after each inclusion criterion, in a single pass."""
    tables = open_tables(spark, source)
    labels = hospital.diagnosis_labels(spark, tables, study)
    patients = cohorts.select_demographics(tables["patients"]).join(
        labels, "subject_id", "left"
    )
    step_names = ["all", "admitted"]
    predicates = [F.lit(True), F.col(study.label).isNotNull()]
    for name, criteria in steps:
        step_names.append(name)
        predicates.append(predicates[-1] & cohorts.meets_criteria(criteria))
    is_case = F.col(study.label) == 1
    counts = patients.agg(
        F.array([F.count_if(predicate) for predicate in predicates]).alias("left"),
        F.array([F.count_if(predicate & is_case) for predicate in predicates]).alias(
            "cases"
        ),
    )
    return counts.select(
        explode_rows(
            {
                "step_no": i + 1,
                "criterion": name,
                "remaining": F.col("left")[i],
                "removed": F.col("left")[max(i - 1, 0)] - F.col("left")[i],
                "case_count": F.col("cases")[i],
            }
            for i, name in enumerate(step_names)
        )
    )


def stratified_lab_summary(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise lab values for cases and controls, stratified by gender and age decade."""
    strata_cols = ["gender", "age_decade", study.label]
    lab_stats = [
        F.struct(
            F.lit(name).alias(FEATURE_NAME),
            F.count("*").alias("of"),
            *moments(F.col(column)),
        )
        for name, column in study.lab_columns.items()
    ]
    return (
        hospital.included_patients(spark, source, study)
        .withColumn("age_decade", decade(F.col("age")))
        .groupBy(strata_cols)
        .agg(F.array(lab_stats).alias("labs"))
        .select(*strata_cols, F.inline("labs"))
        .toDF(
            *strata_cols,
            FEATURE_NAME,
            "patient_count",
            "value_count",
            "mean_value",
            "sd_value",
        )
    )


def lab_missingness_patterns(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the patients in the lab matrix by outcome and combination of non-null labs."""
    flags = [
        F.col(lab.column).isNotNull().alias(f"has_{lab.column}") for lab in study.labs
    ]
    patterns = (
        hospital.lab_feature_matrix(spark, source, study)
        .groupBy(study.label, *flags)
        .agg(F.count("*").alias("patient_count"))
    )
    label_total = F.sum("patient_count").over(Window.partitionBy(study.label))
    return patterns.withColumn(
        "percent_of_label", percent(F.col("patient_count"), label_total)
    )
