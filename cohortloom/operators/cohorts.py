"""Cohort membership, index date assignment and case/control labelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.codesets import BILLING_CODE_KEY
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.sizing import materialize_if_costly
from cohortloom.operators.temporal import INDEX_DATE, latest_non_null
from cohortloom.study import Criteria


def get_outcome_diagnoses(conditions: DataFrame, codes: DataFrame) -> DataFrame:
    """Return ``person_id`` and ``onset`` date for each condition whose concept is in ``codes``."""
    diagnoses = conditions.select(
        "person_id",
        F.col("condition_start_date").alias("onset"),
        F.col("condition_concept_id").alias("concept_id"),
    )
    return join_lookup(diagnoses, codes, ["concept_id"], "left_semi").select(
        "person_id", "onset"
    )


def aggregate_person_milestones(
    visits: DataFrame, diagnoses: DataFrame, person: DataFrame | None = None
) -> DataFrame:
    """Return the first outcome ``onset`` and the ``last_visit`` for each ``person_id``.

    The sources are unioned and aggregated once rather than joined. This needs a single shuffle
    of at most one row per person per task, and also supports streaming. If ``person`` is given,
    an extra ``listed`` column flags whether the person appears in that table.
    """
    sources = [
        visits.select("person_id", F.col("visit_start_date").alias("last_visit")),
        diagnoses,
    ]
    agg_exprs = [F.min("onset").alias("onset"), F.max("last_visit").alias("last_visit")]
    if person is not None:
        sources.append(person.select("person_id", F.lit(True).alias("listed")))
        agg_exprs.append((F.count("listed") > 0).alias("listed"))
    return union_all(sources).groupBy("person_id").agg(*agg_exprs)


def assign_index_dates(milestones: DataFrame) -> DataFrame:
    """Return ``person_id``, ``index_date`` and ``is_target`` for each cohort member.

    The index date is the onset for cases and the last visit for controls (null if they have no
    visits). Cases are included even if they are missing from the person table.
    """
    is_case = F.col("onset").isNotNull()
    return milestones.filter(is_case | F.col("listed")).select(
        "person_id",
        F.coalesce("onset", "last_visit").alias(INDEX_DATE),
        is_case.cast("int").alias("is_target"),
    )


def get_index_labels(index: DataFrame, label: str) -> DataFrame:
    """Select the person id as ``subject_id`` and the case flag as the given label column."""
    return index.select(
        F.col("person_id").alias("subject_id"), F.col("is_target").alias(label)
    )


def get_latest_admissions(admissions: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return each admitted subject's latest admission as ``index_visit_id`` and ``index_date``.

    Ties on admission time are broken by the largest ``hadm_id``.
    """
    latest_admissions = admissions.groupBy("subject_id").agg(
        latest_non_null("admittime", F.col("hadm_id"))["value"].alias("index_visit_id"),
        F.max("admittime").alias(INDEX_DATE),
    )
    return latest_admissions.join(
        subjects.select("subject_id"), "subject_id", "left_semi"
    )


def get_billed_outcomes(diagnoses: DataFrame, codes: DataFrame) -> DataFrame:
    """Return ``subject_id``, ``hadm_id`` and outcome flags for each diagnosis matching ``codes``.

    The join key includes the ICD version, since a code's meaning can differ between versions.
    """
    billed_codes = diagnoses.select("subject_id", "hadm_id", *BILLING_CODE_KEY)
    return join_lookup(billed_codes, codes, BILLING_CODE_KEY).drop(*BILLING_CODE_KEY)


def with_labels(
    index: DataFrame, billed_outcomes: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Add a 0/1 label per ``get_billed_outcomes`` flag: 1 if billed on or before the index date.

    Diagnoses are dated by joining on ``hadm_id`` alone, even if that admission belongs to another
    subject. Only each subject's earliest onset is used, so the index may have multiple rows per
    subject.
    """
    labels = [
        name
        for name in billed_outcomes.columns
        if name not in ("subject_id", "hadm_id")
    ]
    admission_times = admissions.select("hadm_id", "admittime")
    onsets = (
        join_lookup(
            materialize_if_costly(billed_outcomes, "billed"),
            admission_times,
            ["hadm_id"],
        )
        .groupBy("subject_id")
        .agg(
            *[
                F.min(F.when(F.col(label), F.col("admittime"))).alias(label)
                for label in labels
            ]
        )
    )
    return join_lookup(
        index, materialize_if_costly(onsets, "onsets"), ["subject_id"], "left"
    ).withColumns(
        {
            label: F.when(F.col(label) <= F.col(INDEX_DATE), 1).otherwise(0)
            for label in labels
        }
    )


def get_incident_admissions(
    admissions: DataFrame, subjects: DataFrame, billed_outcomes: DataFrame, label: str
) -> DataFrame:
    """Index cases at their own first outcome admission and controls at their latest admission."""
    join_keys = ["subject_id", "hadm_id"]
    outcome_admissions = (
        billed_outcomes.select(join_keys).distinct().withColumn("_billed", F.lit(True))
    )
    onset = F.min(F.when(F.col("_billed"), F.col("admittime")))
    index = (
        admissions.join(outcome_admissions, join_keys, "left")
        .groupBy("subject_id")
        .agg(
            F.coalesce(onset, F.max("admittime")).alias(INDEX_DATE),
            onset.isNotNull().cast("int").alias(label),
        )
    )
    return index.join(subjects.select("subject_id"), "subject_id", "left_semi")


def meets_criteria(criteria: Criteria) -> Column:
    """Build a filter on ``age`` and ``gender``. A null fails any criterion on that column."""
    predicate = F.lit(True)
    if criteria.min_age is not None:
        predicate &= F.col("age") >= criteria.min_age
    if criteria.max_age is not None:
        predicate &= F.col("age") <= criteria.max_age
    if criteria.gender is not None:
        predicate &= F.col("gender") == criteria.gender
    return predicate


def select_demographics(patients: DataFrame) -> DataFrame:
    """Select ``subject_id``, ``gender`` and ``age``, using ``anchor_age`` as a proxy for age."""
    return patients.select("subject_id", "gender", F.col("anchor_age").alias("age"))


def apply_criteria(
    matrix: DataFrame, patients: DataFrame, criteria: Criteria
) -> DataFrame:
    """Append ``gender`` and ``age`` to a matrix and keep the patients who meet the criteria."""
    return matrix.join(
        select_demographics(patients).filter(meets_criteria(criteria)), "subject_id"
    )
