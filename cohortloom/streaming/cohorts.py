"""Streaming jobs that incrementally update cohort index dates and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.operators import cohorts
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import lookup_by_keys
from cohortloom.operators.temporal import INDEX_DATE, latest_non_null
from cohortloom.plans import hospital, omop
from cohortloom.scratch import materialize
from cohortloom.session import run_concurrently
from cohortloom.sources.store import TableStore, Transaction
from cohortloom.sources.tables import Tables
from cohortloom.streaming.feed import Feed, start_merge_stream
from cohortloom.study import DEFAULT_STUDY, Study

PATIENT_INDEX = "live_patient_index"
DIAGNOSIS_LABELS = "live_diagnosis_labels"

_ADMISSIONS = f"{DIAGNOSIS_LABELS}_admissions"
_BILLED = f"{DIAGNOSIS_LABELS}_billed"
_TIMELINES = f"{DIAGNOSIS_LABELS}_timelines"


def keep_patient_index(
    store: TableStore, feed: Feed, static: Tables, study: Study = DEFAULT_STUDY
) -> StreamingQuery:
    """Start a stream that updates each person's index date and label from visits and diagnoses.

    Every person starts as a control with a null index date. The streaming state holds two dates
    per person, and each micro-batch upserts only the affected persons.
    """
    spark = store.spark
    person_df = static["person"].select("person_id", F.lit(True).alias("listed"))
    if PATIENT_INDEX not in store:
        initial_df = person_df.selectExpr(
            "*", "date(NULL) AS onset", "date(NULL) AS last_visit"
        )
        store.replace(PATIENT_INDEX, cohorts.assign_index_dates(initial_df))
    codes_df = materialize(omop.get_case_codes(static, study), "codes")
    diagnoses_df = cohorts.get_outcome_diagnoses(
        feed.read(spark, "condition_occurrence"), codes_df
    )
    milestones_df = cohorts.aggregate_person_milestones(
        feed.read(spark, "visit_occurrence"), diagnoses_df
    )

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        updates_df = materialize(batch_df, "touched")
        matched_persons_df = lookup_by_keys(person_df, updates_df.select("person_id"))
        index_df = cohorts.assign_index_dates(
            updates_df.join(matched_persons_df, "person_id", "left")
        )
        txn.upsert(PATIENT_INDEX, index_df, ["person_id"])

    return start_merge_stream(
        store, PATIENT_INDEX, feed, milestones_df, merge_batch, output_mode="update"
    )


def keep_diagnosis_labels(
    store: TableStore, feed: Feed, static: Tables, study: Study = DEFAULT_STUDY
) -> StreamingQuery:
    """Start a stream that updates each patient's index admission and diagnosis label.

    A diagnosis can arrive at any time before or after its admission, so neither can be evicted.
    The required columns of both are kept in stored tables rather than in streaming state.
    Each micro-batch looks up only the admissions and patients it references.
    """
    spark = store.spark
    admissions_df = feed.read(spark, "admissions").select(
        "subject_id", "hadm_id", "admittime"
    )
    streaming_tables = static.replacing(diagnoses_icd=feed.read(spark, "diagnoses_icd"))
    diagnoses_df = hospital.billed(streaming_tables, [study.outcome]).select(
        "subject_id", "hadm_id"
    )

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        has_admission = F.col("admittime").isNotNull()
        batch_admissions_df = batch_df.filter(has_admission).select(
            admissions_df.columns
        )
        batch_diagnoses_df = batch_df.filter(~has_admission).select(
            diagnoses_df.columns
        )
        new_admissions_df, new_diagnoses_df = run_concurrently(
            spark,
            [
                lambda: txn.append(_ADMISSIONS, batch_admissions_df, "hadm_id"),
                lambda: txn.append(_BILLED, batch_diagnoses_df, "hadm_id"),
            ],
        )
        matched_admissions_df = lookup_by_keys(
            txn.read(_ADMISSIONS), new_diagnoses_df.select("hadm_id").distinct()
        )
        matched_diagnoses_df = lookup_by_keys(
            txn.read(_BILLED), new_admissions_df.select("hadm_id")
        )
        onset_dfs = [
            _get_onsets(new_diagnoses_df, matched_admissions_df),
            _get_onsets(matched_diagnoses_df, new_admissions_df),
        ]
        timelines_df = materialize(
            _build_timelines([new_admissions_df, *onset_dfs]), "touched"
        )
        affected_ids_df = timelines_df.select("subject_id")
        if _TIMELINES in txn:
            timelines_df = _build_timelines(
                [timelines_df, lookup_by_keys(txn.read(_TIMELINES), affected_ids_df)]
            )
        matched_patients_df = lookup_by_keys(
            static["patients"].select("subject_id"), affected_ids_df
        )
        labels_df = (
            timelines_df.filter(has_admission)
            .join(matched_patients_df, "subject_id", "left_semi")
            .select(
                "subject_id",
                F.col("hadm_id").alias("index_visit_id"),
                F.col("admittime").alias(INDEX_DATE),
                F.when(F.col("onset") <= F.col("admittime"), 1)
                .otherwise(0)
                .alias(study.label),
            )
        )
        run_concurrently(
            spark,
            [
                lambda: txn.upsert(_TIMELINES, timelines_df, ["subject_id"]),
                lambda: txn.upsert(DIAGNOSIS_LABELS, labels_df, ["subject_id"]),
            ],
        )

    return start_merge_stream(
        store,
        DIAGNOSIS_LABELS,
        feed,
        union_all([admissions_df, diagnoses_df]),
        merge_batch,
    )


def _get_onsets(diagnoses_df: DataFrame, admissions_df: DataFrame) -> DataFrame:
    """Return each diagnosis's admission time as its ``onset``.

    The join key is ``hadm_id`` alone, so the admission may belong to a different patient.
    """
    admit_times_df = admissions_df.select("hadm_id", F.col("admittime").alias("onset"))
    return diagnoses_df.join(admit_times_df, "hadm_id").select("subject_id", "onset")


def _build_timelines(dfs: list[DataFrame]) -> DataFrame:
    """Return each patient's latest admission and earliest ``onset``, which determine the label."""
    return (
        union_all(dfs)
        .groupBy("subject_id")
        .agg(
            latest_non_null("admittime", F.col("hadm_id"))["value"].alias("hadm_id"),
            F.max("admittime").alias("admittime"),
            F.min("onset").alias("onset"),
        )
    )
