"""Resumable pipelines for both studies, in which each stage writes one table to the store."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cohortloom.operators import cohorts, features
from cohortloom.operators.reshape import pivot_features
from cohortloom.operators.temporal import INDEX_DATE
from cohortloom.plans import hospital, omop
from cohortloom.session import run_concurrently
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Tables
from cohortloom.study import Study

log = logging.getLogger(__name__)

# The stored tables of the OMOP study and the hospital study, in dependency order.
PATIENT_INDEX = "patient_index"
TARGET_LABELS = "target_labels"
TALL_FEATURES = "tall_features"
WIDE_MATRIX = "final_ml_matrix"
ADMISSION_INDEX = "p2_cohort_index"
DIAGNOSIS_LABELS = "p2_target_labels"
LAB_FEATURES = "p2_tall_features"
LAB_MATRIX = "p2_final_ml_matrix"
FILTERED_MATRIX = "p2_filtered_ml_matrix"

OMOP_TABLES = (PATIENT_INDEX, TARGET_LABELS, TALL_FEATURES, WIDE_MATRIX)
HOSPITAL_TABLES = (
    ADMISSION_INDEX,
    DIAGNOSIS_LABELS,
    LAB_FEATURES,
    LAB_MATRIX,
    FILTERED_MATRIX,
)
STUDY_TABLES = OMOP_TABLES + HOSPITAL_TABLES


class RunStopped(Exception):
    """Raised when a run reaches a table listed in ``stop_before``."""


@dataclass
class StudyRun:
    """A single run of the studies that reads input tables and writes to a store.

    Each table is stored with a fingerprint of its parameters, input files and upstream tables.
    With ``resume``, tables with an unchanged fingerprint are reused; otherwise every table is
    overwritten. Inputs passed as DataFrames rather than directories cannot be fingerprinted and
    are always treated as changed. ``built`` lists the tables that this run wrote.
    """

    tables: Tables
    store: TableStore
    study: Study
    resume: bool = False
    stop_before: Collection[str] = ()
    built: list[str] = field(default_factory=list)

    def omop_matrix(self) -> DataFrame:
        """Store the four tables of the OMOP study, and return the wide matrix."""
        tables = self.tables
        study = self.study
        spark = self.store.spark
        index = self._stage(
            PATIENT_INDEX,
            lambda: omop.patient_index(spark, tables, study),
            [
                "person",
                "visit_occurrence",
                "condition_occurrence",
                "concept",
                "concept_ancestor",
            ],
            study.outcome.root_concept_id,
        )

        def build_labels() -> DataFrame:
            return cohorts.get_index_labels(index, study.label)

        def build_tall_features() -> DataFrame:
            return omop.rename_to_subject_id(
                omop.build_all_features(tables, index.drop("is_target"), study)
            )

        _, tall_df = run_concurrently(
            spark,
            [
                lambda: self._stage(
                    TARGET_LABELS, build_labels, [PATIENT_INDEX], study.label
                ),
                lambda: self._stage(
                    TALL_FEATURES, build_tall_features, [PATIENT_INDEX, "measurement"]
                ),
            ],
        )

        def build_matrix() -> DataFrame:
            cells = tall_df.withColumnRenamed("subject_id", "person_id")
            return pivot_features(
                omop.build_person_attributes(tables, index, study), cells, "person_id"
            )

        return self._stage(WIDE_MATRIX, build_matrix, [TARGET_LABELS, TALL_FEATURES])

    def lab_matrix(self, sampled: bool = False) -> DataFrame:
        """Store the first four tables of the hospital study, and return the matrix.

        Sampling happens only in the index stage. Downstream tables are built from the stored
        index, so they all cover the same patients.
        """
        tables = self.tables
        study = self.study
        spark = self.store.spark
        subjects = (
            hospital.sample_subjects(spark, tables, study)
            if sampled
            else tables["patients"]
        )
        index = self._stage(
            ADMISSION_INDEX,
            lambda: cohorts.get_latest_admissions(tables["admissions"], subjects),
            ["patients", "admissions"],
            (study.sample_size, study.seed) if sampled else None,
        ).select("subject_id", INDEX_DATE)

        label_params = (study.label, study.outcome.phrase)
        lab_params = (study.labs, study.lookback_days)

        def build_labels() -> DataFrame:
            cohort_tables = (
                hospital.filter_to_patients(tables, index.select("subject_id"))
                if sampled
                else tables
            )
            return hospital.labelled(cohort_tables, index, [study.outcome]).drop(
                INDEX_DATE
            )

        def build_lab_features() -> DataFrame:
            labs = features.get_lookback_labs(tables["labevents"], index, *lab_params)
            return features.labs_to_tall(labs, study.labs)

        label_inputs = [ADMISSION_INDEX, "diagnoses_icd", "d_icd_diagnoses"]
        lab_inputs = [ADMISSION_INDEX, "labevents"]
        stored_labels, tall_df = run_concurrently(
            spark,
            [
                lambda: self._stage(
                    DIAGNOSIS_LABELS, build_labels, label_inputs, label_params
                ),
                lambda: self._stage(
                    LAB_FEATURES, build_lab_features, lab_inputs, lab_params
                ),
            ],
        )

        def build_matrix() -> DataFrame:
            labs = features.labs_to_wide(tall_df, study.labs)
            matrix = index.join(stored_labels, "subject_id").join(
                labs, "subject_id", "left"
            )
            return with_lab_names(matrix, study)

        return self._stage(LAB_MATRIX, build_matrix, [DIAGNOSIS_LABELS, LAB_FEATURES])

    def filtered_matrix(self) -> DataFrame:
        """Apply the inclusion criteria to the stored lab matrix, and store the result."""
        matrix = self.store.read(LAB_MATRIX)
        criteria = self.study.criteria
        return self._stage(
            FILTERED_MATRIX,
            lambda: cohorts.apply_criteria(matrix, self.tables["patients"], criteria),
            [LAB_MATRIX, "patients"],
            criteria,
        )

    def _stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        dependencies: Sequence[str],
        parameters: object = None,
    ) -> DataFrame:
        if name in self.stop_before:
            raise RunStopped(name)
        snapshot = self.store.snapshot()
        signatures = [
            (
                snapshot.folders(table)
                if table in STUDY_TABLES
                else self.tables.signature(table)
            )
            for table in dependencies
        ]
        fingerprint = hashlib.sha256(
            repr((signatures, parameters)).encode()
        ).hexdigest()
        is_current = (
            None not in signatures
            and snapshot.notes(name).get("fingerprint") == fingerprint
        )
        if self.resume and is_current:
            log.info("%s is up to date", name)
            return snapshot.read(name)
        with self.store.update() as update:
            stored_df = update.replace(name, build())
            update.note(name, fingerprint=fingerprint)
        self.built.append(name)
        log.info("stored %s in %s", name, self.store.root)
        return stored_df


def with_lab_names(matrix: DataFrame, study: Study) -> DataFrame:
    """A lab matrix as it is stored, with columns such as ``Urea Nitrogen``."""
    return matrix.withColumnsRenamed({lab.column: lab.name for lab in study.labs})


def with_lab_columns(stored_matrix: DataFrame, study: Study) -> DataFrame:
    """Rename stored lab columns to the names used in query results, such as ``urea_nitrogen``."""
    return stored_matrix.withColumnsRenamed(study.lab_columns)
