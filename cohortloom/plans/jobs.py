"""Jobs that write study tables to the table store.

Each job takes the store root as ``out_dir``. If it is omitted, the job writes to a new directory
under the session's shared checkpoint directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.chunks import sort_within_chunks
from cohortloom.operators.frames import union_all
from cohortloom.operators.profile import count_cases, profile_columns
from cohortloom.operators.reshape import unpivot_features
from cohortloom.plans import omop, stages
from cohortloom.plans.stages import StudyRun, with_lab_columns
from cohortloom.plans.updates import store_lab_matrix
from cohortloom.session import setting
from cohortloom.sources.schemas import HOSPITAL_SCHEMAS
from cohortloom.sources.store import Snapshot, TableStore
from cohortloom.sources.tables import Source, open_tables
from cohortloom.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

_SORT_BEFORE_REPARTITION = "spark.sql.execution.sortBeforeRepartition"


def hospital_extract_ingest(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest the five CSV tables of a hospital extract into the store, and profile the results.

    Gzip files are not splittable and do not support column pruning, so they are read only once.
    The five tables are replaced atomically; an invalid value in any leaves all five unchanged.
    Lab results are sorted by ``itemid`` in large chunks, so filters on it can use data skipping.
    """
    tables, store = open_tables(spark, source), TableStore(spark, out_dir)
    tables.require({name: schema.names for name, schema in HOSPITAL_SCHEMAS.items()})
    tables = tables.replacing(
        labevents=sort_within_chunks(tables["labevents"], "itemid")
    )
    # Before a round-robin repartition, Spark would sort a whole large file in one task to make
    # retries deterministic. Files are always read in the same order, so the sort is unnecessary.
    with setting(spark, _SORT_BEFORE_REPARTITION, "false"), store.update() as update:
        update.replace_all({name: tables[name] for name in HOSPITAL_SCHEMAS})
    snapshot = store.snapshot()
    return union_all(
        profile_columns(snapshot.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in HOSPITAL_SCHEMAS
    )


def omop_matrix_build(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Store the OMOP study's four tables, and return the stored matrix unpivoted."""
    store = TableStore(spark, out_dir)
    matrix = StudyRun(open_tables(spark, source), store, study).omop_matrix()
    _log_case_counts(store.snapshot(), study)
    return unpivot_features(matrix, omop.get_person_columns(study))


def _log_case_counts(snapshot: Snapshot, study: Study) -> None:
    counts = count_stored_cases(snapshot, study).first()
    level = logging.INFO if len(set(counts)) == 1 else logging.WARNING
    log.log(
        level, "cases: %d in the index, %d in the labels, %d in the matrix", *counts
    )


def count_stored_cases(snapshot: Snapshot, study: Study) -> DataFrame:
    """Return one row with the case counts of the stored index, labels and wide matrix."""
    table_names = (stages.PATIENT_INDEX, stages.TARGET_LABELS, stages.WIDE_MATRIX)
    return count_cases(*map(snapshot.read, table_names), study.label)


def case_count_reconciliation(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count the cases in the stored index, labels and matrix, building any missing or stale tables.

    The matrix has fewer cases when diagnoses reference persons missing from the person table.
    """
    store = TableStore(spark, out_dir)
    StudyRun(open_tables(spark, source), store, study, resume=True).omop_matrix()
    return count_stored_cases(store.snapshot(), study)


def lab_matrix_build(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Store the hospital study's four tables for a sample of patients, and return the matrix.

    Sampling precedes the join to admissions, so the matrix can have fewer rows than the sample.
    """
    run = StudyRun(open_tables(spark, source), TableStore(spark, out_dir), study)
    return with_lab_columns(run.lab_matrix(sampled=True), study)


def demographic_filter(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Add gender and age to the stored lab matrix, and store the patients who meet the criteria.

    The matrix is built, unsampled, only if it is missing; runs with different criteria reuse it.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, out_dir)
    if stages.LAB_MATRIX not in store:
        store_lab_matrix(store, tables, study)
    return with_lab_columns(StudyRun(tables, store, study).filtered_matrix(), study)
