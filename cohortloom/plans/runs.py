"""End-to-end runs of one or both studies, from input tables to a summary of the stored matrix.

A run builds only missing or stale tables, so rerunning it resumes an interrupted run. Each run
raises ``MissingInputError`` up front if a required table or column is missing, and ``RunStopped``
when it reaches a table in ``stop_before``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.codesets import deduplicate_concepts
from cohortloom.operators.frames import create_local_dataframe, union_all
from cohortloom.operators.profile import count_table_rows
from cohortloom.operators.summary import sort_report
from cohortloom.plans import hospital, omop, stages
from cohortloom.plans.jobs import count_stored_cases
from cohortloom.plans.stages import RunStopped, StudyRun, with_lab_columns
from cohortloom.reports.summaries import summarize_lab_matrix, summarize_omop_matrix
from cohortloom.session import run_concurrently
from cohortloom.sources.files import HadoopFileSystem
from cohortloom.sources.schemas import VOCABULARY_SCHEMAS
from cohortloom.sources.store import Snapshot, TableStore
from cohortloom.sources.tables import Source, Tables, open_tables
from cohortloom.study import DEFAULT_STUDY, Criteria, Study
from cohortloom.vocabulary.loads import create_tables, try_publish_release

OMOP, HOSPITAL = BOTH = "omop", "hospital"
SUMMARIES = {OMOP: "omop_cohort_summary", HOSPITAL: "lab_cohort_summary"}

EXAMPLE_CRITERIA = MappingProxyType(
    {"default": Criteria(), "adult_women": Criteria(min_age=18, max_age=89, gender="F")}
)

_INPUT_COLUMNS = {OMOP: omop.INPUT_COLUMNS, HOSPITAL: hospital.INPUT_COLUMNS}
_DEFAULT_STOP_BEFORE = (stages.WIDE_MATRIX, stages.LAB_MATRIX)


@dataclass(frozen=True)
class StudyResults:
    """The store snapshot after a completed run, and the names of the tables the run built."""

    stored: Snapshot
    built: list[str]

    def summary(self, which: str) -> DataFrame:
        """Return the stored cohort summary for the given study."""
        return sort_report(self.stored.read(SUMMARIES[which]))


def run_studies(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
    sampled: bool = False,
    stop_before: Collection[str] = (),
    which: Collection[str] = BOTH,
) -> StudyResults:
    """Run the studies in ``which``, writing to one store. Each requires only its own inputs."""
    tables = open_tables(spark, source)
    store = TableStore(spark, out_dir)
    tables.require(
        {
            table: columns
            for name in which
            for table, columns in _INPUT_COLUMNS[name].items()
        }
    )
    run = StudyRun(tables, store, study, resume=True, stop_before=stop_before)

    def build_and_summarize(name: str) -> None:
        if name == OMOP:
            persons = run.omop_matrix().select(omop.get_person_columns(study))
            summary = summarize_omop_matrix(persons, tables["concept"], study)
        else:
            run.lab_matrix(sampled)
            summary = summarize_lab_matrix(
                with_lab_columns(run.filtered_matrix(), study), study
            )
        store.replace(SUMMARIES[name], summary)

    run_concurrently(spark, [partial(build_and_summarize, name) for name in which])
    return StudyResults(store.snapshot(), run.built)


def _run_with_restart(
    run: Callable[..., StudyResults], stop_before: Collection[str]
) -> StudyResults:
    """Interrupt a run at ``stop_before`` to simulate an outage, then resume it."""
    with suppress(RunStopped):
        return run(stop_before=stop_before)
    return run()


def study_run_with_restart(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    stop_before: Collection[str] = _DEFAULT_STOP_BEFORE,
) -> DataFrame:
    """Interrupt and resume both studies to test recovery, then summarize the stored tables."""
    tables = open_tables(spark, source)
    root = TableStore(spark, out_dir).root
    results = _run_with_restart(
        partial(run_studies, spark, tables, root, study), stop_before
    )
    return summarize_study_tables(results.stored, study)


def hospital_study_run(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    criteria: Mapping[str, Criteria] = EXAMPLE_CRITERIA,
    sampled: bool = False,
    stop_before: Collection[str] = _DEFAULT_STOP_BEFORE,
) -> DataFrame:
    """Run the hospital study with a restart, and summarize its cohort for each set of criteria.

    Changing the criteria rebuilds only the filtered matrix. The store retains the result for the
    last set.
    """
    tables = open_tables(spark, source)
    root = TableStore(spark, out_dir).root
    summaries = []
    for name, inclusion_criteria in criteria.items():
        study_variant = replace(study, criteria=inclusion_criteria)
        run = partial(
            run_studies, spark, tables, root, study_variant, sampled, which=[HOSPITAL]
        )
        results = _run_with_restart(run, () if summaries else stop_before)
        summaries.append(
            results.summary(HOSPITAL).select(F.lit(name).alias("criteria"), "*")
        )
    return union_all(summaries)


class _TablesWithVocabulary(Tables):
    """Clinical tables combined with a store's vocabulary, with concepts deduplicated."""

    def __init__(self, clinical: Tables, snapshot: Snapshot) -> None:
        super().__init__(
            clinical.__getitem__,
            concept=deduplicate_concepts(snapshot.read("concept")),
            concept_ancestor=snapshot.read("concept_ancestor"),
        )
        self._clinical, self._stored = clinical, snapshot

    def signature(self, name: str) -> list | None:
        is_vocabulary = name in VOCABULARY_SCHEMAS
        return (
            self._stored.folders(name)
            if is_vocabulary
            else self._clinical.signature(name)
        )


def _load_release_if_changed(store: TableStore, release_dir: str) -> bool:
    """Load a release if its files differ from the last attempt. Return whether it was accepted."""
    fs = HadoopFileSystem(store.spark)
    signature = fs.signature(release_dir) if fs.exists(release_dir) else []
    metadata = store.snapshot().notes("concept")
    if metadata.get("tried") == signature:
        return metadata["accepted"]
    accepted = try_publish_release(store, release_dir)
    with store.update() as update:
        update.note("concept", tried=signature, accepted=accepted)
    return accepted


def omop_study_run(
    spark: SparkSession,
    source: Source,
    release_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    stop_before: Collection[str] = _DEFAULT_STOP_BEFORE,
) -> DataFrame:
    """Load a downloaded vocabulary release and run the OMOP study on it, with a restart.

    If the files in ``release_dir`` are rejected, the study falls back to the store's existing
    vocabulary, or to the input vocabulary if there is none. The report has one row per metric, all
    from the stored tables, in four sections: ``load`` (whether the release was accepted), ``rows``
    (row count per table), ``cases`` and ``summary``.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, out_dir)

    def run(stop_before: Collection[str] = ()) -> StudyResults:
        create_tables(store, tables)
        _load_release_if_changed(store, release_dir)
        inputs = _TablesWithVocabulary(tables, store.snapshot())
        return run_studies(
            spark, inputs, store.root, study, stop_before=stop_before, which=[OMOP]
        )

    results = _run_with_restart(run, stop_before)
    snapshot = results.stored
    case_counts = count_stored_cases(results.stored, study)
    load_status = [("accepted", int(_load_release_if_changed(store, release_dir)))]
    stored_tables = {
        name: snapshot.read(name) for name in (*VOCABULARY_SCHEMAS, *stages.OMOP_TABLES)
    }
    metrics = {
        "load": create_local_dataframe(spark, load_status, "item string, figure int"),
        "rows": count_table_rows(stored_tables).drop("column_count"),
        "cases": case_counts.unpivot([], case_counts.columns, "item", "figure"),
    }
    summary = results.summary(OMOP).selectExpr(
        "'summary' AS section",
        "variable_name AS item",
        "category_value",
        "omop_concept_id",
        "metric_mean_or_count",
        "metric_sd_or_proportion",
    )
    sections = [
        df.toDF("item", "figure").selectExpr(
            f"'{section}' AS section", "item", "string(figure) AS metric_mean_or_count"
        )
        for section, df in metrics.items()
    ]
    return union_all([summary, *sections])


def summarize_study_tables(
    snapshot: Snapshot, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the rows, distinct patients and cases (if labelled) in each stored study table."""
    table_names = [name for name in stages.STUDY_TABLES if name in snapshot]
    table_metadata, patient_dfs = [], []
    for position, name in enumerate(table_names):
        df = snapshot.read(name)
        key_col = "person_id" if "person_id" in df.columns else "subject_id"
        label_col = next(
            (c for c in ("is_target", study.label) if c in df.columns), None
        )
        table_metadata.append((position, name, label_col is not None))
        patient_dfs.append(
            df.selectExpr(
                f"{position} AS at",
                f"{key_col} AS patient",
                f"{label_col or 0} AS flag",
            )
        )
    counts = (
        union_all(patient_dfs)
        .groupBy("at")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("patient").alias("patient_count"),
            F.sum("flag").alias("case_count"),
        )
    )
    return (
        create_local_dataframe(
            snapshot.spark,
            table_metadata,
            "at int, table_name string, labelled boolean",
        )
        .join(counts, "at", "left")
        .fillna(0)
        .withColumn("case_count", F.when(F.col("labelled"), F.col("case_count")))
        .drop("at", "labelled")
    )
