"""Incrementally update stored results by rebuilding only the patients affected by a delivery.

A new event can shift an index date, and with it every feature window, so the changes cannot be
derived from the delivered rows alone. Each merge therefore uses ``delivery`` to identify the
affected patients, and the full ``history``, which must include the delivery, to rebuild them.
Merges are idempotent and write only changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.operators import features
from cohortloom.operators.changes import compute_change_set
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import semi_join
from cohortloom.operators.reshape import FEATURE_NAME
from cohortloom.operators.sizing import materialize_if_costly
from cohortloom.operators.temporal import (
    INDEX_DATE,
    point_in_time_join,
    prune_to_anchor_windows,
)
from cohortloom.plans import hospital, omop
from cohortloom.plans.stages import LAB_MATRIX, PATIENT_INDEX, with_lab_names
from cohortloom.scratch import materialize
from cohortloom.session import run_concurrently
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Tables
from cohortloom.study import DEFAULT_STUDY, Study

FEATURE_CELLS = "feature_cells"


def store_lab_matrix(
    store: TableStore, history: Tables, study: Study = DEFAULT_STUDY
) -> None:
    """Store the unsampled lab matrix as the baseline for incremental merges."""
    matrix = hospital.lab_feature_matrix(store.spark, history, study)
    store.replace(LAB_MATRIX, with_lab_names(matrix, study))


def merge_hospital_delivery(
    store: TableStore, history: Tables, delivery: Tables, study: Study = DEFAULT_STUDY
) -> None:
    """Merge new patients, admissions, diagnoses or lab results into the stored lab matrix.

    The ``patients`` table in ``history`` determines which patients are included. For a sampled
    matrix, pass the sample as that table.
    """
    stored_matrix = store.read(LAB_MATRIX)
    affected_dfs = [
        delivery[name]
        for name in ("patients", "admissions", "diagnoses_icd")
        if name in delivery
    ]
    if "admissions" in delivery:
        # An admission also sets the date of diagnoses billed to it under a different patient.
        new_admission_ids = delivery["admissions"].select("hadm_id")
        affected_dfs.append(
            semi_join(hospital.billed(history, [study.outcome]), new_admission_ids)
        )
    if "labevents" in delivery:
        lab_results = features.filter_panel_results(delivery["labevents"], study.labs)
        stored_index = stored_matrix.select("subject_id", INDEX_DATE)
        affected_dfs.append(
            point_in_time_join(
                lab_results,
                stored_index,
                "subject_id",
                "charttime",
                study.lookback_days,
            )
        )
    if not affected_dfs:
        return
    affected_ids = union_all(df.select("subject_id") for df in affected_dfs).distinct()
    affected_ids = materialize(affected_ids, "affected")
    affected_history = hospital.filter_to_patients(history, affected_ids)
    index = hospital.build_admission_index(affected_history)
    pruned_labs = prune_to_anchor_windows(
        history["labevents"], "charttime", index, study.lookback_days
    )
    cohort = hospital.labelled(affected_history, index, [study.outcome])
    rebuilt_matrix = with_lab_names(
        hospital.with_labs(pruned_labs, cohort, index, study), study
    )
    with store.update() as update:
        key_cols = ["subject_id"]
        update.upsert(
            LAB_MATRIX,
            compute_change_set(
                semi_join(stored_matrix, affected_ids), rebuilt_matrix, key_cols
            ),
            key_cols,
        )


def _build_feature_cells(tables: Tables, index: DataFrame, study: Study) -> DataFrame:
    listed_index = index.drop("is_target").join(
        tables["person"], "person_id", "left_semi"
    )
    return features.aggregate_feature_cells(
        omop.build_all_features(
            tables, materialize_if_costly(listed_index, "index"), study
        )
    )


def store_omop_features(
    store: TableStore, history: Tables, study: Study = DEFAULT_STUDY
) -> None:
    """Store the person index and non-null matrix cells as the baseline for incremental merges."""
    with store.update() as update:
        index = update.replace(
            PATIENT_INDEX, omop.patient_index(store.spark, history, study)
        )
        update.replace(FEATURE_CELLS, _build_feature_cells(history, index, study))


def merge_omop_delivery(
    store: TableStore, history: Tables, delivery: Tables, study: Study = DEFAULT_STUDY
) -> None:
    """Merge new persons, visits, diagnoses or measurements into the stored index and cells.

    A late-arriving diagnosis can move an index date earlier, which deletes cells or restores older
    values. Both tables are committed atomically in one version, so readers never see a partial
    update.
    """
    index_inputs = ["person", "visit_occurrence", "condition_occurrence"]
    affected_dfs = [
        delivery[name] for name in [*index_inputs, "measurement"] if name in delivery
    ]
    if not affected_dfs:
        return
    affected_ids = union_all(df.select("person_id") for df in affected_dfs).distinct()
    affected_ids = materialize(affected_ids, "affected")
    affected_history = history.replacing(
        **{name: semi_join(history[name], affected_ids) for name in index_inputs}
    )
    index = materialize(
        omop.patient_index(store.spark, affected_history, study), "index"
    )
    with store.update() as update:

        def upsert_changes(
            name: str, rebuilt_df: DataFrame, key_cols: list[str]
        ) -> None:
            stored_df = semi_join(update.read(name), affected_ids)
            update.upsert(
                name, compute_change_set(stored_df, rebuilt_df, key_cols), key_cols
            )

        cells = _build_feature_cells(history, index, study)
        run_concurrently(
            store.spark,
            [
                lambda: upsert_changes(PATIENT_INDEX, index, ["person_id"]),
                lambda: upsert_changes(
                    FEATURE_CELLS, cells, ["person_id", FEATURE_NAME]
                ),
            ],
        )
