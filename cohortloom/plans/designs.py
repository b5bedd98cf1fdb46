"""Alternative OMOP study designs: multi-outcome cohorts and time-matched controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.codesets import get_valid_concept_ancestors
from cohortloom.operators.features import (
    measurement_value_exprs,
    filter_panel_measurements,
)
from cohortloom.operators.frames import explode_rows
from cohortloom.operators.joins import prune_lookup, join_lookup
from cohortloom.operators.risk_sets import sample_controls
from cohortloom.operators.temporal import INDEX_DATE, asof_join
from cohortloom.plans.omop import case_index
from cohortloom.scratch import materialize
from cohortloom.sources.tables import Source, Tables, open_tables
from cohortloom.study import DEFAULT_STUDY, Study


def expand_to_ancestors(tables: Tables, rows: DataFrame) -> DataFrame:
    """Expand each row with a valid condition concept to one row per ``ancestor_concept_id``.

    The join fans out by the depth of the hierarchy, so aggregate the input first.
    """
    join_key = "condition_concept_id"
    ancestors = get_valid_concept_ancestors(
        tables["concept"], tables["concept_ancestor"], join_key
    )
    return join_lookup(
        rows,
        prune_lookup(ancestors, tables["condition_occurrence"], join_key),
        [join_key],
    )


def multi_outcome_case_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return cases and first diagnosis dates, treating each concept in the hierarchy as an outcome."""
    tables = open_tables(spark, source)
    person_conditions = (
        tables["condition_occurrence"]
        .groupBy("person_id", "condition_concept_id")
        .agg(
            F.min("condition_start_date").alias("onset"),
            F.count("*").alias("occurrences"),
        )
    )
    return (
        expand_to_ancestors(tables, person_conditions)
        .groupBy(F.col("ancestor_concept_id").alias("outcome_concept_id"), "person_id")
        .agg(
            F.min("onset").alias(INDEX_DATE),
            F.sum("occurrences").alias("occurrence_count"),
        )
    )


def risk_set_controls(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """For each case, sample a control who was under observation and outcome-free on its index date.

    A person is at risk from their first visit until their last visit or the day before their
    diagnosis, whichever is earlier. Future cases are eligible, and no case is in its own risk set.
    """
    tables = open_tables(spark, source)
    observation_periods = (
        tables["visit_occurrence"]
        .groupBy("person_id")
        .agg(
            F.min("visit_start_date").alias("first"),
            F.max("visit_start_date").alias("last"),
        )
    )
    persons = materialize(
        tables["person"]
        .select("person_id")
        .join(observation_periods, "person_id", "left")
        .join(case_index(spark, tables, study).drop("is_target"), "person_id", "left"),
        "observation",
    )
    cases = persons.select(F.col("person_id").alias("case_id"), INDEX_DATE).dropna()
    risk_periods = persons.select(
        F.col("person_id").alias("control_id"),
        F.col("first").alias("first_day"),
        F.least("last", F.date_sub(INDEX_DATE, 1)).alias("last_day"),
    )
    return sample_controls(cases, risk_periods, study.seed)


def risk_set_lab_matrix(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build a nested case-control matrix, with each pair's labs as of the same date.

    In the unmatched matrix, controls are anchored later than cases and so have more history. Here
    both rows of a pair share a ``case_id`` and look back from the case's index date. Cases with an
    empty risk set have no control and are dropped.
    """
    tables = open_tables(spark, source)
    pairs = risk_set_controls(spark, tables, study).filter(
        F.col("control_id").isNotNull()
    )
    member_rows = explode_rows(
        {"person_id": F.col(id_col), INDEX_DATE: F.col(INDEX_DATE), study.label: label}
        for id_col, label in (("case_id", 1), ("control_id", 0))
    )
    return asof_join(
        pairs.select("case_id", member_rows),
        filter_panel_measurements(tables["measurement"], tables["concept"], study.labs),
        "person_id",
        "measurement_date",
        measurement_value_exprs(study.labs),
        study.lookback_days,
    )
