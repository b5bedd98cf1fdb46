"""Data quality audits for silently dropped rows, mixed units and imbalance in cohort builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.statistics import sample_sd
from cohortloom.operators.codesets import filter_valid_concepts
from cohortloom.operators.features import MEASUREMENT_PREFIX
from cohortloom.operators.frames import create_local_dataframe, union_all
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.reshape import FEATURE_NAME
from cohortloom.operators.sizing import materialize_if_costly
from cohortloom.operators.temporal import INDEX_DATE, point_in_time_join
from cohortloom.plans import hospital, omop
from cohortloom.sources.tables import Source, open_tables
from cohortloom.study import DEFAULT_STUDY, Study

# Maps each foreign key column to the table it references.
FOREIGN_KEYS = {
    "visit_occurrence.person_id": "person",
    "condition_occurrence.person_id": "person",
    "measurement.person_id": "person",
    "person.gender_concept_id": "concept",
    "condition_occurrence.condition_concept_id": "concept",
    "measurement.measurement_concept_id": "concept",
    "measurement.unit_concept_id": "concept",
    "admissions.subject_id": "patients",
    "diagnoses_icd.subject_id": "patients",
    "labevents.subject_id": "patients",
    "diagnoses_icd.hadm_id": "admissions",
    "diagnoses_icd.icd_code": "d_icd_diagnoses",
}
PRIMARY_KEYS = {
    "person": "person_id",
    "concept": "concept_id",
    "patients": "subject_id",
    "admissions": "hadm_id",
    "d_icd_diagnoses": "icd_code",
}


def _normalize_key(column: str) -> list[str]:
    """Return SQL expressions for a key as (number, code). ICD keys include the ICD version."""
    if column == "icd_code":
        return ["bigint(icd_version) AS number", "icd_code AS code"]
    return [f"bigint({column}) AS number", "'' AS code"]


def reference_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in which each foreign key is null, unmatched or a deprecated concept.

    Each column is scanned once and aggregated to counts per distinct key before the lookup join.
    """
    tables = open_tables(spark, source)

    def select_foreign_keys(reference_id: int, reference_name: str) -> DataFrame:
        table, column = reference_name.split(".")
        return tables[table].selectExpr(
            f"{reference_id} AS link", *_normalize_key(column)
        )

    def select_primary_keys(table: str, column: str) -> DataFrame:
        deprecated_expr = (
            "invalid_reason IS NOT NULL" if table == "concept" else "false"
        )
        return tables[table].selectExpr(
            f"'{table}' target", f"{deprecated_expr} retired", *_normalize_key(column)
        )

    reference_names = create_local_dataframe(
        spark, enumerate(FOREIGN_KEYS), "link int, reference_name string"
    )
    foreign_keys = union_all(
        select_foreign_keys(*reference) for reference in enumerate(FOREIGN_KEYS)
    )
    primary_keys = union_all(select_primary_keys(*key) for key in PRIMARY_KEYS.items())
    is_null = F.col("number").isNull() | F.col("code").isNull()
    predicates = {
        "row_count": F.lit(True),
        "null_count": is_null,
        "unknown_count": ~is_null & F.col("retired").isNull(),
        "deprecated_count": F.col("retired"),
    }
    counts = (
        foreign_keys.groupBy("link", "number", "code")
        .count()
        .withColumn("target", F.lit(list(FOREIGN_KEYS.values()))[F.col("link")])
        .join(primary_keys, ["target", "number", "code"], "left")
        .groupBy("link")
        .agg(
            *[
                F.sum(F.when(predicate, F.col("count"))).alias(name)
                for name, predicate in predicates.items()
            ]
        )
    )
    return reference_names.join(counts, "link", "left").drop("link").fillna(0)


def lookahead_audit(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count events before, at and after the index date, by table and label.

    Shows how much data the point-in-time filter removes, and how much falls on the index date.
    """
    tables = open_tables(spark, source)
    omop_index = materialize_if_costly(
        omop.patient_index(spark, tables, study), "index"
    )
    hospital_index = hospital.labelled(
        tables, hospital.build_admission_index(tables), [study.outcome]
    )
    group_cols = ["source_table", "label", "timing"]

    def count_patient_events(
        table: str, time_col: str, index: DataFrame, *event_id_cols: str
    ) -> DataFrame:
        key_col, _, label_col = index.columns
        events = tables[table].select(key_col, time_col, *event_id_cols)
        timing = (
            F.when(F.col(time_col) < F.col(INDEX_DATE), "before")
            .when(F.col(time_col) == F.col(INDEX_DATE), "at")
            .when(F.col(time_col) > F.col(INDEX_DATE), "after")
            .otherwise("unknown")
        )
        return (
            join_lookup(events, index, [key_col])
            .groupBy(F.col(label_col).alias("label"), timing.alias("timing"), key_col)
            .agg(
                (
                    F.count_distinct(*event_id_cols) if event_id_cols else F.count("*")
                ).alias("events")
            )
            .withColumn("source_table", F.lit(table))
            .select(*group_cols, "events")
        )

    # Only lab results need deduplication, as they can be redelivered under the same ID.
    event_counts = [
        count_patient_events(
            "condition_occurrence", "condition_start_date", omop_index
        ),
        count_patient_events("measurement", "measurement_date", omop_index),
        count_patient_events(
            "labevents",
            "charttime",
            materialize_if_costly(hospital_index, "index"),
            "labevent_id",
        ),
    ]
    return (
        union_all(event_counts)
        .groupBy(group_cols)
        .agg(F.sum("events").alias("event_count"), F.count("*").alias("patient_count"))
    )


def measurement_unit_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the units and same-named concepts that each measurement feature would combine."""
    tables = open_tables(spark, source)
    feature_names = filter_valid_concepts(tables["concept"]).select(
        F.col("concept_id").alias("measurement_concept_id"),
        F.concat(F.lit(MEASUREMENT_PREFIX), "concept_name").alias(FEATURE_NAME),
    )
    counts_per_unit = (
        tables["measurement"]
        .filter(F.col("value_as_number").isNotNull())
        .groupBy("measurement_concept_id", "unit_concept_id")
        .count()
        .join(feature_names, "measurement_concept_id")
    )
    concept_stats = counts_per_unit.groupBy(FEATURE_NAME).agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("measurement_concept_id").alias("concept_count"),
    )
    unit = F.col("unit_concept_id")
    row_count = F.col("rows")
    frequency_sort_key = F.struct(-row_count, unit.isNull(), unit)
    unit_stats = (
        counts_per_unit.groupBy(FEATURE_NAME, unit)
        .agg(F.sum("count").alias("rows"))
        .groupBy(FEATURE_NAME)
        .agg(
            F.count("*").alias("unit_count"),
            F.min_by(unit, frequency_sort_key).alias("main_unit_concept_id"),
            (F.sum(row_count) - F.max(row_count)).alias("other_unit_rows"),
        )
    )
    return concept_stats.join(unit_stats, FEATURE_NAME)


def observation_window_balance(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare pre-index history for cases and controls, whose index date definitions differ."""
    tables = open_tables(spark, source)
    index = omop.build_listed_index(tables, study)
    visits = tables["visit_occurrence"].select("person_id", "visit_start_date")
    history = (
        point_in_time_join(
            visits, index.drop("is_target"), "person_id", "visit_start_date"
        )
        .groupBy("person_id")
        .agg(
            F.max(F.datediff(INDEX_DATE, "visit_start_date")).alias("days"),
            F.count("*").alias("visits"),
        )
    )
    # Spark's median keeps one counter per distinct value. The date range bounds that cardinality.
    return (
        index.join(history, "person_id", "left")
        .groupBy("is_target")
        .agg(
            F.count("*").alias("person_count"),
            F.count("days").alias("with_history"),
            F.avg("days").alias("mean_days"),
            sample_sd(F.col("days")).alias("sd_days"),
            F.median("days").alias("median_days"),
            F.avg(F.coalesce("visits", F.lit(0))).alias("mean_visits"),
        )
    )
