"""Exploratory reports on measurements around the first visit and on lab lookback coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.statistics import sample_sd
from cohortloom.functions.time import in_window
from cohortloom.operators.codesets import get_concept_names
from cohortloom.operators.features import filter_panel_results, result_value_exprs
from cohortloom.operators.frames import join_null_safe, explode_rows, union_all
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranks import exact_median
from cohortloom.operators.reshape import FEATURE_NAME
from cohortloom.operators.sizing import materialize_if_costly
from cohortloom.operators.temporal import (
    INDEX_DATE,
    latest_non_null,
    point_in_time_join,
)
from cohortloom.plans import hospital
from cohortloom.sources.tables import Source, Tables, open_tables
from cohortloom.study import DEFAULT_STUDY, Study

_TEST_KEY = ["measurement_concept_id", "unit_concept_id"]


def _get_early_measurements(tables: Tables, days: int) -> DataFrame:
    """Return measurements dated 0 to ``days`` days after each person's first visit."""
    first_visits = (
        tables["visit_occurrence"]
        .groupBy("person_id")
        .agg(F.min("visit_start_date").alias("first_adm_date"))
    )
    return point_in_time_join(
        tables["measurement"].select(
            "person_id", *_TEST_KEY, "measurement_date", "value_as_number"
        ),
        materialize_if_costly(first_visits, "first-visits"),
        "person_id",
        "measurement_date",
        days_before=0,
        days_after=days,
        anchor_time="first_adm_date",
    )


def first_admission_measurements(
    spark: SparkSession, source: Source, days: int = 2, limit: int = 50
) -> DataFrame:
    """Return the first ``limit`` measurements around a first visit, ordered by person and date.

    Intended for inspecting raw data, so deprecated concepts and null values are retained.
    """
    tables = open_tables(spark, source)
    concept = tables["concept"]
    measurements = materialize_if_costly(_get_early_measurements(tables, days), "early")
    test_names = get_concept_names(
        concept, measurements, "measurement_concept_id", "measurement_name"
    )
    unit_names = get_concept_names(concept, measurements, "unit_concept_id", "unit")
    named_measurements = join_lookup(
        measurements, test_names, ["measurement_concept_id"]
    )
    return (
        join_lookup(named_measurements, unit_names, ["unit_concept_id"], "left")
        .select(
            "person_id",
            "measurement_name",
            "measurement_date",
            "value_as_number",
            "unit",
            "first_adm_date",
        )
        .orderBy(
            "person_id",
            "measurement_date",
            "measurement_name",
            F.asc_nulls_last("value_as_number"),
            F.asc_nulls_last("unit"),
        )
        .limit(limit)
    )


def first_admission_measurement_profile(
    spark: SparkSession, source: Source, days: int = 2
) -> DataFrame:
    """Profile coverage and value distribution per test and unit around all persons' first visits."""
    tables = open_tables(spark, source)
    measurements = _get_early_measurements(tables, days).select(
        "person_id", *_TEST_KEY, "value_as_number"
    )
    measurements = materialize_if_costly(measurements, "early-measurements")
    value = F.col("value_as_number")
    profile = measurements.groupBy(_TEST_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("person_id").alias("person_count"),
        F.count(value).alias("value_count"),
        F.avg(value).alias("mean_value"),
        sample_sd(value).alias("sd_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    concept_names = tables["concept"].selectExpr(
        "concept_id AS measurement_concept_id", "concept_name AS measurement_name"
    )
    medians = exact_median(measurements, _TEST_KEY, "value_as_number")
    total_persons = (
        tables["visit_occurrence"].agg(F.count_distinct("person_id")).scalar()
    )
    return (
        join_null_safe(profile, medians, _TEST_KEY, "left")
        .join(concept_names, "measurement_concept_id")
        .select(
            *_TEST_KEY,
            "measurement_name",
            "row_count",
            "person_count",
            F.try_divide("person_count", total_persons).alias("person_share"),
            "value_count",
            "mean_value",
            "sd_value",
            "min_value",
            F.col("median").alias("median_value"),
            "max_value",
        )
    )


def lookback_window_coverage(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    lookbacks: Sequence[int | None] = (30, 90, 180, 365, None),
) -> DataFrame:
    """Compute each lab's coverage and mean among cases and controls, per lookback window.

    The latest result before the index date is also the latest in every non-empty window, so results
    are read once, without a lower bound. A lookback of ``None`` is reported as ``all``.
    """
    tables = open_tables(spark, source)
    index = hospital.build_admission_index(tables)
    results = filter_panel_results(tables["labevents"], study.labs)
    latest_results = (
        point_in_time_join(results, index, "subject_id", "charttime")
        .groupBy("subject_id")
        .agg(
            *[
                latest_non_null("charttime", v).alias(lab)
                for lab, v in result_value_exprs(study.labs).items()
            ]
        )
    )
    patients = hospital.labelled(tables, index, [study.outcome]).join(
        latest_results, "subject_id", "left"
    )
    # Placeholder rows ensure both labels appear. Their subject_id is null, so they are not counted.
    label_placeholders = spark.range(0, 2, 1, 1).select(
        F.col("id").cast("int").alias(study.label)
    )
    labs = explode_rows(
        {FEATURE_NAME: lab.name, "last": F.col(lab.column)} for lab in study.labs
    )
    windows = explode_rows(
        {
            "lookback": "all" if days is None else str(days),
            "covered": in_window(F.col("last.time"), F.col(INDEX_DATE), days),
        }
        for days in lookbacks
    )
    return (
        union_all([patients, label_placeholders])
        .select("*", labs)
        .select("*", windows)
        .groupBy("lookback", FEATURE_NAME, study.label)
        .agg(
            F.count("subject_id").alias("patient_count"),
            F.count_if("covered").alias("covered_count"),
            F.avg(F.when(F.col("covered"), F.col("last.value"))).alias("mean_value"),
        )
    )
