"""Approximate statistics for full tables, from mergeable sketches or the patient sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.codesets import BILLING_CODE_KEY
from cohortloom.operators.summary import describe_variables
from cohortloom.plans import hospital
from cohortloom.plans.designs import expand_to_ancestors
from cohortloom.scratch import materialize
from cohortloom.sources.tables import Source, open_tables
from cohortloom.study import DEFAULT_STUDY, Study

# 2^14 HyperLogLog registers: about 0.8% error in distinct counts, and about 8 kB per sketch.
SKETCH_BITS = 14

# Maximum rank error of a quantile, as a fraction of the group size.
QUANTILE_RANK_ERROR = 0.0005
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_concept_patient_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct persons under each concept in the hierarchy.

    Builds one sketch per diagnosis code and merges the sketches up the hierarchy, which avoids
    duplicating diagnosis rows for each ancestor.
    """
    tables = open_tables(spark, source)
    code_sketches = (
        tables["condition_occurrence"]
        .groupBy("condition_concept_id")
        .agg(F.hll_sketch_agg("person_id", SKETCH_BITS).alias("persons"))
    )
    return (
        expand_to_ancestors(tables, code_sketches)
        .groupBy("ancestor_concept_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("approx_persons"))
    )


def approx_lab_test_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many patients have a value for each lab test, per year and for ``all`` years."""
    lab_results = open_tables(spark, source)["labevents"]
    yearly_sketches = (
        lab_results.filter(
            F.col("valuenum").isNotNull() & F.col("charttime").isNotNull()
        )
        .groupBy("itemid", F.year("charttime").alias("year"))
        .agg(F.hll_sketch_agg("subject_id", SKETCH_BITS).alias("patients"))
    )
    periods = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return (
        yearly_sketches.withColumn("chart_period", periods)
        .groupBy("itemid", "chart_period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients")
        )
    )


def approx_measurement_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quartiles and tail percentiles per test and unit. Each is an observed value."""
    measurements = open_tables(spark, source)["measurement"]
    accuracy = int(1 / QUANTILE_RANK_ERROR)
    quantiles = F.percentile_approx(
        "value_as_number", list(QUANTILES.values()), accuracy
    )
    return (
        measurements.filter(F.col("value_as_number").isNotNull())
        .groupBy("measurement_concept_id", "unit_concept_id")
        .agg(
            F.count("*").alias("value_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def approx_frequent_diagnoses(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Return codes, with titles, that account for at least ``1 / one_in`` of billed diagnoses.

    Codes have low cardinality and their counts are partially aggregated before the shuffle, so a
    sketch would not help. ``approx_rows`` is therefore an exact count.
    """
    tables = open_tables(spark, source)
    counts = (
        tables["diagnoses_icd"]
        .filter(F.col("icd_code").isNotNull() & F.col("icd_version").isNotNull())
        .groupBy(BILLING_CODE_KEY)
        .agg(F.count("*").alias("approx_rows"))
    )
    total = counts.agg(F.sum("approx_rows")).scalar()
    return (
        counts.filter(F.col("approx_rows") * one_in >= total)
        .join(tables["d_icd_diagnoses"], BILLING_CODE_KEY, "left")
        .select(*BILLING_CODE_KEY, "long_title", "approx_rows")
    )


def sampled_cohort_estimates(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate outcome prevalence and lab means from the patient sample, with standard errors."""
    tables = open_tables(spark, source)
    sampled_subjects = materialize(
        hospital.sample_subjects(spark, tables, study), "sample"
    )
    sampled_tables = hospital.filter_to_patients(tables, sampled_subjects)
    matrix = hospital.lab_feature_matrix(spark, sampled_tables, study)
    return describe_variables(
        matrix, {study.label: study.label} | study.lab_columns
    ).select(
        "variable_name",
        F.col("n").alias("sample_n"),
        F.col("mean").alias("estimate"),
        F.try_divide("sd", F.sqrt("n")).alias("std_error"),
    )
