"""Screening of candidate OMOP features for association with the outcome and with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.statistics import moments, standardized_difference
from cohortloom.operators import features
from cohortloom.operators.correlation import compute_pairwise_correlations
from cohortloom.operators.ranks import area_under_curve
from cohortloom.operators.reshape import FEATURE_NAME, FEATURE_VALUE
from cohortloom.operators.sizing import materialize_if_costly
from cohortloom.plans import omop
from cohortloom.plans.designs import expand_to_ancestors
from cohortloom.sources.tables import Source, open_tables
from cohortloom.study import DEFAULT_STUDY, Study


def _count_with_label(label: int) -> Column:
    return F.count_if(F.col("is_target") == label)


def measurement_screening(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each measurement's univariate case/control separation among persons who have it."""
    tables = open_tables(spark, source)
    feature_values = omop.build_measurement_cells(
        tables, omop.build_listed_index(tables, study)
    )
    feature_values = materialize_if_costly(feature_values.drop("person_id"), "cells")
    value = F.col(FEATURE_VALUE)
    label = F.col("is_target")
    group_stats = feature_values.groupBy(FEATURE_NAME).agg(
        *moments(F.when(label == 1, value), "case_"),
        *moments(F.when(label == 0, value), "control_"),
    )
    return group_stats.withColumn(
        "std_difference", standardized_difference("case_", "control_")
    ).join(
        area_under_curve(feature_values, [FEATURE_NAME], FEATURE_VALUE, "is_target"),
        FEATURE_NAME,
    )


def measurement_correlations(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute pairwise correlations between measurement features to identify redundant ones."""
    tables = open_tables(spark, source)
    feature_values = omop.build_measurement_cells(
        tables, omop.build_listed_index(tables, study).drop("is_target")
    )
    return compute_pairwise_correlations(feature_values, "person_id").withColumnRenamed(
        "n", "person_count"
    )


def condition_screening(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the 2x2 contingency table and odds ratio of each prior condition against the outcome.

    Adds 0.5 to each cell (Haldane-Anscombe correction) so that the odds ratio is always defined.
    """
    tables = open_tables(spark, source)
    index = omop.build_listed_index(tables, study)
    conditions = features.build_condition_features(
        tables["condition_occurrence"],
        tables["concept"],
        index,
        omop.get_excluded_codes(tables, study),
    )
    label_counts = F.struct(
        _count_with_label(1).alias("cases"), _count_with_label(0).alias("controls")
    )
    contingency_table = (
        conditions.distinct()
        .groupBy(FEATURE_NAME)
        .agg(label_counts.alias("having"))
        .withColumn("everyone", index.agg(label_counts).scalar())
        .select(
            FEATURE_NAME,
            F.col("having.cases").alias("cases_with"),
            (F.col("everyone.cases") - F.col("having.cases")).alias("cases_without"),
            F.col("having.controls").alias("controls_with"),
            (F.col("everyone.controls") - F.col("having.controls")).alias(
                "controls_without"
            ),
        )
    )

    def odds(group: str) -> Column:
        return (F.col(f"{group}_with") + 0.5) / (F.col(f"{group}_without") + 0.5)

    return contingency_table.withColumn("odds_ratio", odds("cases") / odds("controls"))


def ancestor_condition_prevalence(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the cases and controls with a prior condition under each ancestor concept."""
    tables = open_tables(spark, source)
    index = omop.build_listed_index(tables, study)
    excluded_codes = omop.get_excluded_codes(tables, study)
    prior_conditions = features.get_prior_conditions(
        tables["condition_occurrence"], tables["concept"], index, excluded_codes
    )
    person_conditions = prior_conditions.select(
        "person_id", "is_target", "condition_concept_id"
    ).distinct()
    concept_names = tables["concept"].selectExpr(
        "concept_id AS ancestor_concept_id", "concept_name"
    )
    return (
        expand_to_ancestors(tables, person_conditions)
        .drop("condition_concept_id")
        .distinct()
        .groupBy("ancestor_concept_id")
        .agg(
            _count_with_label(1).alias("case_count"),
            _count_with_label(0).alias("control_count"),
        )
        .join(concept_names, "ancestor_concept_id", "left")
        .select("ancestor_concept_id", "concept_name", "case_count", "control_count")
    )
