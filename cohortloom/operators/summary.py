"""Cohort summary statistics for continuous and categorical variables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.statistics import moments, percent, standardized_difference
from cohortloom.functions.text import number_text, quoted
from cohortloom.operators.frames import create_local_dataframe, explode_rows
from cohortloom.study import LABEL_PREFIX

# Report labels: variable roles, data types and the placeholder category for continuous variables.
DEMOGRAPHICS = "Demographics"
TARGET = "Target / Outcome"
LAB_FEATURE = "Lab Feature"
CONTINUOUS = "Continuous"
CATEGORICAL = "Categorical"
NO_CATEGORY = "N/A"


@dataclass(frozen=True)
class Variable:
    """A column to summarize, with the role, name and data type under which it is reported."""

    role: str
    name: str
    data_type: str
    column: str


def get_target_variables(
    df: DataFrame, pattern: str = f"^{LABEL_PREFIX}"
) -> list[Variable]:
    """Return a target variable for each column matching ``pattern``, named without ``target_``."""
    return [
        Variable(TARGET, column.replace(LABEL_PREFIX, ""), CATEGORICAL, column)
        for column in df.columns
        if re.search(pattern, column)
    ]


def describe_variables(df: DataFrame, variables: Mapping[str, str]) -> DataFrame:
    """Return ``variable_name``, ``n``, ``mean`` and ``sd`` for each variable, in one pass."""
    stats_structs = [
        F.struct(F.lit(name).alias("variable_name"), *moments(F.col(quoted(column))))
        for name, column in variables.items()
    ]
    return df.agg(F.array(stats_structs).alias("variables")).select(
        F.inline("variables")
    )


def compare_cohort_variables(
    omop_df: DataFrame, extract_df: DataFrame, variables: Mapping[str, str]
) -> DataFrame:
    """Join the ``describe_variables`` results of two cohorts and add ``std_difference``."""

    def describe_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        column_mapping = {name: prefix + name for name in ("n", "mean", "sd")}
        return describe_variables(df, variables).withColumnsRenamed(column_mapping)

    joined_df = describe_with_prefix(omop_df, "omop_").join(
        describe_with_prefix(extract_df, "extract_"), "variable_name"
    )
    return joined_df.withColumn(
        "std_difference", standardized_difference("omop_", "extract_")
    )


def compute_summary_stats(df: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Compute summary statistics for all variables in one pass.

    A continuous variable gets one row, with ``mean`` and ``sd`` of its non-null values. A
    categorical one gets a row per ``category_value``, with its ``patient_count`` and
    ``percent_of_cohort``. Null is reported as a category, except for target variables.
    """

    def build_unpivot_row(position: int, variable: Variable) -> dict:
        value = F.col(quoted(variable.column))
        null = F.lit(None)
        category, number = (
            (null, value) if variable.data_type == CONTINUOUS else (value, null)
        )
        return {
            "at": position,
            "category_value": category.cast("string"),
            "x": number.cast("double"),
        }

    cohort_size = F.sum("patient_count").over(Window.partitionBy("at"))
    stats_df = (
        df.select(
            explode_rows(
                build_unpivot_row(*variable) for variable in enumerate(variables)
            )
        )
        .groupBy("at", "category_value")
        .agg(F.count("*").alias("patient_count"), *moments(F.col("x")))
        .withColumn("percent_of_cohort", percent(F.col("patient_count"), cohort_size))
    )
    metadata_df = create_local_dataframe(
        df.sparkSession,
        [
            (position, v.role, v.name, v.data_type)
            for position, v in enumerate(variables)
        ],
        "at int, variable_role string, variable_name string, data_type string",
    )
    is_reported = (
        F.when(F.col("data_type") == CONTINUOUS, True)
        .when(F.col("variable_role") == TARGET, F.isnotnull("category_value"))
        .otherwise(F.isnotnull("patient_count"))
    )
    return metadata_df.join(stats_df, "at", "left").filter(is_reported).drop("at")


def summarize(df: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Format ``compute_summary_stats`` as report strings: mean and SD, or count and percent."""
    is_continuous = F.col("data_type") == CONTINUOUS
    format_exprs = {
        "category_value": (F.lit(NO_CATEGORY), F.col("category_value")),
        "metric_mean_or_count": (
            number_text("mean", 2),
            F.col("patient_count").cast("string"),
        ),
        "metric_sd_or_proportion": (
            number_text("sd", 2),
            number_text("percent_of_cohort", 1),
        ),
    }
    return compute_summary_stats(df, variables).select(
        "variable_role",
        "variable_name",
        "data_type",
        *[
            F.when(is_continuous, continuous).otherwise(categorical).alias(name)
            for name, (continuous, categorical) in format_exprs.items()
        ],
    )


def sort_report(report_df: DataFrame) -> DataFrame:
    """Sort continuous variables first, then by role, name and category (nulls last)."""
    return report_df.orderBy(
        F.desc("data_type"),
        "variable_role",
        "variable_name",
        F.asc_nulls_last("category_value"),
    )
