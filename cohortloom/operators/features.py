"""Point-in-time features, built only from data known as of each patient's index date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.codesets import filter_valid_concepts, with_concept_name
from cohortloom.operators.frames import explode_rows
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.reshape import FEATURE_NAME, FEATURE_VALUE
from cohortloom.operators.sizing import materialize_if_costly
from cohortloom.operators.temporal import (
    INDEX_DATE,
    latest_non_null,
    get_latest_values,
    point_in_time_join,
)
from cohortloom.study import Lab

# A feature name is a type prefix followed by the unmodified concept name.
CONDITION_PREFIX = "condition_"
MEASUREMENT_PREFIX = "measurement_"


def _get_passthrough_columns(index: DataFrame) -> list[str]:
    """Return the index columns passed through to the features to avoid rejoining the index."""
    return [name for name in index.columns if name != INDEX_DATE]


def get_prior_conditions(
    conditions: DataFrame,
    concept: DataFrame,
    index: DataFrame,
    excluded_concepts: DataFrame,
) -> DataFrame:
    """Return occurrences of valid concepts up to the index date, with ``concept_name``.

    ``excluded_concepts`` are removed to prevent label leakage from the outcome's own codes.
    """
    allowed_concepts = filter_valid_concepts(concept).join(
        excluded_concepts, "concept_id", "left_anti"
    )
    occurrences = conditions.select(
        "person_id", "condition_concept_id", "condition_start_date"
    )
    prior_df = point_in_time_join(
        occurrences, index, "person_id", "condition_start_date"
    )
    prior_df = materialize_if_costly(prior_df, "conditions")
    return with_concept_name(
        prior_df, allowed_concepts, "condition_concept_id", "concept_name"
    )


def build_condition_features(
    conditions: DataFrame,
    concept: DataFrame,
    index: DataFrame,
    excluded_concepts: DataFrame,
) -> DataFrame:
    """Build a feature with value 1.0 per row of ``get_prior_conditions``, keeping duplicates."""
    return get_prior_conditions(conditions, concept, index, excluded_concepts).select(
        *_get_passthrough_columns(index),
        F.concat(F.lit(CONDITION_PREFIX), "concept_name").alias(FEATURE_NAME),
        F.lit(1.0).alias(FEATURE_VALUE),
    )


def _filter_numeric_measurements(measurements: DataFrame) -> DataFrame:
    return measurements.filter(F.col("value_as_number").isNotNull()).select(
        "person_id", "measurement_concept_id", "measurement_date", "value_as_number"
    )


def build_measurement_features(
    measurements: DataFrame, concept: DataFrame, index: DataFrame
) -> DataFrame:
    """Build features from the latest value of each valid concept up to the index date.

    Concepts that share a name remain separate rows. Names are joined after the aggregation, so
    only numeric data is sorted and shuffled, and the concepts in use are found without
    rescanning the measurements.
    """
    key = "measurement_concept_id"
    latest_df = (
        point_in_time_join(
            _filter_numeric_measurements(measurements),
            index,
            "person_id",
            "measurement_date",
        )
        .groupBy(*_get_passthrough_columns(index), key)
        .agg(
            latest_non_null("measurement_date", F.col("value_as_number"))[
                "value"
            ].alias(FEATURE_VALUE)
        )
    )
    return with_concept_name(
        materialize_if_costly(latest_df, "last"),
        filter_valid_concepts(concept),
        key,
        "name",
    ).select(
        *_get_passthrough_columns(index),
        F.concat(F.lit(MEASUREMENT_PREFIX), "name").alias(FEATURE_NAME),
        FEATURE_VALUE,
    )


def aggregate_feature_cells(tall_df: DataFrame) -> DataFrame:
    """Keep the maximum value per patient and feature name, giving one row per matrix cell."""
    keys = [name for name in tall_df.columns if name != FEATURE_VALUE]
    return tall_df.groupBy(keys).agg(F.max(FEATURE_VALUE).alias(FEATURE_VALUE))


def filter_panel_measurements(
    measurements: DataFrame, concept: DataFrame, labs: Sequence[Lab]
) -> DataFrame:
    """Keep numeric measurements whose valid concept has a lab's exact name; add ``lab_name``."""
    panel = filter_valid_concepts(concept).filter(
        F.col("concept_name").isin([lab.name for lab in labs])
    )
    lab_names = panel.selectExpr(
        "concept_id AS measurement_concept_id", "concept_name AS lab_name"
    )
    return join_lookup(
        _filter_numeric_measurements(measurements),
        lab_names,
        ["measurement_concept_id"],
    )


def measurement_value_exprs(labs: Sequence[Lab]) -> dict[str, Column]:
    """Map each lab column to its value in ``filter_panel_measurements``, null for other labs."""
    value = F.col("value_as_number")
    return {lab.column: F.when(F.col("lab_name") == lab.name, value) for lab in labs}


def filter_panel_results(labevents: DataFrame, labs: Sequence[Lab]) -> DataFrame:
    """Keep numeric hospital results for the given labs. The filter is pushed down to the scan."""
    is_panel_result = (
        F.col("itemid").isin([lab.itemid for lab in labs])
        & F.col("valuenum").isNotNull()
    )
    return labevents.filter(is_panel_result).select(
        "subject_id", "itemid", "charttime", "valuenum"
    )


def result_value_exprs(labs: Sequence[Lab]) -> dict[str, Column]:
    """Map each lab column to its hospital result value, null for other labs."""
    return {
        lab.column: F.when(F.col("itemid") == lab.itemid, F.col("valuenum"))
        for lab in labs
    }


def get_lookback_labs(
    labevents: DataFrame,
    index: DataFrame,
    labs: Sequence[Lab],
    lookback_days: int | None,
) -> DataFrame:
    """Return ``subject_id`` and a column per lab with its latest value in the lookback window."""
    results = filter_panel_results(labevents, labs)
    value_exprs = result_value_exprs(labs)
    return get_latest_values(
        results, index, "subject_id", "charttime", value_exprs, lookback_days
    )


def labs_to_tall(wide_df: DataFrame, labs: Sequence[Lab]) -> DataFrame:
    """Unpivot lab columns into ``subject_id``, feature name and value, dropping null values."""
    cells = explode_rows(
        {FEATURE_NAME: lab.name, FEATURE_VALUE: F.col(lab.column)} for lab in labs
    )
    return wide_df.select("subject_id", cells).filter(F.col(FEATURE_VALUE).isNotNull())


def labs_to_wide(tall_df: DataFrame, labs: Sequence[Lab]) -> DataFrame:
    """Invert ``labs_to_tall``. Every lab gets a column, even if all its values are null."""
    pivoted = tall_df.groupBy("subject_id").pivot(
        FEATURE_NAME, [lab.name for lab in labs]
    )
    return pivoted.agg(F.max(FEATURE_VALUE)).toDF(
        "subject_id", *[lab.column for lab in labs]
    )
