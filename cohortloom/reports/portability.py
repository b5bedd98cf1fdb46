"""Reports on how well lab findings generalise to smaller cohorts and to another hospital."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.statistics import sample_sd
from cohortloom.operators import features
from cohortloom.operators.codesets import filter_valid_concepts, with_concept_name
from cohortloom.operators.frames import explode_rows, union_all
from cohortloom.operators.ranks import (
    area_under_curve,
    log_bucket,
    add_ordered_position,
    exclusive_running_sum,
)
from cohortloom.operators.reshape import FEATURE_NAME, FEATURE_VALUE
from cohortloom.plans import hospital, omop
from cohortloom.scratch import materialize
from cohortloom.sources.tables import Source, Tables, open_tables
from cohortloom.study import DEFAULT_STUDY, Study

_STANDARD_TEST_KEY = ["measurement_concept_id", "unit"]
_HOSPITAL_TEST_KEY = ["itemid", "unit"]
_PAIR_KEY = [*_STANDARD_TEST_KEY, "itemid"]
_TEST_KEYS_BY_SOURCE = {"omop": _STANDARD_TEST_KEY, "extract": _HOSPITAL_TEST_KEY}
_BUCKETS_PER_DOUBLING = 64


def cohort_size_stability(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    sizes: Sequence[int] = (100, 1000, 10_000),
) -> DataFrame:
    """Measure how each lab's ROC AUC varies across cohorts of different sizes.

    For each size, a source's members are assigned round-robin, in id order, to as many cohorts as
    they can fill (at least one). ``whole_auc`` is the AUC over all members of the source.
    """
    tables = open_tables(spark, source)
    index = materialize(omop.build_listed_index(tables, study), "index")
    matrix = materialize(hospital.lab_feature_matrix(spark, tables, study), "matrix")
    sources = {
        "omop": (
            index.select("person_id", "is_target"),
            omop.build_measurement_cells(tables, index.drop("is_target")),
        ),
        "extract": (
            matrix.select("subject_id", study.label),
            features.labs_to_tall(matrix, study.labs),
        ),
    }
    return union_all(
        _compute_auc_stability(members, feature_values, sizes).select(
            F.lit(name).alias("source"), "*"
        )
        for name, (members, feature_values) in sources.items()
    )


def _compute_auc_stability(
    members: DataFrame, feature_values: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compute AUC stats from ``members`` (id, label) and ``feature_values`` (id, name, value)."""
    member_count, auc = members.count(), F.col("auc")
    numbered_members = add_ordered_position(members.toDF("member", "label"), "member")
    readings = feature_values.toDF("member", FEATURE_NAME, FEATURE_VALUE).join(
        numbered_members, "member"
    )
    readings = materialize(readings, "readings")
    cohort_specs = explode_rows(
        {
            "cohort_size": size,
            "cohort_count": F.lit(max(member_count // size, 1)).cast("bigint"),
        }
        for size in sizes
    )
    cohort_readings = readings.select("*", cohort_specs).withColumn(
        "cohort", F.expr("position % cohort_count")
    )
    group_keys = ["cohort_size", FEATURE_NAME, "cohort_count"]
    auc_stats = (
        area_under_curve(
            cohort_readings, [*group_keys, "cohort"], FEATURE_VALUE, "label"
        )
        .groupBy(group_keys)
        .agg(
            F.count(auc).alias("defined_count"),
            F.count_if(auc > 0.5).alias("above_count"),
            F.count_if(auc < 0.5).alias("below_count"),
            F.avg(auc).alias("mean_auc"),
            sample_sd(auc).alias("sd_auc"),
        )
    )
    overall_auc = area_under_curve(readings, [FEATURE_NAME], FEATURE_VALUE, "label")
    return auc_stats.join(overall_auc, FEATURE_NAME).select(
        *auc_stats.columns, auc.alias("whole_auc")
    )


def lab_code_crosswalk(
    spark: SparkSession, source: Source, tolerance: float = 1e-9
) -> DataFrame:
    """Compare value distributions for each pair of OMOP and hospital tests with the same unit.

    ``distance`` is the Kolmogorov-Smirnov statistic, and ``is_closest`` flags the hospital tests
    within ``tolerance`` of an OMOP test's minimum distance. The CDFs are first compared at bucket
    boundaries. Individual values are then joined to test pairs only in the few buckets that could
    contain the maximum difference, so the result is exact.
    """
    value_counts = _value_counts(open_tables(spark, source))
    test_totals = [
        value_counts[side]
        .groupBy(*test_key, *extra_cols)
        .agg(F.sum(side).alias(f"{side}_n"))
        for (side, test_key), extra_cols in zip(
            _TEST_KEYS_BY_SOURCE.items(), (["measurement_name"], [])
        )
    ]
    pairs = materialize(test_totals[0].join(test_totals[1], "unit"), "test-pairs")

    def align_counts(
        counts: dict, candidates: DataFrame, extra_keys: list[str], value_col: str
    ) -> DataFrame:
        """Sum both tests' counts by ``value_col`` for each candidate pair or (pair, bucket)."""
        unioned = union_all(
            counts[side]
            .select(*test_key, *extra_keys, value_col, side)
            .join(candidates, [*test_key, *extra_keys])
            for side, test_key in _TEST_KEYS_BY_SOURCE.items()
        )
        sums = [
            F.coalesce(F.sum(side), F.lit(0)).alias(side)
            for side in _TEST_KEYS_BY_SOURCE
        ]
        return unioned.groupBy(*candidates.columns, value_col).agg(*sums)

    bucket_counts = {
        side: value_counts[side].groupBy(*test_key, "band").agg(F.sum(side).alias(side))
        for side, test_key in _TEST_KEYS_BY_SOURCE.items()
    }
    exclusive_counts = {side: F.col(f"{side}_below") for side in _TEST_KEYS_BY_SOURCE}
    inclusive_counts = {
        side: exclusive_counts[side] + F.col(side) for side in _TEST_KEYS_BY_SOURCE
    }
    gap_upper_bound = F.greatest(
        _cdf_difference(inclusive_counts["omop"], exclusive_counts["extract"]),
        _cdf_difference(exclusive_counts["omop"], inclusive_counts["extract"]),
    )
    candidate_buckets = (
        align_counts(bucket_counts, pairs, [], "band")
        .withColumns(
            {
                f"{side}_below": exclusive_running_sum(side, _PAIR_KEY, "band")
                for side in _TEST_KEYS_BY_SOURCE
            }
        )
        .withColumn(
            "at_edges",
            F.max(_cdf_difference(*inclusive_counts.values())).over(
                Window.partitionBy(_PAIR_KEY)
            ),
        )
        .filter(gap_upper_bound >= F.col("at_edges"))
        .drop("at_edges", *_TEST_KEYS_BY_SOURCE)
    )
    cumulative_counts = {
        s: inclusive_counts[s] + exclusive_running_sum(s, [*_PAIR_KEY, "band"], "value")
        for s in _TEST_KEYS_BY_SOURCE
    }
    min_distance = F.min("distance").over(Window.partitionBy(_STANDARD_TEST_KEY))
    return (
        align_counts(
            value_counts,
            materialize(candidate_buckets, "open-bands"),
            ["band"],
            "value",
        )
        .withColumn("gap", _cdf_difference(*cumulative_counts.values()))
        .groupBy(*_PAIR_KEY, "measurement_name", "omop_n", "extract_n")
        .agg(F.max("gap").alias("distance"))
        .withColumn("is_closest", F.col("distance") <= min_distance + tolerance)
    )


def _cdf_difference(omop_count: Column, extract_count: Column) -> Column:
    """Return the absolute difference between two empirical CDFs, given their cumulative counts."""
    return F.abs(omop_count / F.col("omop_n") - extract_count / F.col("extract_n"))


def _value_counts(tables: Tables) -> dict[str, DataFrame]:
    """Count each ``value`` per test for each source, in a column named after the source."""
    concept = tables["concept"]
    keys = ["measurement_concept_id", "unit_concept_id"]
    measurements = (
        tables["measurement"]
        .select(*keys, F.col("value_as_number").alias("value"))
        .dropna()
    )
    measurements = materialize(
        measurements.groupBy(measurements.columns).count(), "value-counts"
    )
    measurements = with_concept_name(
        measurements, filter_valid_concepts(concept), keys[0], "measurement_name"
    )
    measurements = with_concept_name(measurements, concept, keys[1], "unit")
    lab_results = tables["labevents"].selectExpr(
        "labevent_id", "itemid", "valueuom AS unit", "valuenum AS value"
    )
    lab_results = (
        lab_results.dropna().distinct().groupBy(*_HOSPITAL_TEST_KEY, "value").count()
    )
    bucket = log_bucket(F.col("value"), _BUCKETS_PER_DOUBLING)
    return {
        side: materialize(
            df.withColumnRenamed("count", side).withColumn("band", bucket), side
        )
        for side, df in zip(_TEST_KEYS_BY_SOURCE, (measurements, lab_results))
    }
