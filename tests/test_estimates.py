"""Test sketch-based estimates against exact distinct counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from cohortloom.reports import estimates
from tests.support import data_dir, run_sql

PERSONS_PER_CONCEPT_SQL = """
    SELECT outcome_concept_id, count(*) FROM $multi_outcome_case_index GROUP BY ALL
"""
PATIENTS_PER_TEST_SQL = """
    SELECT itemid, coalesce(year(charttime)::TEXT, 'all'), count(DISTINCT subject_id)
    FROM labevents
    WHERE valuenum IS NOT NULL AND charttime IS NOT NULL
    GROUP BY itemid, ROLLUP (year(charttime))
"""
SORTED_VALUES_SQL = """
    SELECT measurement_concept_id, unit_concept_id, list(value_as_number ORDER BY value_as_number)
    FROM measurement WHERE value_as_number IS NOT NULL GROUP BY ALL
"""


def index_by_key(rows):
    return {tuple(row[:-1]): row[-1] for row in rows}


@pytest.mark.parametrize(
    "query, exact",
    [
        (estimates.approx_concept_patient_counts, PERSONS_PER_CONCEPT_SQL),
        (estimates.approx_lab_test_coverage, PATIENTS_PER_TEST_SQL),
    ],
    ids=["persons per concept", "patients per test"],
)
def test_distinct_counts_are_within_three_percent(spark, query, exact):
    folder = data_dir("sf0.1")
    expected = index_by_key(run_sql(folder, exact).fetchall())
    assert index_by_key(query(spark, folder).collect()) == pytest.approx(
        expected, rel=0.03, abs=1
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    folder = data_dir("sf0.1")
    groups = index_by_key(run_sql(folder, SORTED_VALUES_SQL).fetchall())
    actual = estimates.approx_measurement_quantiles(spark, folder).collect()
    assert {row[:2]: row.value_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        values = groups[row[:2]]
        tolerance = 0.001 * row.value_count + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
