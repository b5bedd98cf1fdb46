"""Tests that each query with a reference SQL statement matches its results and has a scalable plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortloom.catalog import QUERIES
from cohortloom.statements import has_statement
from tests.dirty import DirtyTableGenerator
from tests.examples import write_tables
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    assert_rows,
    data_dir,
    get_query_plan,
    run_sql,
    settings,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# Queries whose solver stops at a convergence tolerance, so results vary slightly with partitioning.
MODEL_FIT_QUERIES = ["omop_outcome_scores"]

# Queries most sensitive to ties, nulls, duplicates and cycles.
DIRTY_DATA_SENSITIVE_QUERIES = [
    "admission_lab_matrix",
    "cohort_comparison",
    "concept_closure_rebuild",
    "extract_to_omop",
    "first_admission_measurement_profile",
    "inclusion_attrition",
    "lookahead_audit",
    "measurement_screening",
    "measurement_unit_audit",
    "omop_lookback_lab_matrix",
    "omop_matrix_build",
    "reference_integrity_audit",
]

# Expected row counts for reports with a fixed set of rows.
FIXED_ROW_COUNTS = {
    "case_count_reconciliation": 1,
    "cohort_comparison": 7,
    "inclusion_attrition": 6,
    "lab_cohort_summary": 5,
    "lookback_window_coverage": 40,
    "matching_balance": 2,
    "portable_model_validation": 2,
    "reference_integrity_audit": 12,
}


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **DirtyTableGenerator(seed=1).all()
    )


def precompute_in_parallel(request, query_fn):
    """Run ``query_fn`` concurrently for the query of each selected test that uses the fixture.

    Planning dominates the runtime of small queries, so this is much faster than running them serially.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(query_fn, name) for name in query_names}


@pytest.fixture(scope="module")
def checked_plans(spark, request):
    def run_and_verify_query(name):
        result_df = QUERIES[name](spark, data_dir("sf0.01"))
        assert_matches_sql(result_df, data_dir("sf0.01"), f"FROM ${name}")
        return result_df

    return precompute_in_parallel(request, run_and_verify_query)


@pytest.fixture(scope="module")
def rows_at_both_sizes(spark, request):
    def collect_rows(name):
        return QUERIES[name](spark, data_dir("sf0.001")).collect()

    def collect_baseline_rows(name):
        if name in QUERIES_WITH_SQL:
            return run_sql(data_dir("sf0.001"), f"FROM ${name}").fetchall()
        return collect_rows(name)

    with settings(spark, LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": "3"}):
        large_input_futures = precompute_in_parallel(request, collect_rows)
    return large_input_futures, precompute_in_parallel(request, collect_baseline_rows)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(checked_plans, name):
    plan = get_query_plan(checked_plans[name].result())
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", DIRTY_DATA_SENSITIVE_QUERIES)
def test_query_matches_reference_sql_on_dirty_data(spark, dirty, name):
    assert_matches_sql(QUERIES[name](spark, dirty), dirty, f"FROM ${name}")


@pytest.mark.parametrize("name", QUERIES)
def test_large_input_plan_matches_baseline_results(rows_at_both_sizes, name):
    large_input_rows, baseline_rows = (
        futures[name].result() for futures in rows_at_both_sizes
    )
    assert_rows(
        large_input_rows,
        baseline_rows,
        tolerance=1e-2 if name in MODEL_FIT_QUERIES else 1e-9,
    )


@pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
def test_report_has_fixed_row_count_with_no_patients(spark, folder_of, name):
    assert len(QUERIES[name](spark, folder_of()).collect()) == FIXED_ROW_COUNTS[name]
