"""Tests that column profiles are exact and that task count, not task size, scales with the input."""

import re

from cohortloom.operators.frames import create_local_dataframe
from cohortloom.operators.profile import profile_columns
from tests.support import assert_rows, get_query_plan, settings


def test_distinct_counts_deduplicate_across_batches(spark, either_size):
    rows = [
        (1, 1, 0.0, "é", [1]),
        (2, 1, -0.0, "", [1]),
        (None, 1, 2.5, None, None),
    ] * 5
    df = create_local_dataframe(
        spark, rows, "at int, count int, x double, text string, list array<int>"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_rows(
            profile_columns(df.coalesce(2)),
            [
                ("at", 15, 5, 2, None),
                ("count", 15, 0, 1, None),
                ("x", 15, 0, 2, None),
                ("text", 15, 5, 2, 5),
                ("list", 15, 5, 1, None),
            ],
        )


def test_partition_count_scales_linearly_with_input_size(spark):
    def get_partition_count(row_count):
        plan = get_query_plan(profile_columns(spark.range(row_count)))
        return max(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)))

    assert get_partition_count(1_000_000_000) == 2 * get_partition_count(500_000_000)
