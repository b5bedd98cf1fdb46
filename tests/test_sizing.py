"""Tests that size estimation during planning does not scan large tables."""

import pytest

from cohortloom.operators.sizing import SMALL_INPUT_BYTES, estimate_task_count
from cohortloom.operators.temporal import find_affected_anchors
from tests.support import settings

FAILS_IF_READ = "assert_true(id < 0) IS NULL"


def test_task_count_is_estimated_from_parquet_footers(spark, tmp_path):
    folder = str(tmp_path / "100% of the rows")
    spark.range(0, 100_000, 1, 3).write.parquet(folder)
    df = spark.read.parquet(folder)
    assert estimate_task_count(df.filter(FAILS_IF_READ), 10) == 10_000
    assert estimate_task_count(df.selectExpr("explode(array(id, id))"), 10) == 20_000


def test_find_affected_anchors_does_not_scan_large_input_during_planning(spark):
    anchors_df = spark.range(5).selectExpr(
        "id", "TIMESTAMP_NTZ '2150-01-01' AS index_date"
    )
    events_df = anchors_df.withColumnRenamed("index_date", "at").filter(FAILS_IF_READ)
    with settings(spark, {SMALL_INPUT_BYTES: "100"}):
        affected_df = find_affected_anchors(anchors_df, events_df, "id", "at", 2)
    with pytest.raises(Exception, match="id < 0"):
        affected_df.collect()
