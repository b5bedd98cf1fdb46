"""Results must not change when tasks fail after finishing their work, including file writes."""

import pytest
from pyspark import TaskContext

from cohortloom.llm import queries
from tests.support import assert_rows, data_dir


@pytest.mark.parametrize(
    "query",
    [queries.sentence_pieces, queries.packed_token_ids, queries.benchmark_overlap],
)
def test_results_unchanged_when_first_task_attempts_fail(spark, monkeypatch, query):
    sf_dir = data_dir("sf0.001")
    dataframe_cls = type(spark.range(0))
    expected = query(spark, sf_dir).collect()
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert_rows(query(spark, sf_dir), expected)
