"""Shared test helpers for running SQL over a data directory and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.sizing import BROADCAST_BYTES, SMALL_INPUT_BYTES
from cohortloom.session import create_session
from cohortloom.statements import expand_subqueries

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# The tests run many short jobs, which are fastest with only the JVM's C1 JIT compiler enabled.
_SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
}

# Force small tables through the large-input code paths: broadcasting is disabled,
# hot keys are salted and shared results are materialized to disk.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES: "0",
    BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def start_session() -> SparkSession:
    """Start a local Spark session that retries failed tasks, as a cluster would."""
    spark = create_session("local[*,2]", _SESSION_SETTINGS)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(input_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Query a directory's Parquet tables with DuckDB, expanding ``$name`` library statements."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(expand_subqueries(sql))


def _order(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_order,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in value_pairs
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, input_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the SQL result."""
    expected = run_sql(input_dir, sql)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, spark_types))
    assert_rows(actual, expected.fetchall())


def auc_by_ranks(scores: Iterable[float], labels: Iterable[int]) -> float:
    ranks = pd.Series(list(scores)).rank().to_numpy()
    is_case = np.array(list(labels)) == 1
    num_cases = is_case.sum()
    num_controls = (~is_case).sum()
    return (ranks[is_case].sum() - num_cases * (num_cases + 1) / 2) / (
        num_cases * num_controls
    )


def get_file_io_bytes(spark: SparkSession) -> int:
    """Return the cumulative bytes read and written via Hadoop file systems in the session's JVM."""
    fs_stats = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getAllStatistics()
    return sum(stats.getBytesRead() + stats.getBytesWritten() for stats in fs_stats)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def fit_reference_logistic_regression(
    features: pd.DataFrame, labels: pd.Series
) -> list[float]:
    """Fit logistic regression with Newton's method; return the coefficients, then the intercept."""
    design = np.column_stack([features, np.ones(len(features))]).astype(float)
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (probabilities * (1 - probabilities))[:, None])
        weights += np.linalg.solve(
            hessian, design.T @ (labels.to_numpy(float) - probabilities)
        )
    return weights.tolist()
