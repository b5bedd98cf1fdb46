"""Table size estimates for broadcast, partitioning and materialization decisions.

Small inputs run best as a single lazy plan. For large inputs, an extra pass is worthwhile to
measure a table before broadcasting it, or to materialize a result that several branches read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.text import quoted
from cohortloom.scratch import materialize
from cohortloom.sources.files import HadoopFileSystem

# Session config keys, in bytes: the input size that a single task handles comfortably, and the
# maximum size of a broadcast lookup table.
SMALL_INPUT_BYTES = "spark.cohortloom.smallInputBytes"
BROADCAST_BYTES = "spark.cohortloom.broadcastBytes"
_DEFAULT_BYTES = {SMALL_INPUT_BYTES: 128 << 20, BROADCAST_BYTES: 64 << 20}
_HASH_ENTRY_BYTES = 64


def _get_bytes_setting(df: DataFrame, key: str) -> int:
    return int(df.sparkSession.conf.get(key, str(_DEFAULT_BYTES[key])))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_max_chunk_bytes(df: DataFrame) -> int:
    """Return the maximum bytes of uncompressed rows that a task may buffer in memory."""
    return _get_bytes_setting(df, SMALL_INPUT_BYTES) // 2


def estimate_task_count(df: DataFrame, rows_per_task: float) -> int:
    """Estimate the number of tasks from the row count, with at least one task per core.

    Spark sizes tasks by compressed bytes, which is a poor proxy for the memory use of narrow rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(_estimate_max_rows(df) / rows_per_task))


def _estimate_max_rows(df: DataFrame) -> int:
    """Return an upper bound on the row count, using file footers for a simple Parquet scan."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet":
        return HadoopFileSystem(df.sparkSession).parquet_rows(df.inputFiles())
    return df.count()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a plan's total input bytes from file sizes. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_tiny(df: DataFrame) -> bool:
    """Return whether the input is so small that a poor layout costs less than an extra job."""
    return estimate_input_bytes(df) <= _get_bytes_setting(df, SMALL_INPUT_BYTES) // 16


def is_large(df: DataFrame) -> bool:
    """Return whether the input is large enough to justify extra passes to optimize its layout."""
    return estimate_input_bytes(df) > _get_bytes_setting(df, SMALL_INPUT_BYTES)


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within its auto-broadcast join threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check that it fits the broadcast limit, including string and nested values."""
    row_bytes = F.lit(_HASH_ENTRY_BYTES + 8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += F.coalesce(F.octet_length(quoted(name)), F.lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += F.coalesce(F.octet_length(F.to_json(quoted(name))), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_bytes_setting(
        df, BROADCAST_BYTES
    )


def materialize_if_costly(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` if its input is large, so that branches of a plan do not recompute it."""
    return materialize(df, purpose) if is_large(df) else df
