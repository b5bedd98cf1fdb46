"""Skew-resistant joins between a large table and a lookup table.

Spark's adaptive query execution does not split a skewed join whose other side is an aggregate,
and it only detects that a filtered lookup is tiny after shuffling the large side. Both patterns
are common in cohort pipelines, so these helpers measure their inputs before choosing a join
strategy, unless the inputs are small enough for any strategy to work.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from cohortloom.functions.text import quoted
from cohortloom.functions.time import period_number
from cohortloom.operators.frames import unique_column_name
from cohortloom.operators.sizing import (
    fits_broadcast,
    estimate_input_bytes,
    is_large,
    is_tiny,
    is_auto_broadcastable,
    get_shuffle_partitions,
)
from cohortloom.scratch import materialize

_KEY_SAMPLE_BYTES = 16 << 20
_MIN_KEY_SAMPLE_FRACTION = 1e-6
_SALTS_PER_PARTITION = 4
_MAX_FILTER_RANGES = 100


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, handling key skew.

    Uses ``broadcast_or_salted_join`` unless the inputs are small or ``df`` is streaming. ``how``
    is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if df.isStreaming or _can_use_default_join(df, lookup):
        return df.join(lookup, list(keys), how)
    return broadcast_or_salted_join(df, lookup, keys, how)


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup's measured size allows it.

    Otherwise, use a shuffle join and salt hot keys to spread them across partitions.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, find_hot_key_hashes(df, keys), how)


def _can_use_default_join(df: DataFrame, lookup: DataFrame) -> bool:
    """Return whether the join strategy can be left to Spark.

    A large ``df`` never qualifies: if the lookup is underestimated, Spark re-plans without salting.
    """
    return is_tiny(df) or (not is_large(df) and is_auto_broadcastable(lookup))


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a match in ``keys_df``, joining on all ``keys_df`` columns."""
    return join_lookup(df, keys_df, keys_df.columns, "left_semi").select(
        *map(quoted, df.columns)
    )


def prune_by_ranges(history: DataFrame, column: str, ranges: DataFrame) -> DataFrame:
    """Prefilter a large history table before a join, using the (start, end) rows of ``ranges``.

    The ranges are merged into a bounded number of predicates that are pushed down to the scan. If
    the data is sorted by ``column``, an id or a time, Parquet statistics let Spark skip most rows.
    This is only an optimization: a small history table is returned unfiltered.
    """
    if not is_large(history):
        return history
    dtype = history.schema[column].dataType
    range_start = (
        F.col("first")
        if isinstance(dtype, IntegralType)
        else period_number(F.col("first"), 1)
    )
    ranges = (
        ranges.toDF("first", "last")
        .dropna()
        .withColumn("number", range_start.cast("double"))
    )
    low, high = ranges.agg(F.min("number"), F.max("number")).first()
    bucket = F.zeroifnull(
        F.width_bucket("number", F.lit(low), F.lit(high), _MAX_FILTER_RANGES)
    )
    bounds = ranges.groupBy(bucket).agg(
        F.min("first").cast("string"), F.max("last").cast("string")
    )
    # Merge adjacent buckets: a long filter is slow to plan and run, and skips little extra data.
    predicates = []
    for _, run in groupby(
        enumerate(sorted(bounds.collect())), lambda item: item[1][0] - item[0]
    ):
        _, starts, ends = zip(*(row for _, row in run))
        upper_bound = F.array_max(F.lit(list(ends)).cast(ArrayType(dtype)))
        predicates.append(
            F.col(column).between(F.lit(starts[0]).cast(dtype), upper_bound)
        )
    return history.filter(reduce(or_, predicates, F.lit(False)))


def lookup_by_keys(history: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to a small batch of keys, pruning the scan of a history sorted by the first key."""
    first_key = keys_df.columns[0]
    return semi_join(
        prune_by_ranges(history, first_key, keys_df.select(first_key, first_key)),
        keys_df,
    )


def prune_lookup(lookup: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter a lookup table that is too large to broadcast to the keys present in ``df``.

    A vocabulary has millions of concepts, but a data source uses only thousands of them.
    """
    if not is_large(df) or fits_broadcast(lookup):
        return lookup
    return materialize(
        lookup.join(df.select(key).distinct(), key, "left_semi"), "in-use"
    )


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys that fill over half a shuffle partition, estimated from a sample.

    The result only affects partitioning. A hot key that is missed is still joined correctly.
    """
    fraction = min(
        1.0,
        max(
            _MIN_KEY_SAMPLE_FRACTION,
            _KEY_SAMPLE_BYTES / max(estimate_input_bytes(df), 1),
        ),
    )
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    # Fewer than this many keys can exceed the threshold, so the limit never drops a hot key.
    max_keys = 2 * get_shuffle_partitions(df)
    counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).limit(max_keys).collect()
    )
    threshold = counts.pop(None, 0) / max_keys
    return [key for key, count in counts.items() if count > threshold]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int],
    how: str,
) -> DataFrame:
    """Run a shuffle join that salts each hot key's rows and replicates its lookup rows per salt."""
    keys = list(keys)
    if not hot_hashes:
        return df.join(lookup, keys, how)
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    typed_keys = [
        F.col(key).cast(df.schema[key].dataType.simpleString()) for key in keys
    ]
    is_hot = F.xxhash64(*typed_keys).isin(list(hot_hashes))
    # The partition id spreads out exact duplicates and is stable across task retries.
    row_hash = F.xxhash64(*map(quoted, df.columns), F.spark_partition_id())
    salt = F.when(is_hot, F.pmod(row_hash, F.lit(num_salts)).cast("int")).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salt_col = unique_column_name(df, "_salt")
    salted = df.withColumn(salt_col, salt)
    return salted.join(
        lookup.withColumn(salt_col, all_salts), [*keys, salt_col], how
    ).drop(salt_col)
