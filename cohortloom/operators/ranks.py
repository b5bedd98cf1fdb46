"""Exact order statistics that avoid sorting a whole group in a single task.

Each group is split into buckets that are ranked independently. Only the bucket totals are then
accumulated per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.chance import SEEDED_HASH_BITS
from cohortloom.operators.frames import join_null_safe
from cohortloom.operators.sizing import get_shuffle_partitions
from cohortloom.scratch import materialize

_BUCKETS_PER_DOUBLING = 4096
_EXPONENT_OFFSET = 1100


def log_bucket(
    value: Column, buckets_per_doubling: int = _BUCKETS_PER_DOUBLING
) -> Column:
    """Return a log-scale bucket id, non-decreasing in ``value``. The default width is 0.02%."""
    magnitude = F.floor(
        (F.log2(F.abs(value)) + _EXPONENT_OFFSET) * buckets_per_doubling
    )
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def exclusive_running_sum(
    value_col: str, group_cols: Sequence[str], order_col: str
) -> Column:
    """Sum ``value_col`` over the group's preceding rows, ordered by a unique ``order_col``."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median``, ignoring nulls. Even counts average the middle two."""
    bucket_keys = [*group_cols, "_band"]
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .count()
        .withColumn("_band", log_bucket(F.col(value_col)))
    )
    total = F.sum("_size").over(Window.partitionBy(*group_cols))
    median_buckets = (
        counts.groupBy(bucket_keys)
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_before": exclusive_running_sum("_size", group_cols, "_band"),
                "_lower": F.shiftright(total + 1, 1),
                "_upper": F.shiftright(total, 1) + 1,
            }
        )
        .filter("_before < _upper AND _before + _size >= _lower")
    )
    running_count = (
        F.col("_before")
        + exclusive_running_sum("count", bucket_keys, value_col)
        + F.col("count")
    )
    ranked = join_null_safe(counts, median_buckets, bucket_keys, "inner").withColumn(
        "_reached", running_count
    )

    def value_at_rank(rank_col: str) -> Column:
        return F.min(F.when(F.col("_reached") >= F.col(rank_col), F.col(value_col)))

    median = value_at_rank("_lower") / 2 + value_at_rank("_upper") / 2
    return ranked.groupBy(*group_cols).agg(median.alias("median"))


def area_under_curve(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute the exact ROC ``auc`` of each group, or null if it lacks cases or controls.

    AUC is the fraction of case-control pairs in which the case scores higher, with ties counting
    as half. Pairs are never enumerated: a case outranks the lower-scoring controls in its own
    bucket and all controls in lower buckets.
    """
    bucket_keys = [*group_cols, "_band"]
    cases = F.col("_cases")
    controls = F.col("_controls")
    by_score = (
        df.filter(F.col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(
            F.count_if(F.col(label_col) == 1).cast("double").alias("_cases"),
            F.count_if(F.col(label_col) == 0).cast("double").alias("_controls"),
        )
        .withColumn("_band", log_bucket(F.col(score_col)))
    )
    controls_below = (
        exclusive_running_sum("_controls", bucket_keys, score_col) + controls / 2
    )
    by_bucket = (
        by_score.withColumn("_wins", cases * controls_below)
        .groupBy(bucket_keys)
        .agg(*[F.sum(name).alias(name) for name in ("_wins", "_cases", "_controls")])
        .withColumn(
            "_wins",
            F.col("_wins")
            + cases * exclusive_running_sum("_controls", group_cols, "_band"),
        )
    )
    auc = F.try_divide(F.sum("_wins"), F.sum(cases) * F.sum(controls))
    return by_bucket.groupBy(*group_cols).agg(auc.alias("auc"))


def add_random_position(
    df: DataFrame, group_cols: Sequence[str], key: str, sort_hash: Column
) -> DataFrame:
    """Add a consecutive, zero-based ``position`` per group, ordered by a random ``sort_hash``.

    ``key`` must be unique within a group, and ``group_cols`` must not contain nulls.
    """
    shard_keys = [*group_cols, "_shard"]
    # Shards are hash ranges, so positions do not depend on the number of shards.
    shard_bits = (2 * get_shuffle_partitions(df)).bit_length()
    df = df.withColumn("_shard", F.shiftright(sort_hash, SEEDED_HASH_BITS - shard_bits))
    offsets = (
        df.groupBy(shard_keys)
        .count()
        .select(
            *shard_keys,
            exclusive_running_sum("count", group_cols, "_shard").alias("_offset"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(shard_keys).orderBy(sort_hash, key)
    )
    return (
        df.withColumn("position", row_number - 1)
        .join(offsets, shard_keys)
        .withColumn("position", F.col("_offset") + F.col("position"))
        .drop("_shard", "_offset")
    )


def add_ordered_position(df: DataFrame, key: str) -> DataFrame:
    """Add a consecutive, zero-based ``position``, ordered by a unique ``key``."""
    sorted_df = df.orderBy(key).withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "ranges")
    offsets = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("count"), F.min("_serial").alias("first"))
        .select(
            "_range",
            (exclusive_running_sum("count", [], "_range") - F.col("first")).alias(
                "_shift"
            ),
        )
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return sorted_df.join(offsets, "_range").select(*df.columns, position)
