"""Compute and apply change sets between snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.frames import union_all

DELETED = "_deleted"


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either snapshot, with non-key columns in ``old``/``new`` structs.

    ``change_type`` is ``inserted``, ``deleted``, ``updated`` or ``unchanged``. The comparison is
    null-safe.
    """
    value_columns = [name for name in new_df.columns if name not in keys]
    before = old_df.select(*keys, F.struct(value_columns).alias("old"))
    after = new_df.select(*keys, F.struct(value_columns).alias("new"))
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    return before.join(after, list(keys), "full").withColumn("change_type", change_type)


def compute_change_set(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes (flagged ``_deleted``) that turn ``old_df`` into ``new_df``."""
    changed = diff_snapshots(old_df, new_df, keys).filter(
        F.col("change_type") != "unchanged"
    )
    columns = [
        name if name in keys else F.col("new")[name].alias(name)
        for name in new_df.columns
    ]
    return changed.select(*columns, F.col("new").isNull().alias(DELETED))


def combine_changes(change_sets: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge change sets, ordered oldest first, keeping the latest change for each key."""
    if len(change_sets) == 1:
        return change_sets[0]
    changes = union_all(
        change.withColumn("_order", F.lit(order))
        for order, change in enumerate(change_sets)
    )
    columns = change_sets[0].columns
    latest_values = [
        F.max_by(name, "_order").alias(name) for name in columns if name not in keys
    ]
    return changes.groupBy(*keys).agg(*latest_values).select(columns)


def apply_changes(
    df: DataFrame, change_sets: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes in ``change_sets``, ordered oldest first, to ``df``."""
    unchanged = df.join(union_all(change_sets).select(*keys), list(keys), "left_anti")
    upserts = (
        combine_changes(change_sets, keys).filter(~F.col(DELETED)).select(df.columns)
    )
    return upserts.unionByName(unchanged)
