"""Pairwise correlations between sparse features, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.reshape import FEATURE_NAME, FEATURE_VALUE
from cohortloom.scratch import materialize

_PAIR_KEY = ["a", "b"]
_MOMENTS_SCHEMA = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)


def compute_pairwise_correlations(cells: DataFrame, key: str) -> DataFrame:
    """Compute the Pearson ``correlation`` and subject count ``n`` of co-occurring feature pairs.

    ``cells`` has one value per ``key`` and feature, and is shuffled once into sparse matrix rows.
    Each task reduces its rows to one set of pairwise moments, which Spark then merges, so no row
    is generated per subject and pair. Features are shuffled as hashes, and ``feature_a`` is the
    name that sorts first in each pair. The correlation is null if either feature is constant
    among the subjects that have both.
    """
    cells = materialize(cells, "cells").withColumn("number", F.xxhash64(FEATURE_NAME))
    sparse_row = F.sort_array(F.collect_list(F.struct("number", FEATURE_VALUE)))
    matrix = cells.groupBy(key).agg(sparse_row.alias("cells")).select("cells")
    moments = matrix.mapInArrow(_make_moments_reducer(), _MOMENTS_SCHEMA)

    n = F.col("n")
    pair_window = Window.partitionBy(_PAIR_KEY)
    for side in "ab":
        pooled_mean = F.sum(n * F.col(f"mean_{side}")).over(pair_window) / F.sum(
            n
        ).over(pair_window)
        moments = moments.withColumn(f"off_{side}", F.col(f"mean_{side}") - pooled_mean)

    def centered_norm(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        squares = F.col(f"squares_{side}")
        has_variance = (F.max(squares) > 0) | (F.min(mean) < F.max(mean))
        return F.when(
            has_variance, F.sqrt(F.sum(squares + n * F.col(f"off_{side}") ** 2))
        )

    products = F.sum(F.col("products") + n * F.col("off_a") * F.col("off_b"))
    ratio = F.try_divide(products, centered_norm("a") * centered_norm("b"))
    correlation = F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)
    pairs = moments.groupBy(_PAIR_KEY).agg(
        F.sum(n).alias("n"), correlation.alias("correlation")
    )
    name_lookup = cells.select("number", FEATURE_NAME).distinct()
    for side in _PAIR_KEY:
        pairs = pairs.join(name_lookup.toDF(side, f"name_{side}"), side)
    return pairs.select(
        F.least("name_a", "name_b").alias("feature_a"),
        F.greatest("name_a", "name_b").alias("feature_b"),
        "n",
        "correlation",
    )


def _make_moments_reducer() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the per-partition reducer as a closure, so executors do not need this package."""

    def center_by_group(values, group_idx, n, weights=1):
        # Shift by one of the group's own values so that a constant group centers to exactly zero.
        origin = np.zeros(len(n))
        origin[group_idx] = values
        shifted = values - origin[group_idx]
        mean = np.bincount(group_idx, shifted * weights, len(n)) / np.maximum(n, 1)
        return origin + mean, shifted - mean[group_idx]

    def compute_moments(rows):
        hashes, values = (column.to_numpy() for column in rows.flatten().flatten())
        unique_hashes, feature_idx = np.unique(hashes, return_inverse=True)
        lengths = rows.value_lengths().to_numpy()
        remaining_in_row = (
            np.repeat(np.cumsum(lengths), lengths) - np.arange(len(values)) - 1
        )
        columns = np.split(
            np.argsort(feature_idx, kind="stable"),
            np.cumsum(np.bincount(feature_idx))[:-1],
        )
        results = []
        for a, column in enumerate(columns):
            # Pair feature a with each subsequent feature in the rows that contain it.
            widths = remaining_in_row[column]
            idx_a = np.repeat(column, widths)
            idx_b = (
                idx_a
                + 1
                + np.arange(len(idx_a))
                - np.repeat(np.cumsum(widths) - widths, widths)
            )
            feature_b = feature_idx[idx_b]
            n = np.bincount(feature_b, minlength=len(unique_hashes))
            mean_a, x = center_by_group(values[idx_a], feature_b, n)
            mean_b, y = center_by_group(values[idx_b], feature_b, n)
            sums = [
                np.bincount(feature_b, terms, len(n)) for terms in (x * x, y * y, x * y)
            ]
            b = np.flatnonzero(n)
            float_stats = [stat[b].astype(float) for stat in (mean_a, mean_b, *sums)]
            results.append([np.full(len(b), a), b, n[b], *float_stats])
        a, b, *stats = map(np.concatenate, zip(*results))
        return [unique_hashes[a], unique_hashes[b], *stats]

    def merge_moments(left, right):
        a, b, *stats = map(np.concatenate, zip(left, right))
        n, mean_a, mean_b, squares_a, squares_b, products = stats
        unique_hashes, feature_idx = np.unique([a, b], return_inverse=True)
        pair_codes = np.array([len(unique_hashes), 1]) @ feature_idx.reshape(2, -1)
        _, first_idx, pair_idx = np.unique(
            pair_codes, return_index=True, return_inverse=True
        )
        total = np.bincount(pair_idx, n).astype(np.int64)
        (mean_a, x), (mean_b, y) = (
            center_by_group(mean, pair_idx, total, n) for mean in (mean_a, mean_b)
        )
        terms = (squares_a + n * x * x, squares_b + n * y * y, products + n * x * y)
        sums = [np.bincount(pair_idx, term).astype(float) for term in terms]
        return [a[first_idx], b[first_idx], total, mean_a, mean_b, *sums]

    def reduce_partition(batches):
        batch_moments = (
            compute_moments(batch.column(0)) for batch in batches if batch.num_rows
        )
        if first := next(batch_moments, None):
            fields = [field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]
            yield pa.record_batch(
                reduce(merge_moments, batch_moments, first), names=fields
            )

    return reduce_partition
