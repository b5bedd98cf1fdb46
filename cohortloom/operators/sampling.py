"""Fixed-size random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.chance import SEEDED_HASH_BITS, portable_seeded_hash
from cohortloom.operators.ranks import add_random_position
from cohortloom.operators.sizing import is_large
from cohortloom.scratch import materialize

# Up to this sample size, each task keeps its top-k rows and a single task merges them.
MAX_MERGED_SAMPLE = 50_000


def fixed_size_sample(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    ``key`` must be unique. The rows with the smallest seeded hashes are selected, so for a given
    seed a larger sample is a superset of every smaller one.
    """
    rows = rows.withColumn("_lot", portable_seeded_hash(key, seed))
    if is_large(rows):
        rows = _prefilter_candidates(rows, size)
    if size <= MAX_MERGED_SAMPLE:
        return rows.orderBy("_lot", key).limit(size).drop("_lot")
    ranked = add_random_position(rows, [], key, F.col("_lot"))
    return ranked.filter(F.col("position") < size).drop("position", "_lot")


def _prefilter_candidates(rows: DataFrame, size: int) -> DataFrame:
    """Keep slightly over ``size`` rows with the smallest hashes, or all rows if too few pass."""
    fraction = (size + 6 * size**0.5 + 30) / max(rows.count(), 1)
    if fraction >= 1:
        return rows
    candidates = materialize(
        rows.filter(F.col("_lot") < int(fraction * 2**SEEDED_HASH_BITS)), "contenders"
    )
    return candidates if candidates.count() >= size else rows
