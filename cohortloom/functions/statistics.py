"""Expressions for descriptive statistics. Undefined results are null instead of raising errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_sd(value: Column) -> Column:
    """Compute the sample standard deviation of a group, exactly 0 when all values are equal.

    Merging partial variances can leave a floating-point error of about 1e-15 for a constant
    column, which would then be treated as a valid nonzero divisor.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def moments(value: Column, prefix: str = "") -> list[Column]:
    """Return the prefixed ``n``, ``mean`` and ``sd`` aggregates of the non-null values."""
    return [
        F.count(value).alias(f"{prefix}n"),
        F.avg(value).alias(f"{prefix}mean"),
        sample_sd(value).alias(f"{prefix}sd"),
    ]


def standardized_difference(prefix_a: str, prefix_b: str) -> Column:
    """Compute the standardized mean difference from two prefixed sets of ``moments`` columns."""
    pooled_sd = F.sqrt((F.col(f"{prefix_a}sd") ** 2 + F.col(f"{prefix_b}sd") ** 2) / 2)
    return F.try_divide(F.col(f"{prefix_a}mean") - F.col(f"{prefix_b}mean"), pooled_sd)


def percent(part: Column, total: Column) -> Column:
    return F.try_divide(part * 100.0, total)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p to compress skewed values and sentinels such as 999999."""
    return F.signum(value) * F.log1p(F.abs(value))


def standardize(
    value: Column, mean: Column, sd: Column, capped: bool = False
) -> Column:
    """Compute the z-score, clipped to [-4, 4] if ``capped``; 0 where undefined."""
    z_score = F.coalesce(F.try_divide(value - mean, sd), F.lit(0.0))
    return F.greatest(F.least(z_score, F.lit(4.0)), F.lit(-4.0)) if capped else z_score
