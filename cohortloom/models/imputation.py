"""Conditional-mean imputation of missing labs using a multivariate normal model of age and labs.

The count, mean and covariance of each missingness pattern are sufficient statistics for the model.
Spark computes them in one pass, and expectation-maximisation (EM) runs on those aggregates alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.frames import collect_bounded, create_local_dataframe
from cohortloom.plans.jobs import demographic_filter
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Source
from cohortloom.study import DEFAULT_STUDY, Study

COMPLETE_MATRIX = "complete_lab_matrix"
IMPUTATION_MODEL = "imputation_model"

_MAX_PATTERNS = 1 << 16
_MAX_STEPS = 20_000
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class MissingPattern:
    """Count, mean and covariance of the rows in which exactly the ``seen`` columns are non-null."""

    seen: np.ndarray
    size: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class MultivariateNormal:
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def sd(self) -> np.ndarray:
        """Standard deviations used for scaling, with 1 for constant columns."""
        sd = np.sqrt(np.maximum(np.diag(self.covariance), 0))
        return np.where(sd > _TOLERANCE * np.abs(self.mean), sd, 1.0)

    def slopes(self, seen: np.ndarray) -> np.ndarray:
        """Return the regression matrix that predicts all centred values from the observed ones."""
        correlation = self.covariance / np.outer(self.sd, self.sd)
        slopes = np.diag(seen.astype(float))
        inverse = np.linalg.pinv(correlation[np.ix_(seen, seen)], hermitian=True)
        slopes[np.ix_(~seen, seen)] = correlation[np.ix_(~seen, seen)] @ inverse
        return slopes * np.outer(self.sd, 1 / self.sd)


def _seen(columns: Sequence[str]) -> Column:
    return F.array([F.col(name).isNotNull() for name in columns])


def _fill_nulls_with_zero(columns: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in columns]


def collect_missing_patterns(
    rows: DataFrame, columns: Sequence[str]
) -> list[MissingPattern]:
    """Collect statistics for each missingness pattern present (at most ``2 ** len(columns)``)."""
    values = _fill_nulls_with_zero(columns)
    moments = rows.groupBy(_seen(columns)).agg(
        F.count("*"),
        F.array([F.avg(value) for value in values]),
        F.array([F.array([F.covar_pop(x, y) for y in values]) for x in values]),
    )
    return [
        MissingPattern(np.array(seen), size, np.array(mean), np.array(covariance))
        for seen, size, mean, covariance in sorted(
            collect_bounded(moments, _MAX_PATTERNS, "patterns of missing values")
        )
    ]


def fit_multivariate_normal(
    patterns: Sequence[MissingPattern], num_columns: int
) -> tuple[MultivariateNormal, bool]:
    """Fit by maximum likelihood and return ``(model, converged)``. All-null columns get mean 0."""
    counts = np.maximum(
        sum((p.size * p.seen for p in patterns), np.zeros(num_columns)), 1
    )
    mean = sum(p.size * p.mean for p in patterns) / counts
    squares = (
        p.size * p.seen * (np.diag(p.covariance) + (p.mean - mean) ** 2)
        for p in patterns
    )
    model = MultivariateNormal(mean, np.diag(sum(squares) / counts))
    for _ in range(_MAX_STEPS if patterns else 0):
        previous, model = model, _em_step(model, patterns)
        mean_delta = (model.mean - previous.mean) / model.sd
        cov_delta = (model.covariance - previous.covariance) / np.outer(
            model.sd, model.sd
        )
        if max(np.abs(mean_delta).max(), np.abs(cov_delta).max()) < _TOLERANCE:
            return model, True
    return model, not patterns


def _em_step(
    model: MultivariateNormal, patterns: Sequence[MissingPattern]
) -> MultivariateNormal:
    """Run one EM iteration, re-estimating the model from the expected complete-data moments."""
    mean_delta = 0
    second_moment = 0
    total = sum(pattern.size for pattern in patterns)
    for pattern in patterns:
        slopes = model.slopes(pattern.seen)
        weight = pattern.size / total
        offset = slopes @ (pattern.mean - model.mean)
        residual_cov = model.covariance - slopes @ model.covariance @ slopes.T
        residual_cov *= np.outer(~pattern.seen, ~pattern.seen)
        expected_cov = slopes @ pattern.covariance @ slopes.T + residual_cov
        mean_delta += weight * offset
        second_moment += weight * (expected_cov + np.outer(offset, offset))
    return MultivariateNormal(
        model.mean + mean_delta, second_moment - np.outer(mean_delta, mean_delta)
    )


def impute_missing(
    rows: DataFrame,
    columns: Sequence[str],
    model: MultivariateNormal,
    patterns: Sequence[MissingPattern],
) -> DataFrame:
    """Fill nulls with their expected value given the rest of the row, skipping all-null columns."""
    pattern_weights = []
    for pattern in patterns:
        slopes = model.slopes(pattern.seen)
        weights = np.column_stack([model.mean - slopes @ model.mean, slopes])
        pattern_weights.append((pattern.seen.tolist(), weights.tolist()))
    schema = "_seen array<boolean>, _weights array<array<double>>"
    pattern_weights = F.broadcast(
        create_local_dataframe(rows.sparkSession, pattern_weights, schema)
    )
    inputs = [F.lit(1.0), *_fill_nulls_with_zero(columns)]
    imputed_columns = {
        name: F.coalesce(
            name, sum(F.col("_weights")[i][j] * x for j, x in enumerate(inputs))
        )
        for i, name in enumerate(columns)
        if {pattern.seen[i] for pattern in patterns} == {True, False}
    }
    joined = rows.withColumn("_seen", _seen(columns)).join(pattern_weights, "_seen")
    return joined.withColumns(imputed_columns).select(rows.columns)


def lab_matrix_imputation(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write an imputed copy of the filtered lab matrix, along with the imputation model.

    Observed values are unchanged and the label is not a predictor. All-null labs remain null.
    """
    store = TableStore(spark, out_dir)
    labs = list(study.lab_columns.values())
    missing_count = sum(F.isnull(lab).cast("int") for lab in labs).alias(
        "missing_count"
    )
    columns = ["age", *labs]
    matrix = demographic_filter(spark, source, store.root, study)
    matrix = matrix.select("subject_id", study.label, *columns, missing_count)
    patterns = collect_missing_patterns(matrix, columns)
    model, converged = fit_multivariate_normal(patterns, len(columns))
    parameters = create_local_dataframe(
        spark,
        [
            (*row, converged)
            for row in zip(columns, model.mean, model.covariance.tolist())
        ],
        "variable string, mean double, covariances array<double>, converged boolean",
    )
    with store.update() as update:
        update.replace(IMPUTATION_MODEL, parameters.coalesce(1))
        update.note(IMPUTATION_MODEL, variables=columns)
        return update.replace(
            COMPLETE_MATRIX, impute_missing(matrix, columns, model, patterns)
        )
