"""Logistic regression on a few features, fitted by aggregation and scored as a column expression."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.statistics import sigmoid

log = logging.getLogger(__name__)

_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 1e-9
_LOSS_TOLERANCE = 1e-9

# The loss, log-likelihood gradient and loss Hessian at a given parameter vector.
_LossGradientHessian = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic model. ``converged`` is false if the solver ran out of iterations."""

    intercept: float
    coefficients: Sequence[float]
    converged: bool = True

    def log_odds(self, features: Sequence[Column]) -> Column:
        terms = [
            value * weight
            for value, weight in zip(features, self.coefficients, strict=True)
        ]
        return sum(terms, F.lit(self.intercept))


def fit_logistic(
    rows: DataFrame,
    features: Sequence[Column],
    label: str,
    start: LogisticFit | None = None,
) -> LogisticFit:
    """Fit an unpenalised maximum-likelihood logistic model, with an intercept, to a 0/1 label.

    Each Newton iteration computes the loss, gradient and Hessian in one aggregation, and only a
    few are needed. Unidentifiable coefficients keep their ``start`` value, which defaults to 0.
    """
    feature_names = [f"x{i}" for i in range(len(features))]
    design = rows.select([value.cast("double") for value in [*features, F.col(label)]])
    design = design.toDF(*feature_names, "y")
    y, eta, risk, *inputs = map(F.col, ["y", "eta", "risk", *feature_names])
    terms = [F.lit(1.0), *inputs]
    upper_indices = np.triu_indices(len(inputs) + 1)
    softplus = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))
    agg_exprs = [
        F.sum(softplus - y * eta),
        *[F.sum((y - risk) * term) for term in terms],
        *[
            F.sum(risk * (1 - risk) * terms[i] * terms[j])
            for i, j in zip(*upper_indices)
        ],
    ]

    def evaluate_objective(params: np.ndarray) -> _LossGradientHessian:
        scored = design.withColumn("eta", _to_logistic_fit(params).log_odds(inputs))
        totals = (
            scored.withColumn("risk", sigmoid(eta))
            .agg(F.array(agg_exprs))
            .collect()[0][0]
        )
        loss, *derivatives = (total or 0.0 for total in totals)
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian.T[upper_indices] = derivatives[len(terms) :]
        return loss, np.array(derivatives[: len(terms)]), hessian

    initial_params = (
        [start.intercept, *start.coefficients] if start else [0.0] * len(terms)
    )
    return _minimize_newton(evaluate_objective, np.array(initial_params))


def fit_logistic_to_counts(
    features: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> LogisticFit:
    """Fit a logistic model to in-memory strata, weighted by the subject counts in ``sizes``."""
    design = np.column_stack([np.ones(len(features)), features])

    def evaluate_objective(params: np.ndarray) -> _LossGradientHessian:
        eta = design @ params
        risk = np.exp(-np.logaddexp(0, -eta))
        hessian = (design.T * (sizes * risk * (1 - risk))) @ design
        loss = sizes @ (np.logaddexp(0, eta) - labels * eta)
        return loss, design.T @ (sizes * (labels - risk)), hessian

    return _minimize_newton(evaluate_objective, np.zeros(design.shape[1]))


def _to_logistic_fit(params: np.ndarray, converged: bool = True) -> LogisticFit:
    return LogisticFit(float(params[0]), params[1:].tolist(), converged)


def _minimize_newton(
    objective: Callable[[np.ndarray], _LossGradientHessian], params: np.ndarray
) -> LogisticFit:
    """Run Newton's method with step halving, so sentinels like 999999 cannot cause divergence."""
    step, best_loss = np.zeros(len(params)), np.inf
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = objective(params + step)
        if loss > best_loss * (1 + _LOSS_TOLERANCE):
            step = step / 2
            continue
        params, best_loss = params + step, loss
        step = np.linalg.lstsq(hessian, gradient, rcond=1e-13)[0]
        if step @ gradient < _CONVERGENCE_TOLERANCE:
            return _to_logistic_fit(params + step)
    log.warning("a logistic fit had not settled after %d passes", _MAX_PASSES)
    return _to_logistic_fit(params, converged=False)
