"""Fit a linear support vector machine to a sample and calibrate its margins as probabilities."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np

from cohortloom.llm.arrays import segment_sums

_TOLERANCE = 0.02
_MAX_PASSES = 5000
_PASSES_PER_CHECK = 25
_NEWTON_STEPS = 50
_RIDGE = 1e-3

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SparseRows:
    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self.features]
        products *= self.values
        return segment_sums(products, self.offsets).astype(np.float64)

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[index], self.offsets[index + 1])
        return self.features[span], self.values[span]


def fit_hinge(
    rows: SparseRows, is_positive: np.ndarray, n_features: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias that minimise half their squared L2 norm plus ``cost`` times hinge loss.

    Uses dual coordinate descent with shrinking (Hsieh et al., 2008): each step solves for one
    row's dual variable, and rows whose dual variable is at a bound leave the active set.
    All rows are rechecked every few passes, and the fit stops when none violates the optimality
    (KKT) conditions.
    """
    signs = np.where(is_positive, 1.0, -1.0)
    hessian_diag = segment_sums(rows.values * rows.values, rows.offsets) + 1.0
    alphas = np.zeros(len(signs))
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    for epoch in range(_MAX_PASSES):
        is_active = (alphas > 0) & (alphas < cost)
        if epoch % _PASSES_PER_CHECK == 0:
            gradients = signs * (rows.times(weights) + bias) - 1
            can_update = np.where(gradients < 0, alphas < cost, alphas > 0)
            is_active = can_update & (np.abs(gradients) > _TOLERANCE)
            if not is_active.any():
                break
        for i in rng.permutation(np.flatnonzero(is_active)):
            features, values = rows.row(i)
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := float(signs[i] * (new_alpha - alphas[i])):
                alphas[i] = new_alpha
                weights[features] += step * values
                bias += step
    else:
        _log.warning("the SVM has not settled after %d passes", _MAX_PASSES)
    return weights, bias


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling. Smoothed targets keep both finite."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probs) - _RIDGE * coefs)
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
