"""Logistic regression with counterfactual logit pairing (Garg et al., 2019), trained on a bounded sample."""

from dataclasses import dataclass

import numpy as np

STEPS, FIRST_STEP_SIZE = 600, 0.3


@dataclass(frozen=True)
class CooMatrix:
    """Sparse matrix in coordinate (COO) format with ``count`` rows."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, residuals: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * residuals[self.rows], num_columns
        )


def fit_weights(
    features: CooMatrix,
    labels: np.ndarray,
    pair_diffs: CooMatrix,
    l1_penalties: np.ndarray,
    pairing_weight: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept with full-batch projected Adam.

    The objective is the class-balanced log loss, plus a per-feature L1 penalty, plus ``pairing_weight`` times the mean
    squared logit difference between a sentence and its counterfactual. Each row of ``pair_diffs`` is the feature
    difference of one such pair.
    """
    num_features = len(l1_penalties)
    sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels]
    params, moment1, moment2 = np.zeros((3, num_features + 1))
    for step in range(1, STEPS + 1):
        weights, intercept = params[:-1], params[-1]
        residuals = sample_weights * (
            (1 + np.tanh((features.times(weights) + intercept) / 2)) / 2 - labels
        )
        pair_residuals = (
            2 * pairing_weight * pair_diffs.times(weights) / max(pair_diffs.count, 1)
        )
        weight_gradient = (
            features.transposed_times(residuals, num_features)
            + pair_diffs.transposed_times(pair_residuals, num_features)
            + l1_penalties
        )
        gradient = np.append(weight_gradient, residuals.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        params = params - FIRST_STEP_SIZE * (1 - step / STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
