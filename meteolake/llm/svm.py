"""Train a linear support vector machine on a bounded set of sparse examples and calibrate its margins to probabilities."""

from collections.abc import Sequence

import numpy as np

# A sparse feature vector: unique feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]

MAX_EPOCHS = 30
TOLERANCE = 0.1


def dual_coordinate_descent(
    examples: Sequence[Example],
    labels: np.ndarray,
    features: int,
    cost: float,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise `(||weights||^2 + bias^2) / 2 + cost * hinge loss` (Hsieh et al., 2008).

    Labels are -1 or +1. Each step optimises one example's dual variable within `[0, cost]`. Training stops when no
    projected gradient exceeds `tolerance`, or after `MAX_EPOCHS`. Examples are shuffled with a fixed seed, so runs are
    reproducible.
    """
    weights = np.zeros(features)
    bias = 0.0
    duals = [0.0] * len(examples)
    hessian_diagonal = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    labels = labels.tolist()
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(examples)).tolist():
            indices, values = examples[row]
            gradient = labels[row] * (float(weights.take(indices) @ values) + bias) - 1
            new_dual = min(
                max(duals[row] - gradient / hessian_diagonal[row], 0.0), cost
            )
            if new_dual != duals[row]:
                step, duals[row] = (new_dual - duals[row]) * labels[row], new_dual
                weights[indices] += step * values
                bias = bias + step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance:
            break
    return weights, bias


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def platt_scaling(
    margins: np.ndarray, labels: np.ndarray, prior_slope: float = 2.0
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log-odds (Platt, 1999).

    A unit-variance Gaussian prior centred on `(prior_slope, 0)` regularises the fit when there are few or no examples.
    """
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    prior = np.array([prior_slope, 0.0])
    # Use a global upper bound on the Hessian so that every step decreases the loss.
    inverse_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = prior
    for _ in range(500):
        params = params - inverse_hessian_bound @ (
            design.T @ (sigmoid(design @ params) - (labels > 0)) + params - prior
        )
    return float(params[0]), float(params[1])
