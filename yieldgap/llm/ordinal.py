"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

All grades share one weight per feature and differ only by ordered thresholds:
``P(grade > k) = sigmoid(score - thresholds[k])``, where the score is the sum of a row's feature weights.
"""

import numpy as np

TRAINING_STEPS = 600
LEARNING_RATE = 1.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def loss_gradient(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to each row's score and each threshold."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf = sigmoid(edges[grades] - scores)
    upper_cdf = sigmoid(edges[grades + 1] - scores)
    # Expressing the terms through the gap between a grade's two thresholds keeps them finite for any score.
    gap_term = 1 / np.expm1(np.diff(edges))[grades]
    upper_grad = np.bincount(grades, upper_cdf - 1 - gap_term, len(edges) - 1)
    lower_grad = np.bincount(grades, lower_cdf + gap_term, len(edges) - 1)
    return 1 - lower_cdf - upper_cdf, upper_grad[:-1] + lower_grad[1:]


def fit(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    grades: np.ndarray,
    penalties: np.ndarray,
    monotone: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds from ``(row, feature)`` index pairs. Every grade 0, 1, ... must occur in ``grades``.

    Uses proximal AdaGrad with a per-feature L1 penalty, which leaves most weights at exactly 0. ``monotone``
    constrains the weights to be non-negative. Thresholds are parameterized as the first threshold and the logarithms
    of the gaps, which keeps them ordered.
    """
    n_features = len(penalties)
    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    params = np.concatenate(
        [np.zeros(n_features), thresholds[:1], np.log(np.diff(thresholds))]
    )
    weights, first_threshold, log_gaps = np.split(params, [n_features, n_features + 1])
    penalties = np.pad(penalties, (0, len(thresholds)))
    squared_grad_sum = np.ones(len(params))
    for _ in range(TRAINING_STEPS):
        score_grad, threshold_grad = loss_gradient(
            np.bincount(row_indices, weights[feature_indices], len(grades)),
            grades,
            thresholds,
        )
        threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [np.ones(len(first_threshold)), np.exp(log_gaps)]
        )
        gradient = np.concatenate(
            [
                np.bincount(feature_indices, score_grad[row_indices], n_features),
                threshold_param_grad,
            ]
        )
        squared_grad_sum += gradient**2
        step_sizes = LEARNING_RATE / np.sqrt(squared_grad_sum)
        updated = params - step_sizes * gradient
        params[:] = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * penalties, 0
        )
        if monotone:
            weights.clip(0, out=weights)
        thresholds = np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)]))
    return weights, thresholds
