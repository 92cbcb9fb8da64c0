"""Weak supervision: train on noisy labeler votes instead of ground-truth labels.

The label model is fitted on distinct vote patterns and their counts, which Spark can aggregate at any scale. A
classifier is then trained on its output, using features the labelers do not see, so it generalises beyond them.
"""

import numpy as np

# Prior on each labeler's accuracy, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Assume labelers are better than chance, which breaks the symmetry between the two classes.
_ACCURACY_RANGE = (0.55, 0.99)
# Probability that a row is positive when all labelers abstain.
_UNCLAIMED_SHARE = 0.05
# An unlabeled row is treated as negative unless its score reaches this threshold, which is above the noise level.
_RELIABLE_NEGATIVE_THRESHOLD = 0.3
_FIT_ROUNDS = 3

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 500
_DESCENT_STEPS = 120


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each row of ``votes`` (1, -1 or 0) is positive, assuming independent errors."""
    return np.where(
        votes.any(axis=1),
        _sigmoid(votes @ np.log(accuracies / (1 - accuracies))),
        _UNCLAIMED_SHARE,
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray | float = PRIOR_ACCURACY
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    Only agreement and disagreement between labelers are informative, so rows with a single vote are excluded.
    """
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], prior)
    for _ in range(_MAX_ITERATIONS):
        p_positive = posterior(votes, accuracies)[:, None]
        correct = weights @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
        updated = np.clip(
            (correct + prior * _PRIOR_VOTES) / (weights @ (votes != 0) + _PRIOR_VOTES),
            *_ACCURACY_RANGE
        )
        accuracies, max_delta = updated, np.abs(updated - accuracies).max()
        if max_delta < _TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    n_features: int,
    penalty: float = 8.0,
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights. Each row of ``features`` holds its active feature indices.

    Uses accelerated gradient descent (Nesterov, 1983), with per-weight step sizes derived from a curvature bound.
    """

    def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(row_values, features.shape[1]), n_features
        )

    curvature = sum_by_feature(counts) * features.shape[1] / 4 + penalty
    weights = lookahead = np.zeros(n_features)
    for step in range(_DESCENT_STEPS):
        gradient = (
            sum_by_feature(
                counts * (_sigmoid(lookahead[features].sum(axis=1)) - targets)
            )
            + penalty * lookahead
        )
        weights, previous_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights


def fit_log_likelihood_ratios(
    features: np.ndarray, labels: np.ndarray, groups: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit weights whose sum over a row's ``features`` is the log-likelihood ratio of positive to negative.

    ``labels`` are 1, -1, or 0 for unlabeled rows. Unlabeled rows start as negatives, and those that still score as
    positive are excluded from the next fit (positive-unlabeled learning; Liu et al., 2003). Within each of the
    ``groups``, the majority class is downweighted to match the minority, so a few examples never give strong evidence.
    """
    is_positive = labels > 0
    train_mask = np.ones(len(labels), bool)
    strata = 2 * groups + is_positive
    for _ in range(_FIT_ROUNDS):
        stratum_sizes = np.bincount(strata, train_mask, strata.max(initial=0) + 2)
        sample_weights = train_mask * np.minimum(
            stratum_sizes[strata ^ 1] / np.maximum(stratum_sizes[strata], 1), 1
        )
        weights = fit_logistic(features, is_positive, sample_weights, n_features)
        train_mask = (labels != 0) | (
            weights[features].sum(axis=1) < _RELIABLE_NEGATIVE_THRESHOLD
        )
    return weights
