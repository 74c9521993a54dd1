"""Weak supervision from noisy labeler votes. Both fitting steps use a small table of counts, never the raw rows."""

import numpy as np

# Prior on each labeler's accuracy, equivalent to 8 correct votes out of 10.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
# Probability that a candidate is positive when every labeler abstains.
NO_VOTE_PRIOR = 0.05
RIDGE_PENALTY = 0.01


def posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability of a positive label for each row of votes (1, -1, or 0 for abstain)."""
    return np.where(
        votes.any(axis=1),
        sigmoid(votes @ np.log(accuracies / (1 - accuracies))),
        NO_VOTE_PRIOR,
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 5000
) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, using expectation-maximisation (Dawid and Skene, 1979).

    ``counts`` holds the frequency of each row of votes. Only rows with multiple votes are used,
    because a single vote carries no information about accuracy.
    """
    patterns, pattern_ids = np.unique(votes, axis=0, return_inverse=True)
    counts = np.bincount(pattern_ids, counts, len(patterns)) * (
        np.abs(patterns).sum(axis=1) > 1
    )
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(max_iter):
        p_positive = posteriors(patterns, accuracies)
        expected_correct = (counts * p_positive) @ (patterns > 0) + (
            counts * (1 - p_positive)
        ) @ (patterns < 0)
        estimate = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ np.abs(patterns) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(estimate, 0.55, 0.995)
        if np.abs(accuracies - previous).max() < 1e-7:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray, n_features: int, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to probabilistic labels using Newton's method.

    Each row of ``features`` lists the indexes of its active binary features, all below ``n_features``.
    """
    weights = np.zeros(n_features)
    for _ in range(100):
        predicted = sigmoid(weights[features].sum(axis=1))
        gradient = RIDGE_PENALTY * weights
        hessian = RIDGE_PENALTY * np.eye(n_features)
        for column in features.T:
            np.add.at(gradient, column, counts * (predicted - targets))
            np.add.at(
                hessian,
                (column[:, None], features),
                (counts * predicted * (1 - predicted))[:, None],
            )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
