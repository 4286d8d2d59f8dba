"""Train a classifier from the votes of noisy labeling functions, without ground-truth labels.

See Dawid and Skene (1979) and Ratner et al., "Data Programming" (2016). Accuracy estimation and classifier training
need only the count of each distinct pattern of votes and features. The number of patterns is independent of data size.
"""

from dataclasses import dataclass

import numpy as np

# The prior on each labeler's accuracy is equivalent to 16 correct votes out of 20.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20
_ACCURACY_LIMITS = (0.55, 0.99)
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's estimated accuracy, and the classifier's weights for the votes and the features."""

    accuracies: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray


def fit_label_model(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Estimate labeler accuracies, then train a logistic regression on the resulting probabilistic labels.

    Each row is a pattern that occurs ``counts`` times. A vote is 1, -1, or 0 to abstain.
    """
    accuracies = estimate_accuracies(votes, counts)
    log_odds = np.log(accuracies / (1 - accuracies))
    inputs = np.hstack([votes, features])
    labels = _sigmoid(votes @ log_odds)
    # Newton's method, with L2 regularization towards the weights implied by the prior accuracy.
    prior = np.zeros(inputs.shape[1])
    prior[: len(log_odds)] = np.log(_PRIOR_ACCURACY / (1 - _PRIOR_ACCURACY))
    weights = np.concatenate([log_odds, prior[len(log_odds) :]])
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(inputs @ weights)
        hessian = (inputs.T * (counts * probs * (1 - probs))) @ inputs + np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (counts * (probs - labels)) + weights - prior
        )
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return LabelModel(accuracies, weights[: len(log_odds)], weights[len(log_odds) :])


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization over the latent labels."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        positive_prob = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))[:, None]
        expected_correct = counts @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        smoothed = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies, previous = np.clip(smoothed, *_ACCURACY_LIMITS), accuracies
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
