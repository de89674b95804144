"""A binary linear-chain conditional random field (CRF), vectorized over many chains.

The weight vector holds one weight per feature, a bias, and finally a transition weight that
rewards equal adjacent labels. With two labels, each forward and backward message is a scalar: the
log odds of label 1.
"""

import numpy as np

from supplywarden.llm.arrays import lengths_to_offsets
from supplywarden.llm.training import minimise_with_adam, sigmoid

_RIDGE_PENALTY = 0.1


def _compute_message(log_odds: np.ndarray, transition_weight: float) -> np.ndarray:
    """Compute the sum-product message from a position with these log odds to its neighbour."""
    return np.logaddexp(log_odds + transition_weight, 0) - np.logaddexp(
        log_odds, transition_weight
    )


def _forward_pass(
    emissions: np.ndarray, lengths: np.ndarray, transition_weight: float
) -> np.ndarray:
    """Compute the log odds at each position, given its chain up to and including that position."""
    beliefs = emissions.copy()
    offsets = lengths_to_offsets(lengths)
    positions, ends = offsets[:-1] + 1, offsets[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        beliefs[positions] += _compute_message(
            beliefs[positions - 1], transition_weight
        )
        positions = positions + 1
    return beliefs


def _forward_backward(
    weights: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    emissions = np.einsum("ij,j->i", features, weights[:-2]) + weights[-2]
    forward = _forward_pass(emissions, lengths, weights[-1])
    backward = _forward_pass(emissions[::-1], lengths[::-1], weights[-1])[::-1]
    return forward, backward, sigmoid(forward + backward - emissions)


def compute_marginals(
    weights: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of label 1 at each position of the concatenated chains."""
    return _forward_backward(weights, features, lengths)[2]


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Fit the weights by maximum likelihood with a ridge penalty. Chains must be non-empty."""
    non_initial = np.delete(np.arange(len(labels)), lengths_to_offsets(lengths)[:-1])
    n_same_label = np.count_nonzero(labels[non_initial] == labels[non_initial - 1])
    feature_means = features.mean(axis=0, dtype=np.float64)
    centred = features - feature_means

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        forward, backward, marginals = _forward_backward(weights, centred, lengths)
        left = forward[non_initial - 1]
        right = backward[non_initial]
        same_label_probs = sigmoid(
            weights[-1] + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        residuals = marginals - labels
        nll_gradient = np.append(
            residuals @ centred,
            [residuals.sum(), same_label_probs.sum() - n_same_label],
        )
        return nll_gradient + _RIDGE_PENALTY * weights

    weights = minimise_with_adam(
        compute_gradient, np.full(len(feature_means) + 2, -np.inf), steps=150, rate=0.5
    )
    weights[-2] -= feature_means @ weights[:-2]
    return weights
