"""A generative weak supervision model that combines noisy votes into probabilistic labels.

Each labelling function (LF) fires with a probability that depends on a latent class (Ratner et al.,
2016). LFs that are correlated given the class are linked in a dependency tree (Chow and Liu, 1968)
and also conditioned on their parent, so redundant votes are not double-counted.
Expectation-maximisation estimates the tree and probabilities from counts of distinct vote patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Weight of the initial LF estimates, as an equivalent number of labelled rows.
PRIOR_PSEUDO_COUNT = 50
# Cap on the total weight of unlabelled rows, as a multiple of the label and prior weight.
UNLABELLED_WEIGHT = 10
# Initial positive-class probability for rows where no LF fires.
NO_VOTE_PRIOR = 0.01
# Minimum within-class correlation for linking two LFs.
MIN_CORRELATION = 0.25
# Cap on an LF's estimated firing rate. Abstaining is weak evidence, as a text may just be short.
MAX_FIRING_RATE = 0.85

_REDUNDANT_CORRELATION = 0.8
_ITERATIONS = 40
_SMOOTHING = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters for a set of labelling functions.

    ``precisions`` holds each LF's precision, and ``correlations`` the pairwise correlations given
    the class. ``firing[c, p, v]`` is the probability that LF ``v`` fires in class ``c`` when its
    parent fires (``p`` = 1) or abstains (``p`` = 0). ``parents`` is -1 for an LF with no parent.
    """

    prior: float
    precisions: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    firing: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        lf_priors: np.ndarray,
    ) -> LabelModel:
        """Fit the model to vote patterns that occur ``counts`` times. Missing labels are NaN.

        Labels are optional. All unlabelled rows are used, but their total weight is capped so that
        a large corpus does not bias the latent class towards unrelated document features.
        """
        is_labelled = ~np.isnan(labels)
        initial_probs = _initial_probabilities(votes, lf_priors)
        pseudo_counts = (
            counts * PRIOR_PSEUDO_COUNT / max(counts.sum(), PRIOR_PSEUDO_COUNT)
        )
        weight_cap = UNLABELLED_WEIGHT * (
            counts[is_labelled].sum() + PRIOR_PSEUDO_COUNT
        )
        weights = np.where(
            is_labelled,
            counts,
            counts * weight_cap / max(counts[~is_labelled].sum(), weight_cap),
        )

        positive_probs = initial_probs
        # Link near-duplicate LFs first. Early on, weaker correlations are confounded with the class.
        for threshold in np.linspace(
            _REDUNDANT_CORRELATION, MIN_CORRELATION, _ITERATIONS
        ):
            positives = (
                weights * np.where(is_labelled, labels, positive_probs)
                + pseudo_counts * initial_probs
            )
            expected_counts = np.stack(
                [np.maximum(weights + pseudo_counts - positives, 0), positives]
            )
            model = cls._most_likely(votes, expected_counts, lf_priors, threshold)
            positive_probs = model.posterior(votes)
        return model

    @classmethod
    def _most_likely(
        cls,
        votes: np.ndarray,
        expected_counts: np.ndarray,
        lf_priors: np.ndarray,
        threshold: float,
    ) -> LabelModel:
        """Estimate the model from each vote pattern's expected count per class (the M-step)."""
        totals = expected_counts.sum(axis=1, keepdims=True) + 1
        vote_counts = expected_counts @ votes + _SMOOTHING * np.stack(
            [1 - lf_priors, lf_priors]
        )
        rates = vote_counts / totals

        covariance = sum(
            (votes - rate).T * counts @ (votes - rate)
            for counts, rate in zip(expected_counts, rates)
        )
        scale = np.sqrt(np.diag(covariance) + _SMOOTHING)
        correlations = covariance / np.outer(scale, scale)
        parents = _maximum_spanning_forest(np.abs(correlations), threshold)

        parent_fired = _parent_votes(votes, parents)
        firing = [
            (expected_counts @ (votes & mask) + _SMOOTHING * rates)
            / (expected_counts @ mask + _SMOOTHING)
            for mask in (~parent_fired, parent_fired)
        ]
        prior = float(totals[1, 0] / totals.sum())
        precisions = vote_counts[1] / vote_counts.sum(axis=0)
        firing = np.minimum(np.stack(firing, 1), MAX_FIRING_RATE)
        return cls(prior, precisions, correlations, parents, firing)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes."""
        parent_fired = _parent_votes(votes, self.parents)
        firing_probs = np.where(parent_fired, self.firing[:, 1:], self.firing[:, :1])
        loglik_neg, loglik_pos = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + loglik_pos - loglik_neg)


def _initial_probabilities(votes: np.ndarray, lf_priors: np.ndarray) -> np.ndarray:
    """Return the highest prior among the positive LFs firing on each row, or ``NO_VOTE_PRIOR``."""
    return np.where(votes & (lf_priors >= 0.5), lf_priors, 0).max(
        axis=1, initial=NO_VOTE_PRIOR
    )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


def _maximum_spanning_forest(edge_weights: np.ndarray, threshold: float) -> np.ndarray:
    """Run Prim's algorithm on the edges above ``threshold`` and return each node's parent."""
    parents = np.full(len(edge_weights), -1)
    best_weights = np.full(len(edge_weights), threshold)
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents
