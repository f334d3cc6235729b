"""Estimate the accuracy of labelling functions from their agreement (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors: most documents are good, and a labelling function rarely rejects a good one but detects
# only some kinds of bad ones. ``_PRIOR_DOCUMENTS`` is the prior strength as a pseudo-count.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_DOCUMENTS = 20


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each labelling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def prior_log_odds(self) -> float:
        """Return the prior log odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good given its votes, ignoring abstentions."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return sigmoid(
            self.prior_log_odds()
            + (votes == GOOD) @ good_weights
            + (votes == BAD) @ bad_weights
        )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Fit the model to distinct vote patterns and their counts using expectation-maximisation."""
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD
    prob_good = (voted_bad.sum(axis=1) < 2).astype(float)
    for _ in range(max_iterations):
        good_counts = counts * prob_good
        bad_counts = counts * (1 - prob_good)
        model = LabelModel(
            _smoothed_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
            _smoothed_rate(
                good_counts @ voted_good,
                good_counts @ (voted_good | voted_bad),
                _PRIOR_ACCURACY_ON_GOOD,
            ),
            _smoothed_rate(
                bad_counts @ voted_bad,
                bad_counts @ (voted_good | voted_bad),
                _PRIOR_ACCURACY_ON_BAD,
            ),
        )
        prob_good, prev_prob_good = model.posterior(patterns), prob_good
        if np.allclose(prob_good, prev_prob_good, rtol=0, atol=1e-9):
            break
    return model


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)
