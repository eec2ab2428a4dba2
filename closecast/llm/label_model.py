"""Aggregate weak labelers' votes without ground truth using expectation-maximisation (Dawid and Skene, 1979).

Most labelers abstain on most spans, and some only ever vote for one class. Abstentions therefore count as no
evidence, and reliabilities are learned only where labelers overlap, since a single vote can't be cross-checked.

The model is fitted on distinct vote patterns and their counts, so the input size doesn't depend on the corpus.
"""

from dataclasses import dataclass

import numpy as np

from closecast.llm.logistic import sigmoid

# Prior probability that a span is positive given a negative and a positive vote, weighted by a pseudo-count of
# spans. The prior breaks the symmetry between the two classes and decides cases where the votes are inconclusive.
PRIOR_PROBABILITIES = np.array([0.05, 0.8])
PRIOR_PSEUDO_COUNT = 10
PRIOR_POSITIVE_RATE = 0.4

# Labelers may overlap on only a few kinds of boilerplate. These lower bounds keep that sampling bias from making
# either class too rare or discounting an unopposed positive vote.
MIN_SHARE = 0.25
MIN_UNOPPOSED_PROBABILITY = 0.6

MAX_STEPS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    `positive_share` is the class prior. For each labeler's negative and positive votes, `chances` holds
    P(positive | vote) and `usage` holds the smoothed vote count.
    """

    positive_share: float
    chances: np.ndarray
    usage: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        log_odds = _logit(self.positive_share)
        probs = sigmoid(
            log_odds
            + np.einsum(
                "plv,lv->p", _one_hot_votes(votes), _logit(self.chances) - log_odds
            )
        )
        is_single_positive = (np.count_nonzero(votes, axis=1) == 1) & (
            votes.sum(axis=1) == 1
        )
        return np.maximum(probs, MIN_UNOPPOSED_PROBABILITY * is_single_positive)

    @property
    def reliabilities(self) -> np.ndarray:
        """Each labeler's estimated accuracy, excluding abstentions."""
        return np.average(np.abs([1, 0] - self.chances), axis=1, weights=self.usage)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Fit on vote patterns weighted by `counts`, until the posteriors converge or `MAX_STEPS` is reached."""
    one_hot = _one_hot_votes(votes)
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    usage = np.einsum("p,plv->lv", counts, one_hot) + PRIOR_PSEUDO_COUNT
    model = LabelModel(
        PRIOR_POSITIVE_RATE, np.broadcast_to(PRIOR_PROBABILITIES, usage.shape), usage
    )
    posteriors = model.posteriors(votes)
    for _ in range(MAX_STEPS):
        probs = (
            np.einsum("p,plv->lv", counts * posteriors, one_hot)
            + PRIOR_PSEUDO_COUNT * PRIOR_PROBABILITIES
        ) / usage
        pos_rate = (counts @ posteriors + PRIOR_PSEUDO_COUNT * PRIOR_POSITIVE_RATE) / (
            counts.sum() + PRIOR_PSEUDO_COUNT
        )
        pos_rate = float(np.clip(pos_rate, MIN_SHARE, 1 - MIN_SHARE))
        model = LabelModel(pos_rate, probs.clip([0, pos_rate], [pos_rate, 1]), usage)
        prev_posteriors = posteriors
        posteriors = model.posteriors(votes)
        if np.abs(posteriors - prev_posteriors).max(initial=0) <= tolerance:
            break
    return model


def _one_hot_votes(votes: np.ndarray) -> np.ndarray:
    return (votes[:, :, None] == [-1, 1]).astype(float)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
