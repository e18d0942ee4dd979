"""Estimate the accuracy of labelling functions from their votes, without ground truth.

Uses the Dawid and Skene (1979) model: each text is either good or bad, and each labelling function
has a separate accuracy per class when it does not abstain. Expectation-maximisation needs only the
count of each distinct vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from evenkeel.llm.text_profile import BAD, GOOD

# Heuristics are designed to rarely reject good texts, but each may detect only one kind of bad text.
# Encoding this as bounds prevents label switching when a corpus is nearly all good or all bad.
_ACCURACY_BOUNDS_GOOD = (0.9, 0.999)
_ACCURACY_BOUNDS_BAD = (0.2, 0.99)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each labelling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for one vote pattern or for each row of a vote matrix."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        logit = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )
        return (1 + np.tanh(logit / 2)) / 2


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Fit the model to vote ``patterns`` (one per row), weighted by the number of texts in ``counts``.

    Patterns with two or more bad votes are initialized as bad.
    """

    def estimate_accuracy(
        class_counts: np.ndarray, label: int, bounds: tuple[float, float]
    ) -> np.ndarray:
        correct = class_counts @ (patterns == label)
        incorrect = class_counts @ (patterns == -label)
        return np.clip((correct + 1) / (correct + incorrect + 2), *bounds)

    p_good = ((patterns == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(max_steps):
        model = LabelModel(
            float((counts @ p_good + 2) / (counts.sum() + 3)),
            estimate_accuracy(counts * p_good, GOOD, _ACCURACY_BOUNDS_GOOD),
            estimate_accuracy(counts * (1 - p_good), BAD, _ACCURACY_BOUNDS_BAD),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model
