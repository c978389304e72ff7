"""Positive-unlabelled (PU) learning of a linear classifier, using the non-negative risk of Kiryo et al. (2017).

Unlabelled examples are a mixture with a known fraction of positives, the class *prior*. The loss on
true negatives can therefore be estimated without any negative labels:

    risk = prior * E_positive[loss as positive]
         + max(0, E_unlabelled[loss as negative] - prior * E_positive[loss as negative])

The loss is the sigmoid loss: ``score`` for a negative example and ``1 - score`` for a positive one.
A flexible model could drive the estimate in the second line below zero by overfitting the positives.
Clamping it at zero removes that incentive.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from signalyard.llm.arrays import list_sums


class SparseExamples(NamedTuple):
    """Per-example feature counts and the flattened feature indices. A repeated index counts once per occurrence."""

    lengths: np.ndarray
    features: np.ndarray

    def scores(self, parameters: np.ndarray) -> np.ndarray:
        """Return sigmoid scores from 0 to 1. ``parameters`` holds one weight per feature, followed by the bias."""
        logits = list_sums(parameters[self.features], self.lengths) + parameters[-1]
        return np.exp(-np.logaddexp(0, -logits))

    def gradient(self, scores: np.ndarray, n_features: int) -> np.ndarray:
        """Return the gradient of the mean of ``scores`` with respect to the weights and bias."""
        logit_grads = scores * (1 - scores) / len(scores)
        return np.append(
            np.bincount(
                self.features, np.repeat(logit_grads, self.lengths), n_features
            ),
            logit_grads.sum(),
        )


def negative_risk(
    positive_scores: np.ndarray, unlabelled_scores: np.ndarray, prior: float
) -> float:
    """Return the prior-corrected estimate of the sigmoid loss on true negatives, weighted by their proportion."""
    return unlabelled_scores.mean() - prior * positive_scores.mean()


def fit_non_negative_pu(
    positive: SparseExamples,
    unlabelled: SparseExamples,
    n_features: int,
    prior: float,
    l2_penalty: float = 3e-5,
    n_steps: int = 400,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Fit weights and bias by minimising the L2-regularised non-negative risk with Adam.

    Features are assumed to indicate the positive class, so weights are initialised above zero and clipped at zero.
    """
    parameters = np.append(np.full(n_features, 0.5), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1):
        positive_scores = positive.scores(parameters)
        unlabelled_scores = unlabelled.scores(parameters)
        positive_gradient = prior * positive.gradient(positive_scores, n_features)
        gradient = l2_penalty * parameters - positive_gradient
        if negative_risk(positive_scores, unlabelled_scores, prior) >= 0:
            gradient += (
                unlabelled.gradient(unlabelled_scores, n_features) - positive_gradient
            )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters -= learning_rate * (1 - step / n_steps) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters
