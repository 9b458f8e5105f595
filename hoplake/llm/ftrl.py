"""Sparse logistic regression over binary features, trained with FTRL-proximal.

The method (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013) uses per-feature
learning rates, so rare features are learnt as fast as common ones, and an L1 penalty that leaves most
weights exactly 0. Two additions let it learn from few examples with thousands of features each:

* log-count ratio scaling (Wang and Manning, "Baselines and Bigrams", 2012), so features common to
  both classes rarely exceed the L1 threshold;
* feature dropout at each step, so every informative feature becomes predictive on its own.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlSettings:
    """Learning rate, regularisation and training hyperparameters.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, and ``hidden_share``
    is the feature dropout rate.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    passes: int = 6
    hidden_share: float = 0.5
    seed: int = 0


class FtrlState:
    """The two FTRL-proximal accumulators per coordinate, from which the weights are computed in closed form."""

    def __init__(self, size: int, settings: FtrlSettings, l1: float) -> None:
        self.settings, self.l1 = settings, l1
        self.pull = np.zeros(size)
        self.gradient_norm = np.zeros(size)

    def weights(self, indices: np.ndarray) -> np.ndarray:
        """Return the current weights at the given indices."""
        z = self.pull[indices]
        denominator = (
            self.settings.beta + self.gradient_norm[indices]
        ) / self.settings.alpha + self.settings.l2
        return (z.clip(-self.l1, self.l1) - z) / denominator

    def learn(
        self, indices: np.ndarray, weights: np.ndarray, gradients: np.ndarray | float
    ) -> None:
        """Update the accumulators with gradients evaluated at ``weights``."""
        old_norm = self.gradient_norm[indices]
        self.gradient_norm[indices] = new_norm = np.sqrt(
            old_norm * old_norm + gradients * gradients
        )
        self.pull[indices] += (
            gradients - (new_norm - old_norm) / self.settings.alpha * weights
        )


def fit_ftrl(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    settings: FtrlSettings,
) -> tuple[np.ndarray, float]:
    """Fit and return the weights and intercept, given each example's distinct feature indices and boolean label."""
    positive_rate = (np.sum(labels) + 1) / (len(labels) + 3)
    prior_log_odds = np.log(positive_rate / (1 - positive_rate))
    # Smooth each feature with two pseudo-counts, split by the class prior so that they favour neither label.
    counts = np.outer([2 - 2 * positive_rate, 2 * positive_rate], np.ones(n_features))
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    scales = ((np.log(counts[1] / counts[0]) - prior_log_odds) / 2) ** 2

    rng = np.random.default_rng(settings.seed)
    weight_state = FtrlState(n_features, settings, settings.l1)
    bias_state = FtrlState(1, settings, 0.0)
    bias_idx = [0]
    for _ in range(settings.passes):
        for features, label in zip(examples, labels):
            active_features = features[
                rng.random(len(features)) >= settings.hidden_share
            ]
            weights = weight_state.weights(active_features)
            bias = bias_state.weights(bias_idx)
            error = (
                sigmoid(prior_log_odds + bias[0] + weights @ scales[active_features])
                - label
            )
            weight_state.learn(
                active_features, weights, error * scales[active_features]
            )
            bias_state.learn(bias_idx, bias, error)
    return weight_state.weights(np.arange(n_features)) * scales, float(
        prior_log_odds + bias_state.weights(bias_idx)[0]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without numerical overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))
