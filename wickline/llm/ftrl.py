"""Logistic regression by FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: The distinct indices of the active features, and the label.
Example = tuple[np.ndarray, int]


def sigmoid(logit: float) -> float:
    return (1 + math.tanh(logit / 2)) / 2


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer with a per-feature learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``.

    A weight is exactly zero until its accumulated gradient exceeds ``l1`` in magnitude, which keeps the model sparse.
    """

    alpha: float = 3.0
    beta: float = 30.0
    l1: float = 20.0
    l2: float = 0.01
    epochs: int = 8
    #: Small datasets are trained for extra epochs to reach about this many steps.
    min_steps: int = 15_000

    def fit(
        self, examples: Sequence[Example], num_features: int, seed: int = 0
    ) -> np.ndarray:
        """Fit and return one weight per feature, with a seeded shuffle of the examples in each epoch."""
        z = np.zeros(num_features, np.float32)
        sqrt_n = np.zeros(num_features, np.float32)
        rng = np.random.default_rng(seed)
        for _ in range(max(self.epochs, self.min_steps // max(len(examples), 1))):
            for example_idx in rng.permutation(len(examples)):
                indices, label = examples[example_idx]
                indices = indices.astype(np.intp)
                old_z, old_sqrt_n = z[indices], sqrt_n[indices]
                weights = self._weights(old_z, old_sqrt_n)
                gradient = sigmoid(weights.sum()) - label
                sqrt_n[indices] = new_sqrt_n = np.sqrt(
                    old_sqrt_n * old_sqrt_n + gradient * gradient
                )
                z[indices] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        return self._weights(z, sqrt_n)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )
