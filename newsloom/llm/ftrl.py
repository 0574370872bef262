"""The FTRL-proximal update for logistic regression on sparse features (McMahan et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal with the per-coordinate learning rate ``alpha / (beta + sqrt(n))``.

    As in the paper, a coordinate's state is ``z``, its adjusted sum of gradients, and ``n``, its sum
    of squared gradients. Its weight is exactly zero while ``abs(z) <= l1``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        label: int,
        values: np.ndarray | float = 1.0,
        offset: float = 0.0,
    ) -> None:
        """Update ``z`` and ``n`` in place from one example, given by its distinct ``features`` and their ``values``.

        The example's margin is ``offset`` plus the weighted sum of the values.
        """
        z_old, n_old = z[features], n[features]
        weights = self.weights(z_old, n_old)
        gradient = (sigmoid(offset + (weights * values).sum()) - label) * values
        n_new = n_old + gradient * gradient
        z[features] = (
            z_old + gradient - weights * (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha
        )
        n[features] = n_new
