"""Logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Per-coordinate learning rates decay as squared gradients accumulate, so rare features still learn
quickly. L1 regularization keeps a weight at exactly zero until its accumulator ``z`` exceeds the
penalty in magnitude. The names ``z`` and ``sqrt_n`` follow the paper's notation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from landfall.llm.training import sigmoid


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``.

    Each time an example is seen, its features are dropped with probability ``dropout``, so that
    correlated features each become predictive on their own. With ``monotone``, all weights except
    the bias are non-negative, so adding features to an example never lowers its score.
    """

    alpha: float = 3.0
    beta: float = 0.5
    l1: float = 1.5
    l2: float = 0.1
    dropout: float = 0.25
    monotone: bool = False
    passes: int = 5

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, num_features: int
    ) -> tuple[np.ndarray, float]:
        """Return the fitted weights and bias. Each example lists its active binary feature indices."""
        z = np.zeros(num_features + 1)
        sqrt_n = np.zeros(num_features + 1)
        rng = np.random.default_rng(0)
        for _ in range(self.passes):
            for features, label in zip(examples, labels.tolist()):
                active = np.append(
                    features[rng.random(len(features)) >= self.dropout], num_features
                )
                prev_z, prev_sqrt_n = z[active], sqrt_n[active]
                weights = self._weights(prev_z, prev_sqrt_n)
                gradient = sigmoid(weights.sum()) - label
                sqrt_n[active] = new_sqrt_n = np.hypot(prev_sqrt_n, gradient)
                z[active] = (
                    prev_z
                    + gradient
                    - (new_sqrt_n - prev_sqrt_n) / self.alpha * weights
                )
        weights = self._weights(z, sqrt_n)
        return weights[:num_features], float(weights[num_features])

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights for the given coordinates. The last one is the bias."""
        thresholded = z.clip(-self.l1, self.l1) - z
        if self.monotone:
            thresholded[:-1] = thresholded[:-1].clip(min=0)
        return thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)
