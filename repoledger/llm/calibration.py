"""Calibrate raw model scores into probabilities."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


class Calibration(NamedTuple):
    """A monotonically increasing logistic mapping from scores to probabilities."""

    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each score."""
        return sigmoid(self.slope * scores + self.intercept)

    def fitted(self, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Return a new calibration fitted by Platt scaling on held-out examples.

        The current parameters act as a prior with the weight of a few examples. The result thus
        stays finite on perfectly separable data, and equals the prior when there are no examples.
        """
        features = np.column_stack([scores, np.ones(len(scores))])
        prior = np.array(self)

        def loss(params: np.ndarray) -> float:
            logits = features @ params
            return (np.logaddexp(0, logits) - labels * logits).sum() + (
                (params - prior) ** 2
            ).sum() / 2

        params = prior
        for _ in range(30):
            predicted = sigmoid(features @ params)
            gradient = features.T @ (predicted - labels) + params - prior
            step = np.linalg.solve(
                (features.T * predicted * (1 - predicted)) @ features + np.eye(2),
                gradient,
            )
            while loss(params - step) > loss(params):
                step /= 2
            params = params - step
        return Calibration(max(float(params[0]), 1e-6), float(params[1]))
