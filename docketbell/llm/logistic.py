"""Logistic regression for the small, bounded samples that the corpus classifiers are fitted on."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 30
_BIAS_PENALTY = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Logistic:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        sample_weight: np.ndarray | float,
        ridge: float,
    ) -> "Logistic":
        """Minimise the weighted log loss plus a ridge penalty using Newton's method with backtracking line search."""
        design = np.column_stack([features, np.ones(len(features))])
        penalty = np.append(np.full(features.shape[1], ridge), _BIAS_PENALTY)

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return (
                np.sum(sample_weight * (np.logaddexp(0, logits) - targets * logits))
                + penalty @ weights**2 / 2
            )

        weights = np.zeros(design.shape[1])
        for _ in range(_MAX_STEPS):
            probs = sigmoid(design @ weights)
            current_loss = loss(weights)
            gradient = (
                design.T @ (sample_weight * (probs - targets)) + penalty * weights
            )
            weighted_design = (
                design * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalty), gradient
            )
            if gradient @ step < 1e-4 * max(current_loss, 1):
                break
            while loss(weights - step) > current_loss:
                step /= 2
            weights -= step
        return cls(weights[:-1], float(weights[-1]))

    @classmethod
    def calibration(cls, logits: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit Platt scaling on columns of held-out logits, with targets smoothed away from 0 and 1."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        return cls.fit(logits, targets, 1.0, ridge=0.5)

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Use a row-wise sum rather than a matrix product so results do not depend on the other rows in the batch.
        return (features * self.weights).sum(axis=1) + self.bias

    def then(self, calibration: "Logistic") -> "Logistic":
        """Return a model that applies a single-input `calibration` to this model's logits."""
        slope = calibration.weights[0]
        return Logistic(
            slope * self.weights, float(slope * self.bias + calibration.bias)
        )
