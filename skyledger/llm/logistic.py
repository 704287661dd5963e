"""Logistic regression, fitted on a bounded sample and applied as a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

_MAX_STEPS = 100
_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class LogisticModel:
    """A fitted binary logistic regression model."""

    intercept: float
    slopes: tuple[float, ...]

    def log_odds(self, features: Sequence[Column]) -> Column:
        """Return the log odds of the positive class."""
        pairs = zip(features, self.slopes, strict=True)
        return sum((feature * slope for feature, slope in pairs), lit(self.intercept))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        return expit(features @ self.slopes + self.intercept)

    def loss(self, features: np.ndarray, labels: np.ndarray) -> float:
        """Return the negative log likelihood of the labelled rows."""
        return _log_loss(features @ self.slopes + self.intercept, labels)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3
) -> LogisticModel:
    """Fit a logistic regression model with the damped Newton method.

    Empty input gives a model that predicts 0.5, and a constant feature has slope 0. Label smoothing
    (Platt, 1999) keeps the odds finite when classes are perfectly separable or one is empty.
    ``ridge`` is the L2 penalty on the slopes of the standardised features.
    """
    if not len(labels):
        return LogisticModel(0.0, (0.0,) * features.shape[1])
    num_pos = labels.sum()
    targets = np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    mean = features.mean(axis=0)
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    penalty = np.diag([0.0] + [ridge] * features.shape[1])

    def cost(weights: np.ndarray) -> float:
        return _log_loss(design @ weights, targets) + weights @ penalty @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = expit(design @ weights)
        gradient = design.T @ (probs - targets) + penalty @ weights
        step = np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design + penalty, gradient
        )
        if gradient @ step < _MIN_GAIN:
            break
        while cost(weights - step) > cost(weights):
            step /= 2
        weights -= step
    slopes = weights[1:] / scale
    return LogisticModel(float(weights[0] - slopes @ mean), tuple(slopes.tolist()))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Compute :func:`sigmoid` for a NumPy array."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_loss(log_odds: np.ndarray, targets: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, log_odds) - targets * log_odds))
