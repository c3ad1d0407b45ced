"""Fits a sparse linear classifier to positive and unlabelled examples.

If ``prior`` is the fraction of positives among the unlabelled examples, the risk on the unobserved negatives
is ``risk(unlabelled as negative) - prior * risk(positives as negative)``. A flexible model can push
that estimate below zero by overfitting the positives, so it is clamped at zero (Kiryo, Niu, du Plessis
and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", NeurIPS 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_INITIAL_LEARNING_RATE = 0.2
_MIN_LEARNING_RATE = 0.02
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999
_PATIENCE = 15
_MIN_IMPROVEMENT = 1e-3
_INITIAL_MARGIN = 4.0


@dataclass(frozen=True)
class Examples:
    """Distinct binary feature vectors as sparse ``(owners, features)`` coordinates, weighted by ``shares``."""

    owners: np.ndarray
    features: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Examples:
        """Build examples from a table with ``features`` and ``count`` columns."""
        vectors = table["features"].combine_chunks()
        counts = table["count"].to_numpy()
        return cls(
            pc.list_parent_indices(vectors).to_numpy(),
            vectors.flatten().to_numpy(),
            counts / counts.sum(),
        )

    def margins(self, parameters: np.ndarray) -> np.ndarray:
        """Return the classifier's margin for each feature vector. The last parameter is the bias."""
        return (
            np.bincount(self.owners, parameters[self.features], len(self.shares))
            + parameters[-1]
        )

    def rates(self, n_features: int) -> np.ndarray:
        """Return the fraction of examples that contain each feature."""
        return np.bincount(self.features, self.shares[self.owners], n_features)

    def risk(self, parameters: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, assigning ``label`` (+1 or -1) to every example."""
        losses = sigmoid(-label * self.margins(parameters))
        slopes = -label * self.shares * losses * (1 - losses)
        gradient = np.append(
            np.bincount(self.features, slopes[self.owners], len(parameters) - 1),
            slopes.sum(),
        )
        return float(self.shares @ losses), gradient


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def non_negative_risk(
    positives: Examples, unlabelled: Examples, prior: float, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the risk and update gradient, switching to ascent on the negative-class risk when it is below zero."""
    pos_risk, pos_grad = positives.risk(parameters, +1)
    pos_as_neg_risk, pos_as_neg_grad = positives.risk(parameters, -1)
    unlabelled_risk, unlabelled_grad = unlabelled.risk(parameters, -1)
    neg_risk = unlabelled_risk - prior * pos_as_neg_risk
    neg_grad = unlabelled_grad - prior * pos_as_neg_grad
    if neg_risk < 0:
        return prior * pos_risk, -neg_grad
    return prior * pos_risk + neg_risk, prior * pos_grad + neg_grad


def fit(
    positives: Examples, unlabelled: Examples, prior: float, penalties: np.ndarray
) -> np.ndarray:
    """Minimize the risk plus ``penalties @ weights`` and return the non-negative weights followed by the bias.

    Zero weights are a local minimum for features that are only predictive in combination, so a second run
    is initialized with weights proportional to each feature's log lift. The lower-objective result is returned.
    """
    bias = np.log(prior / (1 - prior))
    initial_points = [np.append(np.zeros(len(penalties)), bias)]
    observed = positives.rates(len(penalties))
    expected = unlabelled.rates(len(penalties))
    if (observed > expected).any():
        lifts = np.divide(
            observed,
            np.maximum(expected, prior * observed),
            out=np.ones(len(observed)),
            where=observed > expected,
        )
        weights = (
            np.log(lifts) * _INITIAL_MARGIN / (np.log(lifts) @ (observed - expected))
        )
        initial_points.append(np.append(weights, bias - weights @ expected))
    solutions = [
        _minimize_with_adam(positives, unlabelled, prior, penalties, point)
        for point in initial_points
    ]
    return min(
        solutions,
        key=lambda x: non_negative_risk(positives, unlabelled, prior, x)[0]
        + penalties @ x[:-1],
    )


def _minimize_with_adam(
    positives: Examples,
    unlabelled: Examples,
    prior: float,
    penalties: np.ndarray,
    initial_point: np.ndarray,
) -> np.ndarray:
    """Run Adam, halving the learning rate on each plateau until it falls below the minimum."""
    parameters = initial_point.copy()
    penalties = np.append(penalties, 0)
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    lr = _INITIAL_LEARNING_RATE
    best_loss = np.inf
    n_stalled = 0
    step = 0
    while lr >= _MIN_LEARNING_RATE:
        risk, gradient = non_negative_risk(positives, unlabelled, prior, parameters)
        loss = risk + penalties @ parameters
        gradient = gradient + penalties
        step = step + 1
        best_loss, n_stalled = (
            (loss, 0)
            if loss < best_loss - _MIN_IMPROVEMENT * prior
            else (best_loss, n_stalled + 1)
        )
        if n_stalled == _PATIENCE:
            lr, n_stalled = lr / 2, 0
        moment1 += (1 - _MOMENTUM) * (gradient - moment1)
        moment2 += (1 - _SCALE_MEMORY) * (gradient**2 - moment2)
        parameters -= (
            lr
            * moment1
            / (1 - _MOMENTUM**step)
            / (np.sqrt(moment2 / (1 - _SCALE_MEMORY**step)) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters
