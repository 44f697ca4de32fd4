"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w_hidden, b_hidden, w_out, b_out = self.layers
        return (
            np.maximum((features - self.centre) / self.scale @ w_hidden + b_hidden, 0)
            @ w_out
            + b_out
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, n_hidden: int = 32, steps: int = 2000
) -> Network:
    """Train with Adam on 80% of the rows and calibrate the temperature on the held-out 20%.

    Training is skipped if there are fewer than two distinct labels. The network then predicts the smoothed positive
    rate for every input, which is 0.5 if there are no rows.
    """
    dim = features.shape[1]
    rng = np.random.default_rng(0)
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    params = (
        rng.normal(0, dim**-0.5, (dim, n_hidden)),
        np.zeros(n_hidden),
        np.zeros(n_hidden),
        np.array([prior]),
    )
    if len(set(labels.tolist())) < 2:
        return Network(np.zeros(dim), np.ones(dim), params)
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, params)
    holdout = np.arange(len(labels)) % 5 == 4
    _train(
        params,
        (features[~holdout] - network.centre) / network.scale,
        labels[~holdout],
        steps,
        rng,
    )
    return replace(
        network,
        temperature=fit_temperature(network.logits(features[holdout]), labels[holdout]),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Uses Platt's label smoothing, since a small sample with no errors would otherwise give overconfident predictions.
    """
    if not len(labels):
        return 1.0
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )
    candidates = np.geomspace(1 / 20, 20, 301)
    losses = [
        np.mean(np.logaddexp(0, logits / value) - targets * logits / value)
        for value in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _train(
    params: tuple,
    inputs: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    w_hidden, b_hidden, w_out, b_out = params
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        activations = np.maximum(inputs[batch] @ w_hidden + b_hidden, 0)
        grad_logits = (
            _sigmoid(activations @ w_out + b_out) - labels[batch]
        ) / _BATCH_ROWS
        grad_hidden = np.outer(grad_logits, w_out) * (activations > 0)
        gradients = (
            inputs[batch].T @ grad_hidden + _WEIGHT_DECAY * w_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits + _WEIGHT_DECAY * w_out,
            grad_logits.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
