"""A two-layer binary classifier whose probabilities are calibrated by temperature scaling.

Temperature scaling divides the logits by a single scalar that is fitted on held-out examples
(Guo et al., "On Calibration of Modern Neural Networks", ICML 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_TEMPERATURES = np.geomspace(0.25, 16, 241)
_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.999
# Lower bound on the standard deviation, so that standardisation does not blow up near-constant features.
_MIN_FEATURE_SCALE = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets for binary labels, which prevent overconfidence on small samples."""
    return np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )


@dataclass(frozen=True)
class TrainingConfig:
    """Hidden layer size and hyperparameters for AdamW (Adam with decoupled weight decay)."""

    hidden: int = 32
    epochs: int = 20
    least_steps: int = 400
    batch_size: int = 128
    learning_rate: float = 0.005
    weight_decay: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class MLPClassifier:
    """A binary MLP on features standardised by ``centre`` and ``spread``. Each layer's last row holds its biases."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> MLPClassifier:
        """Train by minimising cross-entropy. If either class is missing, always predict the smoothed class prior."""
        rng, (n_samples, n_features), n_positive = (
            np.random.default_rng(config.seed),
            features.shape,
            labels.sum(),
        )
        layers = rng.normal(
            0, n_features**-0.5, (n_features + 1, config.hidden)
        ), np.zeros(config.hidden + 1)
        layers[1][-1] = math.log((n_positive + 1) / (n_samples - n_positive + 1))
        if not 0 < n_positive < n_samples:
            return cls(np.zeros(n_features), np.ones(n_features), *layers)
        network = cls(
            features.mean(axis=0),
            np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE),
            *layers,
        )
        inputs = network._inputs(features)
        n_steps = max(
            config.epochs * n_samples // config.batch_size, config.least_steps
        )
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in layers] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_indices = rng.integers(n_samples, size=config.batch_size)
            learning_rate = config.learning_rate * min(1, 2 * (1 - step / n_steps))
            bias_correction = math.sqrt(1 - _SQUARES_MOMENTUM**step) / (
                1 - _MOMENTUM**step
            )
            gradients = network._gradients(inputs[batch_indices], labels[batch_indices])
            for layer, gradient, first_moment, second_moment in zip(
                layers, gradients, first_moments, second_moments
            ):
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SQUARES_MOMENTUM) * (
                    gradient * gradient - second_moment
                )
                layer[:-1] *= 1 - learning_rate * config.weight_decay
                layer -= (
                    learning_rate
                    * bias_correction
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-8)
                )
        return network

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Return a copy with the temperature that minimises cross-entropy, or ``self`` if either class is missing."""
        if not 0 < labels.sum() < len(labels):
            return self
        logits = self.logits(features)
        targets = smooth_labels(labels)
        losses = [
            (np.logaddexp(0, logits / t) - targets * logits / t).sum()
            for t in _TEMPERATURES
        ]
        return replace(self, temperature=float(_TEMPERATURES[np.argmin(losses)]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits of the positive class."""
        return (
            np.maximum(self._inputs(features) @ self.hidden, 0) @ self.output[:-1]
            + self.output[-1]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probabilities of the positive class."""
        return sigmoid(self.logits(features) / self.temperature)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(features - self.centre) / self.spread, np.ones(len(features))]
        )

    def _gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(inputs @ self.hidden, 0)
        errors = (
            sigmoid(activations @ self.output[:-1] + self.output[-1]) - labels
        ) / len(labels)
        return inputs.T @ (
            np.outer(errors, self.output[:-1]) * (activations > 0)
        ), np.append(errors @ activations, errors.sum())
