"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from typing import NamedTuple

import numpy as np

_STEPS = 1500
_BATCH = 256
_RATE = 0.01
_DECAY = 1e-3
_TEMPERATURE_GRID = np.geomspace(0.25, 8, 101)


class MLPClassifier(NamedTuple):
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, hidden_size: int = 32, seed: int = 0
) -> MLPClassifier:
    """Train on all examples. The temperature is fitted on a 20% holdout, scored by a model trained on the rest.

    If there are no labels or only one class, return a constant model that predicts the smoothed label mean.
    """
    if len(np.unique(labels)) < 2:
        prior_logit = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        return MLPClassifier(
            np.zeros((features.shape[1], 1)),
            np.zeros(1),
            np.zeros(1),
            np.array([prior_logit]),
        )
    holdout_mask = np.arange(len(labels)) % 5 == 4
    calibration_model = _train_with_adam(
        features[~holdout_mask], labels[~holdout_mask], hidden_size, seed
    )
    temperature = fit_temperature(
        calibration_model.logits(features[holdout_mask]), labels[holdout_mask]
    )
    return _train_with_adam(features, labels, hidden_size, seed)._replace(
        temperature=temperature
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss. Return 1 unless both classes are present.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a few well-separated examples.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    if not n_positive or not n_negative:
        return 1.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled_logits = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train_with_adam(
    features: np.ndarray, labels: np.ndarray, hidden_size: int, seed: int
) -> MLPClassifier:
    """Minimise L2-regularised log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    hidden_weights = rng.normal(0, 0.1, (features.shape[1], hidden_size))
    model = MLPClassifier(
        hidden_weights,
        np.zeros(hidden_size),
        rng.normal(0, 0.1, hidden_size),
        np.zeros(1),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in model[:4]]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH)
        step_size = (
            _RATE * (1 - step / _STEPS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            model, _compute_gradients(model, features[batch], labels[batch]), moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _compute_gradients(
    model: MLPClassifier, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    activations = model.hidden(features)
    output_errors = (
        _sigmoid(activations @ model.output_weights + model.output_bias) - labels
    ) / len(labels)
    hidden_errors = np.outer(output_errors, model.output_weights) * (activations > 0)
    return [
        features.T @ hidden_errors + _DECAY * model.hidden_weights,
        hidden_errors.sum(axis=0),
        activations.T @ output_errors + _DECAY * model.output_weights,
        output_errors.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
