"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and one output."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Avoid matmul, whose floating-point rounding depends on a row's position in the batch.
        inputs = (features - self.center) / self.scale
        hidden = np.einsum("ij,jk->ik", inputs, self.hidden_weights) + self.hidden_bias
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, hidden_units: int) -> Network:
    """Train on a stratified 80% split and calibrate the temperature on the remaining examples.

    If only one class is present, the network always predicts the smoothed label mean. With no
    examples, it predicts 0.5.
    """
    n_features = features.shape[1]
    if len(np.unique(labels)) < 2:
        odds = np.array([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        empty_layer = np.zeros((n_features, 0)), np.zeros(0), np.zeros(0)
        return Network(
            np.zeros(n_features), np.ones(n_features), *empty_layer, np.log(odds)
        )

    is_calibration = np.zeros(len(labels), bool)
    for label in (0, 1):
        label_indices = np.flatnonzero(labels == label)
        is_calibration[
            label_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
        ] = True
    network = _train(
        features[~is_calibration].astype(np.float64),
        labels[~is_calibration],
        hidden_units,
    )
    temperature = fit_temperature(
        network.logits(features[is_calibration]), labels[is_calibration]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed as in Platt scaling to avoid overconfidence when a small sample is
    classified perfectly.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train(features: np.ndarray, labels: np.ndarray, hidden_units: int) -> Network:
    """Minimise log loss with the Adam optimiser, using a fixed random seed."""
    rng = np.random.default_rng(0)
    center = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = (features - center) / scale
    n_features = features.shape[1]
    parameters = [
        rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    ]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = _compute_gradients(parameters, inputs[batch], labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(center, scale, *parameters)


def _compute_gradients(
    parameters: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list:
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + _WEIGHT_DECAY * output_weights,
        errors.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
