"""A multiple-instance classifier with gated attention pooling.

Each instance is embedded, a gated network computes attention weights within each bag, and the
weighted mean of the embeddings is scored. Only bags have labels (Ilse, Tomczak and Welling,
"Attention-based deep multiple instance learning", 2018).
"""

from typing import NamedTuple

import numpy as np

from lendlake.llm.arrays import offsets, indices_within_groups

_EMBEDDING_DIM = 24
_ATTENTION_DIM = 12
_TRAINING_STEPS = 600
_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-3

Weights = dict[str, np.ndarray]


class Bags(NamedTuple):
    """Feature rows grouped into consecutive, non-empty bags of the given ``sizes``."""

    instances: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        sizes = self.sizes[indices]
        row_indices = np.repeat(
            offsets(self.sizes)[indices], sizes
        ) + indices_within_groups(sizes)
        return Bags(self.instances[row_indices], sizes)


class ForwardOutput(NamedTuple):
    """Forward pass outputs: four per-instance arrays followed by two per-bag arrays."""

    embedded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(num_features: int, prior: float, seed: int = 0) -> Weights:
    """Initialize weights to predict ``prior`` for every bag. Each layer's last row is its bias."""
    rng = np.random.default_rng(seed)

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return np.vstack(
            [rng.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)]
        )

    score_weights = np.zeros((_EMBEDDING_DIM + 1, 1))
    score_weights[-1] = np.log(prior / (1 - prior))
    return {
        "embed": init_layer(num_features, _EMBEDDING_DIM),
        "signal": init_layer(_EMBEDDING_DIM, _ATTENTION_DIM),
        "gate": init_layer(_EMBEDDING_DIM, _ATTENTION_DIM),
        "attend": init_layer(_ATTENTION_DIM, 1),
        "score": score_weights,
    }


def forward(weights: Weights, bags: Bags) -> ForwardOutput:
    """Run the forward pass."""

    def linear(name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ weights[name][:-1] + weights[name][-1]

    starts = offsets(bags.sizes)[:-1]
    embedded = np.tanh(linear("embed", bags.instances))
    signal = np.tanh(linear("signal", embedded))
    gate = _sigmoid(linear("gate", embedded))
    logits = linear("attend", signal * gate)
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, starts), bags.sizes, axis=0)
    )
    attention = exp_logits / np.repeat(
        np.add.reduceat(exp_logits, starts), bags.sizes, axis=0
    )
    pooled = np.add.reduceat(attention * embedded, starts)
    return ForwardOutput(
        embedded,
        signal,
        gate,
        attention,
        pooled,
        _sigmoid(linear("score", pooled))[:, 0],
    )


def compute_gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation."""
    embedded, signal, gate, attention, pooled, probability = forward(weights, bags)
    gradients = {}

    def backward(name: str, inputs: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
        gradients[name] = np.vstack([inputs.T @ grad_output, grad_output.sum(axis=0)])
        return grad_output @ weights[name][:-1].T

    grad_score = (probability - labels)[:, None] / len(labels)
    grad_pooled = np.repeat(backward("score", pooled, grad_score), bags.sizes, axis=0)
    deviation = embedded - np.repeat(pooled, bags.sizes, axis=0)
    grad_logits = attention * (grad_pooled * deviation).sum(axis=1, keepdims=True)
    grad_gated = backward("attend", signal * gate, grad_logits)
    grad_embedded = (
        attention * grad_pooled
        + backward("signal", embedded, grad_gated * gate * (1 - signal**2))
        + backward("gate", embedded, grad_gated * signal * gate * (1 - gate))
    )
    backward("embed", bags.instances, grad_embedded * (1 - embedded**2))
    return gradients


def fit(bags: Bags, labels: np.ndarray, seed: int = 0) -> Weights:
    """Train with Adam. If either class is absent, the model predicts the smoothed positive rate."""
    weights = init_weights(
        bags.instances.shape[1], (labels.sum() + 1) / (len(labels) + 2), seed
    )
    if labels.all() or not labels.any():
        return weights
    rng = np.random.default_rng(seed)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.choice(
            len(labels), min(len(labels), _BATCH_SIZE), replace=False
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, bags.take(batch_indices), labels[batch_indices]
        ).items():
            grad[:-1] += _WEIGHT_DECAY * weights[name][:-1]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
