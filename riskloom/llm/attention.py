"""A multiple-instance learning classifier with gated attention pooling (Ilse, Tomczak and Welling, 2018)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, expand_segments

_ADAM_MEAN_DECAY, _ADAM_SQUARE_DECAY = 0.9, 0.999


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class TrainingConfig:
    hidden: int = 32
    attention: int = 16
    steps: int = 1500
    batch_bags: int = 48
    learning_rate: float = 0.01
    weight_decay: float = 3e-4
    seed: int = 0


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """Encodes each instance as h = tanh(Ex + e), weights a bag's instances by the softmax of
    w(tanh(Vh) * sigmoid(Uh)), and scores their weighted mean z as sigmoid(cz + b).

    Bags are passed as one instance matrix plus the number of consecutive rows in each bag, which must be at least one.
    """

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, training: TrainingConfig, log_odds: float = 0.0
    ) -> AttentionNetwork:
        """Initialise a network that predicts `log_odds` for every bag."""
        rng = np.random.default_rng(training.seed)
        hidden_dim = training.hidden
        attention_dim = training.attention
        encoder, content, gate, relevance = (
            rng.normal(0, shape[0] ** -0.5, shape)
            for shape in (
                (num_features, hidden_dim),
                (hidden_dim, attention_dim),
                (hidden_dim, attention_dim),
                (attention_dim,),
            )
        )
        return cls(
            encoder,
            np.zeros(hidden_dim),
            content,
            gate,
            relevance,
            np.zeros(hidden_dim),
            np.array(log_odds),
        )

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> _Activations:
        bag_offsets = sizes_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        relevance = (content * gate) @ self.relevance
        attention = np.exp(
            relevance
            - np.repeat(np.maximum.reduceat(relevance, bag_offsets), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_offsets), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
        return _Activations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.classifier + self.bias),
        )

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> AttentionNetwork:
        """Return the gradient of the mean cross-entropy loss with respect to every weight."""
        encoded, content, gate, attention, pooled, scores = self.forward(
            instances, bag_sizes
        )
        grad_logit = (scores - labels) / len(labels)
        weighted_grad = np.repeat(grad_logit, bag_sizes) * attention
        grad_relevance = weighted_grad * (
            encoded @ self.classifier - np.repeat(pooled @ self.classifier, bag_sizes)
        )
        grad_gated = np.outer(grad_relevance, self.relevance) * gate
        grad_content = grad_gated * (1 - content**2)
        grad_gate = grad_gated * content * (1 - gate)
        grad_encoded = (
            np.outer(weighted_grad, self.classifier)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return AttentionNetwork(
            encoder=instances.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            relevance=(content * gate).T @ grad_relevance,
            classifier=pooled.T @ grad_logit,
            bias=grad_logit.sum(),
        )

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        training: TrainingConfig,
    ) -> AttentionNetwork:
        """Train on bag-level labels only, using Adam on random mini-batches with linear learning rate decay to zero."""
        network = cls.untrained(
            instances.shape[1],
            training,
            np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)),
        )
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        rng = np.random.default_rng(training.seed)
        bag_offsets = sizes_to_offsets(bag_sizes)
        for step in range(1, training.steps + 1):
            bag_ids = rng.integers(len(bag_sizes), size=training.batch_bags)
            segment_ids, positions = expand_segments(bag_sizes[bag_ids])
            grads = network.gradient(
                instances[bag_offsets[bag_ids[segment_ids]] + positions].astype(float),
                bag_sizes[bag_ids],
                labels[bag_ids],
            )
            step_size = (
                training.learning_rate
                * (1 - (step - 1) / training.steps)
                / (1 - _ADAM_MEAN_DECAY**step)
            )
            for weights, grad, first_moment, second_moment in zip(
                network, grads, first_moments, second_moments
            ):
                grad = grad + training.weight_decay * weights
                first_moment += (1 - _ADAM_MEAN_DECAY) * (grad - first_moment)
                second_moment += (1 - _ADAM_SQUARE_DECAY) * (grad**2 - second_moment)
                weights -= (
                    step_size
                    * first_moment
                    / (np.sqrt(second_moment / (1 - _ADAM_SQUARE_DECAY**step)) + 1e-8)
                )
        return network
