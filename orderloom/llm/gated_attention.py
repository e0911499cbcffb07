"""A classifier for bags of instances that learns which instances matter (Ilse, Tomczak and Welling, 2018).

The instances of all bags are the rows of one matrix, and ``bounds`` says where each bag starts. No bag is empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from orderloom.llm.batches import lengths_to_offsets, segment_ids, segment_positions
from orderloom.llm.descent import Adam, sigmoid

ENCODING_SIZE = 24
ATTENTION_SIZE = 12
_BATCH_SIZE = 96
_TRAINING_STEPS = 700
_WEIGHT_DECAY = 1e-4


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def _matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A matrix product on the calling thread alone, since a task has one core."""
    return np.einsum("ij,j...->i...", rows, weights)


class AttentionNetwork(NamedTuple):
    """The weights of the instance encoder, of the attention with its gate, and of the bag's classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(cls, features: int, random: np.random.Generator) -> AttentionNetwork:
        """A network that scores every bag one half."""
        encoder = random.normal(0, 0.3, (features, ENCODING_SIZE))
        content, gate = random.normal(0, 0.2, (2, ENCODING_SIZE, ATTENTION_SIZE))
        attention = random.normal(0, 0.1, ATTENTION_SIZE)
        return cls(
            encoder,
            np.zeros(ENCODING_SIZE),
            content,
            gate,
            attention,
            np.zeros(ENCODING_SIZE),
            np.zeros(1),
        )

    def forward(self, instances: np.ndarray, bounds: np.ndarray) -> Activations:
        bag, firsts = segment_ids(bounds), bounds[:-1]
        encoded = np.tanh(_matmul(instances, self.encoder) + self.encoder_bias)
        content = np.tanh(_matmul(encoded, self.content))
        gate = sigmoid(_matmul(encoded, self.gate))
        relevance = _matmul(content * gate, self.attention)
        attention = np.exp(relevance - np.maximum.reduceat(relevance, firsts)[bag])
        attention /= np.add.reduceat(attention, firsts)[bag]
        pooled = np.add.reduceat(attention[:, None] * encoded, firsts)
        score = sigmoid(_matmul(pooled, self.classifier) + self.classifier_bias)
        return Activations(encoded, content, gate, attention, pooled, score)

    def gradients(
        self,
        instances: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        repeats: np.ndarray | None = None,
    ) -> AttentionNetwork:
        """The derivative of the mean log loss by each weight. Each bag counts once, or ``repeats`` times."""
        repeats = np.ones(len(labels)) if repeats is None else repeats
        encoded, content, gate, attention, pooled, score = self.forward(
            instances, bounds
        )
        bag = segment_ids(bounds)
        error = (score - labels) * repeats / repeats.sum()
        by_relevance = (
            attention * error[bag] * _matmul(encoded - pooled[bag], self.classifier)
        )
        by_product = np.outer(by_relevance, self.attention)
        by_content = by_product * gate * (1 - content**2)
        by_gate = by_product * content * gate * (1 - gate)
        by_encoded = np.outer(attention * error[bag], self.classifier)
        by_encoded += _matmul(by_content, self.content.T) + _matmul(
            by_gate, self.gate.T
        )
        by_input = by_encoded * (1 - encoded**2)
        return AttentionNetwork(
            _matmul(instances.T, by_input),
            by_input.sum(axis=0),
            _matmul(encoded.T, by_content),
            _matmul(encoded.T, by_gate),
            _matmul((content * gate).T, by_relevance),
            _matmul(pooled.T, error),
            error.sum(keepdims=True),
        )


def fit_network(
    instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionNetwork:
    """Learn all weights together from one label, 0 or 1, for each bag."""
    random = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(instances.shape[1], random)
    if not len(labels):
        return network
    centre = instances.mean(axis=0, dtype=np.float64)
    sizes = np.diff(bounds)
    descent = Adam(network, 0.03, _TRAINING_STEPS)
    for drawn in random.integers(len(labels), size=(_TRAINING_STEPS, _BATCH_SIZE)):
        # A bag that is drawn again is not copied again, so a step never holds more rows than were given.
        bags, repeats = np.unique(drawn, return_counts=True)
        chosen = lengths_to_offsets(sizes[bags])
        rows = (
            instances[bounds[bags][segment_ids(chosen)] + segment_positions(chosen)]
            - centre
        )
        gradients = network.gradients(rows, chosen, labels[bags], repeats)
        descent.step(
            [
                gradient + _WEIGHT_DECAY * weights
                for gradient, weights in zip(gradients, network)
            ]
        )
    return network._replace(
        encoder_bias=network.encoder_bias - centre @ network.encoder
    )
