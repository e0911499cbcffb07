"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is partitioned into segments. Label 0 marks a single token outside any entity and scores 0.
All other labels apply to candidate segments, which score the sum of their segment-level feature weights.
Each pair of adjacent labels adds a transition weight.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from orderloom.llm.descent import Adam

OUTSIDE = 0
_BATCH_SIZE = 150
_EPOCHS = 10
_WEIGHT_DECAY = 0.01


class Candidate(NamedTuple):
    """A candidate segment spanning tokens ``[start, end)``. All candidates have the same number of features."""

    start: int
    end: int
    features: Sequence[str]


class Example(NamedTuple):
    """A training example: token count, candidate segments, and the gold label of each ``(start, end)`` entity span."""

    tokens: int
    candidates: Sequence[Candidate]
    entities: dict[tuple[int, int], int]


@dataclass(frozen=True)
class SemiCrf:
    """Semi-CRF model parameters.

    ``rows`` maps each feature to its row in ``weights``, which has one column per label.
    Row 0 is reserved for unknown features and is all zeros.
    """

    rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Iterable[str]) -> np.ndarray:
        """Return a candidate's score for each label."""
        scores = self.weights[[self.rows.get(feature, 0) for feature in features]].sum(
            axis=0
        )
        scores[OUTSIDE] = -np.inf
        return scores

    def decode(
        self, num_tokens: int, candidates: Iterable[Candidate]
    ) -> list[tuple[int, int, int]]:
        """Return the ``(start, end, label)`` entities of the best segmentation. Candidates must be sorted by ``end``.

        Viterbi decoding selects boundaries and labels jointly. Ties go to the first candidate.
        """
        num_labels = len(self.transitions)
        best_scores, entry_scores = np.full((2, num_tokens + 1, num_labels), -np.inf)
        backpointers = np.zeros((num_tokens + 1, num_labels), np.int64)
        best_scores[0, OUTSIDE] = 0
        remaining = iter(candidates)
        candidate = next(remaining, None)
        for end in range(1, num_tokens + 1):
            entry_scores[end - 1] = (
                best_scores[end - 1, :, None] + self.transitions
            ).max(axis=0)
            best_scores[end, OUTSIDE], backpointers[end, OUTSIDE] = (
                entry_scores[end - 1, OUTSIDE],
                end - 1,
            )
            while candidate and candidate.end == end:
                scores = entry_scores[candidate.start] + self.scores(candidate.features)
                improved = scores > best_scores[end]
                best_scores[end, improved], backpointers[end, improved] = (
                    scores[improved],
                    candidate.start,
                )
                candidate = next(remaining, None)

        entities = []
        end = num_tokens
        label = int(best_scores[num_tokens].argmax())
        while end:
            start = int(backpointers[end, label])
            if label != OUTSIDE:
                entities.append((start, end, label))
            end = start
            label = int((best_scores[start] + self.transitions[:, label]).argmax())
        return entities[::-1]


class Lattice:
    """The segmentation graph for a batch of examples, with a node per token boundary and an edge per possible segment."""

    def __init__(self, examples: Sequence[Example], rows: dict[str, int], labels: int):
        num_features = max(
            (
                len(candidate.features)
                for example in examples
                for candidate in example.candidates
            ),
            default=1,
        )
        edges, features, positions = [], [], []
        self._true_transitions = np.zeros((labels, labels))
        for num_tokens, candidates, entities in examples:
            entity_tokens = {
                token for start, end in entities for token in range(start, end)
            }
            segments = [
                (token, token + 1, False, -1 if token in entity_tokens else OUTSIDE)
                for token in range(num_tokens)
            ]
            segments += [
                (start, end, True, entities.get((start, end), -1))
                for start, end, _ in candidates
            ]
            for prev_label, next_label in pairwise(
                [OUTSIDE, *(label for *_, label in sorted(segments) if label >= 0)]
            ):
                self._true_transitions[prev_label, next_label] += 1
            edges += [
                (len(positions) + start, len(positions) + end, *rest)
                for start, end, *rest in segments
            ]
            features += [[0] * num_features] * num_tokens + [
                [rows.get(name, 0) for name in names] for *_, names in candidates
            ]
            positions += range(num_tokens + 1)

        self._start, self._end, is_candidate, true_label = np.array(edges).T
        self._features = np.array(features)
        node_positions = np.array(positions)
        self._allowed = (np.arange(labels) != OUTSIDE) == is_candidate[:, None]
        self._truth = np.arange(labels) == true_label[:, None]
        self._is_first = node_positions == 0
        self._is_last = np.roll(node_positions, -1) == 0
        self._forward = self._steps(self._end, node_positions)
        self._backward = self._steps(self._start, node_positions)[::-1]

    @staticmethod
    def _steps(
        edge_nodes: np.ndarray, node_positions: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return, for each position in order, its edges sorted by node, the distinct nodes, and each node's edge offset."""
        order = np.lexsort((edge_nodes, node_positions[edge_nodes]))
        groups = np.split(
            order, np.flatnonzero(np.diff(node_positions[edge_nodes[order]])) + 1
        )
        return [
            (edges, *np.unique(edge_nodes[edges], return_index=True))
            for edges in groups
        ]

    def gradients(self, model: SemiCrf) -> list[np.ndarray]:
        """Compute the negative log-likelihood gradients: expected counts (forward-backward) minus observed counts."""
        potentials = np.exp(model.weights[self._features].sum(axis=1)) * self._allowed
        transition_potentials = np.exp(model.transitions)
        alpha_end, alpha_start, beta_end, beta_start = np.zeros(
            (4, len(self._is_first), len(transition_potentials))
        )
        alpha_end[self._is_first, OUTSIDE], alpha_start[self._is_first] = (
            1,
            transition_potentials[OUTSIDE],
        )
        for edges, nodes, offsets in self._forward:
            alpha_end[nodes] = np.add.reduceat(
                alpha_start[self._start[edges]] * potentials[edges], offsets
            )
            alpha_start[nodes] = alpha_end[nodes] @ transition_potentials
        beta_end[self._is_last] = 1 / alpha_end[self._is_last].sum(
            axis=1, keepdims=True
        )
        for edges, nodes, offsets in self._backward:
            beta_start[nodes] = np.add.reduceat(
                potentials[edges] * beta_end[self._end[edges]], offsets
            )
            beta_end[nodes] = beta_start[nodes] @ transition_potentials.T

        residuals = (
            alpha_start[self._start] * potentials * beta_end[self._end] - self._truth
        )
        feature_ids = self._features.ravel()
        num_features = self._features.shape[1]
        weight_grad = np.stack(
            [
                np.bincount(
                    feature_ids, column.repeat(num_features), len(model.weights)
                )
                for column in residuals.T
            ],
            1,
        )
        weight_grad[0] = 0
        return [
            weight_grad,
            transition_potentials * np.einsum("ni,nj->ij", alpha_end, beta_start)
            - self._true_transitions,
        ]


def fit_semi_crf(examples: Sequence[Example], labels: int) -> SemiCrf:
    """Fit by maximising the conditional likelihood. Examples must be short, and every entity must be a candidate."""
    feature_counts = Counter(
        name
        for example in examples
        for candidate in example.candidates
        for name in candidate.features
    )
    feature_index = {
        name: row
        for row, name in enumerate(
            (name for name, count in feature_counts.items() if count > 1), 1
        )
    }
    model = SemiCrf(
        feature_index,
        np.zeros((len(feature_index) + 1, labels)),
        np.zeros((labels, labels)),
    )
    batch_starts = range(0, len(examples), _BATCH_SIZE)
    lattices = [
        Lattice(examples[start : start + _BATCH_SIZE], feature_index, labels)
        for start in batch_starts
    ] * _EPOCHS
    parameters = [model.weights, model.transitions]
    optimizer = Adam(parameters, 0.15, len(lattices))
    for lattice in lattices:
        optimizer.step(
            [
                grad + _WEIGHT_DECAY * param
                for grad, param in zip(lattice.gradients(model), parameters)
            ]
        )
    return model
