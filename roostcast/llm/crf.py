"""Conditional random fields on cyclic graphs: inference by loopy belief propagation, and training."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from roostcast.llm.optimize import minimise

BELIEF_PROPAGATION_ITERATIONS = 8
L2_PENALTY = 0.02
TRAINING_STEPS = 120


class Graph(NamedTuple):
    """A CRF input graph. ``features`` holds feature indices by (slot, node). Edges have two endpoints and a kind.

    ``shares`` weights each edge's message to its first endpoint. Edges into a hub node split a total weight
    of one, so that many weak, redundant messages cannot outweigh the hub's own evidence.
    """

    features: np.ndarray
    firsts: np.ndarray
    seconds: np.ndarray
    edge_kinds: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class Crf:
    """CRF log potentials: ``unary`` is indexed by (label, feature), ``pairwise`` by (label, label, edge kind)."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Run loopy sum-product and return node beliefs by (label, node) and edge beliefs by (label, label, edge)."""
        unary = sum(self.unary[:, slot] for slot in graph.features).astype(np.float32)
        potentials = np.exp(self.pairwise).astype(np.float32)[:, :, graph.edge_kinds]
        beliefs, msg_to_first, msg_to_second = unary, 0, 0
        for _ in range(BELIEF_PROPAGATION_ITERATIONS):
            msg_from_first = _softmax(beliefs[:, graph.firsts] - msg_to_first)
            msg_from_second = _softmax(beliefs[:, graph.seconds] - msg_to_second)
            msg_to_second = np.log(np.einsum("ae,abe->be", msg_from_first, potentials))
            msg_to_first = (
                np.log(np.einsum("be,abe->ae", msg_from_second, potentials))
                * graph.shares
            )
            beliefs = (
                unary
                + _scatter_add(msg_to_first, graph.firsts, unary)
                + _scatter_add(msg_to_second, graph.seconds, unary)
            )
        edge_beliefs = msg_from_first[:, None] * potentials * msg_from_second
        return _softmax(beliefs), edge_beliefs / edge_beliefs.sum(axis=(0, 1))


def train(
    graph: Graph,
    true_labels: np.ndarray,
    num_labels: int,
    num_features: int,
    num_edge_kinds: int,
) -> Crf:
    """Maximise the likelihood of the true labels, approximating the marginals with loopy belief propagation."""
    targets = np.eye(num_labels)[:, true_labels]
    edge_targets = targets[:, None, graph.firsts] * targets[:, graph.seconds]

    def unpack(weights: np.ndarray) -> Crf:
        unary, pairwise = np.split(weights, [num_labels * num_features])
        return Crf(
            unary.reshape(num_labels, num_features),
            pairwise.reshape(num_labels, num_labels, num_edge_kinds),
        )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        model = unpack(weights)
        beliefs, edge_beliefs = model.marginals(graph)
        unary_grad = sum(
            _scatter_add(beliefs - targets, slot, model.unary)
            for slot in graph.features
        )
        pairwise_grad = _scatter_add(
            (edge_beliefs - edge_targets).reshape(num_labels**2, -1),
            graph.edge_kinds,
            model.pairwise,
        )
        return np.append(unary_grad, pairwise_grad) + L2_PENALTY * weights

    return unpack(
        minimise(
            compute_gradient,
            np.zeros(num_labels * (num_features + num_labels * num_edge_kinds)),
            TRAINING_STEPS,
            0.25,
        )
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -40))
    return weights / weights.sum(axis=0)


def _scatter_add(rows: np.ndarray, indices: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Sum each row's values by index. The output has the row length and dtype of ``like``."""
    return np.array(
        [np.bincount(indices, row, like.shape[-1]) for row in rows], like.dtype
    )
