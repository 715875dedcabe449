"""Skip-chain conditional random field (Sutton and McCallum, 2004) over the tokens of a batch of documents.

Chain edges connect adjacent tokens, and skip edges connect distant tokens that are identical or similar. The graph
has cycles, so marginals are estimated with loopy belief propagation. Label 0 marks non-entity tokens.
"""

from typing import NamedTuple

import numpy as np

CHAIN, SKIP = 0, 1

MAX_ITERATIONS = 30
# Convergence threshold for message updates, in nats.
TOLERANCE = 0.01
# From this iteration on, message updates are halved to damp oscillation in cycles.
DAMPING_START_ITERATION = 8


class Graph(NamedTuple):
    """A graph of ``size`` zero-indexed tokens, with their sparse feature matrix and edges.

    An edge's log-potential is that of its kind, scaled by its entry in ``edge_shares``.
    """

    size: int
    tokens: np.ndarray
    features: np.ndarray
    values: np.ndarray
    ends: np.ndarray
    edge_kinds: np.ndarray
    edge_shares: np.ndarray


class Weights(NamedTuple):
    """Log-potentials: ``unary`` by feature and label, and ``agreement`` by edge kind and the endpoints' shared label."""

    unary: np.ndarray
    agreement: np.ndarray


def infer_marginals(
    graph: Graph, weights: Weights, label_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token label marginals and, per edge, the probability that both endpoints have each label.

    ``label_mask`` marks the labels allowed for each token. An edge's messages are recomputed only until the beliefs at
    its endpoints converge, so a document's result is independent of the other documents in the graph.
    """
    beliefs = _sum_by_index(
        graph.tokens, weights.unary[graph.features] * graph.values[:, None], graph.size
    )
    if label_mask is not None:
        beliefs[~label_mask] -= 1000
    senders = graph.ends.ravel()
    receivers = graph.ends[:, ::-1].ravel()
    coupling = np.repeat(
        np.expm1(weights.agreement[graph.edge_kinds] * graph.edge_shares[:, None]),
        2,
        axis=0,
    )
    messages = np.zeros_like(coupling)

    active = np.arange(len(senders))
    for iteration in range(MAX_ITERATIONS):
        if not len(active):
            break
        active_cavity_probs = _softmax(beliefs[senders[active]] - messages[active ^ 1])
        updated = np.log1p(coupling[active] * active_cavity_probs)
        delta = (updated - updated[:, :1] - messages[active]) / (
            1 + (iteration >= DAMPING_START_ITERATION)
        )
        messages[active] += delta
        np.add.at(beliefs, receivers[active], delta)
        unconverged = np.zeros(graph.size, bool)
        unconverged[receivers[active[np.abs(delta).max(axis=1) > TOLERANCE]]] = True
        active = np.flatnonzero(
            unconverged[senders]
            | unconverged[receivers] & (iteration >= DAMPING_START_ITERATION)
        )

    cavity_probs = _softmax(beliefs[senders] - messages[np.arange(len(senders)) ^ 1])
    joint = cavity_probs[::2] * cavity_probs[1::2]
    return _softmax(beliefs), joint * (coupling[::2] + 1) / (
        1 + (joint * coupling[::2]).sum(axis=1, keepdims=True)
    )


def fit(
    graph: Graph,
    label_mask: np.ndarray,
    prior: Weights,
    precision: float,
    steps: int,
    learning_rate: float = 0.2,
) -> Weights:
    """Maximise the likelihood of the labels in ``label_mask`` under a Gaussian prior, using AdaGrad.

    Tokens with multiple allowed labels are latent. The gradient is the difference between the expected features with
    the mask (clamped) and without it (free). Updates for an edge kind are tied across the labels its prior favours,
    because any bias towards one label would accumulate over the mentions of a frequent word.
    """
    weights = Weights(*(params.copy() for params in prior))
    squared_grad_sums = [np.ones_like(params) for params in prior]
    for _ in range(steps):
        (clamped, clamped_pairs), (free, free_pairs) = infer_marginals(
            graph, weights, label_mask
        ), infer_marginals(graph, weights)
        feature_grads = (clamped - free)[graph.tokens] * graph.values[:, None]
        edge_grads = (clamped_pairs - free_pairs) * graph.edge_shares[:, None]
        is_tied = prior.agreement > 0
        gradients = (
            _sum_by_index(graph.features, feature_grads, len(prior.unary)),
            _sum_by_index(graph.edge_kinds, edge_grads, len(is_tied)).sum(
                axis=1, keepdims=True, where=is_tied
            )
            * is_tied,
        )
        for params, prior_mean, gradient, squared_grad_sum in zip(
            weights, prior, gradients, squared_grad_sums
        ):
            gradient -= precision * (params - prior_mean)
            squared_grad_sum += gradient**2
            params += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sum_by_index(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack(
        [np.bincount(indices, column, size) for column in rows.T], axis=1, dtype=float
    )
