"""Batched inference for tree-structured graphical models."""

import numpy as np

from sondeline.llm.arrays import run_starts


def edge_marginals(
    log_potentials: np.ndarray,
    parents: np.ndarray,
    depths: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    """Return the probability ``[node, a, b]`` of parent state ``a`` and node state ``b``.

    ``log_potentials`` uses the same layout. Roots have a virtual parent at index -1, which is fixed
    in state 0. Sum-product runs an upward and a downward pass, vectorized by level across all
    trees. Each upward message is raised to the power of the node's ``damping`` (1 is undamped).
    """
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, run_starts(depths[order]))[1:]
    edge_probs = np.empty_like(log_potentials)

    child_messages = np.zeros((len(parents) + 1, log_potentials.shape[1]))
    for level in reversed(levels):
        joint = log_potentials[level] + child_messages[level][:, None, :]
        log_max = joint.max(2, keepdims=True)
        joint = np.exp(joint - log_max)
        normalizer = joint.sum(2, keepdims=True)
        edge_probs[level] = joint / normalizer
        messages = (log_max + np.log(normalizer))[:, :, 0]
        np.add.at(child_messages, parents[level], messages * damping[level, None])

    # edge_probs holds P(node | parent). Multiply by the parent's belief to get the joint marginal.
    beliefs = np.zeros_like(child_messages)
    beliefs[-1, 0] = 1
    for level in levels:
        edge_probs[level] *= beliefs[parents[level]][:, :, None]
        beliefs[level] = edge_probs[level].sum(1)
    return edge_probs
