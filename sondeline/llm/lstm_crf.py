"""A bidirectional LSTM with a linear-chain CRF output layer (Lample et al., 2016), in NumPy.

Sequences are the columns of a ``[time, sequence]`` array of symbols, so each time step is one matrix
product over the whole batch. Tag 0 means "outside any span".
"""

from collections import deque
from collections.abc import Iterator

import numpy as np

from sondeline.llm.optimizer import Weights, minimize_with_adam

# Sequences per training batch: those taken in dataset order, and recently mistagged hard examples.
_FRESH, _MISTAKEN = 32, 16
_STEPS_PER_EVAL = 5
_EVAL_SAMPLE_SIZE = 512


def init_weights(
    symbols: int, width: int, hidden: int, tags: int, seed: int = 0
) -> Weights:
    """Initialize random weights. The first axis of ``gates`` and ``output`` is the LSTM direction."""
    rng = np.random.default_rng(seed)
    gates = rng.normal(
        0, 0.6 / np.sqrt(hidden + width), (2, 4 * hidden, hidden + width + 1)
    )
    gates[:, hidden : 2 * hidden, -1] = np.linspace(0, 1.5, hidden)
    weights = {
        "embedding": rng.normal(0, 1, (width, symbols)),
        "gates": gates,
        "output": rng.normal(0, 0.1, (2, tags, hidden)),
        "bias": np.zeros((tags, 1)),
        "transitions": 3 * (np.eye(tags) - 1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def fit(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray, steps: int, seed: int = 0
) -> None:
    """Train ``weights`` in place with hard example mining.

    Spans are rare in running text, so even a few false positives would outnumber them. The model is
    therefore evaluated periodically during training, and mistagged examples are oversampled.
    """
    rng = np.random.default_rng(seed)
    num_sequences = symbols.shape[1]
    hard_examples = deque([0], maxlen=_EVAL_SAMPLE_SIZE)

    def compute_gradient(step: int) -> Weights:
        _constrain_transitions(weights)
        if step % _STEPS_PER_EVAL == 0:
            eval_idx = rng.integers(num_sequences, size=_EVAL_SAMPLE_SIZE)
            scores = compute_emissions(weights, symbols[:, eval_idx])
            candidates, paths = viterbi_decode(scores, weights["transitions"])
            errors = tags[:, eval_idx]
            errors[:, candidates] -= paths
            hard_examples.extend(eval_idx[errors.any(0)])
        sequential_idx = (step * _FRESH + np.arange(_FRESH)) % num_sequences
        batch = np.r_[sequential_idx, rng.choice(hard_examples, _MISTAKEN)]
        _, grads = loss_and_gradient(
            weights, symbols[:, batch].copy(), tags[:, batch].copy()
        )
        # Recurrent gradients vary by orders of magnitude, so rescale them to unit global norm.
        norm = np.sqrt(sum((grad**2).sum() for grad in grads.values())) + 1e-9
        return {name: grad / norm for name, grad in grads.items()}

    minimize_with_adam(weights, compute_gradient, steps, rate=0.02)
    _constrain_transitions(weights)


def compute_emissions(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the emission score of each tag at each position, shaped ``[time, tag, sequence]``."""
    hidden = weights["output"].shape[2]
    states = (inputs[:, :hidden] for _, _, inputs in _run_bilstm(weights, symbols))
    return _states_to_emissions(weights, states, symbols.shape)


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of sequences that may contain a span, and their tags ``[time, sequence]``.

    Paths start and end in the outside tag. If no segment of a sequence can gain more than the minimum
    cost of entering and leaving a span, its best path is provably all-outside and it is skipped.
    """
    gains = np.cumulative_sum(
        scores[:, 1:].max(1) - scores[:, 0], axis=0, include_initial=True
    )
    max_gain = (gains - np.minimum.accumulate(gains)).max(0)
    candidates = np.flatnonzero(
        max_gain + transitions[0, 1:].max() + transitions[1:, 0].max() > 0
    )
    path_scores = scores.take(candidates, 2)
    path_scores[0] += transitions[0, :, None]
    path_scores[-1] += transitions[:, 0, None]
    for time in range(1, len(path_scores)):
        path_scores[time] += (
            path_scores[time - 1][:, None] + transitions[:, :, None]
        ).max(0)
    tags = [path_scores[-1].argmax(0)]
    for prev_scores in path_scores[-2::-1]:
        tags.append((prev_scores + transitions[:, tags[-1]]).argmax(0))
    return candidates, np.array(tags[::-1])


def loss_and_gradient(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the negative log-likelihood of the true ``tags`` and backpropagate its gradient."""
    history = [
        [buffer.copy() for buffer in step] for step in _run_bilstm(weights, symbols)
    ]
    gates, cells, inputs = map(np.array, zip(*history))
    hidden = cells.shape[2]
    states = inputs[:, :, :hidden].copy()
    inputs[0, :, :hidden], inputs[1:, :, :hidden] = 0, states[:-1]
    scores = _states_to_emissions(weights, states, symbols.shape)
    loss, d_scores, d_transitions = _crf_loss_and_gradient(
        scores, weights["transitions"], tags
    )

    # A gate's gradient is a local factor times the cell gradient (hidden state for the output gate).
    input_gate, forget_gate, output_gate, cell_gate = _split_gates(gates)
    tanh_cells = np.tanh(cells)
    d_gates = 2 * gates * (1 - gates)
    d_inputs = np.empty_like(inputs)
    d_input_gate, d_forget_gate, d_output_gate, d_cell_gate = _split_gates(d_gates)
    d_input_gate *= cell_gate
    d_forget_gate[0], d_forget_gate[1:] = 0, d_forget_gate[1:] * cells[:-1]
    d_output_gate *= tanh_cells
    d_cell_gate[:] = input_gate * (1 - cell_gate * cell_gate)
    d_state_d_cell = output_gate * (1 - tanh_cells * tanh_cells)

    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_states = weights["output"].mT @ d_outputs
    gate_weights_t = weights["gates"].mT.copy()
    d_hidden_next = d_cell = np.zeros_like(cells[0])
    for time in reversed(range(len(symbols))):
        d_hidden = d_states[time] + d_hidden_next
        d_cell = d_cell + d_hidden * d_state_d_cell[time]
        d_gates[time] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        np.matmul(gate_weights_t, d_gates[time], out=d_inputs[time])
        d_hidden_next = d_inputs[time, :, :hidden]
        d_cell = d_cell * forget_gate[time]

    d_embeddings = (d_inputs[:, 0, hidden:-1] + d_inputs[::-1, 1, hidden:-1]).swapaxes(
        0, 1
    )
    vocab_size = weights["embedding"].shape[1]
    return loss, {
        "embedding": np.array(
            [np.bincount(symbols.ravel(), v.ravel(), vocab_size) for v in d_embeddings]
        ),
        "gates": (d_gates @ inputs.mT).sum(0),
        "output": (d_outputs @ states.mT).sum(0),
        "bias": d_scores.sum((0, 2))[:, None],
        "transitions": d_transitions,
    }


def _constrain_transitions(weights: Weights) -> None:
    """Set self-transition scores to zero and cap the rest at zero, as ``viterbi_decode`` requires."""
    np.minimum(weights["transitions"], 0, out=weights["transitions"])
    np.fill_diagonal(weights["transitions"], 0)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return np.split(gates, 4, axis=-2)


def _run_bilstm(
    weights: Weights, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run both LSTM directions at once, yielding the same three reused buffers after each step.

    They hold the gates, the cell states, and the new hidden state concatenated with the symbol's
    embedding and a constant 1 for the bias.
    """
    hidden = weights["output"].shape[2]
    batch_size = symbols.shape[1]
    embeddings = weights["embedding"].T.copy()
    gates, cell = (
        np.zeros((2, rows, batch_size), embeddings.dtype)
        for rows in (4 * hidden, hidden)
    )
    inputs = np.zeros((2, weights["gates"].shape[2], batch_size), embeddings.dtype)
    state, sigmoid_gates, inputs[:, -1] = inputs[:, :hidden], gates[:, : 3 * hidden], 1
    input_gate, forget_gate, output_gate, cell_gate = _split_gates(gates)
    for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
        inputs[:, hidden:-1] = embeddings.take(step_symbols, 0).mT
        # The sigmoid is a scaled tanh, so one call activates all four gates.
        np.tanh(np.matmul(weights["gates"], inputs, out=gates), out=gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        cell *= forget_gate
        cell += input_gate * cell_gate
        np.multiply(np.tanh(cell), output_gate, out=state)
        yield gates, cell, inputs


def _states_to_emissions(
    weights: Weights, states, shape: tuple[int, int]
) -> np.ndarray:
    scores = np.tile(weights["bias"], (shape[0], 1, shape[1]))
    for time, state in enumerate(states):
        forward, backward = weights["output"] @ state
        scores[time] += forward
        scores[-1 - time] += backward
    return scores


def _crf_loss_and_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Compute the CRF loss and its emission and transition gradients using forward-backward."""
    shifted = scores.astype(np.float64) - scores.max(1, keepdims=True)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty(tags.shape)
    for time in range(len(tags)):
        if time:
            forward[time] *= exp_transitions.T @ forward[time - 1]
        normalizers[time] = forward[time].sum(0)
        forward[time] /= normalizers[time]
    exp_scores /= normalizers[:, None]
    for time in range(len(tags) - 1, 0, -1):
        backward[time - 1] = exp_transitions @ (exp_scores[time] * backward[time])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(0)
    loss = (
        np.log(normalizers).sum()
        - (shifted * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(scores.dtype),
        expected_counts - observed_counts,
    )
