"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

``BOUNDARY_SYMBOL`` resets the hidden state to zero, so the texts it separates are processed independently.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BOUNDARY_SYMBOL = 256
LANES = 1000
MIN_LANE_BYTES = 256
SEGMENT_BYTES = 32
DIRECTIONS = slice(None), slice(None, None, -1)


class Network(NamedTuple):
    """GRU weights. The gate order is update, reset, candidate."""

    inputs: np.ndarray  # shape: (direction, gate, byte, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)


def init_network(n_labels: int, hidden_size: int, rng: np.random.Generator) -> Network:
    inputs = rng.normal(0, 0.3, (2, 3, BOUNDARY_SYMBOL + 1, hidden_size))
    # Clear the hidden state at boundaries by forcing update = 1, reset = 0 and candidate = 0.
    inputs[:, :, BOUNDARY_SYMBOL] = [[1000], [-1000], [0]]
    recurrent = rng.normal(0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size))
    outputs = rng.normal(0, 1 / hidden_size**0.5, (2, n_labels, hidden_size))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
        )
    )


def label_probabilities(
    network: Network, symbols: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return probabilities of shape (label, position), with zeros at boundaries.

    The hidden states of both directions are propagated through the whole sequence.
    """
    lane_length = max(-(-len(symbols) // LANES), MIN_LANE_BYTES)
    lanes = (
        np.pad(
            symbols, (0, -len(symbols) % lane_length), constant_values=BOUNDARY_SYMBOL
        )
        .reshape(-1, lane_length)
        .T.copy()
    )
    logits = _stateful_logits(network, 0, lanes, tolerance)
    logits += _stateful_logits(network, 1, lanes[::-1, ::-1], tolerance)[::-1, :, ::-1]
    logits += network.bias
    return (
        _softmax(logits, lanes)
        .transpose(1, 2, 0)
        .reshape(len(network.bias), -1)[:, : len(symbols)]
    )


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradients of the mean per-byte cross-entropy loss using backpropagation through time.

    ``windows`` and ``labels`` both have shape (position, window).
    """
    initial_state = np.zeros(
        (windows.shape[1], network.recurrent.shape[-1]), network.recurrent.dtype
    )
    activations = [
        [
            np.stack(values)
            for values in zip(
                *_forward_steps(network, direction, windows[order], initial_state)
            )
        ]
        for direction, order in enumerate(DIRECTIONS)
    ]
    logits = network.bias + sum(
        network.outputs[direction] @ activations[direction][0][order].swapaxes(1, 2)
        for direction, order in enumerate(DIRECTIONS)
    )
    grad_logits = _softmax(logits, windows)
    grad_logits -= (labels[:, None] == np.arange(len(network.bias))[:, None]) & (
        windows != BOUNDARY_SYMBOL
    )[:, None]
    grad_logits /= np.count_nonzero(windows != BOUNDARY_SYMBOL)

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
    for direction, order in enumerate(DIRECTIONS):
        states = activations[direction][0]
        grads.outputs[direction] = (grad_logits[order] @ states).sum(axis=0)
        grad_states = grad_logits[order].swapaxes(1, 2) @ network.outputs[direction]
        grad_inputs, grads.recurrent[direction] = _backprop_through_time(
            network.recurrent[direction], grad_states, *activations[direction]
        )
        hidden_size = states.shape[-1]
        flat_indices = (
            windows[order].astype(np.int64)[..., None] * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        for gate, grad_embedding in enumerate(grads.inputs[direction]):
            grad_embedding.flat = np.bincount(
                flat_indices, grad_inputs[:, gate].ravel(), grad_embedding.size
            )
    return grads


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train in place using Adam (Kingma and Ba, 2015) with gradient clipping and linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, steps + 1), batches):
        grads = compute_gradients(network, windows, labels)
        grads.inputs[:, :, BOUNDARY_SYMBOL] = 0
        clip_divisor = max(np.sqrt(sum(np.square(g).sum() for g in grads)), 1)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_divisor) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _stateful_logits(
    network: Network, direction: int, lanes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return one direction's contribution to the logits, with shape (position, label, lane).

    The columns of ``lanes`` are consecutive chunks of one sequence. A step on one byte costs nearly as much as a step
    on a hundred, so all lanes first run as a batch from a zero state. Each lane is then rerun from the previous lane's
    final state, stopping early once its state is within ``tolerance`` of the earlier run. If a lane ends without
    converging, the next lane is rerun again.
    """
    (lane_length, n_lanes), output_weights = lanes.shape, network.outputs[direction]
    segments = [
        slice(start, start + SEGMENT_BYTES)
        for start in range(0, lane_length, SEGMENT_BYTES)
    ]
    logits = np.empty((lane_length, len(output_weights), n_lanes), output_weights.dtype)
    segment_states = np.full(
        (len(segments), n_lanes, output_weights.shape[1]), np.inf, output_weights.dtype
    )
    active_lanes = np.arange(n_lanes)
    state = np.zeros_like(segment_states[0])
    while len(active_lanes):
        for segment, cached_state in zip(segments, segment_states):
            lane_selector = active_lanes if len(active_lanes) < n_lanes else slice(None)
            steps = _forward_steps(
                network, direction, lanes[segment, lane_selector], state
            )
            for step_logits, (state, _, _) in zip(logits[segment], steps):
                step_logits[:, lane_selector] = output_weights @ state.T
            has_changed = (np.abs(state - cached_state[active_lanes]) > tolerance).any(
                axis=1
            )
            cached_state[active_lanes] = state
            active_lanes = active_lanes[has_changed]
            state = state[has_changed]
            if not len(active_lanes):
                break
        has_next = active_lanes + 1 < n_lanes
        active_lanes = active_lanes[has_next] + 1
        state = state[has_next]
    return logits


def _forward_steps(
    network: Network, direction: int, windows: np.ndarray, state: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the new hidden state, the three gates and the candidate's pre-reset recurrent projection at each position.

    The two sigmoid gates are computed as (1 + tanh) / 2.
    """
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    for symbols in windows:
        gates = input_weights.take(symbols, axis=1)
        hidden_proj = state @ recurrent_weights
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = state + update * (candidate - state)
        yield state, gates, hidden_proj[2]


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    grad_states: np.ndarray,
    states: np.ndarray,
    gates: np.ndarray,
    hidden_proj: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one direction's gradients with respect to the gate inputs at each position and the recurrent weights."""
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    update, reset, candidate = gates.swapaxes(0, 1)
    d_candidate = update * (1 - candidate**2)
    d_update = 2 * update * (1 - update) * (candidate - prev_states)
    d_reset = 2 * reset * (1 - reset) * hidden_proj * d_candidate
    grad_inputs = np.stack([d_update, d_reset, d_candidate], axis=1)
    grad_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
    grad_hidden = np.zeros_like(states[0])
    for t in reversed(range(len(states))):
        grad_hidden += grad_states[t]
        grad_inputs[t] *= grad_hidden
        grad_proj[t] *= grad_hidden
        grad_hidden = grad_hidden * (1 - update[t]) + (
            grad_proj[t] @ recurrent_weights.swapaxes(1, 2)
        ).sum(axis=0)
    return grad_inputs, (prev_states.swapaxes(1, 2)[:, None] @ grad_proj).sum(axis=0)


def _softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (windows != BOUNDARY_SYMBOL)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
