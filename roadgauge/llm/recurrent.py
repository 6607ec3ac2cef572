"""A small bidirectional gated recurrent unit (GRU) network that labels every byte of a window.

The units follow Cho et al. (2014) but use the softsign activation, x / (1 + |x|), which NumPy
computes several times faster than tanh. Both directions are vectorized along one array axis.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol after the end of a text. It closes the update gate, leaving the state unchanged.
PAD = 256
_NUM_SYMBOLS = PAD + 1
_CLOSED_GATE_LOGIT = -1e9
_LEARNING_RATE = 0.05


class Network(NamedTuple):
    """GRU weights. Gate order is update, reset, candidate; direction order is forward, backward."""

    inputs: np.ndarray  # shape: (gates, directions * symbols, units)
    recurrent: np.ndarray  # shape: (gates, directions, units, units)
    outputs: np.ndarray  # shape: (directions, labels, units)
    bias: np.ndarray  # shape: (labels,)


def init_network(num_labels: int, num_units: int, rng: np.random.Generator) -> Network:
    """Create a network with randomly initialized weights."""
    shapes = (
        (3, 2 * _NUM_SYMBOLS, num_units),
        (3, 2, num_units, num_units),
        (2, num_labels, num_units),
        (num_labels,),
    )
    scales = 0.1, num_units**-0.5, num_units**-0.5, 0.0
    weights = [
        rng.normal(0, *scale_and_shape).astype(np.float32)
        for scale_and_shape in zip(scales, shapes)
    ]
    network = Network(*weights)
    # Bias the update gates towards closed so the network retains state from the start of training.
    network.inputs[0] -= 1
    network.inputs[0, PAD::_NUM_SYMBOLS] = _CLOSED_GATE_LOGIT
    return network


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return (label, position, window) probabilities for a (position, window) array of symbols."""
    states = np.empty(
        (2, *windows.shape, network.inputs.shape[-1]), network.inputs.dtype
    )
    for position, (*_, state) in enumerate(
        _steps(network, _build_bidirectional_indices(windows))
    ):
        states[:, position] = state
    return _compute_probabilities(network, states)


def train(
    network: Network, batches: Iterable[tuple[np.ndarray, np.ndarray]], num_steps: int
) -> None:
    """Update the weights in place with Adam, using ``num_steps`` batches of windows and labels."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (windows, labels) in zip(range(1, num_steps + 1), batches):
        grads = compute_gradients(network, windows, labels)
        clip_divisor = max(np.sqrt(sum((grad**2).sum() for grad in grads)), 1)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / num_steps))
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            grad_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            weights -= learning_rate * first_moment / (1 - 0.9**step) / grad_rms


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
    input_indices = _build_bidirectional_indices(windows)
    activations = [
        np.stack(values, axis=-3) for values in zip(*_steps(network, input_indices))
    ]
    (update, reset), candidate_projection, candidate, states = activations
    prev_states = np.concatenate([np.zeros_like(states[:, :1]), states[:, :-1]], axis=1)

    grad_logits = _compute_probabilities(network, states)
    grad_logits[labels, :, np.arange(len(labels))] -= 1
    grad_logits *= (windows != PAD) / np.count_nonzero(windows != PAD)
    grad_logits_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
        2, len(grad_logits), -1
    )
    grad_from_outputs = (
        grad_logits_by_direction.swapaxes(1, 2) @ network.outputs
    ).reshape(states.shape)

    # Derivatives of the new state with respect to each gate's input and recurrent projection.
    d_candidate = update * (1 - np.abs(candidate)) ** 2
    d_update = (candidate - prev_states) * 2 * np.minimum(update, 1 - update) ** 2
    d_reset = d_candidate * candidate_projection * 2 * np.minimum(reset, 1 - reset) ** 2
    grad_inputs = np.stack([d_update, d_reset, d_candidate])
    grad_projections = np.stack([d_update, d_reset, d_candidate * reset])
    grad_state = np.zeros_like(states[:, 0])
    recurrent_transposed = network.recurrent.swapaxes(2, 3).copy()
    for position in reversed(range(len(windows))):
        grad_state += grad_from_outputs[:, position]
        grad_inputs[:, :, position] *= grad_state
        grad_projections[:, :, position] *= grad_state
        grad_state *= 1 - update[:, position]
        grad_state += (grad_projections[:, :, position] @ recurrent_transposed).sum(
            axis=0
        )

    num_units = states.shape[-1]
    flat_indices = (
        input_indices.swapaxes(0, 1)[..., None] * num_units + np.arange(num_units)
    ).ravel()
    grad_input_weights = [
        np.bincount(flat_indices, grad.ravel(), 2 * _NUM_SYMBOLS * num_units)
        for grad in grad_inputs
    ]
    return Network(
        np.reshape(grad_input_weights, network.inputs.shape),
        prev_states.reshape(2, -1, num_units).swapaxes(1, 2)
        @ grad_projections.reshape(3, 2, -1, num_units),
        grad_logits_by_direction @ states.reshape(2, -1, num_units),
        grad_logits.sum(axis=(1, 2)),
    )


def _build_bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with axes (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _NUM_SYMBOLS], axis=1).astype(np.intp)


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _steps(
    network: Network, input_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's gates, candidate recurrent projection, candidate and new hidden state."""
    state = np.zeros(
        (*input_indices.shape[1:], network.inputs.shape[-1]), network.inputs.dtype
    )
    for step_indices in input_indices:
        inputs = network.inputs.take(step_indices, axis=1)
        projections = state @ network.recurrent
        inputs[:2] += projections[:2]
        gates = _softsign(inputs[:2])
        gates += 1
        gates *= 0.5
        inputs[2] += gates[1] * projections[2]
        candidate = _softsign(inputs[2])
        state = state + gates[0] * (candidate - state)
        yield gates, projections[2], candidate, state


def _compute_probabilities(network: Network, states: np.ndarray) -> np.ndarray:
    _, num_positions, num_windows, num_units = states.shape
    scores = network.outputs @ states.reshape(2, -1, num_units).swapaxes(1, 2)
    forward, backward = scores.reshape(2, -1, num_positions, num_windows)
    scores = forward + backward[:, ::-1] + network.bias[:, None, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores
