"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window.

The cell follows Cho et al. (2014). Both directions are computed in the same array operations, so
arrays are laid out as ``[gate, direction, window, unit]``; the gates are reset, update, candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from coverbook.llm.arrays import PADDING
from coverbook.llm.optimizer import Weights, random_weights

_NUM_SYMBOLS = PADDING + 1


def init_weights(rng: np.random.Generator, units: int, labels: int) -> Weights:
    """Initialize the weights. ``input`` has one row per direction and byte, including the bias."""
    return {
        "input": random_weights(rng, 4, 3, 2 * _NUM_SYMBOLS, units),
        "state": random_weights(rng, units, 3, 2, units, units),
        "output": random_weights(rng, 2 * units, 2, labels, units),
        "output_bias": np.zeros((labels, 1), np.float32),
    }


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return each direction's row indices into ``input``, shaped ``[step, direction, window]``."""
    return np.stack([windows.T, windows.T[::-1] + _NUM_SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _forward_steps(
    weights: Weights, input_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's new hidden state, gate activations and the candidate's recurrent term."""
    state = np.zeros(
        (*input_indices.shape[1:], weights["state"].shape[-1]), weights["state"].dtype
    )
    for step_indices in input_indices:
        gates = weights["input"].take(step_indices, axis=1)
        state_projection = state @ weights["state"]
        sigmoid_gates, (reset, update, candidate) = gates[:2], gates
        sigmoid_gates += state_projection[:2]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to avoid overflow.
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * state_projection[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= update
        state += candidate
        yield state, gates, state_projection[2]


def _label_probabilities(weights: Weights, states: Iterator[np.ndarray]) -> np.ndarray:
    direction_logits = np.stack(
        [weights["output"] @ state.swapaxes(1, 2) for state in states]
    )
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights["output_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities shaped ``[position, label, window]``, with 0 at padded positions."""
    states = (state for state, _, _ in _forward_steps(weights, _input_indices(windows)))
    return _label_probabilities(weights, states) * (windows.T != PADDING)[:, None]


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time.

    Each byte's target is the label of its window.
    """
    input_indices = _input_indices(windows)
    states, gates, state_projections = map(
        np.stack, zip(*_forward_steps(weights, input_indices))
    )
    valid_mask = (windows.T != PADDING)[:, None]
    d_logits = _label_probabilities(weights, states)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= valid_mask / max(valid_mask.sum(), 1)
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(2, 3) @ weights["output"]

    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    reset, update, candidate = gates.swapaxes(0, 1)
    candidate_deriv = (1 - update) * (1 - candidate**2)
    reset_deriv = candidate_deriv * state_projections * 2 * reset * (1 - reset)
    update_deriv = (prev_states - candidate) * 2 * update * (1 - update)
    projection_deriv = np.stack(
        [reset_deriv, update_deriv, candidate_deriv * reset], axis=1
    )
    state_weights_t = np.ascontiguousarray(weights["state"].swapaxes(2, 3))
    for step in range(len(input_indices) - 1, 0, -1):
        d_state_via_gates = (
            (projection_deriv[step] * d_states[step]) @ state_weights_t
        ).sum(axis=0)
        d_states[step - 1] += d_states[step] * update[step] + d_state_via_gates

    units = states.shape[-1]
    flat_indices = (input_indices[..., None] * units + np.arange(units)).ravel()
    d_input = [
        np.bincount(flat_indices, (deriv * d_states).ravel(), 2 * _NUM_SYMBOLS * units)
        for deriv in (reset_deriv, update_deriv, candidate_deriv)
    ]
    return {
        "input": np.reshape(d_input, weights["input"].shape),
        "state": (
            prev_states.swapaxes(2, 3)[:, None] @ (projection_deriv * d_states[:, None])
        ).sum(axis=0),
        "output": (d_direction_logits @ states).sum(axis=0),
        "output_bias": d_logits.sum(axis=(0, 2))[:, None],
    }
