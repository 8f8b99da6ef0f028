"""A convolutional network that predicts one probability from a text's overlapping byte chunks.

Each chunk's byte embeddings are convolved and max-pooled, then encoded by a hidden layer. The
output layer scores the text from the mean and maximum of the hidden activations across its chunks.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from coverbook.llm.arrays import PADDING, RaggedArray
from coverbook.llm.optimizer import Weights, random_weights

_CHUNKS_PER_BATCH = 24


def initial_weights(
    rng: np.random.Generator,
    filters: int,
    width: int,
    embedding_dim: int = 8,
    hidden_dim: int = 16,
) -> Weights:
    """Initialize the network weights. The untrained network scores every text 0.5."""
    return {
        "bytes": random_weights(rng, 1, PADDING + 1, embedding_dim),
        "filters": random_weights(
            rng, width * embedding_dim, filters, width, embedding_dim
        ),
        # Roughly cancels the max of 100 standard normal activations, so pooled values start centred.
        "filter_bias": np.full(filters, -2.2, np.float32),
        "hidden": random_weights(rng, filters, filters, hidden_dim),
        "hidden_bias": np.zeros(hidden_dim, np.float32),
        "output": np.zeros(2 * hidden_dim, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _conv_max_pool(
    weights: Weights, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the max-pooled activation and its position for each chunk and filter."""
    filters, width, embedding_dim = weights["filters"].shape
    pooled = np.empty((len(chunks), filters), weights["filters"].dtype)
    positions = np.empty((len(chunks), filters), np.intp)
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = slice(start, start + _CHUNKS_PER_BATCH)
        embedded = (
            weights["bytes"].take(chunks[batch], axis=0).reshape(len(chunks[batch]), -1)
        )
        windows = sliding_window_view(embedded, width * embedding_dim, axis=1)[
            :, ::embedding_dim
        ].copy()
        activations = weights["filters"].reshape(filters, -1) @ windows.swapaxes(1, 2)
        positions[batch] = activations.argmax(axis=2)
        pooled[batch] = np.take_along_axis(
            activations, positions[batch, :, None], axis=2
        )[..., 0]
    return pooled + weights["filter_bias"], positions


def _forward_head(
    weights: Weights, pooled: np.ndarray, chunks: RaggedArray
) -> tuple[np.ndarray, ...]:
    """Return each chunk's hidden activations, and each text's pooled features and probability."""
    hidden = (
        pooled.astype(np.float64) @ weights["hidden"] + weights["hidden_bias"]
    ).clip(0)
    mean = np.add.reduceat(hidden, chunks.starts) / chunks.lengths[:, None]
    text_features = np.hstack([mean, np.maximum.reduceat(hidden, chunks.starts)])
    logits = text_features @ weights["output"] + weights["output_bias"]
    return hidden, text_features, (1 + np.tanh(logits / 2)) / 2


def probabilities(weights: Weights, chunks: RaggedArray) -> np.ndarray:
    """Predict a probability for each text, given as a row of one or more chunks."""
    return _forward_head(weights, _conv_max_pool(weights, chunks.values)[0], chunks)[2]


def compute_gradients(
    weights: Weights, chunks: RaggedArray, targets: np.ndarray
) -> Weights:
    """Backpropagate the mean cross-entropy of the texts' probabilities against their targets."""
    pooled, positions = _conv_max_pool(weights, chunks.values)
    hidden, text_features, predicted = _forward_head(weights, pooled, chunks)
    text_indices = chunks.owners()
    d_logits = (predicted - targets) / len(targets)
    d_mean, d_max = np.hsplit(np.outer(d_logits, weights["output"]), 2)
    is_max = hidden == np.hsplit(text_features, 2)[1][text_indices]
    d_max = d_max / np.add.reduceat(is_max, chunks.starts)
    d_hidden = (d_mean / chunks.lengths[:, None])[text_indices] + d_max[
        text_indices
    ] * is_max
    d_preactivation = d_hidden * (hidden > 0)
    d_pooled = (d_preactivation @ weights["hidden"].T).astype(pooled.dtype)

    # Only bytes in the argmax windows get a gradient: sum it by filter, offset and byte value.
    filters, width, _ = weights["filters"].shape
    windows = sliding_window_view(chunks.values, width, axis=1)
    argmax_windows = windows[np.arange(len(windows))[:, None], positions]
    tap_offsets = np.arange(filters * width).reshape(filters, width) * (PADDING + 1)
    grad_by_byte = np.bincount(
        (tap_offsets + argmax_windows).ravel(),
        np.repeat(d_pooled, width),
        tap_offsets.size * (PADDING + 1),
    ).reshape(filters, width, -1)
    return {
        "bytes": np.tensordot(grad_by_byte, weights["filters"], ((0, 1), (0, 1))),
        "filters": grad_by_byte @ weights["bytes"],
        "filter_bias": d_pooled.sum(axis=0),
        "hidden": pooled.T @ d_preactivation,
        "hidden_bias": d_preactivation.sum(axis=0),
        "output": d_logits @ text_features,
        "output_bias": d_logits.sum(keepdims=True),
    }
