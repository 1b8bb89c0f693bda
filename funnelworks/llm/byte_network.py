"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks, so that every window of WIDTH bytes is fully contained in some chunk. Bytes
are embedded, convolved with learned filters and max-pooled per chunk. The chunk features are then pooled per text in
two ways: the mean measures how much of the text has a feature, and the max whether it occurs at all. A head with one
hidden layer maps both to a single probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from funnelworks.llm.arrays import lengths_to_offsets, concat_ranges
from funnelworks.llm.texts import get_byte_buffers
from funnelworks.llm.training import Weights, sigmoid

EMBEDDING, WIDTH, FILTERS, HIDDEN = 6, 5, 24, 16
STRIDE = 256
CHUNK_BYTES = STRIDE + WIDTH - 1
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
PADDING = 0xFF
CHUNKS_PER_BATCH = 32


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of bytes per chunk, and each text's row offset. The last chunk is aligned to the text's end."""
    data, offsets = get_byte_buffers(texts)
    max_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    chunk_counts = 1 - (-max_starts // STRIDE)
    text_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = offsets[text_indices] + np.minimum(
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * STRIDE,
        max_starts[text_indices],
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    remaining_bytes = offsets[text_indices + 1] - starts
    needs_padding = remaining_bytes < CHUNK_BYTES
    chunks[needs_padding] = np.where(
        np.arange(CHUNK_BYTES) < remaining_bytes[needs_padding, None],
        chunks[needs_padding],
        PADDING,
    )
    return chunks, lengths_to_offsets(chunk_counts)


def predict_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    chunks, chunk_offsets = chunk_texts(texts)
    pooled = np.concatenate(
        [responses.max(2) for responses in _conv_activations(weights, chunks)]
    )
    return _forward_head(weights, pooled.astype(np.float64), chunk_offsets)[-1]


def initial_weights(seed: int) -> Weights:
    """Initialize random weights with a zero output layer, so that an untrained network predicts 0.5."""
    normal = np.random.default_rng(seed).standard_normal
    weights = {
        "embedding": normal((256, EMBEDDING)) / 2,
        "filters": normal((FILTERS, WIDTH * EMBEDDING)) / (WIDTH * EMBEDDING) ** 0.5,
        "filter_bias": np.full(FILTERS, -1),
        "hidden": normal((2 * FILTERS, HIDDEN)) / FILTERS**0.5,
        "hidden_bias": np.zeros(HIDDEN),
        "output": np.zeros(HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def compute_gradients(
    weights: Weights, chunks: np.ndarray, chunk_offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss. They flow only through the windows selected by max pooling."""
    max_positions, pooled = map(
        np.concatenate, zip(*map(_max_pool, _conv_activations(weights, chunks)))
    )
    features, hidden, probabilities = _forward_head(weights, pooled, chunk_offsets)

    grad_logit = (probabilities - labels) / len(labels)
    grad_hidden = np.outer(grad_logit, weights["output"]) * (1 - hidden**2)
    grad_mean, grad_max = np.hsplit(grad_hidden @ weights["hidden"].T, 2)
    chunk_counts = np.diff(chunk_offsets)
    text_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    is_max = pooled == np.maximum.reduceat(pooled, chunk_offsets[:-1])[text_indices]
    tie_counts = np.add.reduceat(is_max, chunk_offsets[:-1])
    grad_pooled = (grad_mean / chunk_counts[:, None])[text_indices] + is_max * (
        grad_max / tie_counts
    )[text_indices]

    max_windows = sliding_window_view(chunks, WIDTH, axis=1)[
        np.arange(len(chunks))[:, None], max_positions
    ]
    tap_indices = max_windows + 256 * np.arange(FILTERS * WIDTH).reshape(FILTERS, WIDTH)
    grad_taps = np.bincount(
        tap_indices.ravel(), np.repeat(grad_pooled, WIDTH), FILTERS * WIDTH * 256
    ).reshape(-1, 256)
    return {
        "embedding": grad_taps.T @ weights["filters"].reshape(-1, EMBEDDING),
        "filters": (grad_taps @ weights["embedding"]).reshape(FILTERS, -1),
        "filter_bias": grad_pooled.sum(0),
        "hidden": features.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(0),
        "output": hidden.T @ grad_logit,
        "output_bias": grad_logit.sum(keepdims=True),
    }


def _conv_activations(weights: Weights, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield activations per filter and position in small batches, since they need 200 times the text's memory."""
    for start in range(0, len(chunks), CHUNKS_PER_BATCH):
        yield weights["filters"] @ _embed_windows(
            weights, chunks[start : start + CHUNKS_PER_BATCH]
        )


def _max_pool(responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of the maximum activation for each chunk and filter."""
    max_positions = responses.argmax(2)
    return (
        max_positions,
        np.take_along_axis(responses, max_positions[..., None], 2)[..., 0],
    )


def _embed_windows(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return an im2col matrix per chunk: each column holds the embeddings of the WIDTH bytes from that position."""
    embedded = weights["embedding"].T.copy().take(chunks, axis=1)
    shifted = sliding_window_view(embedded, STRIDE, axis=2)
    return shifted.transpose(1, 2, 0, 3).reshape(len(chunks), WIDTH * EMBEDDING, STRIDE)


def _forward_head(
    weights: Weights, pooled: np.ndarray, chunk_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pooled = pooled + weights["filter_bias"]
    means = (
        np.add.reduceat(pooled, chunk_offsets[:-1]) / np.diff(chunk_offsets)[:, None]
    )
    features = np.hstack([means, np.maximum.reduceat(pooled, chunk_offsets[:-1])])
    hidden = np.tanh(features @ weights["hidden"] + weights["hidden_bias"])
    return (
        features,
        hidden,
        sigmoid(hidden @ weights["output"] + weights["output_bias"]),
    )
