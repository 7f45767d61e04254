"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Every filter is convolved with a chunk and max-pooled over
positions. A hidden layer combines the pooled features of a chunk, so it can also detect absent features,
as in repetitive text. Its activations are max- and mean-pooled over all chunks to produce one probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
# The chunk overlap exceeds the filter width, so the filters cover every position in a text.
CHUNK_STRIDE = 120

_FILTER_WIDTH = 4
_NUM_FILTERS = 32
_HIDDEN_SIZE = 16
_PADDING_ID = 256
# The feature maps for this many chunks take 1 MB, so they fit in the CPU cache.
_BLOCK_CHUNKS = 64

_BATCH_SIZE = 16
_MAX_EPOCHS = 60
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1
# Standard Adam decay rates (beta1, beta2) for the first and second moment estimates.
_MOMENTUM, _SMOOTHING = 0.9, 0.999


class Network(NamedTuple):
    """Model weights (about 130 kB). ``filters`` is indexed by kernel offset, byte value and filter."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _Activations(NamedTuple):
    """Per-layer activations for a batch of texts."""

    pooled: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    probability: np.ndarray


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per chunk and the chunk count per text. Final chunks are end-aligned; short texts are padded."""
    lengths = np.array([max(len(text), CHUNK_BYTES) for text in texts])
    offsets = np.cumsum(lengths) - lengths
    token_ids = np.full(lengths.sum(), _PADDING_ID, np.int16)
    for offset, text in zip(offsets, texts, strict=True):
        token_ids[offset : offset + len(text)] = np.frombuffer(text, np.uint8)
    counts = 1 - (CHUNK_BYTES - lengths) // CHUNK_STRIDE
    chunk_idx = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(offsets, counts) + np.minimum(
        chunk_idx * CHUNK_STRIDE, np.repeat(lengths - CHUNK_BYTES, counts)
    )
    return sliding_window_view(token_ids, CHUNK_BYTES)[starts], counts


def predict_probabilities(network: Network, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    chunks, counts = chunk_texts(texts)
    max_pooled = np.concatenate(
        [block.max(axis=0) for block in _convolve(network.filters, chunks)]
    )
    return _forward_head(network, max_pooled.astype(np.float64), counts).probability


def fit(
    texts: Sequence[bytes], labels: Sequence[int], steps: int, seed: int
) -> Network:
    """Train a network by minimising log loss with Adam. With no training examples, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = _initialize_network(rng, texts[: 4 * _BATCH_SIZE] or [b""])
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    shuffled_indices = np.concatenate(
        [rng.permutation(len(texts)) for _ in range(_MAX_EPOCHS)]
    )
    batch_size = max(1, min(_BATCH_SIZE, len(texts)))
    steps = min(steps, len(shuffled_indices) // batch_size)
    for step in range(1, steps + 1):
        batch = shuffled_indices[(step - 1) * batch_size : step * batch_size]
        grads = compute_gradients(
            network, [texts[i] for i in batch], np.float32([labels[i] for i in batch])
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SMOOTHING) * (grad**2 - v)
            update = (
                m / (1 - _MOMENTUM**step) / (np.sqrt(v / (1 - _SMOOTHING**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def compute_gradients(
    network: Network, texts: Sequence[bytes], labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean log loss with respect to each weight."""
    chunks, counts = chunk_texts(texts)
    blocks = [
        (block.max(axis=0), block.argmax(axis=0))
        for block in _convolve(network.filters, chunks)
    ]
    max_pooled, max_positions = map(np.concatenate, zip(*blocks, strict=True))
    activations = _forward_head(network, max_pooled, counts)

    grad_logit = (activations.probability - labels) / len(texts)
    grad_max, grad_mean = np.split(np.outer(grad_logit, network.output), 2, axis=1)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    is_max = activations.hidden == activations.summary[text_idx, :_HIDDEN_SIZE]
    ties = np.add.reduceat(is_max, np.cumsum(counts) - counts)
    grad_hidden = (
        (grad_max / ties)[text_idx] * is_max + (grad_mean / counts[:, None])[text_idx]
    ) * (activations.hidden > 0)
    grad_pooled = grad_hidden @ network.hidden.T

    grad_filters = np.empty_like(network.filters)
    for offset, grad in enumerate(grad_filters):
        flat_idx = np.take_along_axis(
            chunks, max_positions + offset, axis=1
        ) * np.int64(_NUM_FILTERS) + np.arange(_NUM_FILTERS)
        grad.flat = np.bincount(flat_idx.ravel(), grad_pooled.ravel(), grad.size)
    return Network(
        grad_filters,
        grad_pooled.sum(axis=0),
        activations.pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logit @ activations.summary,
        grad_logit.sum(keepdims=True),
    )


def _initialize_network(rng: np.random.Generator, texts: Sequence[bytes]) -> Network:
    """Return random weights, with filter biases that zero-centre the max-pooled activations on ``texts``."""
    filters = rng.normal(0, 0.5, (_FILTER_WIDTH, _PADDING_ID + 1, _NUM_FILTERS)).astype(
        np.float32
    )
    max_pooled = np.concatenate(
        [block.max(axis=0) for block in _convolve(filters, chunk_texts(texts)[0])]
    )
    hidden = rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_SIZE))
    return Network(
        filters,
        -max_pooled.mean(axis=0),
        hidden,
        np.zeros(_HIDDEN_SIZE),
        np.zeros(2 * _HIDDEN_SIZE),
        np.zeros(1),
    )


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield feature maps of shape (position, chunk, filter), one block of chunks at a time."""
    num_positions = CHUNK_BYTES - _FILTER_WIDTH + 1
    for start in range(0, len(chunks), _BLOCK_CHUNKS):
        block = np.ascontiguousarray(chunks[start : start + _BLOCK_CHUNKS].T, np.intp)
        feature_maps = filters[0].take(block[:num_positions], axis=0)
        for offset in range(1, _FILTER_WIDTH):
            feature_maps += filters[offset].take(
                block[offset : offset + num_positions], axis=0
            )
        yield feature_maps


def _forward_head(
    network: Network, max_pooled: np.ndarray, counts: np.ndarray
) -> _Activations:
    pooled = max_pooled + network.filter_bias
    hidden = np.maximum(
        np.einsum("cf,fh->ch", pooled, network.hidden) + network.hidden_bias, 0
    )
    starts = np.cumsum(counts) - counts
    text_features = np.hstack(
        [
            np.maximum.reduceat(hidden, starts),
            np.add.reduceat(hidden, starts) / counts[:, None],
        ]
    )
    logit = (text_features * network.output).sum(axis=1) + network.output_bias
    return _Activations(pooled, hidden, text_features, (1 + np.tanh(logit / 2)) / 2)
