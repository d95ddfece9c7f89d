"""A small byte-level convolutional text classifier, with backpropagation and a training loop.

Each text is split into overlapping chunks that cover it fully. A chunk's bytes are embedded, convolved and max-pooled,
then fed to a hidden layer. The hidden states are mean- and max-pooled across all chunks to produce a single logit.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohort_audit.llm.ragged import RaggedArray, distinct, concat_ranges

CHUNK_BYTES = 256
# The chunk overlap exceeds the filter width, so every convolution window is fully contained in some chunk.
CHUNK_STRIDE = 240
PADDING_TOKEN = 256
EMBEDDING = 8
FILTER_WIDTH = 6
FILTERS = 32
HIDDEN = 24
CHUNKS_PER_MATMUL = 16
TEXTS_PER_STEP, CHUNKS_PER_TEXT_AND_STEP = 48, 4
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.05


def chunk_counts(lengths: np.ndarray) -> np.ndarray:
    """Return the number of chunks needed for each text length. An empty text gets one all-padding chunk."""
    return 1 + -(-np.maximum(lengths - CHUNK_BYTES, 0) // CHUNK_STRIDE)


def split_into_chunks(texts: RaggedArray, counts: np.ndarray) -> RaggedArray:
    """Split text ``i`` into ``counts[i]`` chunks, evenly spaced from its first byte to its last."""
    text_ids = np.repeat(np.arange(len(texts)), counts)
    chunk_indices = concat_ranges(np.zeros_like(counts), counts)
    lengths = texts.lengths[text_ids]
    starts = texts.offsets[text_ids] + chunk_indices * np.maximum(
        lengths - CHUNK_BYTES, 0
    ) // np.maximum(counts[text_ids] - 1, 1)
    padded = np.append(texts.values, np.zeros(CHUNK_BYTES, np.uint8))
    chunks = sliding_window_view(padded, CHUNK_BYTES)[starts].astype(np.uint16)
    short_ids = np.flatnonzero(lengths < CHUNK_BYTES)
    chunks[short_ids] = np.where(
        np.arange(CHUNK_BYTES) < lengths[short_ids, None],
        chunks[short_ids],
        PADDING_TOKEN,
    )
    return RaggedArray.of_lengths(chunks, counts)


class ByteNetwork(NamedTuple):
    """The network's weights, or a gradient of the same shape."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize random weights with a zeroed output layer, so every text scores 0.5."""

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        fan_in = FILTER_WIDTH * EMBEDDING
        return cls(
            init_weights(0.3, PADDING_TOKEN + 1, EMBEDDING),
            init_weights(fan_in**-0.5, fan_in, FILTERS),
            init_weights(FILTERS**-0.5, FILTERS, HIDDEN),
            init_weights(0, HIDDEN),
            init_weights(0, 2 * HIDDEN),
            init_weights(0, 1),
        )

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks = split_into_chunks(texts, chunk_counts(texts.lengths))
        batches = np.split(
            chunks.values,
            range(CHUNKS_PER_MATMUL, len(chunks.values), CHUNKS_PER_MATMUL),
        )
        max_activations = np.concatenate(
            [self._responses(self._windows(batch)).max(axis=2).T for batch in batches]
        )
        return self._combine(max_activations.astype(np.float64), chunks)[-1]

    def gradient(
        self, chunks: RaggedArray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> ByteNetwork:
        """Compute the gradient of the weighted sum of per-text log losses."""
        windows = self._windows(chunks.values)
        activations = self._responses(windows)
        max_positions = activations.argmax(axis=2).T
        chunk_ids = np.arange(len(windows))[:, None]
        max_activations = activations[np.arange(FILTERS), chunk_ids, max_positions]
        states, pooled, probabilities = self._combine(max_activations, chunks)

        d_logit = ((probabilities - labels) * sample_weights).astype(
            max_activations.dtype
        )
        text_ids = chunks.rows
        is_max = states == pooled[text_ids, HIDDEN:]
        max_pool_weights = (
            is_max / np.add.reduceat(is_max, chunks.offsets[:-1])[text_ids]
        )
        d_state = (
            self.output[:HIDDEN] / chunks.lengths[text_ids, None]
            + self.output[HIDDEN:] * max_pool_weights
        )
        d_hidden = (d_logit[text_ids, None] * d_state * (1 - states**2)).astype(
            max_activations.dtype
        )
        d_max_activations = d_hidden @ self.hidden.T

        # Max pooling routes each filter's gradient to its argmax window only.
        d_filters = np.einsum(
            "cfi,cf->if", windows[chunk_ids, max_positions], d_max_activations
        )
        token_ids = sliding_window_view(chunks.values, FILTER_WIDTH, axis=1)[
            chunk_ids, max_positions
        ].ravel()
        d_embedded = (d_max_activations[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING
        )
        d_embedding = np.column_stack(
            [
                np.bincount(token_ids, column, PADDING_TOKEN + 1)
                for column in d_embedded.T
            ]
        )
        return ByteNetwork(
            embedding=d_embedding,
            filters=d_filters,
            hidden=max_activations.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logit @ pooled,
            output_bias=d_logit.sum(keepdims=True),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return sliding windows of byte embeddings, indexed by chunk and position."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        return np.ascontiguousarray(
            sliding_window_view(embedded, len(self.filters), axis=1)[:, ::EMBEDDING]
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Compute the convolution activations, indexed by filter, chunk and position."""
        return (self.filters.T @ windows.reshape(-1, len(self.filters)).T).reshape(
            FILTERS, len(windows), -1
        )

    def _combine(
        self, max_activations: np.ndarray, chunks: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-chunk hidden states, per-text mean- and max-pooled states, and per-text probabilities."""
        states = np.tanh(max_activations @ self.hidden + self.hidden_bias)
        means = np.add.reduceat(states, chunks.offsets[:-1]) / chunks.lengths[
            :, None
        ].astype(states.dtype)
        pooled = np.hstack([means, np.maximum.reduceat(states, chunks.offsets[:-1])])
        return (
            states,
            pooled,
            0.5 + 0.5 * np.tanh((pooled @ self.output + self.output_bias) / 2),
        )


def train(
    chunks_per_text: np.ndarray,
    labels: np.ndarray,
    fetch_chunks: Callable[[np.ndarray], np.ndarray],
    num_steps: int,
    seed: int,
) -> ByteNetwork:
    """Train with AdamW and learning rate decay. Each mini-batch samples a few chunks from randomly chosen texts.

    Text ``i`` has ``chunks_per_text[i]`` chunks, and chunk IDs are consecutive across all texts. All mini-batches are
    sampled up front, so ``fetch_chunks`` is called once with the required IDs in ascending order.

    Sampling is class-balanced to reduce variance for the minority class; sample weights restore the true class ratio.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not len(labels) or not num_steps:
        return network
    sampling_probs = 1 / np.bincount(labels)[labels]
    sampling_probs /= sampling_probs.sum()
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    batches = []
    offsets = np.cumsum(chunks_per_text) - chunks_per_text
    for text_ids in rng.choice(
        len(labels), (num_steps, TEXTS_PER_STEP), p=sampling_probs
    ):
        counts = np.minimum(chunks_per_text[text_ids], CHUNKS_PER_TEXT_AND_STEP)
        chunk_text_ids = np.repeat(text_ids, counts)
        relative_positions = (
            concat_ranges(np.zeros_like(counts), counts)
            + rng.random(len(chunk_text_ids))
        ) / np.repeat(counts, counts)
        batches.append(
            (
                text_ids,
                counts,
                offsets[chunk_text_ids]
                + (relative_positions * chunks_per_text[chunk_text_ids]).astype(int),
            )
        )
    required_ids = distinct(np.concatenate([chunk_ids for _, _, chunk_ids in batches]))
    chunks = fetch_chunks(required_ids)
    for step, (text_ids, counts, chunk_ids) in enumerate(batches, start=1):
        batch_chunks = chunks[np.searchsorted(required_ids, chunk_ids)]
        sample_weights = 1 / (sampling_probs[text_ids] * len(labels) * TEXTS_PER_STEP)
        gradient = network.gradient(
            RaggedArray.of_lengths(batch_chunks, counts),
            labels[text_ids],
            sample_weights,
        )

        learning_rate = LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / num_steps))
        for param, grad, first_moment, second_moment in zip(
            network, gradient, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (update + WEIGHT_DECAY * param)
    return network
