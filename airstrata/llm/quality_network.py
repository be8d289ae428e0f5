"""A byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved with learned
filters and max-pooled. A hidden layer maps the pooled features to a logit, and the mean logit over
all chunks gives the text's probability. Pooling per chunk lets the network detect features missing
from a passage, as when one word is repeated, and stops one outlier dominating a long text's score.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from airstrata.functions import ColumnOrName
from airstrata.llm.batches import (
    sizes_to_offsets,
    flatten,
    map_slices,
    offsets_to_segment_ids,
    sum_segments,
    sanitize_text,
)
from airstrata.llm.training import (
    SampleLimits,
    sample_labelled_texts,
    prior_logit,
    sigmoid,
)

CHUNK, OVERLAP = 256, 16
EMBEDDING = 8
FILTER_WIDTH = 5
FILTERS = 32
HIDDEN = 32
PADDING_ID = 256
CHUNK_BATCH_SIZE = 32
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.1


class QualityNetwork(NamedTuple):
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
    ) -> Self:
        """Train on `labels.quality` using a sample of the labelled documents capped by `limits`."""
        return cls.fit(*sample_labelled_texts(documents, labels, "quality", limits))

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        num_steps: int = 800,
        permute_prob: float = 0.9,
        seed: int = 0,
    ) -> Self:
        """Fit with Adam. If either class is missing, always predict the smoothed positive rate.

        As data augmentation, each chunk's alphabet is permuted with probability `permute_prob`, so
        the model learns the structure of low-quality text rather than a small sample's vocabulary.
        Set it to 0 if gibberish should count as low quality.
        """
        rng = np.random.default_rng(seed)
        network = cls._untrained(rng)
        if 0 < labels.sum() < len(labels):
            network._learn(
                _generate_training_batches(texts, labels, permute_prob, rng), num_steps
            )
        network.output_bias[:] += prior_logit(labels)
        return network

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the text is high quality.

        Text is processed in small batches of chunks and never truncated. Null is scored as empty
        text, which is a single chunk of padding. The score depends only on the text, so duplicate
        rows get the same score and other columns are ignored.
        """
        return map_slices(
            sanitize_text(text), lambda v: pa.array(self.probabilities(v)), "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute the same probabilities as `score` for in-memory texts."""
        data, offsets = flatten(texts)
        last_starts = np.maximum(np.diff(offsets) - CHUNK, 0)
        chunk_offsets = sizes_to_offsets(1 - (-last_starts // (CHUNK - OVERLAP)))
        text_ids = offsets_to_segment_ids(chunk_offsets)
        relative_starts = (np.arange(len(text_ids)) - chunk_offsets[text_ids]) * (
            CHUNK - OVERLAP
        )
        starts = offsets[text_ids] + np.minimum(relative_starts, last_starts[text_ids])
        ends = offsets[text_ids + 1]

        logits = np.empty(len(text_ids))
        for batch_start in range(0, len(text_ids), CHUNK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + CHUNK_BATCH_SIZE)
            chunks = _extract_chunks(data, starts[batch], ends[batch])
            logits[batch] = self._judge(self._responses(chunks).max(axis=2).T, chunks)[
                -1
            ]
        return sigmoid(sum_segments(logits, chunk_offsets) / np.diff(chunk_offsets))

    @classmethod
    def _untrained(cls, rng: np.random.Generator) -> Self:
        def init_layer(fan_in: int, fan_out: int) -> list[np.ndarray]:
            return [rng.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)]

        weights = [
            rng.normal(0, 1, (PADDING_ID + 1, EMBEDDING)),
            *init_layer(FILTER_WIDTH * EMBEDDING, FILTERS),
            *init_layer(FILTERS + 1, HIDDEN),
            np.zeros(HIDDEN),
            np.zeros(1),
        ]
        return cls(*(array.astype(np.float32) for array in weights))

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by (filter, chunk, position)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING
        ]
        windows = np.ascontiguousarray(windows).reshape(-1, len(self.filters))
        return (self.filters.T @ windows.T).reshape(FILTERS, len(chunks), -1)

    def _judge(
        self, max_responses: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each chunk's features, hidden activations and logit."""
        pooled = np.maximum(max_responses + self.filter_bias, 0)
        features = np.column_stack([pooled, (chunks == PADDING_ID).mean(axis=1)])
        hidden = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return features, hidden, hidden @ self.output + self.output_bias

    def _gradient(self, chunks: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the gradient of the mean cross-entropy loss.

        Each label must correspond to the same number of consecutive chunks.
        """
        responses = self._responses(chunks)
        features, hidden, logits = self._judge(responses.max(axis=2).T, chunks)
        errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_logits = np.repeat(errors, len(chunks) // len(labels)) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = (grad_hidden @ self.hidden.T * (features > 0))[:, :FILTERS].T

        # Max pooling propagates the gradient only to each filter's argmax window.
        positions = responses.argmax(axis=2)[:, :, None] + np.arange(FILTER_WIDTH)
        window_bytes = chunks[np.arange(len(chunks))[:, None], positions]
        windows = self.embedding.take(window_bytes, axis=0).reshape(
            FILTERS, len(chunks), -1
        )
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T[:, None]).reshape(
            -1, EMBEDDING
        )
        return type(self)(
            np.column_stack(
                [
                    np.bincount(window_bytes.ravel(), grad, PADDING_ID + 1)
                    for grad in grad_embedded.T
                ]
            ),
            np.einsum("fc,fcw->wf", grad_pooled, windows),
            grad_pooled.sum(axis=1),
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _learn(
        self, batches: Iterator[tuple[np.ndarray, np.ndarray]], num_steps: int
    ) -> None:
        moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in self]
        for step in range(1, num_steps + 1):
            gradients = self._gradient(*next(batches))
            learning_rate = LEARNING_RATE * min(1, 2 - 2 * step / num_steps)
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for weights, gradient, (first_moment, second_moment) in zip(
                self, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weights *= 1 - learning_rate * WEIGHT_DECAY
                weights -= (
                    learning_rate
                    * bias_correction
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-8)
                )


def _generate_training_batches(
    texts: pa.Array, labels: np.ndarray, permute_prob: float, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield balanced batches indefinitely: 16 texts per class, with two random chunks per text."""
    data, offsets = flatten(texts)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    letters = np.arange(26) + [[ord("a")], [ord("A")]]
    while True:
        sampled = np.concatenate([rng.choice(indices, 16) for indices in class_indices])
        text_starts = np.repeat(offsets[sampled], 2)
        text_ends = np.repeat(offsets[sampled + 1], 2)
        starts = rng.integers(
            text_starts, np.maximum(text_ends - CHUNK, text_starts), endpoint=True
        )
        chunks = _extract_chunks(data, starts, text_ends)
        for row in np.flatnonzero(rng.random(len(chunks)) < permute_prob):
            byte_map = np.arange(PADDING_ID + 1)
            byte_map[letters] = rng.permutation(letters, axis=1)
            chunks[row] = byte_map[chunks[row]]
        yield chunks, labels[sampled]


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(CHUNK)
    in_bounds = positions < text_ends[:, None]
    chunks = np.full(positions.shape, PADDING_ID)
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks
