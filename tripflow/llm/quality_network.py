"""A small byte-level convolutional network for scoring text quality.

Learned filters are convolved over every byte. Their activations are max-pooled over 256-byte
chunks with 50% overlap, a hidden layer encodes each chunk, and global mean and max pooling of those
encodings feed a single output probability. Max pooling detects a low-quality passage anywhere in
the text, and mean pooling captures how much of the text is affected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import map_texts
from tripflow.llm.training import Sample, sigmoid

FILTERS = 16
FILTER_BYTES = 4
HIDDEN_UNITS = 16
# A chunk is two adjacent blocks.
BLOCK_BYTES = 128
BLOCKS_PER_BATCH = 256
PADDING_ID = 256


class ByteNetwork(NamedTuple):
    """Model weights. Bytes are one-hot encoded, so ``filters`` has a row per tap and byte value."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialise random weights with a zero output layer, so every text scores 0.5."""
        weights = (
            rng.normal(0, 0.2, (FILTER_BYTES, PADDING_ID + 1, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(2 * HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probability(self, text: bytes) -> float:
        block_max = np.vstack(
            [batch.max(axis=0) for batch in self._responses(_blocks(text))]
        )
        return self._rate(block_max)[-1]

    def gradient(self, text: bytes, label: float) -> ByteNetwork:
        """Compute the gradient of the log loss for one text."""
        blocks = _blocks(text)
        pooled_batches = [
            (batch.max(axis=0), batch.argmax(axis=0))
            for batch in self._responses(blocks)
        ]
        block_max, block_argmax = map(np.vstack, zip(*pooled_batches, strict=True))
        chunks, activations, pooled, probability = self._rate(block_max)

        error = probability - label
        grad_mean, grad_max = np.split(error * self.output, 2)
        grad_activations = np.tile(grad_mean / len(chunks), (len(chunks), 1))
        grad_activations[
            activations.argmax(axis=0), np.arange(HIDDEN_UNITS)
        ] += grad_max
        grad_hidden = grad_activations * (1 - activations**2)
        grad_chunks = grad_hidden @ self.hidden.T
        grad_block_max = np.zeros_like(block_max)
        first_is_max = block_max[:-1] >= block_max[1:]
        grad_block_max[:-1] += grad_chunks * first_is_max
        grad_block_max[1:] += grad_chunks * ~first_is_max
        grad_filters = np.zeros_like(self.filters)
        block_idx = np.arange(len(block_max))[:, None]
        for tap, grad_tap in enumerate(grad_filters):
            np.add.at(
                grad_tap,
                (blocks[block_argmax + tap, block_idx], np.arange(FILTERS)),
                grad_block_max,
            )
        return ByteNetwork(
            grad_filters,
            chunks.T @ grad_hidden,
            grad_hidden.sum(0),
            error * pooled,
            np.array([error]),
        )

    def _responses(self, blocks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (position, block, filter) in bounded-size batches."""
        for start in range(0, blocks.shape[1], BLOCKS_PER_BATCH):
            batch = np.ascontiguousarray(
                blocks[:, start : start + BLOCKS_PER_BATCH], np.intp
            )
            responses = self.filters[0].take(batch[:BLOCK_BYTES], axis=0)
            for tap in range(1, FILTER_BYTES):
                responses += self.filters[tap].take(
                    batch[tap : tap + BLOCK_BYTES], axis=0
                )
            yield responses

    def _rate(
        self, block_max: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        chunks = np.maximum(block_max[:-1], block_max[1:])
        activations = np.tanh(chunks @ self.hidden + self.hidden_bias)
        pooled = np.concatenate([activations.mean(axis=0), activations.max(axis=0)])
        probability = sigmoid(float(pooled @ self.output + self.output_bias[0]))
        return chunks, activations, pooled, float(probability)


def train_network(
    sample: Sample,
    steps: int = 400,
    batch_size: int = 16,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam and linear learning rate decay. An empty sample gives an untrained network."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1 if sample.texts else 0):
        batch_indices = rng.integers(len(sample.texts), size=batch_size)
        gradients = [
            network.gradient(sample.texts[i], sample.labels[i]) for i in batch_indices
        ]
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, (first_moment, second_moment), *example_grads in zip(
            network, moments, *gradients, strict=True
        ):
            gradient = sum(example_grads) / batch_size
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability that ``text`` is high quality, and ``predicted`` (1 if >= 0.5).

    The text is the only feature and is processed in full, in bounded-size batches. Null text is
    scored like empty text, as one chunk of padding. Identical texts get identical scores, and all
    rows are kept. Existing columns with the output names are overwritten, and empty input gives
    empty output.
    """
    scored_df = docs.withColumn(
        "score", map_texts(network.probability, "text", "double")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _blocks(text: bytes) -> np.ndarray:
    """Split text into padded blocks, one per column, with overlap for the last filter position."""
    num_blocks = max(2, -(-len(text) // BLOCK_BYTES))
    padded = np.full(num_blocks * BLOCK_BYTES + FILTER_BYTES - 1, PADDING_ID, np.uint16)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return sliding_window_view(padded, BLOCK_BYTES + FILTER_BYTES - 1)[::BLOCK_BYTES].T
