"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. The embedded bytes of a chunk pass through learned
filters, whose responses are max-pooled and fed to a hidden layer. The hidden activations are then
mean- and max-pooled across chunks to produce one probability per text.

Matrix products are kept small or computed with ``einsum``. BLAS would parallelize larger ones across
all cores, and the thread contention makes training many times slower on a busy machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.blocks import lengths_to_offsets, owners, expand_ranges

# Padding symbol for texts shorter than one chunk.
_PADDING_ID = 256

# Chunks per batch in the forward and backward passes; this bounds memory regardless of text length.
_CHUNKS_AT_ONCE, _CHUNKS_TRACED_AT_ONCE = 64, 1024


@dataclass(frozen=True)
class NetworkShape:
    chunk_bytes: int = 96
    overlap: int = 16
    embedding: int = 8
    filter_bytes: int = 5
    filters: int = 32
    hidden: int = 24

    def __post_init__(self) -> None:
        if not self.filter_bytes - 1 <= self.overlap < self.chunk_bytes:
            raise ValueError(
                "chunks must overlap by a filter's width less one, and by less than a chunk"
            )

    def chunks(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into chunks, returning one row of symbols per chunk and the chunk count per text.

        The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
        """
        size = self.chunk_bytes
        stride = self.chunk_bytes - self.overlap
        lengths = np.array([len(text) for text in texts], np.int64)
        last_starts = np.maximum(lengths - size, 0)
        counts = -(-last_starts // stride) + 1
        text_idx = owners(counts)
        starts = lengths_to_offsets(lengths)[text_idx] + np.minimum(
            expand_ranges(0, counts) * stride, last_starts[text_idx]
        )
        data = np.frombuffer(b"".join([*texts, bytes(size)]), np.uint8)
        symbols = sliding_window_view(data, size)[starts].astype(np.int16)
        symbols[np.arange(size) >= lengths[text_idx, None]] = _PADDING_ID
        return symbols, counts


class Weights(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _ChunkActivations(NamedTuple):
    winners: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ByteNetwork:
    shape: NetworkShape
    weights: Weights

    @classmethod
    def untrained(cls, shape: NetworkShape, rng: np.random.Generator) -> ByteNetwork:
        """Initialize a network with random weights and a zero output layer, so it predicts 0.5 for every text."""
        fan_in = shape.filter_bytes * shape.embedding
        weights = (
            rng.normal(0, 1, (_PADDING_ID + 1, shape.embedding)),
            rng.normal(0, fan_in**-0.5, (shape.filters, fan_in)),
            # Center the pooled values: the maximum of a chunk's standard normal responses is about 2.
            np.full(shape.filters, -2),
            rng.normal(0, shape.filters**-0.5, (shape.filters, shape.hidden)),
            np.zeros(shape.hidden),
            np.zeros(2 * shape.hidden),
            np.zeros(1),
        )
        return cls(shape, Weights(*(array.astype(np.float32) for array in weights)))

    def _read_chunks(self, chunks: np.ndarray) -> _ChunkActivations:
        weights = self.weights
        embedded = weights.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, weights.filters.shape[1], axis=1)[
            :, :: self.shape.embedding
        ]
        responses = weights.filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)
        max_idx = responses.argmax(axis=2, keepdims=True)
        pooled = (
            np.take_along_axis(responses, max_idx, axis=2)[..., 0] + weights.filter_bias
        )
        hidden = np.maximum(pooled @ weights.hidden + weights.hidden_bias, 0)
        return _ChunkActivations(max_idx[..., 0], pooled, hidden)

    def _read_in_parts(self, chunks: np.ndarray) -> Iterator[_ChunkActivations]:
        return map(
            self._read_chunks,
            np.split(chunks, range(_CHUNKS_AT_ONCE, len(chunks), _CHUNKS_AT_ONCE)),
        )

    def _combine(
        self, hidden: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(hidden, offsets, dtype=np.float64) / counts[:, None]
        features = np.hstack([means, np.maximum.reduceat(hidden, offsets)])
        return features, sigmoid(
            features @ self.weights.output + self.weights.output_bias
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the predicted probability of label 1 for each text, without truncating it."""
        chunks, counts = self.shape.chunks(texts)
        return self._combine(
            np.vstack([batch.hidden for batch in self._read_in_parts(chunks)]), counts
        )[1]

    def _by_tap_and_symbol(
        self, chunks: np.ndarray, max_idx: np.ndarray, grad_pooled: np.ndarray
    ) -> np.ndarray:
        """Sum the pooled units' gradients by filter, tap and symbol. Only the argmax window receives a gradient."""
        width = self.shape.filter_bytes
        vocab_size = _PADDING_ID + 1
        sums = np.zeros(self.shape.filters * width * vocab_size)
        tap_offsets = np.arange(0, len(sums), vocab_size).reshape(-1, width)
        for start in range(0, len(chunks), _CHUNKS_TRACED_AT_ONCE):
            batch = slice(start, start + _CHUNKS_TRACED_AT_ONCE)
            max_windows = sliding_window_view(chunks[batch], width, axis=1)[
                np.arange(len(chunks[batch]))[:, None], max_idx[batch]
            ]
            sums += np.bincount(
                (tap_offsets + max_windows).ravel(),
                np.repeat(grad_pooled[batch], width),
                len(sums),
            )
        return sums.reshape(-1, vocab_size)

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the mean log loss over a batch of chunked texts."""
        weights, shape = self.weights, self.shape
        max_idx, pooled, hidden = map(
            np.vstack, zip(*self._read_in_parts(chunks), strict=True)
        )
        features, probabilities = self._combine(hidden, counts)
        grad_logits = (probabilities - labels) / len(labels)

        text_idx = owners(counts)
        w_mean, w_max = np.split(weights.output, 2)
        is_max = hidden == features[text_idx, shape.hidden :]
        max_shares = (
            is_max / np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1])[text_idx]
        )
        grad_hidden = (
            grad_logits[text_idx, None]
            * (w_mean / counts[text_idx, None] + w_max * max_shares)
            * (hidden > 0)
        )
        grad_pooled = np.einsum("ch,fh->cf", grad_hidden, weights.hidden.astype(float))
        grad_taps = self._by_tap_and_symbol(chunks, max_idx, grad_pooled)
        return Weights(
            embedding=np.einsum(
                "ts,te->es",
                grad_taps,
                weights.filters.reshape(-1, shape.embedding).astype(float),
            ).T,
            filters=np.einsum(
                "ts,es->te", grad_taps, weights.embedding.T.astype(float, "C")
            ).reshape(shape.filters, -1),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=np.einsum("cf,ch->fh", pooled.astype(float), grad_hidden),
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ features,
            output_bias=grad_logits.sum(keepdims=True),
        )


@dataclass(frozen=True)
class AdamTrainer:
    """Adam with linear learning rate decay. Training uses full texts without truncation, as inference does."""

    steps: int = 500
    batch_size: int = 32
    learning_rate: float = 0.01
    weight_decay: float = 0.02
    seed: int = 42

    def fit(
        self, shape: NetworkShape, texts: Sequence[bytes], labels: np.ndarray
    ) -> ByteNetwork:
        rng = np.random.default_rng(self.seed)
        network = ByteNetwork.untrained(shape, rng)
        if not texts:
            return network
        chunks, counts = shape.chunks(texts)
        offsets = lengths_to_offsets(counts)
        moments = [
            (np.zeros(param.shape), np.zeros(param.shape)) for param in network.weights
        ]
        for step in range(1, self.steps + 1):
            batch = rng.choice(
                len(texts), min(self.batch_size, len(texts)), replace=False
            )
            gradients = network.gradients(
                chunks[expand_ranges(offsets[batch], counts[batch])],
                counts[batch],
                labels[batch],
            )
            lr = self.learning_rate * (1 - (step - 1) / self.steps)
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                network.weights, gradients, moments, strict=True
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                update = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
                )
                param -= lr * (update + self.weight_decay * param)
        return network
