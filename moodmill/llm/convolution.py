"""A convolutional neural network for text classification, with training, implemented in NumPy.

Each word vector is the sum of the embeddings of the word's hash buckets. Filters of several widths
are convolved over the words, and their max-pooled activations feed a logistic output layer. See Kim,
"Convolutional neural networks for sentence classification" (2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from moodmill.llm import arrays, labelled, stems
from moodmill.llm.stems import NO_BUCKET, HashedWords

_POSITIONS_AT_ONCE = 2**14


class Weights(NamedTuple):
    """Network parameters or their gradients. Embedding 0 is all zeros, for unknown words and padding.

    ``filters`` has one row per filter and one block of columns per word position of the widest
    filter. Narrower filters are zero-padded.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def for_words(self, indices: np.ndarray) -> Weights:
        """Return weights whose embedding ``i + 1`` is the sum of the embeddings at ``indices[i]``."""
        word_embeddings = np.zeros(
            (len(indices) + 1, self.embeddings.shape[1]), self.embeddings.dtype
        )
        for column in indices.T:
            word_embeddings[1:] += self.embeddings.take(column, axis=0)
        return self._replace(embeddings=word_embeddings)

    def margins(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each text, given the embedding indices of its words."""
        pooled, _ = self._pool(*self._windows(words, offsets), locate=False)
        return pooled @ self.output + self.output_bias

    def gradient(
        self, words: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, Weights]:
        """Return the active embedding indices and the mean log loss gradient, with one embedding row per index."""
        windows, rows = self._windows(words, offsets)
        pooled, argmax = self._pool(windows, rows, locate=True)
        errors = (
            labelled.sigmoid(pooled @ self.output + self.output_bias) - labels
        ) / len(labels)
        conv_grad = errors[:, None] * self.output * (pooled > 0)
        max_windows = windows[argmax]
        filter_grad = np.einsum(
            "tf,tfc->fc",
            conv_grad,
            self.embeddings[max_windows].reshape(*argmax.shape, -1),
        )
        word_grad = (conv_grad[:, :, None] * self.filters).reshape(max_windows.size, -1)
        active, embedding_grad = _sum_gradients_by_embedding(
            max_windows.ravel(), word_grad
        )
        output_grads = errors @ pooled, errors.sum(keepdims=True)
        return active, Weights(
            embedding_grad, filter_grad, conv_grad.sum(axis=0), *output_grads
        )

    def gradient_of_parts(
        self,
        indices: np.ndarray,
        words: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, Weights]:
        """Backpropagate the :meth:`gradient` of :meth:`for_words` from each word to its bucket embeddings."""
        active_words, gradient = self.for_words(indices).gradient(
            words, offsets, labels
        )
        parts = np.pad(indices, ((1, 0), (0, 0)))[active_words]
        active, grads = _sum_gradients_by_embedding(
            parts.ravel(), gradient.embeddings.repeat(parts.shape[1], axis=0)
        )
        return active, gradient._replace(embeddings=grads)

    def _windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sliding word windows and their text indices. Padding ensures that every text has a window."""
        width = self.filters.shape[1] // self.embeddings.shape[1]
        padded = np.insert(words, np.repeat(offsets, width), 0)
        rows = arrays.segment_ids(offsets + width * np.arange(len(offsets)))
        return np.lib.stride_tricks.sliding_window_view(padded, width)[:-1], rows

    def _pool(
        self, windows: np.ndarray, rows: np.ndarray, locate: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Max-pool each filter's ReLU activations per text. If ``locate`` is set, also find the argmax windows."""
        maxima = np.full((rows[-1] + 1, len(self.filters)), -np.inf, self.filters.dtype)
        argmax = np.zeros(maxima.shape, np.int64)
        for start in range(0, len(rows), _POSITIONS_AT_ONCE):
            chunk = slice(start, start + _POSITIONS_AT_ONCE)
            inputs = self.embeddings.take(windows[chunk], axis=0).reshape(
                -1, self.filters.shape[1]
            )
            conv, bounds = self.filters @ inputs.T, arrays.run_offsets(rows[chunk])
            text_ids = rows[chunk][bounds[:-1]]
            chunk_maxima = np.maximum.reduceat(conv, bounds[:-1], axis=1).T
            if locate:
                chunk_argmax = [
                    start + low + conv[:, low:high].argmax(axis=1)
                    for low, high in zip(bounds, bounds[1:])
                ]
                argmax[text_ids] = np.where(
                    chunk_maxima > maxima[text_ids], chunk_argmax, argmax[text_ids]
                )
            maxima[text_ids] = np.maximum(maxima[text_ids], chunk_maxima)
        return np.maximum(maxima + self.filter_bias, 0), argmax


def margins(texts: HashedWords, vocabulary: np.ndarray, weights: Weights) -> np.ndarray:
    """Return the log odds of label 1 for each text, using a fitted bucket vocabulary and weights."""
    return weights.for_words(
        lookup_embedding_indices(texts.buckets, vocabulary)
    ).margins(texts.words + 1, texts.offsets)


def lookup_embedding_indices(buckets: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each hash bucket's 1-based index in the sorted ``vocabulary``, or 0 if it is absent."""
    indices = np.empty(buckets.shape, np.int32)
    # Process one column at a time, because sorting needs several times the memory of its input.
    for column, column_indices in zip(buckets.T, indices.T):
        distinct, codes = np.unique(column, return_inverse=True)
        left, right = (
            np.searchsorted(vocabulary, distinct, side) for side in ("left", "right")
        )
        column_indices[:] = np.where(right > left, right, 0)[codes]
    return indices


def _sum_gradients_by_embedding(
    indices: np.ndarray, grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding indices and their summed gradients. Embedding 0 gets a zero gradient."""
    active, inverse = np.unique(indices, return_inverse=True)
    return (
        active,
        np.column_stack([np.bincount(inverse, column) for column in grads.T])
        * (active > 0)[:, None],
    )


@dataclass(frozen=True)
class Trainer:
    """Holds the hyperparameters and trains the network with mini-batch AdaGrad.

    The vocabulary is limited to the ``max_embeddings`` hash buckets with the highest document
    frequency, which must be at least two. A stem is excluded unless it has different continuations.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    dimensions: int = 16
    max_embeddings: int = 2**18
    epochs: int = 2
    min_steps: int = 60
    batch_size: int = 32
    learning_rate: float = 0.05
    embedding_rate: float = 0.01
    seed: int = 42

    def fit(self, texts: HashedWords, labels: np.ndarray) -> tuple[np.ndarray, Weights]:
        """Train on labelled texts and return the bucket vocabulary and the weights."""
        rng = np.random.default_rng(self.seed)
        vocabulary, scores = self._known_buckets(texts, labels)
        weights = self._initial(scores, labels, rng)
        if len(np.unique(labels)) < 2:
            return vocabulary, weights._replace(output=np.zeros_like(weights.output))

        sum_squares = Weights(*(np.full_like(param, 1e-6) for param in weights))
        indices = lookup_embedding_indices(texts.buckets, vocabulary)
        filter_mask = weights.filters != 0
        lengths = np.diff(texts.offsets)
        epochs = max(
            self.epochs, math.ceil(self.min_steps * self.batch_size / len(labels))
        )
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
        for batch in np.array_split(order, math.ceil(len(order) / self.batch_size)):
            words, distinct = arrays.factorize(
                texts.words[arrays.concat_ranges(texts.offsets[batch], lengths[batch])]
            )
            offsets = arrays.lengths_to_offsets(lengths[batch])
            active, grads = weights.gradient_of_parts(
                indices[distinct.to_numpy()], words + 1, offsets, labels[batch]
            )
            grads.filters[~filter_mask] = 0
            sum_squares.embeddings[active] += grads.embeddings**2
            weights.embeddings[active] -= (
                self.embedding_rate
                * grads.embeddings
                / np.sqrt(sum_squares.embeddings[active])
            )
            for param, grad, accumulator in zip(
                weights[1:], grads[1:], sum_squares[1:]
            ):
                accumulator += grad**2
                param -= self.learning_rate * grad / np.sqrt(accumulator)
        return vocabulary, weights

    def _known_buckets(
        self, texts: HashedWords, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the bucket vocabulary and conservatively score each bucket's association with label 1."""
        buckets = np.sort(texts.buckets, axis=None)
        buckets = buckets[buckets != np.insert(buckets, 0, NO_BUCKET)[:-1]]
        codes = lookup_embedding_indices(texts.buckets, buckets)
        counts = np.zeros((2, len(buckets) + 1), np.int32)
        for words, label in zip(np.split(texts.words, texts.offsets[1:-1]), labels):
            # NumPy increments a repeated index only once, so each bucket is counted once per text.
            counts[label][codes[words]] += 1
        counts[:, 0] = 0
        doc_freq = counts[0] + counts[1]
        eligible = np.flatnonzero(
            (doc_freq >= 2) & ~stems.find_redundant_stems(codes, doc_freq)
        )
        selected = np.sort(
            eligible[
                np.argsort(-doc_freq[eligible], kind="stable")[: self.max_embeddings]
            ]
        )
        base_rate = labelled.sigmoid(labelled.prior_log_odds(labels))
        # The log odds ratio minus two standard errors, smoothed with four pseudo-counts at the base rate.
        neg = counts[0, selected] + 4 * (1 - base_rate)
        pos = counts[1, selected] + 4 * base_rate
        scores = (
            np.log(pos / neg)
            - labelled.prior_log_odds(labels)
            - 2 * np.sqrt(1 / pos + 1 / neg)
        )
        return buckets[selected - 1], np.maximum(scores, 0)

    def _initial(
        self, scores: np.ndarray, labels: np.ndarray, draws: np.random.Generator
    ) -> Weights:
        """Initialize small random weights, adding each bucket's score to a dimension that one filter detects.

        Max pooling propagates gradients to only a few words per text. Without this warm start, finding
        the predictive words would take far more labels. The other filters are free to learn phrases.
        """
        widths = np.repeat(self.widths, self.filters_per_width)
        embeddings = draws.normal(0, 0.01, (len(scores) + 1, self.dimensions)).astype(
            np.float32
        )
        embeddings[
            np.arange(len(scores)) + 1,
            draws.integers(self.dimensions, size=len(scores)),
        ] += scores
        embeddings[0] = 0
        filters = draws.normal(0, 0.05, (len(widths), max(widths) * self.dimensions))
        filters *= np.arange(filters.shape[1]) < widths[:, None] * self.dimensions
        filter_bias = np.zeros(len(widths))
        output = draws.normal(0, 0.05, len(widths))
        detectors = np.arange(min(self.dimensions, len(widths)))
        filters[detectors, detectors], filter_bias[detectors], output[detectors] = (
            1,
            -1,
            1,
        )
        layer_params = (
            filters,
            filter_bias,
            output,
            np.array([labelled.prior_log_odds(labels)]),
        )
        return Weights(
            embeddings, *(param.astype(np.float32) for param in layer_params)
        )
