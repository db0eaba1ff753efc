"""A CNN text classifier in numpy, based on Kim, "Convolutional Neural Networks for Sentence Classification".

A word vector is the sum of the hashed embeddings of the word and its prefixes, so inflected forms share parameters.
Filters of several widths are convolved over the whole text, and their top activations (k-max pooling) feed a logistic
output layer.

Gradients only reach the words selected by pooling, and early in training the few informative words of a long text are
rarely selected. Word vectors therefore also include a fixed component: the log-count ratio of each hashed feature
between the two classes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyseq.llm.words import hash_strings, split_terms

# Long texts are convolved in segments of this many words.
_WORDS_PER_SEGMENT = 4096
_TEXTS_PER_BATCH = 1024


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters. Requires ``n_dimensions > len(prefix_lengths)`` and ``n_maxima <= max(widths)``."""

    n_buckets: int = 2**19
    n_dimensions: int = 8
    prefix_lengths: tuple[int, ...] = (4, 5, 6, 7, 8)
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    n_maxima: int = 3
    n_steps: int = 500
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 0


class Weights(NamedTuple):
    """Model parameters.

    ``evidence`` holds the fixed log-count ratios. ``filters`` has axes (filter, position, dimension) and is zero
    beyond each filter's width. ``output`` has axes (filter, maximum).
    """

    evidence: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray


def predict(weights: Weights, settings: NetworkSettings, texts: pa.Array) -> np.ndarray:
    """Return the probability of class 1 for each text. A text with no words is scored on its padding alone."""
    buckets, sequences = _featurize(texts, settings)
    vectors = _word_vectors(weights.embeddings, weights.evidence, buckets)
    pooled = np.array(
        [_convolve_and_pool(weights, vectors, codes)[0] for codes in sequences]
    )
    return _probability(weights, np.maximum(pooled + weights.biases, 0))


def fit(texts: pa.Array, labels: np.ndarray, settings: NetworkSettings) -> Weights:
    """Train on class-balanced mini-batches.

    If only one class is present, the model always predicts it. With no texts, it predicts class 0.
    """
    rng = np.random.default_rng(settings.seed)
    max_width = max(settings.widths)
    filter_mask = (
        np.arange(max_width)
        < np.repeat(settings.widths, settings.filters_per_width)[:, None]
    )[:, :, None]
    pooled_shape = len(filter_mask), settings.n_maxima
    shapes = [settings.n_buckets, (settings.n_buckets, settings.n_dimensions)]
    shapes += [
        (len(filter_mask), max_width, settings.n_dimensions),
        pooled_shape,
        pooled_shape,
        1,
    ]
    weights = Weights(*(np.zeros(shape, np.float32) for shape in shapes))
    weights.filters[:] = rng.normal(0, 0.3, weights.filters.shape) * filter_mask
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    weights.intercept[:] = (
        5 if len(class_indices[1]) and not len(class_indices[0]) else -5
    )
    if not all(map(len, class_indices)):
        return weights

    buckets, sequences = _featurize_in_batches(texts, settings)
    counts = np.zeros((2, settings.n_buckets))
    class_sizes = np.array([len(indices) for indices in class_indices])
    for codes, label in zip(sequences, labels):
        counts[label, buckets[codes]] += 1
    weights.evidence[:] = _log_count_ratios(counts, class_sizes)
    # Train on leave-one-out ratios: a text's own counts would leak its label through its rarest words.
    loo_ratios = [
        _log_count_ratios(np.maximum(counts - one_hot[:, None], 0), class_sizes)
        for one_hot in np.eye(2)
    ]
    # Initialise frequent words randomly so wide filters can learn word order. Rare words start, and may stay, at zero.
    frequent_buckets = np.flatnonzero(counts.sum(axis=0) > class_sizes.sum() / 2)[1:]
    weights.embeddings[frequent_buckets] = rng.normal(
        0, 0.05, (len(frequent_buckets), settings.n_dimensions)
    )

    optimiser = _Adam(weights[2:], settings.learning_rate)
    for _ in range(settings.n_steps):
        batch = np.concatenate(
            [rng.choice(indices, settings.batch_size // 2) for indices in class_indices]
        )
        # Pooled maxima grow with text length, so add the batch's concatenated class 0 texts as an extra negative.
        examples = [sequences[i] for i in batch]
        examples, targets = [
            *examples,
            np.concatenate(examples[: len(batch) // 2]),
        ], np.append(labels[batch], 0)
        pooled = (
            _pooled_windows(weights, loo_ratios[target], buckets[seq])
            for seq, target in zip(examples, targets)
        )
        windows, vectors = map(np.array, zip(*pooled))
        vector_grads, filter_grads, *other_grads = compute_gradients(
            weights, vectors, targets
        )
        optimiser.step([filter_grads * filter_mask, *other_grads])
        # Keep output weights non-negative so that adding benign text to a document cannot mask its content.
        np.maximum(weights.output, 0, out=weights.output)
        flat_indices = windows[..., None] * settings.n_dimensions + np.arange(
            settings.n_dimensions
        )
        updates = np.broadcast_to(
            settings.embedding_rate * vector_grads[..., None, :], flat_indices.shape
        )
        np.subtract.at(
            weights.embeddings.reshape(-1), flat_indices.ravel(), updates.ravel()
        )
        weights.embeddings[0] = 0
    return weights


def compute_gradients(
    weights: Weights, vectors: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean log loss with respect to ``vectors``, filters, biases, output and intercept.

    ``vectors`` holds the word vectors selected by pooling, with axes (text, filter, maximum, position, dimension).
    """
    hidden = np.maximum(
        np.einsum("tfmpd,fpd->tfm", vectors, weights.filters) + weights.biases, 0
    )
    errors = ((_probability(weights, hidden) - labels) / len(labels)).astype(
        hidden.dtype
    )
    hidden_grads = errors[:, None, None] * weights.output * (hidden > 0)
    return [
        np.einsum("tfm,fpd->tfmpd", hidden_grads, weights.filters),
        np.einsum("tfm,tfmpd->fpd", hidden_grads, vectors),
        hidden_grads.sum(axis=0),
        np.tensordot(errors, hidden, 1),
        errors.sum(keepdims=True),
    ]


def _featurize(
    texts: pa.Array, settings: NetworkSettings
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the hash buckets of each distinct word, and each text as padded word indices. Padding uses bucket 0."""
    terms = split_terms(texts)
    hashes = [hash_strings(terms.vocabulary)]
    for length in settings.prefix_lengths:
        prefixes = pc.utf8_slice_codeunits(
            terms.vocabulary, 0, length
        ).dictionary_encode()
        hashes.append(
            hash_strings(prefixes.dictionary, seed=length)[prefixes.indices.to_numpy()]
        )
    buckets = (np.column_stack(hashes) % np.uint64(settings.n_buckets - 1)).astype(
        np.int32
    ) + 1
    padding = np.full(max(settings.widths), len(buckets), np.int32)
    sequences = [
        np.concatenate([padding, codes, padding])
        for codes in np.split(terms.codes, terms.offsets[1:-1])
    ]
    return np.pad(buckets, ((0, 1), (0, 0))), sequences


def _featurize_in_batches(
    texts: pa.Array, settings: NetworkSettings
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run ``_featurize`` in batches, since its peak memory is many times the size of its input."""
    tables, sequences = [], []
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        (buckets, batch), offset = _featurize(
            texts[start : start + _TEXTS_PER_BATCH], settings
        ), sum(map(len, tables))
        tables.append(buckets)
        sequences += [codes + offset for codes in batch]
    return np.concatenate(tables), sequences


def _word_vectors(
    embeddings: np.ndarray, log_ratios: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    vectors = sum(embeddings.take(feature, axis=0) for feature in buckets.T)
    vectors[:, : buckets.shape[1]] += log_ratios.take(buckets)
    return vectors


def _convolve_and_pool(
    weights: Weights, vectors: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's top-k activations over a text, and the start positions of their windows."""
    (n_filters, max_width, n_dimensions), n_maxima = (
        weights.filters.shape,
        weights.output.shape[1],
    )
    maxima, positions = [], []
    for start in range(0, len(codes) - max_width + 1, _WORDS_PER_SEGMENT):
        segment = vectors.take(
            codes[start : start + _WORDS_PER_SEGMENT + max_width - 1], axis=0
        )
        shape = len(segment) - max_width + 1, max_width * n_dimensions
        windows = np.ndarray(
            shape, segment.dtype, segment, strides=segment.strides
        ).copy()
        values, indices = _top_k(
            weights.filters.reshape(n_filters, -1) @ windows.T, n_maxima
        )
        maxima.append(values)
        positions.append(indices + start)
    if len(maxima) == 1:
        return maxima[0], positions[0]
    values, indices = _top_k(np.hstack(maxima), n_maxima)
    return values, np.take_along_axis(np.hstack(positions), indices, axis=1)


def _top_k(activations: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` largest values in descending order, and their indices. Mutates ``activations``."""
    rows = np.arange(len(activations))
    values = np.empty((len(rows), k), activations.dtype)
    indices = np.empty((len(rows), k), np.intp)
    for rank in range(k):
        indices[:, rank] = cols = activations.argmax(axis=1)
        values[:, rank], activations[rows, cols] = activations[rows, cols], -np.inf
    return values, indices


def _pooled_windows(
    weights: Weights, log_ratios: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets and vectors of the words pooling selects from a text, by (filter, maximum, position)."""
    vectors = _word_vectors(weights.embeddings, log_ratios, buckets)
    _, starts = _convolve_and_pool(weights, vectors, np.arange(len(vectors)))
    positions = starts[..., None] + np.arange(weights.filters.shape[1])
    return buckets[positions], vectors[positions]


def _probability(weights: Weights, hidden: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(
        (np.tensordot(hidden.astype(np.float64), weights.output) + weights.intercept)
        / 2
    )


def _log_count_ratios(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed log-count ratio (class 1 to class 0) minus one standard error, floored at 0."""
    smoothed = counts + (class_sizes / class_sizes.min())[:, None] / 2
    ratios = np.log(smoothed[1] / smoothed[0] * class_sizes[0] / class_sizes[1])
    return np.maximum(ratios - np.sqrt((1 / smoothed).sum(axis=0)), 0).astype(
        np.float32
    )


class _Adam:
    def __init__(self, weights: tuple[np.ndarray, ...], learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._n_steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]

    def step(self, grads: list[np.ndarray]) -> None:
        self._n_steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for param, (first_moment, second_moment), grad in zip(
            self._weights, self._moments, grads, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
