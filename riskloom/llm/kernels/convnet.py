"""A convolutional text classifier over hashed word embeddings.

Y. Kim, "Convolutional Neural Networks for Sentence Classification", EMNLP 2014.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import lengths_to_offsets, sigmoid, slice_by_size
from riskloom.llm.kernels.fitting import Adagrad, ragged_indices, iter_minibatches
from riskloom.llm.kernels.text import (
    find_runs,
    fold_case,
    hash_spans,
    iter_text_chunks,
    is_wordlike,
    to_utf8_buffer,
)

_BUCKETS_PER_WORD = 4
_STEM_BYTES = 6
_BLOCK_WORDS = 8192
_BATCH_WORDS = 100_000
_EVIDENCE_FOLDS = 5
_DENSE_PARAMETERS = ("filters", "biases", "output", "prior")

# Minimum word count for random embedding initialisation; rarer words would overfit to their texts.
_COMMON_WORD_COUNT = 50
_INIT_NOISE_SCALE = 0.1


class ConvNetSettings(NamedTuple):
    """Network architecture and training hyperparameters."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3, 5)
    filters_per_width: int = 4
    n_steps: int = 600
    batch_documents: int = 32
    rate: float = 0.1
    embedding_rate: float = 0.1
    seed: int = 0


def probabilities(texts: pa.Array, net: dict) -> list:
    """Predict the probability of label 1 for each text, without truncating it."""
    hashes, bounds = _hash_words_and_stems(texts)
    sequence, starts = _pad_sequences(
        net, _lookup_embedding_rows(net, hashes).reshape(-1, 2), bounds
    )
    return [sigmoid(_pooled(net, sequence, starts) @ net["output"] + net["prior"])]


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return interleaved word and stem hashes, and text offsets. Stems are prefixes shared by inflected forms."""
    data, bounds = to_utf8_buffer(texts)
    (starts, ends), casefolded = find_runs(is_wordlike(data), bounds), fold_case(data)
    hashes = np.zeros((len(starts), 2), np.uint64)
    hashes[:, 0] = hash_spans(casefolded, starts, ends)
    long_words = np.flatnonzero(ends - starts >= _STEM_BYTES)
    hashes[long_words, 1] = ~hash_spans(
        casefolded, starts[long_words], starts[long_words] + _STEM_BYTES
    )
    return hashes.ravel(), np.searchsorted(starts, bounds)


def _embed_sequence(net: dict, sequence: np.ndarray) -> np.ndarray:
    word_vectors, stem_vectors = (
        net["embeddings"].take(rows, axis=0) for rows in sequence.T
    )
    return word_vectors + stem_vectors


def _build_hash_table(keys: np.ndarray) -> dict:
    """Index the sorted word hashes by the first embedding row of each hash bucket."""
    n_bits = (_BUCKETS_PER_WORD * len(keys)).bit_length()
    lower_bounds = np.arange(1 << n_bits, dtype=np.uint64) << np.uint64(64 - n_bits)
    buckets = np.searchsorted(keys, lower_bounds).astype(np.int32)
    return {"keys": np.append(keys, ~np.uint64(0)), "buckets": buckets}


def _lookup_embedding_rows(net: dict, hashes: np.ndarray) -> np.ndarray:
    """Look up the embedding row of each hash. Out-of-vocabulary words map to row 0, the zero vector."""
    keys = net["keys"]
    shift = np.uint64(65 - len(net["buckets"]).bit_length())
    rows = net["buckets"][(hashes >> shift).view(np.int64)]
    unresolved = np.flatnonzero(keys[rows] < hashes)
    while len(unresolved):
        rows[unresolved] += 1
        unresolved = unresolved[keys[rows[unresolved]] < hashes[unresolved]]
    return rows * (keys[rows] == hashes)


def _pad_sequences(
    net: dict, values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad the per-word values of each text so that no filter window spans two texts."""
    padding = net["filters"].shape[0]
    shifts = np.arange(len(bounds)) * padding
    sequence = np.zeros(
        (len(values) + len(bounds) * padding, *values.shape[1:]), values.dtype
    )
    sequence[np.arange(len(values)) + np.repeat(shifts[1:], np.diff(bounds))] = values
    return sequence, bounds + shifts


def _sliding_windows(net: dict, vectors: np.ndarray) -> np.ndarray:
    """Return the concatenated vectors in the widest filter's window at each position."""
    width, dimensions, _ = net["filters"].shape
    windows = np.lib.stride_tricks.sliding_window_view(
        vectors.ravel(), width * dimensions
    )
    return windows[::dimensions]


def _apply_filters(net: dict, windows: np.ndarray) -> np.ndarray:
    return (
        net["filters"].reshape(windows.shape[1], -1).T @ np.ascontiguousarray(windows).T
    )


def _pooled(net: dict, sequence: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute each filter's max-pooled ReLU activation per text, one block at a time."""
    width, _, n_filters = net["filters"].shape
    running_max = np.full((n_filters, len(starts) - 1), -np.inf, np.float32)
    for block_start in range(0, starts[-1], _BLOCK_WORDS):
        block_end = min(block_start + _BLOCK_WORDS, starts[-1])
        vectors = _embed_sequence(net, sequence[block_start : block_end + width - 1])
        text_slice = slice(
            np.searchsorted(starts, block_start, "right") - 1,
            np.searchsorted(starts, block_end),
        )
        offsets = np.maximum(starts[text_slice] - block_start, 0)
        block_max = np.maximum.reduceat(
            _apply_filters(net, _sliding_windows(net, vectors)), offsets, axis=1
        )
        running_max[:, text_slice] = np.maximum(running_max[:, text_slice], block_max)
    return np.maximum(running_max.T + net["biases"], 0)


def fit(texts: pa.Array, labels: np.ndarray, settings: ConvNetSettings) -> dict:
    """Train the embeddings, filters and output layer by backpropagating the log loss.

    Max pooling passes a gradient to only one position per filter, so rare predictive words would
    seldom be learned from a random initialisation. The first component of each embedding is
    therefore initialised to the word's log odds ratio for label 1. Training uses out-of-fold
    ratios to avoid target leakage.
    """
    net, counts, rows, bounds = _build_vocabulary(texts)
    net |= _init_weights(counts, labels, settings)
    log_odds, out_of_fold_log_odds = _out_of_fold_log_odds(
        rows, bounds, labels, len(counts)
    )
    filter_mask = net["filters"] != 0
    dense_optimisers = {
        name: Adagrad(net[name], settings.rate) for name in _DENSE_PARAMETERS
    }
    embedding_optimiser = Adagrad(
        net["embeddings"], settings.embedding_rate, damping=1.0
    )
    batches = iter_minibatches(
        len(labels), settings.batch_documents, settings.n_steps, settings.seed
    )
    for batch in batches:
        for sub_batch in slice_by_size(np.diff(bounds)[batch], _BATCH_WORDS):
            word_indices, _ = ragged_indices(bounds, batch[sub_batch])
            offsets = lengths_to_offsets(np.diff(bounds)[batch[sub_batch]])
            sequence, starts = _pad_sequences(net, rows[word_indices], offsets)
            vectors = _embed_sequence(net, sequence)
            vectors[:, 0] += _pad_sequences(
                net, out_of_fold_log_odds[word_indices], offsets
            )[0]
            grads, positions, vector_grads = compute_gradients(
                net, vectors, starts, labels[batch[sub_batch]]
            )
            grads["filters"] *= filter_mask
            for name, optimiser in dense_optimisers.items():
                optimiser.step(grads[name])
            in_vocab = np.nonzero(sequence[positions])
            embedding_optimiser.scattered_step(
                vector_grads[in_vocab[0]], sequence[positions][in_vocab]
            )
    net["embeddings"][:, 0] += log_odds
    retained_rows = np.append(0, np.flatnonzero(net["embeddings"].any(axis=1)))
    return (
        net
        | _build_hash_table(net["keys"][retained_rows])
        | {"embeddings": net["embeddings"][retained_rows]}
    )


def compute_gradients(
    net: dict, vectors: np.ndarray, starts: np.ndarray, labels: np.ndarray
) -> tuple:
    """Backpropagate the log loss; return dense gradients, max-pooled positions and their vector gradients."""
    width, dimensions, n_filters = net["filters"].shape
    windows = _sliding_windows(net, vectors)
    feature_maps = _apply_filters(net, windows)
    spans = zip(starts[:-1], starts[1:], strict=True)
    max_positions = np.array(
        [start + feature_maps[:, start:end].argmax(axis=1) for start, end in spans]
    )
    pooled = np.maximum(
        feature_maps[np.arange(n_filters), max_positions] + net["biases"], 0
    )
    errors = sigmoid(pooled @ net["output"] + net["prior"]) - labels
    conv_grads = errors[:, np.newaxis] * net["output"] * (pooled > 0)
    grads = {
        "filters": np.einsum("tf,tfi->if", conv_grads, windows[max_positions]).reshape(
            net["filters"].shape
        ),
        "biases": conv_grads.sum(axis=0),
        "output": errors @ pooled,
        "prior": errors.sum(keepdims=True),
    }
    vector_grads = np.einsum("tf,wdf->tfwd", conv_grads, net["filters"]).reshape(
        -1, dimensions
    )
    return (
        grads,
        (max_positions[:, :, np.newaxis] + np.arange(width)).ravel(),
        vector_grads,
    )


def _build_vocabulary(texts: pa.Array) -> tuple:
    """Return a hash table of repeated words and stems, their counts, the encoded texts and text offsets."""
    chunks = list(iter_text_chunks(texts)) or [texts]
    chunk_counts = (
        np.unique(_hash_words_and_stems(chunk)[0], return_counts=True)
        for chunk in chunks
    )
    hashes, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
    keys, inverse = np.unique(hashes, return_inverse=True)
    counts = np.bincount(inverse, counts) * (keys > 0)
    table = _build_hash_table(np.append(np.uint64(0), keys[counts > 1]))
    hashed_chunks = map(_hash_words_and_stems, chunks)
    encoded_chunks = [
        (_lookup_embedding_rows(table, hashes), np.diff(bounds))
        for hashes, bounds in hashed_chunks
    ]
    rows, n_words = map(np.concatenate, zip(*encoded_chunks, strict=True))
    return (
        table,
        np.append(0, counts[counts > 1]),
        rows.reshape(-1, 2),
        lengths_to_offsets(n_words),
    )


def _init_weights(
    counts: np.ndarray, labels: np.ndarray, settings: ConvNetSettings
) -> dict:
    """Initialise the weights so each filter sums the log odds in its window; narrow filters are zero-padded."""
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = rng.normal(
        0, _INIT_NOISE_SCALE, (widths.max(), settings.dimensions, len(widths))
    )
    filters[:, 0] += widths**-0.5
    filters *= np.arange(widths.max())[:, np.newaxis, np.newaxis] < widths
    embeddings = np.zeros((len(counts), settings.dimensions), np.float32)
    common_rows = np.flatnonzero(counts >= _COMMON_WORD_COUNT)
    embeddings[common_rows, 1:] = rng.normal(
        0, _INIT_NOISE_SCALE, (len(common_rows), settings.dimensions - 1)
    )
    return {
        "embeddings": embeddings,
        "filters": filters.astype(np.float32),
        "biases": -np.resize(
            np.linspace(0, 2, settings.filters_per_width), len(widths)
        ),
        "output": np.full(len(widths), 1 / len(widths)),
        "prior": np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)]),
    }


def _out_of_fold_log_odds(
    rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray, n_rows: int
) -> tuple:
    """Return log odds ratios per vocabulary row over all texts, and out of fold per word occurrence."""
    folds = np.arange(len(labels)) % _EVIDENCE_FOLDS
    doc_freqs = np.zeros((_EVIDENCE_FOLDS, 2, n_rows), np.float32)
    for fold, label, start, end in zip(
        folds, labels, bounds[:-1], bounds[1:], strict=True
    ):
        doc_freqs[fold, label, rows[start:end]] += 1
    doc_freqs[:, :, 0] = 0
    total_freqs = doc_freqs.sum(axis=0)
    out_of_fold = np.array(
        [
            _wilson_log_odds_ratio(*(total_freqs - fold_freqs))
            for fold_freqs in doc_freqs
        ]
    )
    word_folds = np.repeat(folds.astype(np.int8), np.diff(bounds))
    return _wilson_log_odds_ratio(*total_freqs), sum(
        out_of_fold[word_folds, row_ids] for row_ids in rows.T
    )


def _wilson_log_odds_ratio(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Return the log odds ratio of each word's Wilson lower bound to the label 1 base rate, floored at 0."""
    z, n = 3, negative + positive
    margin = z * np.sqrt(positive * negative / np.maximum(n, 1) + z * z / 4)
    base_rate = (positive.sum() + 1) / (n.sum() + 2)
    lower_bound = np.maximum((positive + z * z / 2 - margin) / (n + z * z), base_rate)
    return np.log(lower_bound / (1 - lower_bound)) - np.log(base_rate / (1 - base_rate))
