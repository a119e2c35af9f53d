"""Cumulative-link ordinal regression on hashed text features.

P. McCullagh, "Regression Models for Ordinal Data", JRSS B 42, 1980: with one weight vector and
ascending thresholds, P(grade > k) = sigmoid(weights . features - thresholds[k]).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import (
    hash_combine,
    lengths_to_offsets,
    find_equal_runs,
    sigmoid,
)
from riskloom.llm.kernels.fitting import Adagrad, ragged_indices, iter_minibatches
from riskloom.llm.kernels.text import (
    HashedWords,
    find_runs,
    hash_spans,
    iter_text_chunks,
    is_visible,
    to_utf8_buffer,
)

FEATURE_BITS = 20

_LEXICAL_DIVERSITY_BINS = 10
_LENGTH, _VARIETY, _SHAPE = range(3)


def _build_byte_shape_table() -> np.ndarray:
    shapes = np.arange(256, dtype=np.uint64)
    for first, last, shape in (b"aza", b"AZA", b"090", b"\x80\xffa"):
        shapes[first : last + 1] = shape
    return shapes


_BYTE_SHAPE_TABLE = _build_byte_shape_table()


class OrdinalSettings(NamedTuple):
    """Training hyperparameters, including the learning rate and L2 penalty."""

    n_steps: int = 1000
    batch_documents: int = 32
    rate: float = 0.5
    penalty: float = 1e-4
    seed: int = 0


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in CSR format: text ``i`` has the entries ``bounds[i]:bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def extract_text_features(texts: pa.Array) -> SparseFeatures:
    """Extract hashed features for words, word shapes, text length and lexical diversity.

    Word and shape features are square roots of relative frequencies. A shape is the character
    classes of a word's first byte and last two bytes; a word that repeats the previous word gets
    a reserved shape.
    """
    data, bounds = to_utf8_buffer(texts)
    starts, ends = find_runs(is_visible(data), bounds)
    words = HashedWords(hash_spans(data, starts, ends), np.searchsorted(starts, bounds))
    text_indices = words.owners
    n_words = np.maximum(words.counts, 1)
    first, penultimate, last = _BYTE_SHAPE_TABLE[
        data[np.array([starts, np.maximum(ends - 2, starts), ends - 1])]
    ]
    shapes = (first << np.uint64(8) | penultimate) << np.uint64(8) | last
    shapes[1:][
        (words.hashes[1:] == words.hashes[:-1])
        & (text_indices[1:] == text_indices[:-1])
    ] = 0

    feature_groups = []
    for hashes in (words.hashes, hash_combine(shapes, _SHAPE)):
        keys = np.sort(_pack_feature_keys(text_indices, hashes))
        run_starts, counts = find_equal_runs(keys)
        feature_groups.append(
            (
                keys[run_starts],
                np.sqrt(counts / n_words[keys[run_starts] >> FEATURE_BITS]),
            )
        )
    n_distinct = np.bincount(feature_groups[0][0] >> FEATURE_BITS, minlength=len(texts))
    length_bin = np.frexp(words.counts)[1]
    diversity_bin = _LEXICAL_DIVERSITY_BINS * n_distinct // n_words
    for hashes in (
        hash_combine(length_bin, _LENGTH),
        hash_combine(diversity_bin, _VARIETY),
    ):
        feature_groups.append(
            (_pack_feature_keys(np.arange(len(texts)), hashes), np.ones(len(texts)))
        )

    keys, values = map(np.concatenate, zip(*feature_groups, strict=True))
    order = np.argsort(keys, kind="stable")
    columns = (keys[order] & (1 << FEATURE_BITS) - 1).astype(np.int32)
    row_lengths = np.bincount(keys >> FEATURE_BITS, minlength=len(texts))
    return SparseFeatures(
        columns, values[order].astype(np.float32), lengths_to_offsets(row_lengths)
    )


def _pack_feature_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return text_indices << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).view(
        np.int64
    )


def grade_texts(texts: pa.Array, model: dict) -> list:
    """Predict each text's expected grade and P(grade >= k) for k = 1, 2 and so on."""
    features = extract_text_features(texts)
    terms = model["weights"][features.columns] * features.values
    latent = np.add.reduceat(terms, features.bounds[:-1])
    tail_probs = sigmoid(latent[:, np.newaxis] - model["thresholds"])
    return [
        tail_probs.sum(axis=1),
        pa.FixedSizeListArray.from_arrays(tail_probs.ravel(), tail_probs.shape[1]),
    ]


def fit(
    texts: pa.Array, grades: np.ndarray, n_grades: int, settings: OrdinalSettings
) -> dict:
    """Maximise the L2-penalised likelihood. Threshold gaps are learned in log space to preserve their order."""
    cumulative_counts = np.cumsum(np.bincount(grades, minlength=n_grades) + 0.5)
    thresholds = np.log(
        cumulative_counts[:-1] / (cumulative_counts[-1] - cumulative_counts[:-1])
    )
    weights = np.zeros(1 << FEATURE_BITS)
    threshold_params = np.append(thresholds[0], np.log(np.diff(thresholds)))
    if not len(texts):
        return {"weights": weights, "thresholds": thresholds}

    chunk_features = [extract_text_features(chunk) for chunk in iter_text_chunks(texts)]
    columns, values = (
        np.concatenate([features[index] for features in chunk_features])
        for index in (0, 1)
    )
    bounds = lengths_to_offsets(
        np.concatenate([np.diff(features.bounds) for features in chunk_features])
    )
    weight_opt, threshold_opt = (
        Adagrad(array, settings.rate, damping=0.1)
        for array in (weights, threshold_params)
    )
    for batch in iter_minibatches(
        len(texts), settings.batch_documents, settings.n_steps, settings.seed
    ):
        entries, rows = ragged_indices(bounds, batch)
        batch_columns = columns[entries]
        batch_values = values[entries]
        latent = np.bincount(rows, weights[batch_columns] * batch_values)
        latent_grads, threshold_grads = compute_gradients(
            latent, grades[batch], threshold_params
        )
        weight_grads = (
            latent_grads[rows] * batch_values
            + settings.penalty * weights[batch_columns]
        )
        weight_opt.scattered_step(weight_grads, batch_columns)
        threshold_opt.step(threshold_grads)
    return {"weights": weights, "thresholds": decode_thresholds(threshold_params)}


def decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then log gaps) to ascending thresholds."""
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def compute_gradients(
    latent: np.ndarray, grades: np.ndarray, threshold_params: np.ndarray
) -> tuple:
    """Return negative log-likelihood gradients with respect to the latent scores and threshold parameters."""
    edges = np.concatenate(([-np.inf], decode_thresholds(threshold_params), [np.inf]))
    lower, upper = edges[grades], edges[grades + 1]
    gap_term = 1 / np.expm1(np.minimum(upper - lower, 700))
    lower_grads = sigmoid(lower - latent) + gap_term
    upper_grads = -sigmoid(latent - upper) - gap_term
    edge_grads = np.bincount(
        np.append(grades, grades + 1), np.append(lower_grads, upper_grads), len(edges)
    )
    suffix_sums = np.cumsum(edge_grads[-2:0:-1])[::-1]
    return -lower_grads - upper_grads, suffix_sums * np.append(
        1, np.exp(threshold_params[1:])
    )
