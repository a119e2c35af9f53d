"""BagMinHash signatures and exact weighted Jaccard similarity for bags of word shingles.

O. Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", KDD 2018.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    hash_combine,
    iter_groups,
    expand_runs,
    mix64,
    lengths_to_offsets,
    find_equal_runs,
    find_component_roots,
)
from riskloom.llm.kernels.steps import Batches, Columns
from riskloom.llm.kernels.text import (
    hash_words,
    is_visible,
    rebatch_by_text_size,
    hash_word_ngrams,
)

_SLOT_BITS = np.uint64(20)
_SLOT_MASK = np.uint64((1 << 20) - 1)
_COLUMNS_PER_PRODUCT = 2048

# A similarity equal to the threshold must pass despite floating-point rounding.
ROUNDING_TOLERANCE = 1e-12


class Bags(NamedTuple):
    """The sorted, distinct shingle hashes of each text, weighted by occurrence count."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The text index of each shingle."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-shingle integer values by text."""
        prefix_sums = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
        return np.diff(prefix_sums[self.bounds])


def build_shingle_bags(texts: pa.Array, n_words: int) -> Bags:
    """Count the shingles of ``n_words`` words in each text. A shorter text is a single shingle."""
    words = hash_words(texts, is_visible)
    ngrams, lengths = hash_word_ngrams(words, n_words)
    is_shingle = lengths == n_words
    is_shingle[words.bounds[:-1][words.counts > 0]] = True
    ngrams = ngrams[is_shingle]
    text_indices = words.owners[is_shingle]
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        ngrams[start:end].sort()
    run_starts, counts = find_equal_runs(ngrams, text_indices)
    return Bags(ngrams[run_starts], counts, np.searchsorted(run_starts, offsets))


def weighted_minhash(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute signatures whose per-slot collision probability is the weighted Jaccard similarity.

    Each shingle has a Poisson process over the weight axis, split into independent processes for
    levels 1, 2, 3-4, 5-8 and so on, each with a rate equal to its number of levels. A point is
    assigned a level by random bisection and accepted if the shingle's weight is at least that
    level. It is then hashed to a random slot, which keeps the minimum. A process stops once its
    time exceeds every slot value of its text, so long texts need little more than one point per
    shingle.
    """
    shingle_indices, depth = expand_runs(np.frexp(bags.weights - 1)[1] + 1)
    seed = hash_combine(bags.shingles[shingle_indices], depth)
    level_offset = (1 << depth) >> 1
    rate = np.maximum(level_offset, 1)
    excess_weight = bags.weights[shingle_indices] - level_offset
    text_indices, times = bags.owners[shingle_indices], np.zeros(len(shingle_indices))

    signatures = np.full((len(bags.bounds) - 1, n_slots), np.inf)
    n_drawn = 0
    while len(seed):
        n_to_draw = max(1, n_drawn // 2)
        counters = np.arange(n_drawn, n_drawn + n_to_draw, dtype=np.uint64)[
            :, np.newaxis
        ]
        bits = mix64(seed + counters * GOLDEN_RATIO_64)
        uniform = ((bits >> _SLOT_BITS).view(np.int64) + 1) * 2.0 ** (
            int(_SLOT_BITS) - 64
        )
        points = times + np.cumsum(-np.log(uniform), axis=0) / rate
        slots = ((bits & _SLOT_MASK) * np.uint64(n_slots) >> _SLOT_BITS).view(np.int64)
        times, n_drawn = points[-1].copy(), n_drawn + n_to_draw

        partial = np.flatnonzero(excess_weight < rate)
        level = mix64(bits[:, partial]).view(np.int64) & (rate[partial] - 1)
        points[:, partial] = np.where(
            level < excess_weight[partial], points[:, partial], np.inf
        )
        np.minimum.at(
            signatures.ravel(), (text_indices * n_slots + slots).ravel(), points.ravel()
        )

        active = np.flatnonzero(times < signatures.max(axis=1)[text_indices])
        seed, rate, excess_weight, text_indices, times = (
            a[active] for a in (seed, rate, excess_weight, text_indices, times)
        )
    return signatures


def sketch(texts: pa.Array, n_words: int, n_bands: int, band_slots: int) -> list:
    """Return the 128-bit fingerprint, total weight and LSH band buckets of each text's shingle bag."""
    bags = build_shingle_bags(texts, n_words)
    fingerprint_halves = [
        hash_combine(half, bags.weights)
        for half in (bags.shingles, mix64(~bags.shingles))
    ]
    signatures = weighted_minhash(bags, n_bands * band_slots).view(np.uint64)
    buckets = (
        hash_combine(signatures, np.arange(signatures.shape[1]))
        .reshape(-1, band_slots)
        .sum(axis=1)
    )
    return [
        *(bags.sum_per_text(half).view(np.int64) for half in fingerprint_halves),
        bags.sum_per_text(bags.weights),
        pa.FixedSizeListArray.from_arrays(buckets.view(np.int64), n_bands),
    ]


def list_shingles(batches: Batches, n_words: int) -> Columns:
    """Yield ``doc_id``, ``class_id``, shingle hash and weight for each distinct shingle of each text."""
    for chunk in rebatch_by_text_size(batches):
        bags = build_shingle_bags(chunk["text"], n_words)
        ids = chunk.select(["doc_id", "class_id"]).take(bags.owners)
        yield *ids.columns, bags.shingles.view(np.int64), bags.weights


def link_similar(batches: Batches, n_words: int, threshold: float) -> Columns:
    """For each ``tile``, yield a spanning forest of the text pairs that meet the similarity threshold."""
    for tile in iter_groups(batches, "tile"):
        intersection = pairwise_intersections(build_shingle_bags(tile["text"], n_words))
        union = (
            intersection.diagonal()[:, np.newaxis]
            + intersection.diagonal()
            - intersection
        )
        left, right = np.nonzero(
            np.triu(intersection >= (threshold - ROUNDING_TOLERANCE) * union, k=1)
        )
        doc_ids = tile["doc_id"].to_numpy()
        nodes, roots = find_component_roots(doc_ids[left], doc_ids[right])
        yield nodes[nodes != roots], roots[nodes != roots]


def pairwise_intersections(bags: Bags) -> np.ndarray:
    """Return the matrix of multiset intersection sizes; the diagonal holds each bag's total weight."""
    # Numbering each shingle's occurrences turns bags into sets, so a matrix product gives the intersections.
    shingle_indices, occurrence = expand_runs(bags.weights)
    items = hash_combine(bags.shingles[shingle_indices], occurrence)
    order = np.argsort(items)
    _, doc_freqs = find_equal_runs(items[order])
    rows = bags.owners[shingle_indices[order[np.repeat(doc_freqs > 1, doc_freqs)]]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    offsets = lengths_to_offsets(doc_freqs)

    result = np.zeros((len(bags.bounds) - 1,) * 2)
    for start in range(0, len(doc_freqs), _COLUMNS_PER_PRODUCT):
        end = min(start + _COLUMNS_PER_PRODUCT, len(doc_freqs))
        entries = slice(offsets[start], offsets[end])
        incidence = np.zeros((len(result), end - start), np.float32)
        incidence[rows[entries], columns[entries] - start] = 1
        result += incidence @ incidence.T
    np.fill_diagonal(result, bags.sum_per_text(bags.weights))
    return result
