"""Seed-and-extend search for benchmark items using n-gram lookups and Smith-Waterman alignment."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    expand_runs,
    merge_intervals,
    lengths_to_offsets,
    find_equal_runs,
    slice_by_size,
)
from riskloom.llm.kernels.steps import Batches, Columns
from riskloom.llm.kernels.text import (
    HashedWords,
    to_code_point_offsets,
    find_runs,
    hash_words,
    is_wordlike,
    rebatch_by_text_size,
    to_utf8_buffer,
    hash_word_ngrams,
)

MATCH, MISMATCH, GAP = 2, -1, -1

_FILTER_BITS = 22
_SPARE_BITS = 4
_HITS_PER_STEP = 1_000_000
_CELLS_PER_ROW = 200_000
_START_BITS = 32


class LeakThresholds(NamedTuple):
    """Score thresholds for classifying an alignment as a leak.

    A leak must reach ``min_similarity`` times the score of a verbatim copy. It must also reach the
    score of ``min_words`` exact word matches, or match a shorter item in full. The score of
    ``enough_words`` exact matches is a leak regardless of item length.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def least_score(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum score for a leak, given each item's length in words."""
        required_words = np.clip(
            self.min_similarity * item_lengths, self.min_words, self.enough_words
        )
        return MATCH * np.minimum(required_words, item_lengths)


def build_item_index(texts: pa.Array, n: int) -> dict:
    """Index the items' word hashes and each n-gram's first and last position in each item."""
    words = hash_words(texts)
    grams, lengths = hash_word_ngrams(words, n)
    gram_starts = np.flatnonzero(lengths == n)
    gram_starts = gram_starts[np.argsort(grams[gram_starts], kind="stable")]
    items = words.owners[gram_starts]
    run_starts, counts = find_equal_runs(grams[gram_starts], items)
    positions = gram_starts - words.bounds[items]
    postings = np.array(
        [items[run_starts], positions[run_starts], positions[run_starts + counts - 1]]
    )
    index = _build_inverted_index(grams[gram_starts[run_starts]], postings)
    return index | {"n": n, "words": words.hashes, "bounds": words.bounds}


def _build_inverted_index(grams: np.ndarray, postings: np.ndarray) -> dict:
    run_starts, counts = find_equal_runs(grams)
    return {
        "grams": grams[run_starts],
        "posting_bounds": lengths_to_offsets(counts),
        "postings": postings,
    }


class _NgramLookup:
    """N-gram index lookup with a single-hash Bloom filter that rejects most misses early."""

    def __init__(self, index: dict):
        self._grams, self._n = index["grams"], index["n"]
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe[self._slots(self._grams)] = True

    def find(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions where indexed n-grams start, and the ids of those n-grams."""
        grams, lengths = hash_word_ngrams(words, self._n)
        positions = np.flatnonzero(
            self._maybe[self._slots(grams)] & (lengths == self._n)
        )
        gram_ids = np.searchsorted(self._grams[:-1], grams[positions])
        is_match = self._grams[gram_ids] == grams[positions]
        return positions[is_match], gram_ids[is_match]

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


class _ItemWordFilter:
    """Single-hash Bloom filter of (item, word) pairs: false positives but no false negatives."""

    def __init__(self, index: dict):
        words = HashedWords(index["words"], index["bounds"])
        self._bits = len(words.hashes).bit_length() + _SPARE_BITS
        self._maybe = np.zeros(1 << self._bits, bool)
        self._maybe[self._slots(words.owners, words.hashes)] = True

    def score_bound(self, items: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Return an upper bound on each item's alignment score with its row of ``passages``.

        The bound is the maximum subarray score when any word of the item counts as a match,
        regardless of order.
        """
        in_item = self._maybe[self._slots(items[:, np.newaxis], passages)]
        prefix_sums = np.where(in_item, MATCH, max(MISMATCH, GAP)).cumsum(axis=1)
        return (
            prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0), axis=1)
        ).max(axis=1)

    def _slots(self, items: np.ndarray, words: np.ndarray) -> np.ndarray:
        hashes = (words + items.astype(np.uint64)) * GOLDEN_RATIO_64
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


def find_leaks(
    batches: Batches, index: dict, item_ids: pa.Array, limits: LeakThresholds
) -> Columns:
    """Yield the non-text input columns, item id, span, score and similarity of each leak."""
    lookup = _NgramLookup(index)
    word_filter = _ItemWordFilter(index)
    item_lengths = np.diff(index["bounds"])
    min_scores = limits.least_score(item_lengths)
    for chunk in rebatch_by_text_size(batches):
        words = hash_words(chunk["text"])
        for text_idx, item_idx, first, last in _iter_candidate_passages(
            words, *lookup.find(words), index
        ):
            score, start, end = np.zeros((3, len(item_idx)), np.int64)
            for rows in _batch_by_size(item_lengths[item_idx], last - first):
                passages = _to_padded_matrix(
                    words.hashes, first[rows], last[rows] - first[rows], 1
                )
                may_leak = (
                    word_filter.score_bound(item_idx[rows], passages)
                    >= min_scores[item_idx[rows]]
                )
                if may_leak.any():
                    rows, items = rows[may_leak], item_idx[rows[may_leak]]
                    item_words = _to_padded_matrix(
                        index["words"], index["bounds"][items], item_lengths[items], 0
                    )
                    score[rows], start[rows], end[rows] = smith_waterman(
                        item_words, passages[may_leak]
                    )
            leaks = np.flatnonzero(score >= min_scores[item_idx])
            if len(leaks):
                data, bounds = to_utf8_buffer(chunk["text"])
                word_starts, word_ends = find_runs(is_wordlike(data), bounds)
                span = (
                    word_starts[(first + start)[leaks]],
                    word_ends[(first + end - 1)[leaks]],
                )
                yield (
                    *chunk.drop_columns("text").take(text_idx[leaks]).columns,
                    item_ids.take(item_idx[leaks]),
                    *to_code_point_offsets(data, bounds[text_idx[leaks]], *span),
                    score[leaks],
                    score[leaks] / (MATCH * item_lengths[item_idx[leaks]]),
                )


def _iter_candidate_passages(
    words: HashedWords, seed_positions: np.ndarray, gram_ids: np.ndarray, index: dict
) -> Iterator[tuple]:
    """Yield the word ranges that an item could span around its seeds, merging overlapping ranges.

    A passage is emitted as soon as no later seed can extend it, which bounds memory use when many
    items and texts share a phrase.
    """
    n_postings = np.diff(index["posting_bounds"])[gram_ids]
    item_lengths = np.diff(index["bounds"])
    # Give each item a disjoint coordinate range, with a gap of one between consecutive texts.
    text_offsets = words.bounds + np.arange(len(words.bounds))
    starts = ends = np.zeros(0, np.int64)
    for seeds in slice_by_size(n_postings, _HITS_PER_STEP):
        seed_idx, posting_offset = expand_runs(n_postings[seeds])
        postings = index["posting_bounds"][gram_ids[seeds]][seed_idx] + posting_offset
        item_idx, earliest, latest = index["postings"][:, postings]
        word_idx = seed_positions[seeds][seed_idx]
        length = item_lengths[item_idx]
        text_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
        slack = length // 2
        low = np.maximum(word_idx - latest - slack, words.bounds[text_idx])
        high = np.minimum(
            word_idx - earliest + length + slack, words.bounds[text_idx + 1]
        )
        shift = item_idx * text_offsets[-1] + text_idx
        starts = np.append(starts, low + shift)
        ends = np.append(ends, high + shift)
        starts, ends = merge_intervals(starts, ends)

        item_idx, position = np.divmod(starts, text_offsets[-1])
        text_idx = np.searchsorted(text_offsets, position, "right") - 1
        first = position - text_idx
        last = position - text_idx + ends - starts
        next_seed = (
            seed_positions[seeds.stop] if seeds.stop < len(seed_positions) else np.inf
        )
        is_complete = last + 2 * item_lengths[item_idx] < next_seed
        yield text_idx[is_complete], item_idx[is_complete], first[is_complete], last[
            is_complete
        ]
        starts = starts[~is_complete]
        ends = ends[~is_complete]


def _batch_by_size(heights: np.ndarray, widths: np.ndarray):
    """Yield bounded batches of alignments, bucketed by power-of-two matrix height and width."""
    buckets = np.frexp(heights)[1] * 64 + np.frexp(widths)[1]
    for bucket in np.unique(buckets):
        rows = np.flatnonzero(buckets == bucket)
        yield from (
            rows[batch]
            for batch in slice_by_size(widths[rows] + heights[rows], _CELLS_PER_ROW)
        )


def _to_padded_matrix(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    positions = np.arange(lengths.max())
    gathered = values.take(starts[:, np.newaxis] + positions, mode="clip")
    return np.where(positions < lengths[:, np.newaxis], gathered, np.uint64(pad_value))


def smith_waterman(items: np.ndarray, passages: np.ndarray) -> tuple:
    """Find the best local alignment between corresponding rows of ``items`` and ``passages``.

    Returns the score and the start and end positions in the passage. Each cell stores its start
    position in the low bits of its score, so no traceback is needed. With linear gap penalties,
    gaps along a row reduce to a running maximum, so a whole row of every scoring matrix is computed
    in one vectorized step.
    """
    n_pairs, width = passages.shape
    match, mismatch, gap = (cost << _START_BITS for cost in (MATCH, MISMATCH, GAP))
    initial_row = np.arange(width + 1)
    gap_offsets = -gap * initial_row
    row = np.tile(initial_row, (n_pairs, 1))
    best = row.copy()
    for word in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == word[:, np.newaxis], match, mismatch
        )
        row[:, 1:] = np.maximum(np.maximum(diagonal, row[:, 1:] + gap), initial_row[1:])
        row = np.maximum.accumulate(row + gap_offsets, axis=1) - gap_offsets
        np.maximum(best, row, out=best)
    ends = (best >> _START_BITS).argmax(axis=1)
    return *np.divmod(best[np.arange(n_pairs), ends], 1 << _START_BITS), ends
