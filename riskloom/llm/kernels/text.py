"""Vectorised word tokenization and hashing that operate directly on Arrow's UTF-8 buffer."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    hash_combine,
    expand_runs,
    mix64,
    lengths_to_offsets,
    slice_by_size,
)

# Process texts in chunks of roughly this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 512 * 1024
_ROW_OVERHEAD_BYTES = 256

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class HashedWords(NamedTuple):
    """Flattened word hashes of a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of ``text``. Individual texts are never split."""
    return (batch[rows] for batch in batches for rows in _chunk_slices(batch["text"]))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split an array of texts into chunks by byte size. Individual texts are never split."""
    return (texts[rows] for rows in _chunk_slices(texts))


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, CHUNK_BYTES
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets of the text boundaries."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)
    bounds = bounds[texts.offset :].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, mapping each invalid UTF-8 byte to one surrogate."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [raw.decode(errors="surrogateescape") for raw in encoded]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8 bytes at each position as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def is_wordlike(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a letter or digit.

    All non-ASCII characters are included except U+0080 to U+00BF and U+2000 to U+2FFF, which
    contain typographic spaces, quotes, dashes and symbols.
    """
    mask = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    mask |= data - np.uint8(ord("0")) < 10
    mask |= data >= 0x80
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        excluded = np.flatnonzero(data == lead_byte)[:, np.newaxis] + np.arange(length)
        mask[np.minimum(excluded, len(data) - 1)] = False
    return mask


def _build_lowercase_table() -> np.ndarray:
    lowered = [chr(code_point).lower() for code_point in range(0x800)]
    is_two_byte = [len(char) == 1 and 0x80 <= ord(char) < 0x800 for char in lowered]
    return np.where(is_two_byte, [ord(char[0]) for char in lowered], np.arange(0x800))


_LOWERCASE_TABLE = _build_lowercase_table()


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase Latin, Greek, Cyrillic and Armenian letters, preserving byte offsets."""
    folded = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)
    lead_indices = np.flatnonzero(data[:-1] - np.uint8(0xC2) < 0x1E)
    lead_indices = lead_indices[data[lead_indices + 1] & 0xC0 == 0x80]
    code_points = _LOWERCASE_TABLE[
        (data[lead_indices].astype(np.int64) & 0x1F) << 6
        | data[lead_indices + 1] & 0x3F
    ]
    folded[lead_indices], folded[lead_indices + 1] = (
        0xC0 | code_points >> 6,
        0x80 | code_points & 0x3F,
    )
    return folded


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal true runs in ``mask``, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, dtype=bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = uint64_windows(data)
    lengths = ends - starts
    hashes = hash_combine(
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]), lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_blocks = (lengths[long_spans] - 1) >> 3
        span_ids, block_ids = expand_runs(n_extra_blocks)
        block_starts = starts[long_spans][span_ids] + 8 * (block_ids + 1)
        block_hashes = hash_combine(
            mix64(
                blocks[block_starts]
                & _LOW_BYTE_MASKS[
                    np.minimum(ends[long_spans][span_ids] - block_starts, 8)
                ]
            ),
            ~block_ids,
        )
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
    return hashes


def hash_words(texts: pa.Array, is_word_byte=is_wordlike) -> HashedWords:
    """Hash each text's words, ignoring case. ``is_word_byte`` selects the bytes that form words."""
    data, bounds = to_utf8_buffer(texts)
    starts, ends = find_runs(is_word_byte(data), bounds)
    return HashedWords(
        hash_spans(fold_case(data), starts, ends), np.searchsorted(starts, bounds)
    )


def hash_word_ngrams(words: HashedWords, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and length of the n-gram starting at each word, truncated at text end."""
    remaining = np.repeat(words.bounds[1:], words.counts) - np.arange(len(words.hashes))
    ngram_hashes = words.hashes.copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[:-offset] += words.hashes[offset:] * (remaining[:-offset] > offset)
    return mix64(ngram_hashes), np.minimum(remaining, n)


def to_code_point_offsets(
    data: np.ndarray, text_starts: np.ndarray, *positions: np.ndarray
) -> list[np.ndarray]:
    """Convert byte positions in ``data`` to code point offsets from the start of each text."""
    continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
    base, *absolute_offsets = (
        offsets - np.searchsorted(continuation_indices, offsets)
        for offsets in (text_starts, *positions)
    )
    return [offsets - base for offsets in absolute_offsets]
