"""Slot assignment for a van der Corput schedule, plus word counting and document segmentation."""

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import expand_runs
from riskloom.llm.kernels.steps import Batches, Columns
from riskloom.llm.kernels.text import (
    find_runs,
    is_visible,
    rebatch_by_text_size,
    to_utf8_buffer,
)


def count_words(texts: pa.Array) -> list:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, bounds = to_utf8_buffer(texts)
    return [np.diff(np.searchsorted(find_runs(is_visible(data), bounds)[0], bounds))]


def assign_slots(batches: Batches, cumulative: np.ndarray, n_bits: int) -> Columns:
    """Yield the slot, source index and rank within the source for each sequence index ``id``.

    The first ``2 ** n_bits`` points are a permutation of ``range(2 ** n_bits)``. Source ``s`` is
    assigned the range ``cumulative[s]:cumulative[s + 1]``; points beyond the last range are skipped.
    """
    for batch in batches:
        index = batch["id"].to_numpy()
        point = _reverse_bits(index, n_bits)
        index = index[point < cumulative[-1]]
        point = point[point < cumulative[-1]]
        source = np.searchsorted(cumulative, point, "right") - 1
        slot = _count_earlier_points(index, 0, cumulative[-1], n_bits)
        rank = _count_earlier_points(
            index, cumulative[source], cumulative[source + 1], n_bits
        )
        yield slot, source, rank


def _reverse_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    result = np.zeros_like(values)
    for bit in range(n_bits):
        result |= (values >> bit & 1) << (n_bits - 1 - bit)
    return result


def _count_earlier_points(index: np.ndarray, low, high, n_bits: int) -> np.ndarray:
    """Count the points before ``index`` that fall in ``low:high``, which ranks slots without a sort.

    Each set bit of the index corresponds to a block of earlier indices with evenly spaced points.
    """
    count = np.zeros_like(index)
    offset = np.zeros_like(index)
    for spacing_bits in range(1, n_bits + 1):
        is_set = index >> (n_bits - spacing_bits) & 1
        count += is_set * (
            (high - 1 - offset >> spacing_bits) - (low - 1 - offset >> spacing_bits)
        )
        offset |= is_set << (spacing_bits - 1)
    return count


def cut_segments(batches: Batches) -> Columns:
    """Explode ``segments`` into one row each: the passthrough columns, segment fields and segment text."""
    for chunk in rebatch_by_text_size(batches):
        data, bounds = to_utf8_buffer(chunk["text"])
        starts, ends = find_runs(is_visible(data), bounds)
        word_offsets = np.searchsorted(starts, bounds)
        text_indices, _ = expand_runs(chunk["segments"].value_lengths().to_numpy())
        segments = chunk["segments"].flatten()
        first_word = (
            word_offsets[text_indices] + segments.field("first_word").to_numpy()
        )
        last_word = first_word + segments.field("n_words").to_numpy() - 1
        raw_bytes = data.tobytes()
        byte_ranges = zip(
            starts[first_word].tolist(), ends[last_word].tolist(), strict=True
        )
        texts = [
            raw_bytes[start:end].decode(errors="replace") for start, end in byte_ranges
        ]
        passthrough = chunk.drop_columns(["text", "segments"]).take(text_indices)
        yield *passthrough.columns, *segments.flatten(), texts
