"""Content-based suffix bucketing and deep-shallow suffix sorting. Equal strings share a bucket.

G. Manzini and P. Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm",
Algorithmica 40, 2004. Each step is vectorised across all groups in a batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    changes,
    expand_runs,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    find_equal_runs,
    slice_by_size,
    rebatch_by_group,
)
from riskloom.llm.kernels.steps import Batches, Columns
from riskloom.llm.kernels.text import (
    uint64_windows,
    rebatch_by_text_size,
    to_utf8_buffer,
)

SHALLOW_DEPTH = 16

_WINDOWS_PER_SLICE = 60_000
_SUFFIXES_PER_SORT = 50_000
_ROWS_PER_COMPARISON = 4096
_POSITION_BITS = np.uint64(24)


def anchor_length(window: int) -> int:
    """Return the largest power of two not exceeding a third of ``window``, with a minimum of 8."""
    return 1 << max(3, (window // 3).bit_length() - 1)


def list_anchors(batches: Batches, window: int) -> Columns:
    """Group each text's suffixes into runs whose first ``window`` bytes have the same anchor.

    A window's anchor (minimizer) is its ``anchor_length``-byte substring with the smallest hash,
    taking the leftmost on ties. It depends only on the window's contents, so equal windows have
    equal anchors at equal offsets. Yields the key columns, the anchor hash, the run's start
    position and length, and the anchor's offset from that start position.
    """
    for chunk in rebatch_by_text_size(batches):
        data, bounds = to_utf8_buffer(chunk["text"])
        slice_starts = range(0, len(data) - window + 1, _WINDOWS_PER_SLICE)
        if runs := [
            _find_anchor_runs(data, bounds, slice_start, window)
            for slice_start in slice_starts
        ]:
            text_ids, *columns = map(np.concatenate, zip(*runs, strict=True))
            yield *chunk.drop_columns("text").take(text_ids).columns, *columns


def _find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, slice_start: int, window: int
) -> tuple:
    data_slice = data[slice_start : slice_start + _WINDOWS_PER_SLICE + window - 1]
    hashes = mix64(np.ascontiguousarray(uint64_windows(data_slice)[:-8]))
    hashed_length = 8
    while hashed_length < anchor_length(window):
        left = hashes[:-hashed_length]
        hashes = (left ^ left >> np.uint64(29)) * GOLDEN_RATIO_64 + hashes[
            hashed_length:
        ]
        hashed_length *= 2
    packed_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_minimum(packed_keys, window - hashed_length + 1)

    is_run_start = changes(minimizers)
    is_run_start[
        bounds[(bounds > slice_start) & (bounds < slice_start + len(minimizers))]
        - slice_start
    ] = True
    starts = np.flatnonzero(is_run_start)
    text_ids = np.searchsorted(bounds, slice_start + starts, "right") - 1
    max_lengths = bounds[text_ids + 1] - window + 1 - slice_start - starts
    lengths = np.minimum(np.diff(starts, append=len(minimizers)), max_lengths)
    text_ids = text_ids[lengths > 0]
    starts = starts[lengths > 0]
    lengths = lengths[lengths > 0]
    anchor_positions = (minimizers[starts] % (np.uint64(1) << _POSITION_BITS)).view(
        np.int64
    )
    anchors = hashes[anchor_positions].view(np.int64)
    return (
        text_ids,
        anchors,
        slice_start + starts - bounds[text_ids],
        lengths,
        anchor_positions - starts,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def cut_pieces(batches: Batches, window: int) -> Columns:
    """Explode ``runs``, yielding the key columns, run fields and the bytes its windows cover."""
    for chunk in rebatch_by_text_size(batches):
        data, bounds = to_utf8_buffer(chunk["text"])
        raw_bytes, keys, all_runs = (
            data.tobytes(),
            chunk.drop_columns(["text", "runs"]),
            chunk["runs"],
        )
        text_ids = expand_runs(all_runs.value_lengths().to_numpy())[0]
        all_runs = all_runs.flatten()
        for offset in range(0, len(all_runs), _ROWS_PER_COMPARISON):
            rows = slice(offset, offset + _ROWS_PER_COMPARISON)
            runs = all_runs[rows]
            starts = bounds[text_ids[rows]] + runs.field("start").to_numpy()
            ends = starts + runs.field("n_suffixes").to_numpy() + window - 1
            pieces = [
                raw_bytes[start:end]
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            ]
            yield *keys.take(text_ids[rows]).columns, *runs.flatten(), pieces


def mark_repeats(batches: Batches, window: int) -> Columns:
    """Find duplicate windows by sorting the suffixes in complete buckets of deduplicated pieces.

    For each piece with duplicates, yields its ``digest``, its ``count`` and the offsets of its
    first and last duplicate window. All windows in a piece overlap, so that range has no gaps.
    """
    for pieces in _iter_sort_chunks(batches):
        data, bounds = to_utf8_buffer(pieces["piece"])
        piece_ids, offsets = expand_runs(np.diff(bounds) - window + 1)
        bucket_ids = np.cumsum(changes(pieces["bucket"].to_numpy()))
        group_keys = (bucket_ids * window + pieces["lead"].to_numpy())[
            piece_ids
        ] - offsets
        order, is_tied = deep_shallow_sort(
            data, bounds[piece_ids] + offsets, group_keys, window
        )

        is_duplicate = pieces["count"].to_numpy()[piece_ids] > 1
        is_duplicate[order[is_tied | np.roll(is_tied, -1)]] = True
        piece_ids = piece_ids[is_duplicate]
        offsets = offsets[is_duplicate]
        run_starts, run_lengths = find_equal_runs(piece_ids)
        matched_pieces = pieces.select(["digest", "count"]).take(piece_ids[run_starts])
        yield *matched_pieces.columns, offsets[run_starts], offsets[
            run_starts + run_lengths - 1
        ]


def _iter_sort_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "bucket"):
        bucket_starts, _ = find_equal_runs(batch["bucket"].to_numpy())
        bucket_sizes = np.add.reduceat(batch["n_suffixes"].to_numpy(), bucket_starts)
        bounds = np.append(bucket_starts, len(batch))
        for buckets in slice_by_size(bucket_sizes, _SUFFIXES_PER_SORT):
            yield batch[bounds[buckets.start] : bounds[buckets.stop]]


def deep_shallow_sort(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``suffixes`` of ``data`` by group, then by their first ``depth`` bytes.

    Returns the sort order and a mask of the sorted positions that tie with their predecessor.
    """
    order = np.argsort(groups)
    is_tied = ~changes(groups[order])
    shallow_depth = min(SHALLOW_DEPTH, depth // 8 * 8)
    if shallow_depth:
        _multikey_quicksort(data, suffixes, order, is_tied, shallow_depth)
    if depth > shallow_depth:
        tails = sliding_window_view(data, depth - shallow_depth)
        _blind_trie_sort(tails, suffixes + shallow_depth, order, is_tied)
    return order, is_tied


def _multikey_quicksort(
    data: np.ndarray,
    suffixes: np.ndarray,
    order: np.ndarray,
    is_tied: np.ndarray,
    max_depth: int,
) -> None:
    """Three-way partition each group on a pivot's next 8 bytes; the equal part advances 8 bytes."""
    words = uint64_windows(data)
    positions = np.flatnonzero(is_tied | np.roll(is_tied, -1))
    depth = np.zeros(len(positions), np.int64)
    while len(positions):
        suffix_indices = order[positions]
        group_ids, pivot_indices = _choose_group_pivots(is_tied, positions)
        keys = words[suffixes[suffix_indices] + depth].byteswap()
        pivot_keys = keys[pivot_indices]
        side = (keys > pivot_keys).astype(np.int8) + (keys >= pivot_keys)
        permutation = _split_groups(order, is_tied, positions, group_ids * 3 + side)
        depth += 8 * (side[permutation] == 1)
        is_active = _has_ties(is_tied, positions) & (depth < max_depth)
        positions = positions[is_active]
        depth = depth[is_active]


def _blind_trie_sort(
    tails: np.ndarray, suffixes: np.ndarray, order: np.ndarray, is_tied: np.ndarray
) -> None:
    """Sort each group of suffixes with a long common prefix as the leaves of a blind trie.

    The trie stores only the depth and byte of each branch, and is built one path at a time. All
    suffixes under a node are compared once with a single leaf to find where each diverges from that
    leaf's path. The branches are then sorted in traversal order, and those with multiple suffixes
    become the nodes of the next iteration.
    """
    length = tails.shape[1]
    positions = np.flatnonzero(is_tied | np.roll(is_tied, -1))
    while len(positions):
        starts = suffixes[order[positions]]
        node, leaf = _choose_group_pivots(is_tied, positions)
        depth = _first_mismatch(tails, starts, starts[leaf])
        byte = tails[starts, depth]
        leaf_byte = tails[starts[leaf], depth]
        side = np.sign(byte.astype(np.int64) - leaf_byte)
        branch = (length + side * (length - depth)) * 256 + byte
        permutation = _split_groups(
            order, is_tied, positions, node * (2 * length + 1) * 256 + branch
        )
        positions = positions[_has_ties(is_tied, positions) & (side[permutation] != 0)]


def _first_mismatch(
    tails: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the offset of the first mismatch in each pair of tails, or 0 if they are equal."""
    depth = np.zeros(len(left), np.int64)
    rows_to_compare = np.flatnonzero(left != right)
    for offset in range(0, len(rows_to_compare), _ROWS_PER_COMPARISON):
        rows = rows_to_compare[offset : offset + _ROWS_PER_COMPARISON]
        depth[rows] = (tails[left[rows]] != tails[right[rows]]).argmax(axis=1)
    return depth


def _choose_group_pivots(
    is_tied: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's group ID and the index of that group's randomly chosen pivot."""
    group_starts = np.flatnonzero(~is_tied[positions])
    sizes = np.diff(group_starts, append=len(positions))
    draws = np.random.default_rng(len(positions)).random(len(group_starts))
    pivots = group_starts + (draws * sizes).astype(np.int64)
    return np.repeat(np.arange(len(group_starts)), sizes), np.repeat(pivots, sizes)


def _split_groups(
    order: np.ndarray, is_tied: np.ndarray, positions: np.ndarray, keys: np.ndarray
):
    """Partition the suffixes at ``positions`` by ``keys`` in place and return the permutation."""
    permutation = np.argsort(keys, kind="stable")
    order[positions] = order[positions[permutation]]
    is_tied[positions] = ~changes(keys[permutation])
    return permutation


def _has_ties(is_tied: np.ndarray, positions: np.ndarray) -> np.ndarray:
    ties_previous = is_tied[positions]
    return ties_previous | np.roll(ties_previous, -1)


def cut_out(batches: Batches) -> Columns:
    """Remove ``spans`` from each text.

    Yields ``doc_id``, the original byte length, the merged spans, and the remaining content as both
    bytes and text.
    """
    for chunk in rebatch_by_text_size(batches):
        data, bounds = to_utf8_buffer(chunk["text"])
        text_ids, _ = expand_runs(
            chunk["spans"].value_lengths().fill_null(0).to_numpy()
        )
        # Leave a one-byte gap between texts so that spans of adjacent texts are not merged.
        text_offsets = bounds + np.arange(len(bounds))
        endpoints = [
            text_offsets[text_ids] + field.to_numpy()
            for field in chunk["spans"].flatten().flatten()
        ]
        starts, stops = merge_intervals(*endpoints)
        span_offsets = np.searchsorted(starts, text_offsets)
        text_ids, _ = expand_runs(np.diff(span_offsets))
        spans = [
            (positions - text_offsets[text_ids]).astype(np.int32)
            for positions in (starts, stops)
        ]
        spans = pa.StructArray.from_arrays(spans, ["start", "end"])

        boundaries = np.column_stack((starts - text_ids, stops - text_ids)).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
        output_buffer = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ].tobytes()
        output_bounds = (
            bounds - lengths_to_offsets(stops - starts)[span_offsets]
        ).tolist()
        raw_texts = [
            output_buffer[start:end]
            for start, end in zip(output_bounds[:-1], output_bounds[1:], strict=True)
        ]
        texts = [raw.decode(errors="ignore") for raw in raw_texts]
        yield chunk["doc_id"], np.diff(bounds), pa.ListArray.from_arrays(
            span_offsets, spans
        ), raw_texts, texts
