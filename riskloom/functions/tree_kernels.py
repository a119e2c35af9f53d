"""NumPy kernels that run on executors to bin samples, traverse trees and aggregate gradients.

Trees are complete binary trees stored in level order. A sample goes right if its value exceeds the
node's threshold or its category code is in the node's category set, so an unsplit node has an
infinite threshold and an empty set.

A block of samples is a tuple of: a validation flag, the bin indices with one row per feature, the
targets (labels, then weights or keys) and the current margins (log-odds). A histogram has one cell
per bin of each feature, and ``starts`` holds the offset of each feature's first cell.
"""

import gc
import sys
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from riskloom.functions.kernels import iter_row_slices, sigmoid, to_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of evenly spaced quantiles in a feature's summary, including the minimum and maximum.
SUMMARY_POINTS = 513

# Gradients are rounded to multiples of this, so that their sums do not depend on sample order.
_QUANTIZATION_STEP = 2.0**-22

# Maximum number of joint bins in a feature bundle. A joint bin index fits in one byte, and the
# bundle's histograms for all leaves fit in the CPU cache.
_MAX_BUNDLE_BINS = 256

# Larger histograms are sent as float32 to reduce transfer size. The resulting rounding means that
# partitioning can affect which of several equally good splits is chosen.
_MAX_EXACT_CELLS = 256

# An additional histogram costs about as much as accumulating this many samples.
_CASES_PER_HISTOGRAM = 150

# Up to this depth, per-node bitmasks are faster than looking up each sample's node.
_MAX_MASKED_DEPTH = 7

# More GC-tracked objects than this at task start means the worker has just imported libraries.
_OBJECTS_PER_TASK = 20_000


class Tree(NamedTuple):
    """Per-node split features, thresholds, gains and category bitsets, plus per-leaf values."""

    predictors: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    values: np.ndarray
    sets: np.ndarray

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row. A column-major matrix is not copied."""
        rows = np.arange(len(matrix))
        node = np.zeros(len(matrix), np.intp)
        flat = matrix.T.ravel()
        offsets = self.predictors * len(matrix)
        for _ in range(len(self.cuts).bit_length()):
            values = flat.take(offsets.take(node) + rows)
            goes_right = values > self.cuts.take(node)
            if self.sets.any():
                cat_rows = np.flatnonzero((self.sets > 0).take(node))
                goes_right[cat_rows] = (
                    self.sets[node[cat_rows]] >> values[cat_rows].astype(np.int64) & 1
                )
            node = 2 * node + 1 + goes_right
        return node - len(self.cuts)

    def binned_leaves(self, bins: np.ndarray, masks: dict | None = None) -> np.ndarray:
        """Return each sample's leaf index, given one row of bin indices or raw values per feature.

        ``masks`` caches split results. Share it between trees applied to the same samples to
        evaluate each common split only once.
        """
        depth = len(self.cuts).bit_length()
        n_samples = bins.shape[1]
        if depth > _MAX_MASKED_DEPTH:
            return self.leaves(bins.T)
        # Pack one bit per sample so that all masks of a level can be combined at once.
        goes_right = np.zeros((len(self.cuts), (n_samples + 7) // 8), np.uint8)
        masks = {} if masks is None else masks
        nodes = np.flatnonzero(self.gains > 0)
        split_fields = (
            field[nodes].tolist() for field in (self.predictors, self.cuts, self.sets)
        )
        for node, split in zip(
            nodes.tolist(), zip(*split_fields, strict=True), strict=True
        ):
            if split not in masks:
                masks[split] = _right_split_mask(bins, *split)
            goes_right[node] = masks[split]
        leaves = np.zeros(n_samples, np.uint8)
        reached = np.empty_like(goes_right)
        reached[:1] = 255
        for first in (2**level - 1 for level in range(depth)):
            right = goes_right[first : 2 * first + 1]
            children = reached[2 * first + 1 : 4 * first + 3]
            right &= reached[first : 2 * first + 1]
            leaves += leaves
            leaves += np.unpackbits(np.bitwise_or.reduce(right), count=n_samples)
            if len(children):
                children[::2], children[1::2] = (
                    reached[first : 2 * first + 1] ^ right,
                    right,
                )
        return leaves.astype(np.intp)


class GrowingTree(NamedTuple):
    """A tree under construction, its allowed features and its open (still splittable) leaves."""

    tree: Tree
    usable: np.ndarray
    is_open: np.ndarray


class BinLayout(NamedTuple):
    """Each feature's bin edges, its histogram offset, and whether it uses categorical splits."""

    edges: Sequence[np.ndarray]
    starts: np.ndarray
    is_nominal: np.ndarray


class SplitParams(NamedTuple):
    """Minimum samples per leaf, fraction of features sampled per split, and L1/L2 penalties."""

    min_leaf_cases: int
    feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 1e-12


def _right_split_mask(
    bins: np.ndarray, feature: int, threshold: float, category_bitset: int
) -> np.ndarray:
    """Return a packed bitmask of the samples that go right at a split."""
    column = bins[feature]
    if not category_bitset:
        return np.packbits(column > column.dtype.type(threshold))
    # A byte translation table is faster than shifting the bitset by each sample's code.
    lookup = np.unpackbits(
        np.array([category_bitset], "<u8").view(np.uint8), count=256, bitorder="little"
    )
    flags = bytearray(column.astype(np.uint8, copy=False)).translate(lookup)
    return np.packbits(np.frombuffer(flags, np.uint8))


def init_tree(allowed_features: np.ndarray) -> GrowingTree:
    """Create a tree with a single open leaf."""
    empty = np.zeros(0, np.int64)
    root = Tree(empty, np.zeros(0), np.zeros(0), np.zeros(1), empty)
    return GrowingTree(root, allowed_features, np.ones(1, bool))


def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sample count and the approximate quantiles of each feature."""
    merged = None
    for batch in batches:
        columns = decode_columns(to_matrix(batch[0], -1), {})
        columns.sort()
        ranks = (
            np.linspace(0, batch.num_rows - 1, SUMMARY_POINTS).round().astype(np.intp)
        )
        summary = batch.num_rows, columns[:, ranks].tobytes()
        merged = merge_summaries(merged, summary) if merged else summary
    if merged:
        yield pa.record_batch(
            [[field] for field in merged], names=["n_cases", "quantiles"]
        )


def merge_summaries(*parts: tuple[int, bytes]) -> tuple[int, bytes]:
    """Merge quantile summaries, weighting each by its sample count."""
    sizes, buffers = zip(*parts, strict=True)
    quantiles = np.hstack(
        [np.frombuffer(buffer).reshape(-1, SUMMARY_POINTS) for buffer in buffers]
    )
    weights = np.repeat(sizes, SUMMARY_POINTS)
    ranks = np.linspace(0, weights.sum(), SUMMARY_POINTS)
    merged = []
    for values, order in zip(quantiles, quantiles.argsort(kind="stable"), strict=True):
        merged.append(values[order[weights[order].cumsum().searchsorted(ranks)]])
    return sum(sizes), np.array(merged).tobytes()


def decode_columns(
    matrix: np.ndarray, code_values: Mapping[int, Sequence[float]]
) -> np.ndarray:
    """Return a transposed copy (one row per feature) with category codes mapped to their values."""
    columns = np.empty(matrix.shape[::-1])
    for rows in iter_row_slices(*matrix.shape):
        columns[:, rows] = matrix[rows].T
    for feature, values in code_values.items():
        columns[feature] = np.take(values, columns[feature].astype(np.intp))
    return columns


def to_pieces(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray], code_values: Mapping
) -> Iterator[pa.RecordBatch]:
    """Bin and serialize batches of (features, validation flag, *targets) into a few binary rows."""
    for batch in batches:
        columns = decode_columns(to_matrix(batch[0], len(edges)), code_values)
        bins = np.empty(columns.shape, np.uint8)
        for feature, thresholds in enumerate(edges):
            (columns[feature] > thresholds[:, np.newaxis]).view(np.uint8).sum(
                0, np.uint8, bins[feature]
            )
        flags, targets = np.asarray(batch[1]), np.array(
            list(map(np.asarray, batch.columns[2:]))
        )
        for rows in iter_row_slices(batch.num_rows, len(edges)):
            for is_validation in np.unique(flags[rows]).tolist():
                subsets = (
                    m[:, rows].compress(flags[rows] == is_validation, axis=1)
                    for m in (bins, targets)
                )
                packed = [[is_validation], *([matrix.tobytes()] for matrix in subsets)]
                yield pa.record_batch(packed, names=["watched", "bins", "facts"])


def to_blocks(
    rows: Iterable[Sequence], width: int, size: int, prior: float
) -> Iterator[tuple]:
    """Concatenate the rows from ``to_pieces`` into blocks of about ``size`` samples."""

    def flush(is_validation: bool) -> tuple:
        bins, targets = map(np.hstack, zip(*pending.pop(is_validation), strict=True))
        return is_validation, bins, targets, np.full(sizes.pop(is_validation), prior)

    pending = defaultdict(list)
    sizes = defaultdict(int)
    for is_validation, bin_bytes, target_bytes in rows:
        bins = np.frombuffer(bin_bytes, np.uint8).reshape(width, -1)
        if is_validation in pending and sizes[is_validation] + bins.shape[1] > size:
            yield flush(is_validation)
        pending[is_validation].append(
            (bins, np.frombuffer(target_bytes).reshape(-1, bins.shape[1]))
        )
        sizes[is_validation] += bins.shape[1]
    yield from map(flush, list(pending))


def advance(block: tuple, trees: Sequence[Tree], masks: dict | None = None) -> tuple:
    """Return the block with the predictions of ``trees`` added to its margins."""
    (is_validation, bins, targets, margins), masks = block, (
        {} if masks is None else masks
    )
    predictions = (tree.values.take(tree.binned_leaves(bins, masks)) for tree in trees)
    return is_validation, bins, targets, sum(predictions, margins)


def gradient_sums(
    blocks: Iterable[tuple],
    trees: Sequence[Tree],
    saplings: Sequence[GrowingTree],
    starts: np.ndarray,
    is_newton: bool,
    is_weighted: bool,
) -> Iterator[dict]:
    """Aggregate a partition's validation ``loss``, training ``risk`` and gradient statistics.

    The statistics are the gradient sum, Hessian sum and sample count per leaf and histogram cell of
    each growing tree. Without Newton steps the Hessian is the sample weight, and is omitted if the
    samples are unweighted.
    """
    _freeze_imports()
    sums = {}
    for block in blocks:
        masks = {}
        is_validation, bins, (labels, weights), margins = advance(block, trees, masks)
        if is_validation:
            sums = add_up(
                sums, {"loss": weights @ (np.logaddexp(0, margins) - labels * margins)}
            )
            continue
        risk = sigmoid(margins)
        grad_hess = [weights * (risk - labels)]
        if is_newton or is_weighted:
            grad_hess.append(weights * risk * (1 - risk) if is_newton else weights)
        grad_hess = (
            np.rint(np.array(grad_hess) / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        )
        histograms = _build_histograms(bins, masks, grad_hess, saplings, starts)
        sums = add_up(sums, {"risk": weights @ risk, **histograms})
    cell_dtype = np.float32 if starts[-1] > _MAX_EXACT_CELLS else np.float64
    yield {
        name: cell_dtype(value) if name == "cells" else value
        for name, value in sums.items()
    }


def _freeze_imports() -> None:
    """Exclude imported libraries from the full garbage collection that runs after every task."""
    if TaskContext.get() and len(gc.get_objects()) > _OBJECTS_PER_TASK:
        gc.collect()
        gc.freeze()


def _build_histograms(
    bins: np.ndarray,
    masks: dict,
    grad_hess: np.ndarray,
    saplings: Sequence[GrowingTree],
    starts: np.ndarray,
) -> dict:
    """Return per-leaf totals (``leaves``) and open-leaf histograms (``cells``), ordered by tree.

    All trees share one accumulation pass, over groups of samples that no tree separates.
    """
    # Add an offset larger than the total gradient to each sample, so one sum also encodes the count.
    count_offset = 2.0 ** np.ceil(np.log2(2 * np.abs(grad_hess[0]).sum() + 1))
    grad_hess[0] += count_offset
    # Pack the gradient and Hessian into a complex number to accumulate both in one operation.
    values = grad_hess[0] if len(grad_hess) == 1 else grad_hess[0] + 1j * grad_hess[1]

    leaf_sums, slots_by_tree = [], []
    for tree, _, is_open in saplings:
        leaves = tree.binned_leaves(bins, masks)
        leaf_sums.append(np.zeros(len(is_open), values.dtype))
        np.add.at(leaf_sums[-1], leaves, values)
        slots_by_tree.append(index_open_leaves(is_open).take(leaves))
    n_open = [int(growing_tree.is_open.sum()) for growing_tree in saplings]
    recount_rows, slots, signs = _plan_histograms(slots_by_tree, n_open)
    histograms = _sums_by_cell(
        bins, values, recount_rows, slots, signs.shape[1], starts
    )

    def unpack_counts(stats: np.ndarray) -> np.ndarray:
        np.rint(stats[0] / count_offset, out=stats[-1])
        stats[0] -= stats[-1] * count_offset
        return stats

    leaf_sums = np.concatenate(leaf_sums)
    leaves = np.empty((len(grad_hess) + 1, len(leaf_sums)))
    cells = np.empty((len(grad_hess) + 1, len(signs), starts[-1]))
    for i, component in enumerate((np.real, np.imag)[: len(grad_hess)]):
        leaves[i] = component(leaf_sums)
        np.matmul(signs, np.asfortranarray(component(histograms)), out=cells[i])
    return {"leaves": unpack_counts(leaves), "cells": unpack_counts(cells)}


def _plan_histograms(
    slots_by_tree: Sequence[np.ndarray], n_open: Sequence[int]
) -> tuple:
    """Return the samples to recount, the histogram of each sample and recount, and a sign matrix.

    The sign matrix combines the histograms into one per open leaf. Groups that span several leaves
    of a tree are assigned to the leaf holding most of their samples; the remaining samples are
    recounted, subtracted from that leaf and added to their own.
    """
    groups, representatives, mixed_by_tree = _group_cases_across_trees(
        slots_by_tree[::-1]
    )
    recount_rows = []
    histogram_ids = [groups]
    signs = []
    n_used = len(representatives)
    for slots, n, is_mixed in zip(
        slots_by_tree, n_open, mixed_by_tree[::-1], strict=True
    ):
        mixed = np.flatnonzero(is_mixed)
        majority_slot = np.bincount(slots[mixed], minlength=1).argmax()
        recount_rows.append(mixed[slots[mixed] != majority_slot])
        other_slots, inverse = np.unique(slots[recount_rows[-1]], return_inverse=True)
        histogram_ids.append(n_used + inverse)
        tree_signs = np.zeros((n + 1, len(representatives) + sum(n_open)))
        correction_ids = n_used + np.arange(len(other_slots))
        tree_signs[
            np.where(is_mixed[representatives], majority_slot, slots[representatives]),
            np.arange(len(representatives)),
        ] = 1
        (
            tree_signs[other_slots, correction_ids],
            tree_signs[majority_slot, correction_ids],
        ) = (1, -1)
        n_used += len(other_slots)
        signs.append(tree_signs[:n])
    return (
        np.concatenate(recount_rows),
        np.concatenate(histogram_ids),
        np.vstack(signs)[:, :n_used],
    )


def _group_cases_across_trees(
    slots_by_tree: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return each sample's group, one representative per group, and a mixed-group mask per tree.

    Each tree subdivides the groups by slot. Subgroups too small to justify their own histogram stay
    together in a mixed group, which spans several slots.
    """
    groups = np.zeros_like(slots_by_tree[0])
    n_groups = 1
    mixed_by_tree = []
    for slots in slots_by_tree:
        # Reserve each group's last bucket for its small subgroups.
        n_buckets = slots.max() + 2
        subgroups = groups * n_buckets + slots
        sizes = np.bincount(subgroups, minlength=n_groups * n_buckets).reshape(
            n_groups, n_buckets
        )
        is_small = (sizes > 0) & (sizes < _CASES_PER_HISTOGRAM)
        is_small &= is_small.sum(axis=1, keepdims=True) > 1
        is_group = (sizes > 0) & ~is_small
        is_group[:, -1] = is_small.any(axis=1)
        group_ids = is_group.cumsum().reshape(sizes.shape) - 1
        groups = np.where(is_small, group_ids[:, -1:], group_ids).take(subgroups)
        n_groups = is_group.sum()
        mixed_by_tree.append(is_small.take(subgroups))
    representatives = np.empty(n_groups, np.intp)
    representatives[groups] = np.arange(len(groups))
    return groups, representatives, mixed_by_tree


def _sums_by_cell(
    bins: np.ndarray,
    values: np.ndarray,
    again: np.ndarray,
    slots: np.ndarray,
    n_slots: int,
    starts: np.ndarray,
) -> np.ndarray:
    """Build a histogram per slot. ``slots`` covers all samples, then the recounts in ``again``."""
    sums = np.empty((starts[-1], n_slots), values.dtype)
    n_samples = len(values)
    max_bins = _MAX_BUNDLE_BINS
    values = np.r_[values, values.take(again)]
    index_dtype = np.min_scalar_type(max_bins * n_slots)
    # Reuse the same buffers for all bundles so that they stay in the CPU cache.
    scaled = np.empty(len(slots), index_dtype)
    cells = np.empty_like(slots)
    slots = slots.astype(index_dtype)
    cell_sums = sums.view(float)
    for widths, lead_cells, other_cells, indicators in _bundle_features(
        starts, max_bins
    ):
        joint_bins = _compute_joint_bins(bins, widths)
        scaled[:n_samples], scaled[n_samples:] = joint_bins, joint_bins.take(again)
        scaled *= index_dtype.type(n_slots)
        scaled += slots
        cells[:] = scaled
        flat_sums = _scatter_add(
            cells, values, len(lead_cells) * len(indicators) * n_slots
        )
        joint_sums = flat_sums.view(float).reshape(len(lead_cells), len(indicators), -1)
        if len(other_cells):
            cell_sums[lead_cells] = np.ones(len(indicators)) @ joint_sums
            cell_sums[other_cells] = indicators.T @ joint_sums.sum(axis=0)
        else:
            cell_sums[lead_cells] = joint_sums[:, 0]
    return sums.T


def _scatter_add(cells: np.ndarray, values: np.ndarray, n_cells: int) -> np.ndarray:
    if np.isrealobj(values):
        return np.bincount(cells, values, n_cells)
    sums = np.zeros(n_cells, values.dtype)
    np.add.at(sums, cells, values)
    return sums


def _bundle_features(starts: np.ndarray, size: int) -> list[tuple]:
    """Pack features into bundles of at most ``size`` joint bins, each accumulated in one pass.

    A bundle is a tuple of: bin counts by feature index, the cells of the first (widest) feature,
    the cells of the other features, and an indicator matrix from their joint bins to those cells.
    """

    @cache
    def build_indicators(*shape: int) -> np.ndarray:
        one_hot = (
            np.eye(n)[bins.ravel()]
            for n, bins in zip(shape, np.indices(shape), strict=True)
        )
        return np.hstack(list(one_hot)) if shape else np.zeros((1, 0))

    widths, bundles = np.diff(starts).tolist(), []
    remaining = sorted(range(len(widths)), key=widths.__getitem__)
    while remaining:
        members, capacity = {}, size
        while position := bisect(remaining, capacity, key=widths.__getitem__):
            feature = remaining.pop(position - 1)
            members[feature], capacity = widths[feature], capacity // max(
                widths[feature], 2
            )
        lead, *others = (
            range(starts[feature], starts[feature + 1]) for feature in members
        )
        other_cells = np.array([cell for cells in others for cell in cells], int)
        bundles.append(
            (members, np.array(lead), other_cells, build_indicators(*map(len, others)))
        )
    return bundles


def _compute_joint_bins(bins: np.ndarray, widths: Mapping[int, int]) -> np.ndarray:
    lead, *others = widths
    joint_bins = bins[lead]
    for feature in others:
        joint_bins = joint_bins * np.uint8(widths[feature])
        joint_bins += bins[feature]
    return joint_bins


def index_open_leaves(is_open: np.ndarray) -> np.ndarray:
    """Index the open leaves from 0; all closed leaves share the next index."""
    return np.where(is_open, is_open.cumsum() - 1, is_open.sum())


def add_up(left: Mapping, right: Mapping) -> dict:
    """Merge two mappings of partial sums, adding the values of shared keys."""
    shared = {
        name: np.add(left[name], right[name], dtype=float)
        for name in left
        if name in right
    }
    return {**left, **right, **shared}


def deepen(
    sapling: GrowingTree,
    by_leaf: np.ndarray,
    by_cell: np.ndarray,
    grid: BinLayout,
    rule: SplitParams,
    random: np.random.Generator,
) -> GrowingTree:
    """Apply each open leaf's highest-gain split and compute optimal leaf values without shrinkage.

    ``by_leaf`` and ``by_cell`` hold gradient sums, Hessian sums and sample counts. A single row may
    serve as both the Hessian and the count.
    """

    def neg_gradient(sums: np.ndarray) -> np.ndarray:
        return np.clip(sums[0], -rule.l1, rule.l1) - sums[0] if rule.l1 else -sums[0]

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        squares = np.square(neg_gradient(sums) if rule.l1 else sums[0])
        return np.divide(squares, sums[1] + rule.l2, out=squares)

    tree, allowed_features, is_open = sapling
    starts = grid.starts
    widths = np.diff(grid.starts)
    open_leaves = np.flatnonzero(is_open)
    cell_features = np.arange(len(widths)).repeat(widths)

    # The optimal category set is a contiguous range once categories are sorted by their leaf value.
    cat_cells = np.flatnonzero(grid.is_nominal[cell_features])
    left = by_cell.astype(float)
    cat_sums = by_cell[:, :, cat_cells]
    order = (
        4 * cell_features[cat_cells] + np.arctan(-cat_sums[0] / (cat_sums[1] + rule.l2))
    ).argsort()
    left[:, :, cat_cells] = np.take_along_axis(cat_sums, order[np.newaxis], axis=2)

    left[:, :, starts[1:-1]] -= np.add.reduceat(left, starts[:-1], axis=2)[:, :, :-1]
    left.cumsum(axis=2, out=left)
    parent = by_leaf[:, open_leaves, np.newaxis]
    right = parent - left
    n_sampled = max(int(np.ceil(rule.feature_share * len(allowed_features))), 1)
    sampled = random.permuted(np.tile(allowed_features, (len(open_leaves), 1)), axis=1)[
        :, :n_sampled
    ]
    is_sampled = np.zeros((len(open_leaves), len(widths)), bool)
    np.put_along_axis(is_sampled, sampled, True, axis=1)
    min_samples = max(rule.min_leaf_cases, 1)
    is_invalid = (
        (left[-1] < min_samples)
        | (right[-1] < min_samples)
        | (~is_sampled).repeat(widths, axis=1)
    )
    split_gains = leaf_score(left)
    split_gains += leaf_score(right)
    split_gains -= leaf_score(parent)
    np.copyto(split_gains, 0, where=is_invalid)

    features, bitsets = np.zeros((2, len(is_open)), np.int64)
    thresholds = np.full(len(is_open), np.inf)
    gains = np.zeros(len(is_open))
    left_sums = by_leaf.copy()
    for slot, cell in enumerate(split_gains.argmax(axis=1)):
        if (gain := split_gains[slot, cell]) > 0:
            leaf = open_leaves[slot]
            feature = cell_features[cell]
            features[leaf], gains[leaf], left_sums[:, leaf] = (
                feature,
                gain,
                left[:, slot, cell],
            )
            if grid.is_nominal[feature]:
                right_cells = cat_cells[
                    order[slot, (cat_cells > cell) & (cat_cells < starts[feature + 1])]
                ]
                bitsets[leaf] = (1 << (right_cells - starts[feature])).sum()
            else:
                thresholds[leaf] = cell - starts[feature]
    children = np.stack((left_sums, by_leaf - left_sums), axis=2).reshape(
        len(by_leaf), -1
    )
    nodes = map(np.append, tree[:3], (features, thresholds, gains))
    values = neg_gradient(children) / (children[1] + rule.l2)
    is_open = (gains > 0).repeat(2) & (children[-1] >= 2 * rule.min_leaf_cases)
    return GrowingTree(
        Tree(*nodes, values, np.append(tree.sets, bitsets)), allowed_features, is_open
    )


def tree_risks(
    matrix: np.ndarray,
    trees: Sequence[Tree],
    prior: float,
    code_values: Mapping,
    is_odds: bool,
) -> np.ndarray:
    """Predict each row's probability. If ``is_odds``, the summed tree outputs are log-odds."""
    columns = decode_columns(matrix, code_values)
    masks = {}
    predictions = (
        tree.values.take(tree.binned_leaves(columns, masks)) for tree in trees
    )
    total = sum(predictions, np.full(len(matrix), prior))
    return sigmoid(total) if is_odds else total.clip(0, 1)


def staged_margins(block: tuple, trees: Sequence[Tree]) -> Iterator[np.ndarray]:
    """Yield a block's margins after each successive tree."""
    for tree in trees:
        block = advance(block, [tree])
        yield block[-1]


def range_bounds(
    block: tuple, trees: Sequence[Tree], n_ranges: int
) -> list[np.ndarray]:
    """Return the margin quantiles that divide a block into equal-sized ranges after each tree."""
    quantile_levels = np.arange(1, n_ranges) / n_ranges
    return [
        np.quantile(margins, quantile_levels)
        for margins in staged_margins(block, trees)
    ]


def margins_by_range(
    block: tuple, trees: Sequence[Tree], bounds: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Yield sorted margins of repaid and defaulted loans, keyed by (validation flag, tree, range)."""
    is_validation, _, (labels, *_), _ = block
    rows_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    for tree_idx, margins in enumerate(staged_margins(block, trees)):
        sorted_margins = (np.sort(margins.take(rows)) for rows in rows_by_class)
        ranges = (
            np.split(values, values.searchsorted(bounds[tree_idx]))
            for values in sorted_margins
        )
        for range_idx, pair in enumerate(zip(*ranges, strict=True)):
            yield (is_validation, tree_idx, range_idx), pair


def count_wins(pairs: Iterable[tuple]) -> tuple[int, int, int]:
    """Return a range's repaid count, default count and twice its Mann-Whitney U statistic.

    U is the number of correctly ranked pairs, with ties counting as half.
    """
    repaid, defaults = (
        np.sort(np.concatenate(chunks)) for chunks in zip(*pairs, strict=True)
    )
    twice_u = sum(
        int(repaid.searchsorted(defaults, side).sum()) for side in ("left", "right")
    )
    return len(repaid), len(defaults), twice_u
