"""A random forest trained level-wise: each pass over the cached data adds a level to every tree.

Each task builds class-count histograms of its partition for every tree. The histograms are shuffled
by tree, merged and used to find splits on the executors, where they stay cached for the next level.
Only the trees are collected to the driver.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from riskloom.columns import CASE_ID, TARGET
from riskloom.functions import forest_kernels
from riskloom.functions.tree_kernels import (
    BinLayout,
    GrowingTree,
    SplitParams,
    Tree,
    init_tree,
)
from riskloom.models.binning import BinnedCases, CodeValues
from riskloom.models.boosting import TreeSum, convert_bins_to_thresholds
from riskloom.operators.matrix import FEATURES

# Every block shuffles histograms for all trees, so blocks are as large as task memory safely allows.
_BINS_PER_BLOCK = 100_000_000
_MAX_CASES_PER_BLOCK = 250_000
_CELLS_PER_TASK = 8_000_000


class Forest(TreeSum):
    """A tree ensemble whose leaf values sum to a probability rather than to log-odds."""

    def scorer(self, code_values: CodeValues) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to probabilities on the executors."""
        return partial(super().scorer(code_values), is_odds=False)


def fit_forest(
    cases: DataFrame,
    grid: BinLayout,
    rule: SplitParams,
    forest_shape: tuple[int, int],
    class_weights: Sequence[float],
    seed: int,
    n_fits: int = 1,
) -> Forest:
    """Fit each tree on a bootstrap sample of all cases. ``forest_shape`` is (n_trees, max_depth)."""
    (n_trees, max_depth), feature_indices = forest_shape, np.arange(len(grid.edges))
    # Keep the top 53 bits of the hash, which a double can represent exactly.
    case_hash = shiftrightunsigned(xxhash64(CASE_ID), 11).cast("double")
    train_df = cases.select(FEATURES, lit(False), col(TARGET).cast("double"), case_hash)
    block_size = min(_BINS_PER_BLOCK // len(feature_indices), _MAX_CASES_PER_BLOCK)
    build_histograms = partial(
        forest_kernels.class_counts, starts=grid.starts, seed=seed
    )
    options = {"grid": grid, "rule": rule, "class_weights": class_weights, "seed": seed}
    growing_trees, count_masks = [init_tree(feature_indices)] * n_trees, [
        np.ones(1, bool)
    ] * n_trees
    storage_level = StorageLevel.MEMORY_AND_DISK
    binned = BinnedCases(
        train_df, grid, {}, n_fits=n_fits, block_size=block_size, storage=storage_level
    )
    with closing(binned), ExitStack() as cleanup:
        binned.update(partial(forest_kernels.to_sparse, starts=grid.starts))
        binned.release_replaced()
        level_rdd = cases.sparkSession.sparkContext.emptyRDD()
        for _ in range(max_depth):
            n_cells = int(sum(t.is_open.sum() for t in growing_trees) * grid.starts[-1])
            if not n_cells:
                break
            trees_with_masks = [
                (t.tree, mask)
                for t, mask in zip(growing_trees, count_masks, strict=True)
            ]
            histograms = binned.blocks.flatMap(
                partial(build_histograms, trees=trees_with_masks)
            )
            histograms = histograms.union(level_rdd.mapValues(itemgetter(1)))
            histograms_by_tree = histograms.partitionBy(
                max(binned.n_tasks, n_cells // _CELLS_PER_TASK + 1)
            )
            state = {"saplings": growing_trees, "counted": count_masks}
            grow_level = partial(forest_kernels.deepen_trees, **state, **options)
            prev_level_rdd, level_rdd = level_rdd, histograms_by_tree.mapPartitions(
                grow_level
            ).persist(StorageLevel.MEMORY_AND_DISK)
            cleanup.callback(level_rdd.unpersist)
            results = [
                result
                for _, result in sorted(level_rdd.mapValues(itemgetter(0)).collect())
            ]
            prev_level_rdd.unpersist()
            histograms_by_tree.cleanShuffleDependencies()
            growing_trees = [
                GrowingTree(Tree(*tree), feature_indices, is_open)
                for tree, is_open, _ in results
            ]
            count_masks = [mask for _, _, mask in results]
    trees = (convert_bins_to_thresholds(t.tree, grid) for t in growing_trees)
    return Forest(0.0, [tree._replace(values=tree.values / n_trees) for tree in trees])
