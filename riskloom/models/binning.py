"""Binned training data, stored at one byte per value in blocks cached across the cluster."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from riskloom.distributed.actions import enable_checkpoints, reduce_partial_results
from riskloom.functions import tree_kernels
from riskloom.functions.tree_kernels import SUMMARY_POINTS, BinLayout, Tree
from riskloom.operators.matrix import FEATURES

# Maps each categorical feature's index to the numeric encoding of each of its category codes.
CodeValues = Mapping[int, Sequence[float]]

MAX_BINS = 256

# A set of category codes is stored as a bitmask in a single integer.
_MAX_SET_CODES = 63

# Sized so that a block's gradients fit in the CPU cache.
_CASES_PER_BLOCK = 70_000

# Every task returns full histograms, so the overhead of smaller tasks outweighs the parallelism.
_MIN_CASES_PER_TASK = 10_000
_MAX_CASES_PER_TASK = 1_000_000

_UPDATES_PER_CHECKPOINT = 25


def make_bin_grid(
    edges: Sequence[Sequence[float]], nominal: Sequence[int] = ()
) -> BinLayout:
    """Build a bin layout from ascending ``edges``. ``nominal`` lists unordered features by index."""
    bins_per_feature = np.array([len(feature_edges) + 1 for feature_edges in edges])
    if bins_per_feature.max() > MAX_BINS:
        raise ValueError(f"a predictor may have at most {MAX_BINS} bins")
    is_nominal = np.isin(np.arange(len(edges)), nominal) & (
        bins_per_feature <= _MAX_SET_CODES
    )
    return BinLayout(
        [np.array(feature_edges, float) for feature_edges in edges],
        np.r_[0, bins_per_feature.cumsum()],
        is_nominal,
    )


def fit_bin_grid(
    cases: DataFrame, cardinalities: Sequence[int], code_values: CodeValues, n_bins: int
) -> BinLayout:
    """Bin numeric features by approximate quantiles over all cases, and categoricals by code.

    Categorical features in ``code_values`` are ordered by those values. The rest use subset splits.
    """
    partial_sketches = cases.select(FEATURES).mapInArrow(
        tree_kernels.summaries, "n_cases bigint, quantiles binary"
    )
    _, quantile_bytes = reduce_partial_results(
        partial_sketches.rdd, tree_kernels.merge_summaries
    )
    ranks = np.arange(1, n_bins) * (SUMMARY_POINTS - 1) // n_bins
    edges = []
    for feature_idx, quantiles in enumerate(
        np.frombuffer(quantile_bytes).reshape(-1, SUMMARY_POINTS)
    ):
        if cardinalities[feature_idx]:
            edges.append(
                np.unique(
                    code_values.get(feature_idx, range(cardinalities[feature_idx]))
                )[:-1]
            )
        else:
            distinct_values = np.unique(quantiles)
            edges.append(
                distinct_values[:-1]
                if len(distinct_values) <= n_bins
                else np.unique(quantiles[ranks])
            )
    return make_bin_grid(
        edges, [i for i, n in enumerate(cardinalities) if n and i not in code_values]
    )


class BinnedCases:
    """Binned training data cached as an RDD of ``blocks``.

    The input columns are the features, a flag marking evaluation-only cases, and any additional
    per-case values. Using an RDD avoids query planning on each of the many training passes.
    ``n_fits`` is the number of concurrent fits sharing the cluster. The default ``storage`` level
    avoids decompressing the blocks on every pass.
    """

    def __init__(
        self,
        cases: DataFrame,
        grid: BinLayout,
        code_values: CodeValues,
        prior: float = 0.0,
        n_fits: int = 1,
        block_size: int = _CASES_PER_BLOCK,
        storage: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    ):
        self._spark = cases.sparkSession
        self._replaced = []
        self._n_updates = 0
        self.n_cases, n_cores = (
            cases.count(),
            self._spark.sparkContext.defaultParallelism,
        )
        # Concurrent fits finish at different times, so slightly oversubscribe the cores.
        cores_per_fit = min(n_cores, math.ceil(1.25 * n_cores / n_fits))
        target_tasks = min(cores_per_fit, math.ceil(self.n_cases / _MIN_CASES_PER_TASK))
        self.n_tasks = max(
            target_tasks, math.ceil(self.n_cases / _MAX_CASES_PER_TASK), 1
        )
        bin_batches = partial(
            tree_kernels.to_pieces, edges=grid.edges, code_values=code_values
        )
        build_blocks = partial(
            tree_kernels.to_blocks, width=len(grid.edges), size=block_size, prior=prior
        )
        input_df = cases.toDF(*(f"_{i}" for i in range(len(cases.columns))))
        # Coalesce: other fits use the rest of the cluster, and each Python task has fixed overhead.
        input_df = input_df.coalesce(max(cores_per_fit, self.n_tasks))
        binned_df = input_df.mapInArrow(
            bin_batches, "watched boolean, bins binary, facts binary"
        )
        self.blocks = (
            binned_df.repartition(self.n_tasks)
            .rdd.mapPartitions(build_blocks)
            .persist(storage)
        )
        self._storage = storage

    def advance(self, trees: Sequence[Tree]) -> None:
        """Add the trees' predictions to the cached log-odds, lazily on the next pass."""
        self.update(partial(tree_kernels.advance, trees=list(trees)))

    def update(self, update_fn: Callable[[tuple], tuple]) -> None:
        """Apply ``update_fn`` to every block, lazily on the next pass."""
        self._replaced.append(self.blocks)
        self.blocks = self.blocks.map(update_fn).persist(self._storage)
        self._n_updates += 1
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            enable_checkpoints(self._spark)
            self.blocks.checkpoint()

    def release_replaced(self) -> None:
        """Unpersist superseded blocks. Call this after a pass has materialized the current ones."""
        while self._replaced:
            self._replaced.pop().unpersist()

    def close(self) -> None:
        """Unpersist all blocks."""
        self.release_replaced()
        self.blocks.unpersist()
