"""Gradient boosting with distributed histogram aggregation.

MLlib's booster supports neither early stopping on AUC nor warm starts, and runs one job per tree
level. Here tree growth is pipelined: each pass over the data adds a level to several consecutive
trees and completes one. Its upper splits were chosen a few rounds earlier, but its leaf values use
current gradients.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.distributed.actions import create_local_dataframe, reduce_partial_results
from riskloom.functions import tree_kernels
from riskloom.functions.kernels import prepickle
from riskloom.functions.tree_kernels import BinLayout, SplitParams, Tree
from riskloom.models.binning import BinnedCases, CodeValues, make_bin_grid

ROUND_NO = "round_no"

AucHistory = tuple[float | None, ...]

# Number of trees between updates of the cached log-odds.
_TREES_PER_REFRESH = 16

# Friedman's log loss uses half the log-odds, with labels of -1 and 1. In log-odds, the first tree
# is 4 times a leaf's mean residual, and each later step is 8 times it before the learning rate.
_FIRST_STEP, _GRADIENT_STEP = 4.0, 8.0

# Margins (log-odds) are ranked in batches of rounds, with each round range-partitioned so that a
# range fits in one task.
_MARGINS_PER_SHUFFLE = 16_000_000
_MARGINS_PER_TASK = 4_000_000
_MARGINS_PER_RANGE = 100_000

_TREE_SCHEMA = (
    "tree int, prior double, predictors array<int>, "
    "cuts array<double>, gains array<double>, values array<double>, sets array<bigint>"
)


class TreeParams(NamedTuple):
    """Hyperparameters for growing trees. Each tree samples ``feature_share`` of the predictors.

    With ``is_newton``, leaf values are Newton steps starting from the prior log-odds. Otherwise
    they are Friedman's gradient steps starting from 0.
    """

    seed: int
    learning_rate: float
    max_depth: int
    feature_share: float
    rule: SplitParams
    is_newton: bool


class TrainingSet(NamedTuple):
    """Training data and its binning configuration.

    The columns are the features, ``watched`` (the validation flag), ``label`` and ``weight``.
    """

    cases: DataFrame
    grid: BinLayout
    rates: CodeValues
    n_fits: int

    def totals(self) -> tuple[float, float, bool]:
        """Return the training rows' positive weight, total weight and whether any weight is not 1."""
        agg_exprs = "sum(weight * label)", "sum(weight)", "bool_or(weight != 1)"
        return self.cases.filter("NOT watched").selectExpr(*agg_exprs).first()

    def binned(self, prior: float) -> closing:
        """Return a context manager for the binned, cached cases."""
        return closing(
            BinnedCases(self.cases, self.grid, self.rates, prior, self.n_fits)
        )


@dataclass(frozen=True, eq=False)
class TreeSum:
    """An additive tree ensemble: the prior log-odds plus the output of each tree."""

    prior: float
    trees: Sequence[Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match MLlib's ensemble API."""
        return len(self.trees)

    def scorer(self, code_values: CodeValues) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to probabilities on the executors."""
        model_kwargs = {
            "trees": self.trees,
            "prior": self.prior,
            "code_values": code_values,
        }
        return partial(tree_kernels.tree_risks, **model_kwargs, is_odds=True)

    def aucs(
        self,
        cases: DataFrame,
        n_predictors: int,
        code_values: CodeValues,
        n_fits: int = 1,
    ) -> tuple[AucHistory, AucHistory]:
        """Return the per-round AUC of the unflagged rows and of the flagged rows.

        ``cases`` must contain the features, a boolean flag and the label, in that order.
        """
        split_features, thresholds, _, _, category_sets = map(
            np.concatenate, zip(*self.trees, strict=True)
        )
        if category_sets.any():
            raise ValueError(
                "only boosters that order their categories can be rated by round"
            )
        used_thresholds = (
            thresholds[(split_features == idx) & np.isfinite(thresholds)]
            for idx in range(n_predictors)
        )
        grid = make_bin_grid(list(map(np.unique, used_thresholds)))
        trees = [
            _map_split_thresholds(
                t, lambda idx, threshold: grid.edges[idx].searchsorted(threshold)
            )
            for t in self.trees
        ]
        with closing(
            BinnedCases(cases, grid, code_values, self.prior, n_fits)
        ) as binned:
            return _add_trees_and_compute_aucs(binned, trees)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per tree."""
        rows = (
            (idx, self.prior, *(a.tolist() for a in tree))
            for idx, tree in enumerate(self.trees)
        )
        return create_local_dataframe(spark, rows, _TREE_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "TreeSum":
        """Deserialize ``to_table`` output. A missing ``sets`` column means no category-set splits."""
        if "sets" not in df.columns:
            df = df.selectExpr("*", "array_repeat(0L, size(cuts)) AS sets")
        rows = sorted(df.collect())
        return cls(rows[0].prior, [Tree(*map(np.array, row[2:])) for row in rows])


def fit_with_loss_early_stopping(
    train: TrainingSet, params: TreeParams, max_rounds: int
) -> TreeSum:
    """Boost until the validation loss, if any, stops decreasing or ``max_rounds`` is reached.

    The prior then calibrates the overall odds to the observed odds, which preserves the ranking.
    """
    positive_weight, total_weight, is_weighted = train.totals()
    trees, best_loss = [], np.inf
    with train.binned(0.0) as cases:
        for prev_stats, tree in _grow_trees(cases, train.grid, params, is_weighted):
            if trees and "loss" in prev_stats:
                if prev_stats["loss"] >= best_loss:
                    trees.pop()
                    break
                best_loss = prev_stats["loss"]
            expected_positives = prev_stats["risk"]
            if len(trees) == max_rounds:
                break
            trees.append(convert_bins_to_thresholds(tree, train.grid))
    return TreeSum(
        _smoothed_log_odds(positive_weight, total_weight)
        - _smoothed_log_odds(expected_positives, total_weight),
        trees,
    )


def fit_with_auc_early_stopping(
    train: TrainingSet,
    validation_df: DataFrame,
    params: TreeParams,
    patience: int,
    max_rounds: int,
) -> tuple[TreeSum, AucHistory]:
    """Boost until the validation AUC has not improved for ``patience`` rounds, up to ``max_rounds``.

    ``validation_df`` must have the same columns as the training cases. Returns the model with all
    its trees, and the validation AUC after each round.
    """
    positive_weight, total_weight, is_weighted = train.totals()
    prior, trees, aucs, best_round = (
        _smoothed_log_odds(positive_weight, total_weight),
        [],
        (),
        1,
    )
    with train.binned(prior) as cases, train._replace(cases=validation_df).binned(
        prior
    ) as validation_cases:
        tree_iter = (
            tree for _, tree in _grow_trees(cases, train.grid, params, is_weighted)
        )
        while len(trees) < (n_rounds := min(best_round + patience, max_rounds)):
            trees += islice(tree_iter, n_rounds - len(trees))
            aucs += _add_trees_and_compute_aucs(validation_cases, trees[len(aucs) :])[1]
            best_round = find_best_round(aucs)
    return (
        TreeSum(
            prior, [convert_bins_to_thresholds(tree, train.grid) for tree in trees]
        ),
        aucs,
    )


def find_best_round(aucs: AucHistory) -> int:
    """Return the first round (1-based) with the highest AUC, or 1 if a class is absent (no AUC)."""
    return 1 if aucs[0] is None else aucs.index(max(aucs)) + 1


def convert_bins_to_thresholds(tree: Tree, grid: BinLayout) -> Tree:
    """Convert a tree's splits from bin indices to thresholds on the unbinned feature values."""
    return _map_split_thresholds(
        tree, lambda feature_idx, bin_idx: grid.edges[feature_idx][int(bin_idx)]
    )


def _map_split_thresholds(tree: Tree, convert: Callable[[int, float], float]) -> Tree:
    has_threshold = np.isfinite(tree.cuts)
    thresholds = tree.cuts.copy()
    thresholds[has_threshold] = list(
        map(convert, tree.predictors[has_threshold], thresholds[has_threshold])
    )
    return tree._replace(cuts=thresholds)


def _smoothed_log_odds(positives: float, total: float) -> float:
    """Return the log-odds, adding 0.5 to each class so they stay finite with no positives."""
    return math.log((positives + 0.5) / (total - positives + 0.5))


def _grow_trees(
    cases: BinnedCases, grid: BinLayout, params: TreeParams, is_weighted: bool
) -> Iterator[tuple[dict, Tree]]:
    """Yield ``(stats, tree)`` indefinitely, with the ``gradient_sums`` of the preceding trees."""
    rng = np.random.default_rng(params.seed)
    n_features = len(grid.edges)
    n_sampled = max(round(params.feature_share * n_features), 1)
    grow_level = partial(tree_kernels.deepen, grid=grid, rule=params.rule, random=rng)
    options = {
        "starts": grid.starts,
        "is_newton": params.is_newton,
        "is_weighted": is_weighted,
    }
    gradient_sums = prepickle(partial(tree_kernels.gradient_sums, **options))
    base_step_size = params.learning_rate * (1 if params.is_newton else _GRADIENT_STEP)
    pending_trees, growing_trees, step_size = (
        [],
        [],
        base_step_size if params.is_newton else _FIRST_STEP,
    )
    while True:
        sampled_features = np.sort(rng.choice(n_features, n_sampled, replace=False))
        growing_trees.append(tree_kernels.init_tree(sampled_features))
        compute_stats = partial(
            gradient_sums, trees=pending_trees, saplings=growing_trees
        )
        stats = reduce_partial_results(
            cases.blocks.mapPartitions(compute_stats), tree_kernels.add_up
        )
        cases.release_replaced()
        end_offsets = np.cumsum(
            [(len(t.is_open), t.is_open.sum()) for t in growing_trees], axis=0
        )
        leaf_stats, histograms = map(
            np.hsplit, (stats["leaves"], stats["cells"]), end_offsets.T
        )
        growing_trees = list(map(grow_level, growing_trees, leaf_stats, histograms))
        if len(growing_trees) >= params.max_depth:
            tree = growing_trees.pop(0).tree
            pending_trees.append(tree._replace(values=step_size * tree.values))
            step_size = base_step_size
            yield stats, pending_trees[-1]
        if len(pending_trees) == _TREES_PER_REFRESH:
            cases.advance(pending_trees)
            pending_trees = []


def _add_trees_and_compute_aucs(
    cases: BinnedCases, trees: Sequence[Tree]
) -> tuple[AucHistory, AucHistory]:
    """Apply trees to the cached margins and return the exact training and validation AUC per tree."""
    batch_size = max(_MARGINS_PER_SHUFFLE // max(cases.n_cases, 1), _TREES_PER_REFRESH)
    negatives = defaultdict(int)
    positives = defaultdict(int)
    pair_scores = defaultdict(int)
    for start in range(0, len(trees), batch_size):
        for (is_validation, tree_idx, _), counts in _ranked(
            cases, trees[start : start + batch_size]
        ):
            key, (n_negatives, n_positives, range_score) = (
                is_validation,
                start + tree_idx,
            ), counts
            pair_scores[key] += range_score + 2 * n_positives * negatives[key]
            negatives[key] += n_negatives
            positives[key] += n_positives

    def compute_auc(*key: int) -> float | None:
        n_pairs = negatives[key] * positives[key]
        return pair_scores[key] / (2 * n_pairs) if n_pairs else None

    return tuple(
        tuple(compute_auc(is_validation, idx) for idx in range(len(trees)))
        for is_validation in (False, True)
    )


def _ranked(cases: BinnedCases, trees: Sequence[Tree]) -> list[tuple]:
    """Apply trees to the cached margins and return ``count_wins`` per tree and range, ascending."""
    bounds = np.zeros((len(trees), 0))
    if (n_ranges := math.ceil(cases.n_cases / _MARGINS_PER_RANGE)) > 1:
        compute_bounds = partial(
            tree_kernels.range_bounds, trees=trees, n_ranges=n_ranges
        )
        bounds = cases.blocks.map(compute_bounds).first()
    key_by_range = partial(tree_kernels.margins_by_range, trees=trees, bounds=bounds)
    n_partitions = max(cases.n_tasks, cases.n_cases * len(trees) // _MARGINS_PER_TASK)
    counts_rdd = (
        cases.blocks.flatMap(key_by_range)
        .groupByKey(n_partitions)
        .mapValues(tree_kernels.count_wins)
    )
    counts = sorted(counts_rdd.collect())
    counts_rdd.cleanShuffleDependencies()
    cases.release_replaced()
    cases.advance(trees)
    return counts
