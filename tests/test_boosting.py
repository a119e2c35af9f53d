"""Tests for gradient boosting on cached bins, checked against NumPy reference results."""

import gc
import uuid
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark import cloudpickle

from riskloom.distributed.actions import create_local_dataframe
from riskloom.functions import kernels, tree_kernels
from riskloom.models import binning, boosting
from riskloom.models.fitted import load_models, save_models
from riskloom.models.inputs import ModelInput
from riskloom.models.learners import HistogramBooster, EarlyStoppingBooster
from riskloom.models.validation import predict_ensemble
from tests.support import pairwise_auc

SCHEMA = "case_id bigint, week_num bigint, target bigint, risk double, noise double, kind string"


def make_synthetic_input(spark, n_cases: int = 1_500) -> ModelInput:
    """Generate cases where defaults correlate with high ``risk`` and every third ``kind``."""
    rng, rows = np.random.default_rng(3), []
    for key in range(n_cases):
        (risk, noise, error), kind = rng.normal(size=3), rng.integers(9)
        rows.append(
            (
                key,
                0,
                int(risk + 2 * (kind % 3 == 1) + error > 2),
                risk,
                noise,
                f"k{kind}",
            )
        )
    return ModelInput.from_features(
        create_local_dataframe(spark, rows, SCHEMA).coalesce(2)
    )


def collect_arrays(data: ModelInput) -> tuple[np.ndarray, ...]:
    rows = (
        data.cases.orderBy("case_id")
        .select("features", "target", data.weight)
        .collect()
    )
    return tuple(map(np.array, zip(*rows, strict=True)))


@pytest.fixture
def data(spark, monkeypatch) -> ModelInput:
    """Return synthetic input that is split across several tasks to simulate a large dataset."""
    monkeypatch.setattr(binning, "_MIN_CASES_PER_TASK", 500)
    return make_synthetic_input(spark)


def test_histograms_match_brute_force_sums():
    rng = np.random.default_rng(1)
    bins = rng.integers(4, size=(3, 500), dtype=np.uint8)
    labels = rng.integers(2, size=500)
    block = False, bins, np.array([labels, np.ones(500)]), np.zeros(500)
    nodes = (
        np.arange(3),
        np.array([0.0, 1.0, 2.0]),
        np.ones(3),
        np.zeros(4),
        np.array([0, 0, 5]),
    )
    tree = tree_kernels.Tree(*nodes)
    is_open = np.array([True, False, True, True])
    growing_trees = [tree_kernels.GrowingTree(tree, np.arange(3), is_open)]
    offsets = np.arange(4) * 4
    [sums] = tree_kernels.gradient_sums(
        [block, block], [], growing_trees, offsets, True, False
    )
    leaves = np.where(bins[0] > 0, 2 + np.isin(bins[2], (0, 2)), bins[1] > 1)
    assert tree.leaves(bins.T).tolist() == leaves.tolist()
    terms = np.array([0.5 - labels, np.full(500, 0.25), np.ones(500)])
    cells = np.hstack([np.eye(4)[column] for column in bins])
    expected = np.einsum("tn,nl,nc->tlc", terms, np.eye(4)[leaves][:, is_open], cells)
    np.testing.assert_array_equal(sums["cells"], 2 * expected)


@pytest.mark.parametrize("weighted", [False, True])
def test_leaf_values_are_gradient_steps_on_residuals(data, weighted):
    data = data.with_class_weights() if weighted else data
    model = (
        HistogramBooster(seed=1, max_rounds=20, max_depth=3, stop_early=False)
        .fit(data)
        .model
    )
    matrix, labels, weights = collect_arrays(data)
    margins = np.zeros(len(labels))
    for rate, tree in zip([4] + [0.4] * 19, model.trees, strict=True):
        leaves, residuals = tree.leaves(matrix), labels - 1 / (1 + np.exp(-margins))
        residual_sums, weight_sums = (
            np.bincount(leaves, weights * term)[leaves] for term in (residuals, 1)
        )
        np.testing.assert_allclose(
            tree.values[leaves], rate * residual_sums / weight_sums, atol=1e-5
        )
        assert np.bincount(leaves)[leaves].min() >= 20
        margins += tree.values[leaves]


def test_categorical_split_on_arbitrary_levels_survives_save_and_load(
    spark, table, tmp_path
):
    rows = [
        (key, 0, int(key % 9 in (1, 4, 8)), 0.0, None, f"k{key % 9}")
        for key in range(900)
    ]
    data = ModelInput.from_features(table(SCHEMA, rows))
    save_models(
        spark, [HistogramBooster(1, max_rounds=1, max_depth=1).fit(data)], str(tmp_path)
    )
    scores = predict_ensemble(data.cases, load_models(spark, str(tmp_path))).toPandas()
    assert pairwise_auc(scores.target, scores.score) == 1


def test_stops_early_when_validation_loss_stops_improving(data):
    train, validation = (
        replace(data, cases=data.cases.where(f"case_id % 2 = {n}")) for n in (0, 1)
    )
    learner = HistogramBooster(seed=1, learning_rate=0.5, max_rounds=15, max_depth=4)
    full_model = replace(learner, stop_early=False).fit(train).model
    matrix, labels, _ = collect_arrays(validation)
    margins = np.cumsum(
        [tree.values[tree.leaves(matrix)] for tree in full_model.trees], axis=0
    )
    losses = (np.logaddexp(0, margins) - labels * margins).sum(axis=1)
    early_stopped_trees = learner.fit(train, validation.cases).model.trees
    assert len(early_stopped_trees) == np.flatnonzero(np.diff(losses) >= 0)[0] + 1


def test_per_round_auc_is_exact_across_range_partitions_and_shuffles(data, monkeypatch):
    learner = EarlyStoppingBooster(
        seed=1, max_rounds=7, max_depth=2, keep_all_rounds=True
    )
    booster = learner.fit(data)
    monkeypatch.setattr(boosting, "_MARGINS_PER_RANGE", 200)
    monkeypatch.setattr(boosting, "_MARGINS_PER_SHUFFLE", 1)
    monkeypatch.setattr(boosting, "_TREES_PER_REFRESH", 2)
    monkeypatch.setattr(binning, "_UPDATES_PER_CHECKPOINT", 2)
    cases_df = data.cases.selectExpr("features", "case_id % 2 = 1", "double(target)")
    curves = booster.model.aucs(cases_df, len(data.predictors), booster.code_values)
    matrix, labels, _ = collect_arrays(data)
    for n_trees, aucs in enumerate(zip(*curves, strict=True), start=1):
        truncated_model = replace(booster.model, trees=booster.model.trees[:n_trees])
        scores = truncated_model.scorer(booster.code_values)(matrix)
        expected = [
            pairwise_auc(labels[split::2], scores[split::2]) for split in (0, 1)
        ]
        assert aucs == pytest.approx(expected, abs=1e-12)
    assert n_trees == 7


def test_early_stopping_booster_ranks_each_round_once(data, monkeypatch):
    original_ranked = boosting._ranked
    batch_sizes = []
    monkeypatch.setattr(
        boosting,
        "_ranked",
        lambda c, t: batch_sizes.append(len(t)) or original_ranked(c, t),
    )
    learner = EarlyStoppingBooster(seed=1, max_rounds=12, max_depth=3, patience=5)
    aucs = learner.fit(data, data.cases).watched_aucs
    assert len(batch_sizes) > 1 and sum(batch_sizes) == len(aucs)


@pytest.mark.parametrize("is_newton", [False, True])
@pytest.mark.parametrize("histogram_cost", [1, 1_000, 10_000])
def test_growing_trees_share_one_exact_histogram_pass(
    monkeypatch, is_newton, histogram_cost
):
    rng = np.random.default_rng(2)
    n_cases = 4_000
    offsets = np.arange(8) * 4
    bins = rng.integers(4, size=(7, n_cases), dtype=np.uint8)
    labels = rng.integers(2, size=n_cases)
    growing_trees = []
    for n in (7, 3, 1, 0):
        splits = rng.integers(7, size=n), rng.integers(3, size=n) * 1.0, np.ones(n)
        tree = tree_kernels.Tree(*splits, np.zeros(n + 1), np.zeros(n, int))
        growing_trees.append(
            tree_kernels.GrowingTree(tree, np.arange(7), np.arange(n + 1) != 2)
        )
    sums_by_cell = tree_kernels._sums_by_cell
    n_recounted = []
    monkeypatch.setattr(tree_kernels, "_CASES_PER_HISTOGRAM", histogram_cost)
    monkeypatch.setattr(
        tree_kernels,
        "_sums_by_cell",
        lambda *args: n_recounted.append(len(args[2])) or sums_by_cell(*args),
    )
    block = False, bins, np.array([labels, np.ones(n_cases)]), np.zeros(n_cases)
    [sums] = tree_kernels.gradient_sums(
        [block], [], growing_trees, offsets, is_newton, False
    )
    terms = np.array(
        [0.5 - labels, *[np.full(n_cases, 0.25)] * is_newton, np.ones(n_cases)]
    )
    leaves = np.hstack(
        [
            np.eye(len(is_open))[tree.leaves(bins.T)][:, is_open]
            for tree, _, is_open in growing_trees
        ]
    )
    cells = np.hstack([np.eye(4)[column] for column in bins])
    np.testing.assert_array_equal(
        sums["cells"], np.einsum("tn,nl,nc->tlc", terms, leaves, cells)
    )
    assert len(n_recounted) == 1 and (n_recounted[0] == 0) == (histogram_cost == 1)


@pytest.mark.parametrize("n_cases", [0, 1, 1_003])
def test_bitmask_leaf_assignment_matches_tree_traversal(n_cases):
    rng = np.random.default_rng(4)
    bins = rng.integers(63, size=(5, n_cases), dtype=np.uint8)
    bitsets = rng.choice([0, 0, 0, 5, 2**15 + 9, 2**62 + 2**40 - 1], size=63)
    thresholds = np.where(bitsets > 0, np.inf, rng.integers(62, size=63))
    tree = tree_kernels.Tree(
        rng.integers(5, size=63), thresholds, np.ones(63), np.zeros(64), bitsets
    )
    assert tree.binned_leaves(bins).tolist() == tree.leaves(bins.T).tolist()


def test_histograms_handle_max_bin_count_alongside_constant_predictors():
    rng = np.random.default_rng(5)
    n_bins = np.array([256, 1, 128, 2, 1])
    bins = rng.integers(n_bins[:, np.newaxis], size=(5, 3_000)).astype(np.uint8)
    slots = rng.integers(300, size=3_000)
    values = rng.integers(9, size=3_000) * 1.0
    offsets = np.r_[0, n_bins.cumsum()]
    recount_indices = np.zeros(0, int)
    expected = np.zeros((300, offsets[-1]))
    np.add.at(
        expected, (slots, bins + offsets[:-1, np.newaxis]), np.tile(values, (5, 1))
    )
    actual = tree_kernels._sums_by_cell(
        bins, values, recount_indices, slots, 300, offsets
    )
    np.testing.assert_array_equal(actual, expected)


def test_gradient_pass_leaves_few_gc_tracked_objects_on_worker(spark):
    def count_tracked_objects(_) -> int:
        gc.unfreeze()
        list(tree_kernels.gradient_sums([], [], [], np.arange(2), False, False))
        return len(gc.get_objects())

    [n_objects] = (
        spark.sparkContext.parallelize([0], 1).map(count_tracked_objects).collect()
    )
    assert n_objects < 20_000


def test_only_cases_in_small_groups_are_recounted(monkeypatch):
    rng = np.random.default_rng(6)
    n_cases = 30_000
    offsets = np.arange(6) * 32
    bins = rng.integers(32, size=(5, n_cases), dtype=np.uint8)
    bins[3:] = np.where(rng.random((2, n_cases)) < 0.98, bins[:2], bins[3:])
    labels = rng.integers(2, size=n_cases)
    growing_trees = []
    for predictors_by_depth, thresholds in (
        ([0, 1, 2, 0, 1], [15, 15, 15, 7, 7]),
        ([3, 4, 2, 3, 4], [15] * 5),
    ):
        predictors, thresholds = (
            np.repeat(x, 2 ** np.arange(5)) for x in (predictors_by_depth, thresholds)
        )
        tree = tree_kernels.Tree(
            predictors, thresholds * 1.0, np.ones(31), np.zeros(32), 0 * thresholds
        )
        growing_trees.append(
            tree_kernels.GrowingTree(tree, np.arange(5), np.ones(32, bool))
        )
    sums_by_cell = tree_kernels._sums_by_cell
    n_recounted = []
    monkeypatch.setattr(tree_kernels, "_CASES_PER_HISTOGRAM", 800)
    monkeypatch.setattr(
        tree_kernels,
        "_sums_by_cell",
        lambda *args: n_recounted.append(len(args[2])) or sums_by_cell(*args),
    )
    block = False, bins, np.array([labels, np.ones(n_cases)]), np.zeros(n_cases)
    [sums] = tree_kernels.gradient_sums(
        [block], [], growing_trees, offsets, False, False
    )
    expected = np.zeros((2, 64, offsets[-1]))
    for leaf_offset, (tree, _, _) in zip((0, 32), growing_trees, strict=True):
        for cells in bins + offsets[:-1, np.newaxis]:
            for histogram, term in zip(expected, (0.5 - labels, 1), strict=True):
                np.add.at(histogram, (leaf_offset + tree.leaves(bins.T), cells), term)
    np.testing.assert_array_equal(sums["cells"], expected)
    assert 0 < n_recounted[0] < n_cases / 10


def test_scoring_evaluates_each_distinct_split_once(monkeypatch):
    rng, trees = np.random.default_rng(7), []
    matrix = np.c_[
        rng.integers(8, size=(999, 2)), rng.choice([-1e30, -0.5, 0.25, 3], 999)
    ]
    for predictors in rng.integers(3, size=(40, 15)):
        bitsets = np.where(predictors < 2, rng.integers(1, 256, size=15), 0)
        thresholds = np.where(bitsets > 0, np.inf, rng.choice([-1e30, -0.5, 0.25], 15))
        trees.append(
            tree_kernels.Tree(
                predictors, thresholds, np.ones(15), rng.random(16) / 40, bitsets
            )
        )
    expected = sum(tree.values[tree.leaves(matrix)] for tree in trees)
    packbits, mask_sizes = np.packbits, []
    monkeypatch.setattr(
        np, "packbits", lambda mask: mask_sizes.append(len(mask)) or packbits(mask)
    )
    np.testing.assert_array_equal(
        tree_kernels.tree_risks(matrix, trees, 0.0, {}, False), expected
    )
    splits = {
        split for t in trees for split in zip(t.predictors, t.cuts, t.sets, strict=True)
    }
    assert mask_sizes == [999] * len(splits)


def test_prepickled_function_is_serialized_only_once():
    reduce_calls = []

    class Offset:
        def __reduce__(self):
            return reduce_calls.append(1) or (int, (5,))

    func = kernels.prepickle(partial(sum, start=Offset()))
    assert [cloudpickle.loads(cloudpickle.dumps(func))([n]) for n in range(3)] == [
        5,
        6,
        7,
    ]
    assert len(reduce_calls) == 1
