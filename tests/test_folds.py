"""Tests that folds are balanced, deterministic and, where requested, grouped by week."""

from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators.folds import (
    BalancedWeekFolds,
    ShuffledFolds,
    assign_periods_to_folds,
    class_weights,
)
from riskloom.plans.folds.jobs import shuffled_folds, stratified_folds


@pytest.fixture
def cases(spark):
    target_expr = "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 7 = 0 THEN 1 WHEN id = 1 THEN 5 ELSE 0 END"
    return spark.range(1_003).selectExpr(
        "id AS case_id", "id DIV 50 AS week_num", f"{target_expr} AS target"
    )


@pytest.mark.parametrize("job", [shuffled_folds, stratified_folds])
def test_folds_are_balanced_and_independent_of_id_and_week(job, spark, awkward_dir):
    base_pdf = pd.read_parquet(f"{awkward_dir}/case_base.parquet").query(
        "target in (0, 1)"
    )
    folds_pdf = (
        job(spark, awkward_dir)
        .toPandas()
        .merge(base_pdf, on=["case_id", "target"], validate="1:1")
    )
    fold_size, remainder = divmod(len(base_pdf), 5)
    assert Counter(folds_pdf.fold) == {
        fold: fold_size + (fold < remainder) for fold in range(5)
    }
    assert abs(folds_pdf.fold.corr(folds_pdf.week_num)) < 0.1
    fold_diffs = folds_pdf.sort_values("case_id").fold.diff() % 5
    assert fold_diffs.value_counts(normalize=True).max() < 0.25


def test_stratified_folds_are_balanced_within_each_class(cases, as_if_large):
    folds_pdf = ShuffledFolds(4, seed=1, stratified=True).assign(cases).toPandas()
    assert folds_pdf.fold.isna().equals(~folds_pdf.target.isin([0, 1]))
    sizes = pd.crosstab(folds_pdf.fold, folds_pdf.target)
    assert sizes.shape == (4, 2) and (sizes.max() - sizes.min()).max() <= 1


@pytest.mark.parametrize("n_cases", [0, 3, 9])
def test_uses_first_folds_when_fewer_cases_than_folds(cases, n_cases):
    subset_df = cases.where(f"case_id < {n_cases}")
    assignments = (
        ShuffledFolds(10, seed=1, stratified=True).assign(subset_df).dropna().collect()
    )
    assert sorted(row.fold for row in assignments) == list(range(max(n_cases - 2, 0)))


def test_folds_depend_on_seed_but_not_partitioning(cases, as_if_large):
    def assign_folds(df, seed):
        return set(ShuffledFolds(5, seed).assign(df).collect())

    assert (
        assign_folds(cases, 1)
        == assign_folds(cases.repartition(3, "week_num"), 1)
        != assign_folds(cases, 2)
    )


def test_week_folds_keep_weeks_intact_and_skip_unlabelled_cases(cases):
    folds_pdf = BalancedWeekFolds(5).assign(cases).toPandas()
    assert len(folds_pdf) == 1_003 and folds_pdf.fold.isna().equals(
        ~folds_pdf.target.isin([0, 1])
    )
    assert folds_pdf.groupby("week_num").fold.nunique().max() == 1


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 50), st.integers(0, 5)), max_size=30),
    st.integers(2, 5),
)
def test_period_assignment_is_complete_and_order_independent(sizes, n_folds):
    counts = [(period, *size) for period, size in enumerate(sizes)]
    assignments = assign_periods_to_folds(counts, n_folds)
    assert assignments == assign_periods_to_folds(counts[::-1], n_folds)
    assert set(assignments) == set(range(len(sizes))) and set(
        assignments.values()
    ) <= set(range(n_folds))


def test_prior_odds_are_null_for_single_class(cases):
    assert class_weights(cases.where("target = 1")).collect() == [
        (1, 129, 1.0, 0.5, None)
    ]
