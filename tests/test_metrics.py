"""Tests for evaluation metrics against hand-computed and brute-force reference values."""

import math
import random

import pytest

from riskloom.equivalent_sql import render_equivalent_sql
from riskloom.metrics.ranking import (
    compute_average_precision,
    compute_roc_auc,
    compute_roc_curve,
)
from riskloom.metrics.stability import compute_stability
from riskloom.plans.evaluation.jobs import approx_ranking_areas
from tests.support import collect_by_key, pairwise_auc, run_sql

VALID_OUTCOMES = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)]
INVALID_OUTCOMES = [(None, 0.9), (2, 0.9), (1, None), (1, math.nan), (0, math.inf)]


@pytest.fixture
def scored(table):
    return table("target bigint, preds double", VALID_OUTCOMES + INVALID_OUTCOMES)


def test_ranking_metrics_handle_tied_scores(scored):
    assert compute_roc_auc(scored).first() == (2, 2, 0.875, 0.75)
    assert compute_average_precision(scored).first() == pytest.approx((0.5, 5 / 6))
    assert sorted(compute_roc_curve(scored).collect()) == [
        (0.1, 2, 2, 1.0, 1.0),
        (0.4, 2, 1, 1.0, 0.5),
        (0.8, 1, 0, 0.5, 0.0),
    ]


def test_metrics_are_null_for_single_class_or_empty_input(scored):
    assert compute_roc_auc(scored.filter("target = 0")).first() == (0, 2, None, None)
    empty_df = scored.limit(0).selectExpr("*", "0 AS week_num")
    assert compute_stability(empty_df).collect() == [(0, None, None, None, None)]


def test_grouped_auc_matches_brute_force_across_range_partitions(table, as_if_large):
    rng = random.Random(6)
    groups = ["hot"] * 6 + ["a", None]
    rows = [
        (rng.choice(groups), label, round(rng.gauss(label), rng.choice([0, 5])))
        for label in (int(rng.random() < 0.2) for _ in range(3_000))
    ]
    cases_df = table("g string, y int, s double", rows)
    for scored_df in (cases_df, cases_df.selectExpr("g", "y", "exp(s) AS s")):
        results = collect_by_key(
            compute_roc_auc(scored_df, ["g"], score="s", label="y"), "g"
        )
        assert set(results) == {"hot", "a", None}
        for group, result in results.items():
            _, labels, scores = zip(
                *(row for row in rows if row[0] == group), strict=True
            )
            assert result.auc == pytest.approx(pairwise_auc(labels, scores))


def test_stability_skips_single_class_weeks_without_index_gaps(table):
    outcomes_by_week = {
        0: [(0, 0.1), (1, 0.9)],
        1: [(0, 0.5)],
        5: VALID_OUTCOMES,
        9: [(0, 0.3), (1, 0.3)],
    }
    rows = [
        (week, *outcome)
        for week, outcomes in outcomes_by_week.items()
        for outcome in outcomes
    ]
    cases_df = table("week_num bigint, target bigint, preds double", rows)
    expected = (3, 1.75 / 3, -0.5, 0.117851, -43.475592)
    assert compute_stability(cases_df).first() == pytest.approx(expected, abs=1e-6)
    assert compute_stability(cases_df.filter("week_num < 5")).first() == (
        1,
        1.0,
        None,
        None,
        None,
    )


def test_approx_ranking_areas_are_within_tolerance_even_for_clustered_scores(
    spark, awkward_dir
):
    exact_sql = f"""
        SELECT * FROM ({render_equivalent_sql("roc_auc")})
        JOIN ({render_equivalent_sql("average_precision")}) USING (scorer)
    """
    exact_rows = run_sql(exact_sql, awkward_dir).to_pylist()
    estimates = collect_by_key(approx_ranking_areas(spark, awkward_dir), "scorer")
    assert len(estimates) == len(exact_rows) and {"crowded", "lonely"} <= set(estimates)
    for expected in exact_rows:
        estimate = estimates[expected["scorer"]]
        assert estimate.n_cases == expected["n_defaults"] + expected["n_repaid"]
        if expected["auc"] is None:
            assert (estimate.auc, estimate.pr_area) == (None, None)
        else:
            assert estimate.auc == pytest.approx(expected["auc"], abs=0.005)
            assert estimate.pr_area == pytest.approx(
                expected["average_precision"], abs=0.02
            )
