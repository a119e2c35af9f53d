"""Tests for joining, blending, comparing and adjusting score tables."""

import pytest

from riskloom.operators.scores import (
    Adjustment,
    adjust_scores,
    attach_labels,
    blend_mean,
    classify,
    compare_scorer_keys,
    join_predictions,
)
from tests.support import collect_by_key

PREDICTIONS_SCHEMA = "case_id bigint, preds double"


def test_predictions_are_joined_by_case_id_not_row_position(table):
    cases_df = table(
        "case_id bigint, week_num bigint, target bigint", [(2, 7, None), (1, 3, 1)]
    )
    out_of_fold_df = table(PREDICTIONS_SCHEMA, [(1, 0.1)])
    test_df = table(PREDICTIONS_SCHEMA, [(2, 0.2)])
    labelled_df = attach_labels(out_of_fold_df.union(test_df), cases_df)
    other_preds_df = table(PREDICTIONS_SCHEMA, [(3, 0.9), (2, 0.8), (1, 0.7)])
    joined_df = join_predictions([labelled_df, other_preds_df]).select(
        "case_id", "week_num", "preds1", "preds2"
    )
    assert sorted(joined_df.collect()) == [(1, 3, 0.1, 0.7), (2, 7, 0.2, 0.8)]


def test_blend_ignores_nulls_and_stays_within_member_score_range(table):
    rows = [(1, 0.1, 0.1, 0.1), (2, 0.25, None, 0.75), (3, None, None, None)]
    scores_df = table("case_id bigint, a double, b double, c double", rows)
    blended = collect_by_key(classify(blend_mean(scores_df, ["a", "b", "c"])))
    assert [blended[case_id][-2:] for case_id in (1, 2, 3)] == [
        (0.1, 0),
        (0.5, 1),
        (None, None),
    ]


def test_scores_are_lowered_only_when_gate_is_below_threshold(table):
    rows = [(0.5, 0.9), (0.05, 0.9), (0.5, 0.977), (0.5, None), (None, 0.9)]
    scores_df = table("old_score double, gate double", rows)
    adjusted = adjust_scores(scores_df, Adjustment(0.977, 0.072, 0.0001)).collect()
    assert [row.score for row in adjusted] == [
        pytest.approx(0.428),
        0.0001,
        0.5,
        0.5,
        None,
    ]
    assert [row.adjusted for row in adjusted] == [True, True, False, False, False]


def test_scorer_comparison_includes_pairs_with_disjoint_keys(table):
    rows = [("a", 1), ("a", 1), ("B", 1), ("c", 2), ("c", 3)]
    scores_df = table("scorer string, case_id bigint", rows)
    assert sorted(compare_scorer_keys(scores_df).collect()) == [
        ("B", "a", 1, 0, 0, True),
        ("B", "c", 0, 1, 2, False),
        ("a", "c", 0, 1, 2, False),
    ]
    assert compare_scorer_keys(scores_df.filter("scorer = 'a'")).isEmpty()


def test_scorer_comparison_scales_to_1000_scorers(spark):
    scores_df = spark.range(2000).selectExpr(
        "string(id % 1000) AS scorer", "id % 3 AS case_id"
    )
    summary_df = compare_scorer_keys(scores_df).selectExpr(
        "count(*)", "count_if(same_keys)", "min(n_both)"
    )
    assert summary_df.first() == (1000 * 999 // 2, 334 * 333 // 2 + 333 * 332, 1)
