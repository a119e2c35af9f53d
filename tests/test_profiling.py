"""Tests for data profiling, input validation and feature pruning rules."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.operators.profile import (
    check_model_input,
    describe_counts,
    null_profile,
    number_counts,
)
from riskloom.operators.pruning import (
    compute_cardinalities,
    detect_coverage_shift,
    drop_rejected_features,
    is_within_null_limit,
    check_feature_coverage,
    check_feature_quality,
    compute_null_shares,
)
from riskloom.operators.reshape import select_features
from riskloom.plans.profiling.jobs import (
    approx_distinct_counts,
    approx_numeric_quartiles,
)


def read_stored_values(data_dir, row):
    column = pq.read_table(f"{data_dir}/{row.table_name}.parquet")[row.column_name]
    values = column.drop_null().to_numpy()
    return values[np.isfinite(values)] if values.dtype == float else values


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, awkward_dir):
    rows = approx_numeric_quartiles(spark, awkward_dir).collect()
    assert len(rows) == 32
    for row in rows:
        values = read_stored_values(awkward_dir, row)
        assert row.n_values == len(values)
        tolerance = 0.001 * len(values) + 1
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_tolerance(spark, awkward_dir):
    rows = approx_distinct_counts(spark, awkward_dir).collect()
    assert len(rows) == 75
    for row in rows:
        values = read_stored_values(awkward_dir, row)
        assert row.n_values == len(values)
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_empty_table_profile_has_one_row_per_column(table):
    empty_df = table("x double, kind string", [])
    assert null_profile(empty_df).collect() == [
        ("x", "double", 0, 2, 0, None, 0),
        ("kind", "string", 0, 2, 0, None, 0),
    ]
    stats_df = describe_counts(number_counts(empty_df), ["column_name"])
    assert stats_df.collect() == [("x", 0, *[None] * 7)]
    assert compute_cardinalities(empty_df).collect() == [("kind", 0, True)]
    assert [row.kept for row in check_feature_quality(empty_df, 0.95).collect()] == [
        True,
        True,
    ]
    shift_df = detect_coverage_shift(empty_df.selectExpr("x", "0 AS target"))
    assert shift_df.collect() == [("x", 0, 0, False, False, False)]


def test_profile_is_empty_without_eligible_columns(table):
    keys_only_df = table("case_id bigint", [(1,)])
    assert (
        number_counts(keys_only_df).isEmpty()
        and compute_cardinalities(keys_only_df).isEmpty()
    )


def test_input_validation_counts_each_violation_type(table, caplog):
    schema = "case_id bigint, week_num bigint, target bigint, x int"
    rows = [(1, 0, 0, 1), (1, 0, 1, 1), (None, 0, None, 1), (2, None, 7, 1)]
    assert check_model_input(table(schema, rows)).first() == (
        4,
        2,
        1,
        2,
        1,
        1,
        1,
        1,
        1,
        False,
    )
    assert check_model_input(table(schema, rows[:1])).first().is_valid
    for reserved_col in ("case_id", "week_num", "target"):
        assert (
            not check_model_input(table(schema, rows[:1]).drop(reserved_col))
            .first()
            .is_valid
        )
        assert reserved_col in caplog.text


def test_keeps_column_with_null_share_at_threshold(table):
    rows = [(None, 1 if i == 0 else None, None) for i in range(20)]
    cases_df = table("target bigint, at_limit int, empty int", rows)
    null_shares_df = compute_null_shares(cases_df).withColumn(
        "kept", is_within_null_limit(0.95)
    )
    for checks_df in (null_shares_df, check_feature_quality(cases_df, 0.95)):
        assert drop_rejected_features(cases_df, checks_df).columns == [
            "target",
            "at_limit",
        ]


def test_null_counts_towards_cardinality(table):
    rows = [("a", "a", str(n), str(n), 0) for n in range(200)] + [
        ("a", None, "0", None, 0)
    ]
    cases_df = table(
        "one string, one_and_null string, full string, too_many string, zero int", rows
    )
    for checks_df in (
        compute_cardinalities(cases_df),
        check_feature_quality(cases_df, 0.95),
    ):
        assert drop_rejected_features(cases_df, checks_df).columns == [
            "one_and_null",
            "full",
            "zero",
        ]


def test_each_coverage_rule_drops_expected_features(table):
    train_rows = [(0, 1, 1, 1)] * 100
    test_rows = [(None, None, 1 if i < 2 else None, 1) for i in range(11)]
    cases_df = table(
        "target bigint, gone int, thin int, steady int", train_rows + test_rows
    )
    for rule, expected in {
        "empty": ["thin", "steady"],
        "rate": ["steady"],
        "count": [],
    }.items():
        assert drop_rejected_features(
            cases_df, check_feature_coverage(cases_df, rule)
        ).columns == ["target", *expected]


def test_select_features_matches_exact_names_and_keeps_reserved_columns(table):
    cases_df = table("b int, case_id bigint, a int, c int, target bigint", [])
    selected_df = select_features(
        cases_df, keep=["a", "b", "C", "unknown"], drop=["b", "target"]
    )
    assert selected_df.columns == ["case_id", "a", "target"]
