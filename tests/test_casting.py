"""Tests for name-based casting, numeric downcasting and unions of mismatched schemas."""

import math
from datetime import date, datetime
from itertools import permutations

import pytest

from riskloom.operators.casting import (
    cast_by_suffix,
    downcast_numeric,
    flags_to_int,
    rejected_values,
)
from riskloom.operators.unions import union_relaxed, union_train_test


def test_cast_is_case_insensitive_and_prefers_exact_names_over_suffixes(table):
    raw_df = table(
        "case_id int, WEEK_NUM int, month_num bigint, target int, date_decision string, "
        "pay_1A bigint, late_2p string, kind_3M int, seen_4D timestamp_ntz, other_5l boolean",
        [
            (
                1,
                2,
                202201,
                0,
                "2022-01-03",
                10,
                "4.5",
                7,
                datetime(2022, 1, 1, 23, 30),
                True,
            )
        ],
    )
    typed_df = cast_by_suffix(raw_df)
    assert [dtype for _, dtype in typed_df.dtypes] == (
        "bigint bigint bigint int date double double string date boolean".split()
    )
    assert typed_df.first()[4:9] == (date(2022, 1, 3), 10.0, 4.5, "7", date(2022, 1, 1))


def test_rejects_malformed_and_invalid_dates(table):
    # Synthetic examples of corrupted dates.
    invalid = [
        "",
        "unknown",
        "2021-02-30",
        "0000-00-00",
        "0000-01-01",
        "31.12.2020",
        "2021-1-5",
    ]
    invalid += ["2021", " 2021-01-05", "2021-01-05\n", "2021-01-05T00:00", "٢٠٢١-٠١-٠٥"]
    raw_df = table(
        "case_id bigint, x_1d string", enumerate([*invalid, "2020-02-29", None])
    )
    assert [row.x_1d for row in cast_by_suffix(raw_df).dropna().collect()] == [
        date(2020, 2, 29)
    ]
    assert [
        row.raw_value for row in sorted(rejected_values(raw_df).collect())
    ] == invalid


def test_rejected_values_include_case_id_and_column_name(table):
    raw_df = table(
        "case_id bigint, x_1a double, y_2l double, z_3p string",
        [(1, math.nan, -math.inf, "1"), (2, None, 1.0, "soon"), (3, 0.0, None, None)],
    )
    assert sorted(rejected_values(raw_df).collect()) == [
        (1, "x_1a", "NaN"),
        (1, "y_2l", "-Infinity"),
        (2, "z_3p", "soon"),
    ]
    assert rejected_values(raw_df.select("case_id")).isEmpty()


def test_downcast_types_strictly_contain_value_range(table):
    df = table(
        "a bigint, b bigint, c bigint, d bigint, e bigint, f double, g double, h string",
        [
            (0, 0, -128, 0, None, 0.1, 0.0, "x"),
            (126, 127, 0, 2**62 + 1, None, math.inf, 1e39, "y"),
        ],
    )
    downcast_df = downcast_numeric(df)
    assert [dtype for _, dtype in downcast_df.dtypes] == (
        "tinyint smallint smallint bigint bigint float double string".split()
    )
    assert max(downcast_df.collect()) == (126, 127, 0, 2**62 + 1, None, None, 1e39, "y")


def test_flags_to_int_preserves_nulls(table):
    flags_df = flags_to_int(table("x boolean", [(True,), (False,), (None,)]))
    assert [row.x for row in flags_df.collect()] == [1, 0, None]


def test_relaxed_union_widens_types_regardless_of_input_order(table):
    shards = [
        table("k int, a boolean, b bigint", [(1, True, 3)]),
        table("b string, k bigint, a bigint", [("x", 2, 5)]),
        table("k int, a double", [(3, 0.5)]).selectExpr("*", "NULL AS b"),
    ]
    for permutation in permutations(shards):
        union_df = union_relaxed(permutation).select("k", "a", "b")
        assert union_df.dtypes == [("k", "bigint"), ("a", "double"), ("b", "string")]
        assert sorted(union_df.collect()) == [
            (1, 1.0, "3"),
            (2, 5.0, "x"),
            (3, 0.5, None),
        ]


def test_union_train_test_aligns_by_name_with_null_test_labels(table):
    train_df = table("case_id bigint, x string, target bigint", [(1, "a", 1)])
    test_df = table("extra int, x string, case_id bigint", [(9, "b", 2)])
    assert sorted(union_train_test(train_df, test_df).collect()) == [
        (1, "a", 1),
        (2, "b", None),
    ]
    with pytest.raises(ValueError, match=r"lacks the columns \['x'\]"):
        union_train_test(train_df, test_df.drop("x"))
