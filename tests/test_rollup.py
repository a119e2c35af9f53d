"""Roll-ups, joins onto the base table, and features derived within a row."""

import random
import re
import statistics
from datetime import date

import pytest

from riskloom.operators.cases import dedupe_by_key, join_features
from riskloom.operators.derive import Ratio, add_ratio_features
from riskloom.operators.feature_table import assemble_features
from riskloom.operators.rollup import (
    AGG_FUNCTIONS,
    Aggregate,
    build_aggregates_from_spec,
    infer_aggregates_by_suffix,
    roll_up,
)
from tests.support import collect_by_key, physical_plan


@pytest.fixture
def features(table):
    history = table(
        "case_id bigint, num_group1 bigint, amount double, day date, kind string, flag boolean",
        [
            (1, 2, None, None, "B", True),
            (1, 0, 10.0, date(2020, 1, 1), "b", True),
            (1, 1, 30.0, date(2020, 1, 4), "a", False),
            (2, 0, None, None, None, None),
            (9, 0, 5.0, date(2020, 1, 2), "z", False),
        ],
    )
    base = table(
        "case_id bigint, week_num bigint, target bigint, date_decision date",
        [(case_id, 0, 0, date(2020, 1, 6)) for case_id in (1, 2, 3)],
    )
    spec = dict.fromkeys(["amount", "day", "kind", "flag"], AGG_FUNCTIONS)
    return collect_by_key(
        assemble_features(
            base, {"h": roll_up(history, build_aggregates_from_spec(spec))}
        )
    )


def get_aggregates(row, column):
    return [row[f"{func}_{column}"] for func in AGG_FUNCTIONS]


def test_every_function_on_every_type(features):
    assert AGG_FUNCTIONS == ("min", "max", "mean", "sum", "count", "median", "last")
    assert get_aggregates(features[1], "amount") == [10, 30, 20, 40, 2, 20, None]
    assert get_aggregates(features[1], "day") == [-5, -2, -4, None, 2, -4, None]
    assert get_aggregates(features[1], "kind") == ["B", "b", None, None, 3, None, "B"]
    assert get_aggregates(features[1], "flag") == [0, 1, 2 / 3, 2, 3, 1, 1]
    assert (features[1].month_decision, features[1].weekday_decision) == (1, 1)


def test_only_nulls_differs_from_no_rows(features):
    assert get_aggregates(features[2], "amount") == [None, None, None, 0, 0, None, None]
    assert get_aggregates(features[3], "amount") == [None] * len(AGG_FUNCTIONS)
    assert set(features) == {1, 2, 3}


def test_last_follows_the_row_index_level_by_level(table):
    history = table(
        "case_id bigint, num_group1 bigint, num_group2 bigint, x string",
        [(1, 1, -5, "last"), (1, 0, 2**40, "first"), (1, 1, -7, "second")],
    )
    assert (
        roll_up(history.repartition(3), [Aggregate("last", "x")]).first().last_x
        == "last"
    )


def test_mean_dates_round_down_before_1970_too(table):
    history = table(
        "case_id bigint, x date", [(1, date(1960, 1, 1)), (1, date(1960, 1, 2))]
    )
    assert roll_up(history, [Aggregate("mean", "x")]).first().mean_x == date(1960, 1, 1)


def test_medians_of_hot_and_ordinary_keys_are_exact(table, as_if_large):
    draw = random.Random(1)
    sizes = {1: 901, 2: 600, 3: 1, 4: 8}
    rows = [
        (key, draw.choice([None, 0.0, draw.random()]), draw.randrange(50), None)
        for key, size in sizes.items()
        for _ in range(size)
    ]
    history = table("case_id bigint, x double, y bigint, z double", rows).repartition(4)
    medians = collect_by_key(
        roll_up(history, [Aggregate("median", c) for c in "xyz"], hot_rows=100)
    )
    for key in sizes:
        for place in (1, 2, 3):
            values = [
                row[place] for row in rows if row[0] == key and row[place] is not None
            ]
            expected = pytest.approx(statistics.median(values)) if values else None
            assert medians[key][place] == expected


def test_aggregates_follow_the_kind_of_column():
    chosen = infer_aggregates_by_suffix(
        ["case_id", "num_group1", "a_1L", "b_2d", "c_3p", "odd_4x"]
    )
    assert [aggregate.name for aggregate in chosen] == [
        *["max_c_3p", "last_c_3p", "mean_c_3p", "max_b_2d", "last_b_2d", "mean_b_2d"],
        *["max_a_1L", "last_a_1L", "max_num_group1", "last_num_group1"],
    ]


def test_specs_are_checked_and_can_be_named_freely(table):
    assert (
        build_aggregates_from_spec({"x": ["max"]}, "tax_{column}_{FUNC}")[0].name
        == "tax_x_MAX"
    )
    with pytest.raises(ValueError, match="unknown aggregate"):
        Aggregate("mode", "x")
    with pytest.raises(ValueError, match="needs an order"):
        roll_up(table("case_id bigint, x int", []), [Aggregate("last", "x")])


def test_a_column_is_tagged_only_if_its_name_is_taken(table):
    base = table("case_id bigint", [(1,), (2,)])
    first = table("case_id bigint, n bigint", [(1, 5)])
    second = table("case_id bigint, N bigint, m bigint", [(2, 6, 7), (3, 0, 0)])
    joined = join_features(base, {"a": first, "b": second, "empty": base})
    assert joined.columns == ["case_id", "n", "N_b", "m"]
    assert sorted(joined.collect()) == [(1, 5, None, None), (2, None, 6, 7)]


def test_dedupe_keeps_the_whole_first_row(table):
    rows = table(
        "x string, case_id bigint, at int",
        [("late", 1, 2), (None, 1, 1), ("only", 2, 9)],
    )
    kept = collect_by_key(
        dedupe_by_key(rows.repartition(3), order=["at"], count_as="n")
    )
    assert kept == {1: (None, 1, 1, 2), 2: ("only", 2, 9, 1)}


def test_ratios_chain_and_are_null_unless_finite(table):
    rows = [
        (1, 1.0, 2.0),
        (2, 1.0, 0.0),
        (3, 0.0, 0.0),
        (4, None, 2.0),
        (5, 1e300, 1e-300),
    ]
    ratios = [Ratio("early", "r", "b"), Ratio("r", "a", "b"), Ratio("again", "r", "b")]
    result = collect_by_key(
        add_ratio_features(table("case_id bigint, a double, b double", rows), ratios)
    )
    assert result.pop(1)[3:] == (None, 0.5, 0.25)
    assert {row[3:] for row in result.values()} == {(None, None, None)}


def test_medians_equal_sparks_without_its_code_generation_per_key(table):
    inf, nan = float("inf"), float("nan")
    groups = [[None], [3.0], [0.1, None, 0.7], [4.0, 1.0, 4.0, 9.0], [1.7e308, 1.1e308]]
    groups += [[5e-324, 5e-324], [inf, inf], [-inf, inf], [1.0, nan, 2.0], [nan, 1.0]]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    history = table("case_id bigint, x double", rows).repartition(3)
    rolled = roll_up(history, [Aggregate("median", "x")])
    assert not re.search(r"(median|percentile)\(", physical_plan(rolled))
    expected = collect_by_key(history.groupBy("case_id").agg({"x": "median"}))
    assert {key: repr(row[1]) for key, row in collect_by_key(rolled).items()} == {
        key: repr(row[1]) for key, row in expected.items()
    }
