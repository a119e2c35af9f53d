"""Tests for feature selection: correlation, redundancy and ANOVA."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions.kernels import pair_moments
from riskloom.operators.anova import compute_anova_f
from riskloom.operators.correlation import (
    correlate_pairs,
    find_redundant,
    group_correlated,
)
from riskloom.operators.feature_table import get_top_features

CELL_VALUES = st.sampled_from([None, 0.0, 0.1, 0.3, -7.0, 1e9, 1e9 + 1])


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(CELL_VALUES, CELL_VALUES), min_size=1, max_size=30),
    st.integers(1, 10),
)
def test_moments_are_independent_of_batch_size_and_detect_constants_exactly(
    rows, batch_size
):
    columns = [pa.array(column, pa.float64()) for column in zip(*rows, strict=True)]
    batches = pa.table(columns, ["x", "y"]).to_batches(batch_size)
    [moments] = next(pair_moments(batches, [[0, 1]])).to_pylist()
    x = np.array([row[0] for row in rows if None not in row])
    assert moments["n"] == len(x)
    if len(set(x)) < 2:
        assert moments["squares_a"] == 0
    else:
        assert moments["squares_a"] == pytest.approx(x.var() * len(x), rel=1e-5)


def test_correlation_uses_pairwise_complete_rows(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) + 1e6
    cases_pdf = pd.DataFrame(values, columns=list("abcde")).mask(
        rng.random((400, 5)) < 0.3
    )
    cases_df = spark.createDataFrame(pa.Table.from_pandas(cases_pdf)).repartition(5)
    pairs = correlate_pairs(cases_df, [list("abc"), list("de")]).collect()
    assert sorted(row.column_a + row.column_b for row in pairs) == [
        "ab",
        "ac",
        "bc",
        "de",
    ]
    for a, b, n_pairs, correlation in pairs:
        assert n_pairs == len(cases_pdf[[a, b]].dropna())
        assert correlation == pytest.approx(cases_pdf.corr()[a][b])


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(table):
    rows = [(0.1, float(i)) for i in range(30)] + [(float(i), None) for i in range(30)]
    cases_df = table("a double, b double", rows).repartition(4)
    assert correlate_pairs(cases_df, [["a", "b"]]).first()[2:] == (30, None)


def test_correlation_groups_are_leader_based_and_not_transitive(table):
    angles = np.linspace(0, 2 * np.pi, 60, endpoint=False)
    rows = np.cos(angles[:, np.newaxis] + [0.0, 0.5, 1.0]).tolist()
    cases_df = table("a double, b double, c double", rows)
    assert group_correlated(cases_df, [list("abc")]) == [["a", "b"], ["c"]]
    assert group_correlated(cases_df, [list("bac")]) == [["b", "a", "c"]]
    assert group_correlated(cases_df, [["a"], ["b"]]) == [["a"], ["b"]]


def test_keeps_highest_cardinality_of_correlated_columns_with_equal_null_counts(table):
    rows = [(max(n - 1, 1), n, -n, 7, n or None, n) for n in range(5)]
    cases_df = table("a int, b bigint, c double, d int, gappy int, twin int", rows)
    results = find_redundant(cases_df, cases_df.columns)
    assert {result.column_name for result in results if result.kept} == {
        "b",
        "c",
        "d",
        "gappy",
    }
    assert {result.column_name for result in results if result.leader == "a"} == {
        "a",
        "b",
        "twin",
    }


def test_anova_computes_f_scores_and_returns_null_when_undefined(table):
    rows = [
        (label, x + 4 * label, 0.1 + label, x) for label in (0, 1) for x in (1, 2, 3)
    ]
    cases_df = table(
        "target bigint, apart int, steps double, alike int", [*rows, (None, 99, 9.0, 9)]
    )
    feature_cols = cases_df.columns[1:]
    f_scores = {
        row.column_name: row.f_score
        for row in compute_anova_f(cases_df, feature_cols).collect()
    }
    assert f_scores == {"apart": pytest.approx(24), "steps": None, "alike": 0}
    assert compute_anova_f(cases_df.where("target = 0"), ["apart"]).first() == (
        "apart",
        2,
        None,
        None,
    )


def test_top_features_break_ties_by_name_and_rank_missing_importance_last(table):
    rows = [
        ("b", 1.0),
        ("a", 1.0),
        ("c", 0.0),
        ("c", 2.0),
        ("A", None),
        ("B", float("nan")),
    ]
    assert get_top_features(
        table("feature string, gain double", rows), "gain", 4
    ) == list("cabA")
